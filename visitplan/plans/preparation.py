"""Queries that read, cast and prepare eligibility data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.functions.days import DAY_COLUMNS
from visitplan.operators import eligibility
from visitplan.plans.common_sql import (
    DAY_FLAGS_SQL,
    LISTED_CTE,
    TYPED_CTE,
    SCHEDULABLE_CTE,
    VALID,
    ascii_lower,
)
from visitplan.sources import branch_files, delivery
from visitplan.sources.tables import ELIGIBILITY_COLUMNS, load_table

_DAY_CODES = f"array_to_string(list_transform([{DAY_FLAGS_SQL}], lambda f, d: if(f > 0, d, 0)), ',')"


def read_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest delivery from CSV files, treating empty fields as null."""
    path, multiline = delivery.stage_delivery(
        load_table(spark, data_dir, "eligibility_raw")
    )
    return delivery.read_eligibility(spark, path, multiline)


READ_ELIGIBILITY_SQL = "SELECT nullif(COLUMNS(*), '') FROM eligibility_raw"


def type_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw customer IDs and day flags to integers, using null for unparseable values."""
    return eligibility.cast_eligibility(load_table(spark, data_dir, "eligibility_raw"))


TYPE_ELIGIBILITY_SQL = f"WITH {TYPED_CTE} FROM typed"


def offerable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligibility rows that are valid on at least one day."""
    return eligibility.filter_offerable_products(
        load_table(spark, data_dir, "eligibility")
    )


OFFERABLE_PRODUCTS_SQL = f"FROM eligibility WHERE greatest({DAY_FLAGS_SQL}) > 0"


def encode_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each eligibility row's day flags as day IDs."""
    return eligibility.encode_days(load_table(spark, data_dir, "eligibility")).drop(
        *DAY_COLUMNS
    )


ENCODE_DAYS_SQL = (
    f"SELECT customerid, product, {_DAY_CODES} AS day_codes FROM eligibility"
)


def valid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list and count of valid days for each eligibility row."""
    return eligibility.with_valid_days(load_table(spark, data_dir, "eligibility")).drop(
        *DAY_COLUMNS
    )


VALID_DAYS_SQL = f"""
    WITH {LISTED_CTE}
    SELECT customerid, product, array_to_string(valid, ',') AS valid_days,
           len(valid)::INT AS valid_count
    FROM listed"""


def prepare_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the latest delivery, filter to offerable products and add their valid days."""
    return eligibility.prepare_eligibility(
        load_table(spark, data_dir, "eligibility_raw")
    )


PREPARE_ELIGIBILITY_SQL = f"""
    WITH {TYPED_CTE}
    SELECT customerid, product, {_DAY_CODES} AS day_codes,
           array_to_string({VALID}, ',') AS valid_days, len({VALID})::INT AS valid_count
    FROM typed WHERE valid_count > 0"""


def customer_lookup(
    spark: SparkSession, data_dir: str, customerid: int | None = None
) -> DataFrame:
    """Return one customer's offerable products, defaulting to the smallest ID that has any."""
    eligibility_df = load_table(spark, data_dir, "eligibility")
    if customerid is None:
        customerid = (
            eligibility.filter_offerable_products(eligibility_df)
            .agg(F.min("customerid"))
            .first()[0]
        )
    return eligibility.customer_lookup(eligibility_df, customerid)


CUSTOMER_LOOKUP_SQL = f"""
    WITH {SCHEDULABLE_CTE}
    SELECT customerid, product, array_to_string(valid, ',') AS valid_days,
           len(valid)::INT AS valid_count
    FROM used WHERE customerid = (SELECT min(customerid) FROM used)"""


def read_eligibility_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data rows of all branch files using each file's own header."""
    return branch_files.parse_files(
        load_table(spark, data_dir, "eligibility_files")
    ).drop("line")


_FIELD = '("([^"]|"")*"|[^",]*)'
_NAMED_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{column}')], '') AS {column}"
    for column in ELIGIBILITY_COLUMNS
)
READ_ELIGIBILITY_FILES_SQL = rf"""
    WITH files AS (
        SELECT file_name, list_filter(
            string_split_regex(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n'),
            lambda line: line != '') AS lines
        FROM eligibility_files),
    split AS (
        SELECT file_name, list_transform(lines, lambda line:
            CASE WHEN regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN list_transform(
                regexp_extract_all(',' || line, ',{_FIELD}', 1),
                lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) END) AS lines
        FROM files),
    data_lines AS (
        SELECT file_name, unnest(lines[2:]) AS fields,
               list_transform(lines[1], lambda name: {ascii_lower("name")}) AS names
        FROM split)
    SELECT file_name, {_NAMED_FIELDS}, coalesce(len(fields) = len(names), false) AS well_formed
    FROM data_lines"""
