"""Data quality checks for eligibility deliveries."""

from pyspark.sql import DataFrame, SparkSession

from visitplan.cluster.scratch import create_scratch_folder
from visitplan.jobs import cleaning
from visitplan.operators import quality
from visitplan.operators.eligibility import cast_eligibility
from visitplan.plans.common_sql import (
    VALID_DAYS_UNION_SQL,
    DAY_FLAGS_SQL,
    HAS_PAIR_KEY_SQL,
    LISTED_CTE,
    TYPED_CTE,
    VALID,
    number,
)
from visitplan.sources.tables import ELIGIBILITY_COLUMNS, load_table, load_tables


def validate_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest delivery with strict validation and return each row with its status."""
    raw_df = load_table(spark, data_dir, "eligibility_raw")
    return cleaning.validate_delivery(raw_df, create_scratch_folder(spark, "validated"))


VALIDATE_ELIGIBILITY_SQL = f"""
    WITH {TYPED_CTE},
    checked AS (
        SELECT *, CASE
            WHEN customerid IS NULL THEN 'bad_customer'
            WHEN product IS NULL THEN 'no_product'
            WHEN len(list_filter([{DAY_FLAGS_SQL}], lambda f: f IN (0, 1))) < 6 THEN 'bad_flag'
            WHEN len({VALID}) = 0 THEN 'no_valid_day' END AS fault
        FROM typed)
    SELECT * EXCLUDE (fault),
           coalesce(fault, if(count(*) OVER same_key > 1, 'repeated_key', 'ok')) AS verdict
    FROM checked WINDOW same_key AS (PARTITION BY customerid, product, fault)"""


def eligibility_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, malformed, out-of-range and usable values per column of the latest delivery."""
    return quality.quality_report(load_table(spark, data_dir, "eligibility_raw"))


ELIGIBILITY_QUALITY_REPORT_SQL = f"""
    WITH classed AS (
        SELECT *, CASE
            WHEN coalesce(trim(text, ' '), '') = '' THEN 'blank'
            WHEN column_name = 'product' THEN 'usable'
            WHEN {number("text", "BIGINT")} IS NULL THEN 'malformed'
            WHEN column_name = 'customerid' THEN 'usable'
            WHEN {number("text", "INT")} IS NULL THEN 'malformed'
            WHEN {number("text", "INT")} IN (0, 1) THEN 'usable'
            ELSE 'out_of_range' END AS class
        FROM eligibility_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))))
    SELECT column_name, count(*) FILTER (class = 'blank') AS blank,
           count(*) FILTER (class = 'malformed') AS malformed,
           count(*) FILTER (class = 'out_of_range') AS out_of_range,
           count(*) FILTER (class = 'usable') AS usable, max(length(text))::INT AS longest
    FROM (SELECT unnest({list(ELIGIBILITY_COLUMNS)}) AS column_name)
    LEFT JOIN classed USING (column_name) GROUP BY ALL"""


def consolidate_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eligibility deduplicated by customer and product, reporting conflicting duplicates."""
    eligibility_df = load_table(spark, data_dir, "eligibility")
    return cleaning.store_consolidated(
        eligibility_df, create_scratch_folder(spark, "consolidated")
    )


CONSOLIDATE_ELIGIBILITY_SQL = f"""
    WITH {LISTED_CTE},
    grouped AS (
        SELECT customerid, product, count(*) AS copies, count(DISTINCT valid)::INT AS variants,
               {VALID_DAYS_UNION_SQL} AS in_any, flatten(list(valid)) AS votes
        FROM listed WHERE {HAS_PAIR_KEY_SQL} GROUP BY ALL)
    SELECT customerid, product, copies, variants, array_to_string(in_any, ',') AS valid_days,
           array_to_string(list_filter(
               in_any, lambda d: len(list_filter(votes, lambda v: v = d)) = copies), ','
           ) AS agreed_days
    FROM grouped"""


def unschedulable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers excluded from scheduling and scoring, with the reason for each."""
    return quality.unschedulable_customers(
        *load_tables(spark, data_dir, "eligibility", "accounts")
    )


UNSCHEDULABLE_CUSTOMERS_SQL = f"""
    WITH {LISTED_CTE},
    everyone AS (
        SELECT customerid FROM listed WHERE customerid IS NOT NULL
        UNION SELECT customerid FROM accounts)
    SELECT customerid, if(count(valid) = 0, 'no_products', 'no_valid_day') AS reason,
           count(valid) AS product_rows,
           customerid IN (SELECT customerid FROM accounts) AS has_account
    FROM everyone LEFT JOIN listed USING (customerid)
    GROUP BY customerid HAVING coalesce(max(len(valid)), 0) = 0"""


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs whose valid days differ between the latest delivery and current eligibility."""
    current_df, incoming_df = load_tables(
        spark, data_dir, "eligibility", "eligibility_raw"
    )
    return quality.delivery_diff(current_df, cast_eligibility(incoming_df))


def _days_per_pair_sql(table: str, name: str) -> str:
    return f"""(
        SELECT customerid, product, nullif(array_to_string({VALID_DAYS_UNION_SQL}, ','), '') AS {name}
        FROM (SELECT customerid, nullif(trim(product, ' '), '') AS product, {VALID} AS valid
              FROM {table})
        WHERE {HAS_PAIR_KEY_SQL} GROUP BY customerid, product)"""


DELIVERY_DIFF_SQL = f"""
    WITH {TYPED_CTE}
    SELECT customerid, product,
           CASE WHEN old_days IS NULL THEN 'added' WHEN new_days IS NULL THEN 'removed'
                ELSE 'changed' END AS difference, old_days, new_days
    FROM {_days_per_pair_sql("eligibility", "old_days")}
    FULL JOIN {_days_per_pair_sql("typed", "new_days")} USING (customerid, product)
    WHERE old_days IS DISTINCT FROM new_days"""


def day_pattern_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per valid-day pattern, including how many qualify for roulette selection."""
    return quality.day_pattern_frequencies(load_table(spark, data_dir, "eligibility"))


DAY_PATTERN_FREQUENCIES_SQL = f"""
    WITH {LISTED_CTE},
    active AS (SELECT customerid, {VALID_DAYS_UNION_SQL} AS active FROM listed GROUP BY ALL)
    SELECT array_to_string(list_transform(range(1, 7), lambda d: (d IN valid)::INT), '')
               AS day_pattern,
           count(*) AS row_count, count(DISTINCT customerid) AS customers,
           count(*) / sum(count(*)) OVER () AS share,
           count(*) FILTER (len(valid) > 1 AND valid = active) AS roulette_rows
    FROM listed JOIN active USING (customerid) GROUP BY valid"""
