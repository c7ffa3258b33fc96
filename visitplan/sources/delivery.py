"""Stage and read full eligibility deliveries: large CSV files with a header."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize, create_scratch_folder
from visitplan.functions.parsing import parse_csv_line_lenient
from visitplan.sources.tables import ELIGIBILITY_COLUMNS

# Standard CSV: quotes are escaped only by doubling, whitespace is preserved, and values may
# contain line breaks.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# These characters never occur within a line, so the reader skips the header and leaves lines unsplit.
_WHOLE_LINE_CSV_OPTIONS = {"header": True, "sep": "\r", "quote": "\n"}
_ONE_FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
_IDS_PER_TASK = 2**33
_MAX_COLUMNS_MARGIN = 250_000
_MAX_ROWS_PER_FILE = 4_000_000


class MissingColumnError(ValueError):
    """Raised when a delivered file's header is missing one of the eight eligibility columns."""


class StagedDelivery(NamedTuple):
    """The path of the staged CSV files, and whether any value contains a line break."""

    path: str
    multiline: bool


def stage_delivery(raw_df: DataFrame) -> StagedDelivery:
    """Write raw eligibility rows as CSV files in scratch space."""
    path = f"{create_scratch_folder(raw_df.sparkSession, 'delivery')}/csv"
    row_text = F.concat_ws("", *ELIGIBILITY_COLUMNS)
    observation = Observation()
    multiline_count = F.count_if(
        row_text.contains("\n") | row_text.contains("\r")
    ).alias("breaks")
    writer = (
        raw_df.select(*ELIGIBILITY_COLUMNS).observe(observation, multiline_count).write
    )
    writer.options(maxRecordsPerFile=_MAX_ROWS_PER_FILE, **LOSSLESS_CSV_OPTIONS).csv(
        path
    )
    return StagedDelivery(path, observation.get["breaks"] > 0)


def read_eligibility(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a delivery's eight columns as strings, matching header names in any case and order.

    Spark would apply the first file's header to all files, so columns are resolved against each
    file's own header instead. For duplicate names, the leftmost column is used. If column order
    differs between files, an extra scan is required.

    By default each line is one record, so large files are read in parallel and a malformed line
    does not affect other records. Set ``multiline`` if quoted values contain line breaks.
    """
    layouts = _read_header_layouts(spark, path)
    min_layout, max_layout, num_fields = _summary(layouts, path)
    records = (
        _read_records(spark, path, num_fields)
        if multiline
        else _read_lines(spark, path)
    )
    if min_layout == max_layout:
        indices = min_layout
    else:
        records = records.join(materialize(layouts.dropna()), "file")
        indices = [F.col("places")[i] for i in range(len(ELIGIBILITY_COLUMNS))]
    column_exprs = (F.nullif(F.get("fields", index), F.lit("")) for index in indices)
    return records.select(*column_exprs).toDF(*ELIGIBILITY_COLUMNS)


def _read_header_layouts(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-blank line, with the eight column indices in ``places`` on header rows.

    A missing column has index -1. Each task reads one file, which is configured in a cloned
    session to leave the caller's settings unchanged.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in _ONE_FILE_PER_TASK_CONF.items():
        session.conf.set(key, value)
    lines = session.read.text(path).filter("trim(value) != ''")
    is_header = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    header_names = F.transform(
        parse_csv_line_lenient("value"), lambda name: F.lower(F.trim(name))
    )
    headers = lines.select("_metadata.file_path", F.when(is_header, header_names)).toDF(
        "file", "names"
    )
    indices_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in ELIGIBILITY_COLUMNS
    )
    return headers.selectExpr(
        "file", f"nvl2(names, array({indices_sql}), NULL) AS places"
    )


def _summary(layouts: DataFrame, path: str) -> tuple[list[int], list[int], int]:
    """Validate the headers and return the min layout, max layout and number of fields to read.

    The limit stops each task after its first row, and the observation aggregates those rows.
    """
    observation = Observation()
    metrics = (
        "min(if(array_contains(places, -1), struct(file, places), NULL)) AS faulty",
        "min(places) AS least",
        "max(places) AS greatest",
        "max(array_max(places)) + 1 AS width",
    )
    layouts.observe(observation, *map(F.expr, metrics)).limit(1).count()
    invalid, min_layout, max_layout, num_fields = map(
        observation.get.get, ("faulty", "least", "greatest", "width")
    )
    if invalid:
        missing_cols = ", ".join(
            name
            for name, index in zip(ELIGIBILITY_COLUMNS, invalid.places)
            if index < 0
        )
        raise MissingColumnError(f"The header of {invalid.file} lacks: {missing_cols}")
    if not num_fields:
        raise MissingColumnError(f"{path} holds no header line")
    return min_layout, max_layout, num_fields


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = (
        spark.read.schema("line string").options(**_WHOLE_LINE_CSV_OPTIONS).csv(path)
    )
    return lines.select("_metadata.file_path", parse_csv_line_lenient("line")).toDF(
        "file", "fields"
    )


def _read_records(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Read multiline records. Spark requires a column limit, so set it above the longest line's length."""
    max_line_bytes = (
        spark.read.text(path).agg(F.max(F.octet_length("value"))).first()[0]
    )
    schema = ", ".join(f"field_{i} string" for i in range(num_fields))
    reader = spark.read.schema(schema).options(
        maxColumns=max_line_bytes + _MAX_COLUMNS_MARGIN, **LOSSLESS_CSV_OPTIONS
    )
    return (
        reader.csv(path)
        .select("_metadata.file_path", F.array("*"))
        .toDF("file", "fields")
    )
