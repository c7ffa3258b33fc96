"""Parse branch office eligibility files, each of which has its own header and may be malformed.

Spark's CSV reader applies one header to all files and is permissive about invalid quoting, so
lines are parsed with `parse_csv_line` instead. Bad lines and files never fail a run: a line with
invalid quoting, or a different field count from its header, is returned with ``well_formed`` false.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.cluster.skew import split_by_skew
from visitplan.functions.parsing import parse_csv_line
from visitplan.sources.tables import ELIGIBILITY_COLUMNS

LARGE_FILE_BYTES = 500_000
BLOCK_LINES = 2_000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
_MAX_VALUE_BYTES = 2**31 - 1_024


def parse_files(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse rows of (``file_name``, ``csv_text``) into one row per data line.

    Returns ``file_name``, the eight string columns, ``well_formed``, the original ``line`` and any
    ``passthrough_cols``. Small files are parsed without a shuffle. Large files are repartitioned
    in blocks of lines so that a single task does not have to parse the whole file.
    """
    is_large = F.octet_length("csv_text") > LARGE_FILE_BYTES
    small_files = _split_into_lines(files.filter(~is_large))
    large_files = _split_into_lines(files.filter(is_large))
    blocks = (
        large_files.withColumn(
            "block", F.expr(f"explode_outer(sequence(0, size(lines), {BLOCK_LINES}))")
        )
        .withColumn("lines", F.expr(f"slice(lines, block + 1, {BLOCK_LINES})"))
        .repartition("file_name", "block")
    )
    lines = small_files.union(blocks.drop("block")).withColumn(
        "line", F.explode_outer("lines")
    )
    return _map_fields_to_columns(lines.filter("line IS NOT NULL"), *passthrough_cols)


def _split_into_lines(files: DataFrame) -> DataFrame:
    """Add each file's header layout and an array of its data ``lines``."""
    strip_bom_sql = (
        f"if(startswith(csv_text, '{_BYTE_ORDER_MARK}'), substr(csv_text, 2), csv_text)"
    )
    with_lines = files.withColumn(
        "lines", F.expr(rf"array_remove(split({strip_bom_sql}, r'\r?\n'), '')")
    )
    header_and_lines = {
        "header": F.get("lines", 0),
        "lines": F.expr("slice(lines, 2, size(lines))"),
    }
    return _with_layout(with_lines.withColumns(header_and_lines))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder of CSV files like `parse_files`. Files of any size are read in parallel.

    For a corrupt file, the readable lines are returned. If a file cannot be verified as fully read,
    ``file_complete`` is false on all its rows, and a placeholder row with a null ``line`` and
    ``well_formed`` false represents the unread remainder.
    """
    raw_lines = spark.read.options(lineSep="\n", ignoreCorruptFiles=True).text(folder)
    indexed_lines = raw_lines.selectExpr(
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS line) AS position",
        r"regexp_replace(value, r'\r\z', '') AS line",
        "octet_length(value) + 1 AS bytes",
    )
    # Positions are generated at read time, so materialize them to give both consumers the same values.
    lines = materialize(indexed_lines)
    position = F.when(F.col("line") != "", F.col("position"))
    read_stats = lines.groupBy("file").agg(
        F.min(position).alias("header_position"),
        F.min_by("line", position).alias("header"),
        F.sum("bytes").alias("bytes_read"),
    )
    files = materialize(
        _with_layout(_check_file_completeness(spark, folder, read_stats))
    )
    lines_with_layout = split_by_skew(lines, "file").join(files).union()
    data_lines = lines_with_layout.filter("position > header_position AND line != ''")
    incomplete = files.filter("NOT file_complete")
    return _map_fields_to_columns(
        data_lines.unionByName(incomplete, allowMissingColumns=True), "file_complete"
    )


def _check_file_completeness(
    spark: SparkSession, folder: str, read: DataFrame
) -> DataFrame:
    """Join every file in the folder to its ``read`` statistics and flag whether it was fully read.

    An uncompressed file's line lengths must sum to its size, and a compressed file must decompress
    without error. Formats outside `_CODECS` and compressed files of 2 GB or more cannot be verified.
    """
    codecs = dict(_CODECS)

    def can_decompress(content, extension):
        try:
            with pa.input_stream(
                pa.py_buffer(content), compression=codecs[extension]
            ) as stream:
                while stream.read(1 << 20):
                    pass
        except OSError:
            return False
        return True

    binary_files = (
        spark.read.format("binaryFile").option("ignoreCorruptFiles", True).load(folder)
    )
    files = binary_files.selectExpr(
        "_metadata.file_path AS file",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "substring_index(_metadata.file_name, '.', -1) AS extension",
        "length",
        "content",
    )
    is_compressed = F.col("extension").isin(*codecs)
    integrity_checks = files.filter(
        is_compressed & (F.col("length") < _MAX_VALUE_BYTES)
    ).select(
        "file",
        F.udf(can_decompress, "boolean", useArrow=False)("content", "extension").alias(
            "unpacks"
        ),
    )
    # Allow for a missing trailing newline and for the three-byte BOM, which the reader skips.
    size_matches = F.expr("length - nvl(bytes_read, 0) IN (-1, 0, 2, 3)")
    is_complete = F.when(is_compressed, F.col("unpacks").eqNullSafe(True)).otherwise(
        size_matches
    )
    joined = (
        files.drop("content")
        .join(read, "file", "left")
        .join(integrity_checks, "file", "left")
    )
    return joined.select(*read.columns, "file_name", is_complete.alias("file_complete"))


def _with_layout(files: DataFrame) -> DataFrame:
    """Replace ``header`` with its ``width`` and the eight column indices (``places``, -1 if missing)."""
    header_names = F.transform(
        parse_csv_line("header"), lambda name: F.lower(F.trim(name))
    )
    indices_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in ELIGIBILITY_COLUMNS
    )
    return (
        files.withColumn("names", header_names)
        .withColumns(
            {"width": F.array_size("names"), "places": F.expr(f"array({indices_sql})")}
        )
        .drop("header", "names")
    )


def _map_fields_to_columns(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    column_exprs = [
        f"nullif(get(fields, places[{i}]), '') AS {name}"
        for i, name in enumerate(ELIGIBILITY_COLUMNS)
    ]
    well_formed = "nvl(array_size(fields) = width, false) AS well_formed"
    parsed = lines.withColumn("fields", parse_csv_line("line"))
    return parsed.selectExpr(
        "file_name", *column_exprs, well_formed, "line", *passthrough_cols
    )
