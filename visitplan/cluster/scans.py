"""Parquet scans with small input splits, to limit task size on highly compressed files.

Spark assigns a scan task up to 128 MB of files, which can be 40 million rows of a narrow table.
When writing a shuffle of over 200 partitions, the task buffers all of them and can use all executor
memory. `SPLIT_BYTES` limits a task to a few million rows, though never less than one row group.
"""

import re
from functools import lru_cache

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 16 << 20


def read_parquet(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read Parquet in splits of at most `SPLIT_BYTES`, without changing the session's config.

    A scan takes its split size from the session that opened the files, so a separate one is used.
    """
    if _parse_byte_size(spark.conf.get(SPLIT_SETTING)) <= SPLIT_BYTES:
        return spark.read.schema(schema).parquet(path)
    scan_session = _create_scan_session(spark, frozenset(spark.conf.getAll.items()))
    scan_df = scan_session.read.schema(schema).parquet(path)
    # A join runs in the session of its left side. That side has no rows or columns here, so the
    # optimiser keeps only the scan. A union would leave aliases that prevent shuffle reuse.
    empty_df = spark.sql("VALUES (0) LIMIT 0").select()
    return empty_df.join(scan_df, F.lit(True), "right")


@lru_cache(maxsize=1)
def _create_scan_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Create a session with the same SQL and file system settings, but a smaller split size."""
    # PySpark binds RDD.toDF to the newest session, so restore the binding to the caller's session.
    original_to_df = RDD.toDF
    scan_session = spark.newSession()
    RDD.toDF = original_to_df
    for key, value in settings:
        if scan_session.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    scan_session.conf.set(SPLIT_SETTING, SPLIT_BYTES)
    return scan_session


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``4096``, ``16m`` or ``1GB``, to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
