"""Parquet storage bucketed by customer, so a small batch scans only a small part of a large table.

A customer's bucket (the ``_slot`` column) is a hash of its id. Each write groups the buckets into
roughly one partition per cluster core and sorts the rows by bucket. Reads prune partitions to the
requested buckets, and Parquet statistics skip most other rows within those partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitplan.cluster.folders import Folder
from visitplan.cluster.scratch import create_scratch_folder

NUM_BUCKETS = 1 << 16
# Above this many buckets per batch, partitions are still pruned but the row filter is skipped.
_MAX_FILTERED_BUCKETS = 512
_BUCKET_SQL = f"int(pmod(xxhash64(customerid), {NUM_BUCKETS}))"

Buckets = Sequence[int]


def collect_buckets(batch: DataFrame) -> Buckets:
    """Collect the distinct bucket ids of a batch's customers, at most `NUM_BUCKETS` values."""
    return batch.agg(F.collect_set(F.expr(_BUCKET_SQL))).first()[0]


class TableStorage:
    """Reads and writes one table's Parquet folders, bucketed if ``by_customer`` is set."""

    def __init__(self, spark: SparkSession, schema: StructType, by_customer: bool):
        self._spark = spark
        self._schema = schema
        self._by_customer = by_customer
        self._parts: dict[str, list[str]] = {}

    def write(self, df: DataFrame, folder: str) -> None:
        """Write rows to a new folder. The rebalance hint spreads a skewed customer across tasks."""
        if not self._by_customer:
            df.write.parquet(folder)
            return
        parallelism = min(self._spark.sparkContext.defaultParallelism, NUM_BUCKETS)
        num_parts = 2 ** (parallelism.bit_length() - 1)
        # Offset partition ids by the partition count so writes with different counts can share a table.
        layout_cols = {
            "_slot": F.expr(_BUCKET_SQL),
            "_part": F.expr(f"{num_parts} + {_BUCKET_SQL} % {num_parts}"),
        }
        rebalanced_df = df.withColumns(layout_cols).hint("rebalance", "_part")
        sorted_df = rebalanced_df.sortWithinPartitions("_part", "_slot", "customerid")
        sorted_df.write.partitionBy("_part").parquet(folder)

    def read(self, folders: Sequence[str], buckets: Buckets | None = None) -> DataFrame:
        """Read the given folders. If ``buckets`` is set, rows in other buckets may be skipped."""
        schema = StructType([*self._schema]).add("_slot", "integer")
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        if buckets is None or not self._by_customer:
            return reader.parquet(*folders).drop("_slot")
        partition_counts = [1 << bits for bits in range(NUM_BUCKETS.bit_length())]
        partitions = {
            f"_part={part}"
            for part in {n + bucket % n for n in partition_counts for bucket in buckets}
        }
        paths = [
            f"{folder}/{name}"
            for folder in folders
            for name in self._held(folder, partitions)
        ]
        df = reader.parquet(*paths)
        if 0 < len(buckets) <= _MAX_FILTERED_BUCKETS:
            df = df.filter(f"_slot IN ({', '.join(map(str, buckets))})")
        return df.drop("_slot")

    def _held(self, folder: str, partitions: set[str]) -> list[str]:
        if folder not in self._parts:
            self._parts[folder] = Folder(self._spark, folder).names()
        return sorted(partitions.intersection(self._parts[folder]))


class LookupTable:
    """A static table in scratch space, bucketed by customer for per-batch lookups."""

    def __init__(self, df: DataFrame):
        self._files = TableStorage(df.sparkSession, df.schema, by_customer=True)
        self._folder = f"{create_scratch_folder(df.sparkSession, 'lookup')}/rows"
        self._files.write(df, self._folder)

    def read(self, buckets: Buckets) -> DataFrame:
        """Read all rows in the given buckets. The result may include rows from other buckets."""
        return self._files.read([self._folder], buckets)
