"""Joins against narrow side tables, which are broadcast only after checking their row count."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.cluster.skew import HEAVY_ROWS_SETTING, MIN_HEAVY_ROWS, split_by_skew
from visitplan.llm.columns import document_key, pack_row, explode_range

BROADCAST_ROWS_SETTING = "spark.visitplan.broadcastRows"
BROADCAST_ROWS = 200_000


class SideTable:
    """A table of bounded-width rows, materialized once to shared storage with a known row count."""

    def __init__(self, df: DataFrame):
        observation = Observation()
        self.rows = materialize(df.observe(observation, F.count("*").alias("rows")))
        self.size = observation.get["rows"]

    @property
    def is_small(self) -> bool:
        """Whether the row count is within the broadcast threshold."""
        conf = self.rows.sparkSession.conf
        return self.size <= int(conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS)))

    def attach(
        self, df: DataFrame, key: str, how: str = "inner", like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to this table on a non-null key that is unique in this table.

        A small table is broadcast to avoid shuffling ``df``. A large table is joined with
        `skew_aware_join`.
        """
        if self.is_small:
            return df.join(F.broadcast(self.rows), key, how)
        return skew_aware_join(df, self.rows, key, how, like)

    def match(self, df: DataFrame, key: str) -> DataFrame:
        """Perform a many-to-many join of ``df`` with this table on a non-null key."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), key)
        salted, replicated = salt_join_keys(df, self.rows, key)
        return salted.join(replicated, [key, "salt"]).drop("salt")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table of any size with one row per key, keeping hot keys out of the shuffle.

    ``like`` is an optional DataFrame that has the same keys as ``df`` but is cheaper to scan.
    """
    return split_by_skew(df, key, like=like).join(lookup_df, how).union()


def salt_join_keys(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides to split each hot key's join output into bounded groups.

    Each ``left`` row is assigned one of its key's salts; each ``right`` row is replicated to all.
    """
    rows_per_salt = int(
        left.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(MIN_HEAVY_ROWS))
    )
    left_counts = left.groupBy(key).agg(F.count("*").alias("rows"))
    key_counts = left_counts.join(
        right.groupBy(key).agg(F.count("*").alias("partners")), key
    )
    required_salts = F.least(
        "rows", F.ceil(F.col("rows") / rows_per_salt * F.col("partners"))
    )
    hot_keys = SideTable(
        key_counts.filter(required_salts > 1).select(key, required_salts.alias("salts"))
    )

    # Include the partition id in the hash so that duplicate rows do not all get the same salt.
    hashed = left.withColumn("salt", F.xxhash64(*left.columns, F.spark_partition_id()))
    num_salts = F.coalesce("salts", F.lit(1))
    salted = hot_keys.attach(hashed, key, "left", like=left).withColumn(
        "salt", F.pmod("salt", num_salts)
    )
    replicated = hot_keys.attach(right, key, "left").withColumn(
        "salt", explode_range(0, num_salts - 1)
    )
    return salted.drop("salts"), replicated.drop("salts")


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `document_key` is not in the ``key`` column of ``keys``."""
    keyed = docs.select(pack_row(), document_key().alias("key"))
    excluded_keys = SideTable(keys.select("key").distinct())
    return excluded_keys.attach(keyed, "key", "left_anti").select("row.*")
