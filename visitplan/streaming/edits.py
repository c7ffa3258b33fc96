"""Streaming jobs that consume eligibility edits.

Edits are applied no matter how late they arrive, so there is no watermark. The latest edit for
each pair is retained indefinitely, in a stored table rather than in memory.
"""

from pyspark.sql import DataFrame, SparkSession

from visitplan.functions.days import single_day_mask
from visitplan.jobs.maintenance import StoredEligibility
from visitplan.operators.changes import find_stale_offers, filter_valid_edits
from visitplan.operators.eligibility import HAS_PAIR_KEY, PAIR_KEY
from visitplan.operators.profile import day_availability, day_weights
from visitplan.sources.layout import LookupTable, collect_buckets
from visitplan.sources.stored import KeyedTable
from visitplan.streaming.job import StreamJob


class LiveDayProfile(StreamJob):
    """Incrementally maintains each customer's day counts and weights.

    Each edit subtracts its pair's previous days and adds the new ones, so a customer's counts
    never need to be recomputed from all of its products.
    """

    feed_table = "eligibility_changes"

    def __init__(self, spark: SparkSession, folder: str, eligibility: DataFrame):
        super().__init__(spark, folder)
        schema = "customerid bigint, day_id int, available bigint, weight double"
        self._eligibility = StoredEligibility(spark, f"{folder}/eligibility")
        self._profile = KeyedTable(
            spark, f"{folder}/profile", schema, ["customerid"], by_customer=True
        )
        if not self._profile.exists():
            self._eligibility.start_from(eligibility)
            self._profile.create(
                day_weights(day_availability(self._eligibility.pairs()))
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_edits(stream)

    def absorb(self, batch: DataFrame, version: int) -> None:
        buckets = collect_buckets(batch)
        edits = self._eligibility.merge(batch, version, buckets)
        previous_pairs = self._eligibility.pairs(version, buckets).join(
            edits, PAIR_KEY, "left_semi"
        )
        changed_customers = edits.select("customerid").distinct()
        previous_profile = self._profile.read(version, buckets).join(
            changed_customers, "customerid", "left_semi"
        )
        counts = (
            previous_profile.select(
                "customerid", single_day_mask("day_id").alias("days"), "available"
            )
            .union(edits.selectExpr("customerid", "nvl(days, 0)", "1"))
            .union(previous_pairs.selectExpr("customerid", "days", "-1"))
        )
        self._profile.replace(
            changed_customers,
            day_weights(day_availability(counts, "available")),
            version,
        )

    def result(self) -> DataFrame:
        return self._profile.read()


class StaleOffers(StreamJob):
    """Tracks planned offers that are invalidated by their pair's latest edit.

    A pair's rows are replaced whenever an edit to it is applied, which removes any offers that
    the edit has made valid again.
    """

    feed_table = "eligibility_changes"

    def __init__(self, spark: SparkSession, folder: str, assignments: DataFrame):
        super().__init__(spark, folder)
        schema = "customerid bigint, product string, day_id int, reason string, change_id bigint"
        self._winners = StoredEligibility(spark, f"{folder}/winners")
        self._planned = LookupTable(
            assignments.filter(HAS_PAIR_KEY).select(*PAIR_KEY, "day_id").distinct()
        )
        self._stale = KeyedTable(spark, f"{folder}/stale", schema, PAIR_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_edits(stream)

    def absorb(self, batch: DataFrame, version: int) -> None:
        buckets = collect_buckets(batch)
        latest_edits = self._winners.merge(batch, version, buckets)
        self._stale.replace(
            latest_edits,
            find_stale_offers(latest_edits, self._planned.read(buckets)),
            version,
        )

    def result(self) -> DataFrame:
        return self._stale.read()
