"""Incremental updates of the stored eligibility and schedule tables from a change feed."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize, scratch_scope
from visitplan.cluster.skew import Split, split_by_skew
from visitplan.operators.changes import (
    get_baseline_pairs,
    get_latest_edits,
    filter_newer_edits,
    filter_valid_edits,
)
from visitplan.operators.eligibility import PAIR_KEY, day_flags
from visitplan.operators.fitness import SCHEDULE_SCHEMA, finalise_schedule
from visitplan.operators.heuristic import REPLAYABLE_HEURISTIC, assign_days
from visitplan.sources.layout import Buckets, collect_buckets
from visitplan.sources.stored import KeyedTable

MERGE_BATCHES = 3

_PAIR_SCHEMA = (
    "customerid bigint, product string, days int, "
    "changed_at timestamp_ntz, change_id bigint, logged_at timestamp_ntz"
)


class StoredEligibility:
    """Eligibility table with one row per customer-product pair, reflecting its latest edit.

    A deleted pair is kept as a tombstone with null ``days``, so that an older, late-arriving edit
    cannot restore it. Only edits newer than the stored one are written, which makes merges
    idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _PAIR_SCHEMA, PAIR_KEY, by_customer=True)

    def start_from(
        self, eligibility: DataFrame, edits: DataFrame | None = None
    ) -> None:
        """Create the table, if missing, from a delivery and any `filter_valid_edits` output."""
        if self._table.exists():
            return
        pairs = get_baseline_pairs(eligibility)
        if edits is not None:
            latest_edits = get_latest_edits(edits)
            unedited = pairs.join(latest_edits, PAIR_KEY, "left_anti")
            pairs = latest_edits.unionByName(unedited, allowMissingColumns=True)
        self._table.create(pairs)

    def merge(
        self, edits: DataFrame, version: int | None = None, slots: Buckets | None = None
    ) -> DataFrame:
        """Upsert a batch from `filter_valid_edits` and return the edits that were applied.

        ``slots`` holds the buckets the batch touches. Any edit supersedes a pair that was never
        edited, so the baseline rows from the delivery are not read.
        """
        edited_pairs = self._table.read(version, slots).filter("change_id IS NOT NULL")
        return self._table.upsert(filter_newer_edits(edits, edited_pairs), version)

    def version(self) -> int:
        """Return the version of the latest merge, or 0 if there was none."""
        return self._table.latest_version()

    def customers_changed_after(self, version: int) -> DataFrame:
        """Return customers with an edit applied after ``version``. May contain duplicates."""
        return self._table.keys_patched_after(version).select("customerid")

    def pairs(
        self, before_version: int | None = None, slots: Buckets | None = None
    ) -> DataFrame:
        """Return pairs with a valid day and their ``days`` mask, optionally before a version."""
        return (
            self._table.read(before_version, slots)
            .filter("days > 0")
            .select(*PAIR_KEY, "days")
        )

    def pairs_by_customer(self, slots: Buckets | None = None) -> Split:
        """Return the current `pairs`, split by skew on ``customerid``."""
        return split_by_skew(
            self.pairs(slots=slots), "customerid", like=self._table.unmerged(slots)
        )

    def read(self) -> DataFrame:
        """Return all current pairs with their six day flags and ``last_change_id``."""
        current = self._table.read().filter("days IS NOT NULL")
        return current.select(
            *PAIR_KEY, *day_flags(), F.col("change_id").alias("last_change_id")
        )


def merge_changes(
    eligibility: DataFrame, changes: DataFrame, path: str, batches: int = MERGE_BATCHES
) -> DataFrame:
    """Merge the change feed into the table at ``path`` in arrival order, and return the table.

    The first run initialises it from ``eligibility``. Later runs may replay all or part of the
    feed, logged at any time: an edit is skipped only if the table holds a newer one.
    """
    store = StoredEligibility(eligibility.sparkSession, path)
    store.start_from(eligibility)
    for batch in batch_by_arrival(filter_valid_edits(changes), batches):
        store.merge(batch, slots=collect_buckets(batch))
    return store.read()


def batch_by_arrival(edits: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split edits into batches of roughly equal size, ordered by ``logged_at``."""
    if batches < 1:
        raise ValueError("At least one batch is needed")
    quantiles = [batch / batches for batch in range(1, batches + 1)]
    cutoffs = edits.agg(F.percentile_approx("logged_at", quantiles)).first()[0]
    for cutoff in sorted(set(cutoffs or [])):
        in_batch = F.col("logged_at") <= _timestamp_ntz_literal(cutoff)
        yield edits.filter(in_batch)
        edits = edits.filter(~in_batch)


class StoredSchedule:
    """A replayable schedule, stored with the eligibility table it was built from.

    An edit changes its customer's weights, so it can reassign any of that customer's products but
    affects no other customer. Schedule version n reflects eligibility version n, so the customers
    pending a rebuild can be derived from the store, wherever an earlier run stopped.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEDULE_SCHEMA}, rescheduled_in bigint"
        self._eligibility = StoredEligibility(spark, f"{path}/eligibility")
        self._table = KeyedTable(
            spark, f"{path}/schedule", schema, ["customerid"], skewed=True
        )

    def start_from(self, eligibility: DataFrame, changes: DataFrame) -> None:
        """Create the schedule table, if missing, from a delivery and the changes known so far."""
        if not self._table.exists():
            self._eligibility.start_from(eligibility, filter_valid_edits(changes))
            pairs = self._eligibility.pairs_by_customer()
            self._table.create(
                finalise_schedule(assign_days(pairs, REPLAYABLE_HEURISTIC))
            )

    def update(self, changes: DataFrame, cutoff: datetime) -> None:
        """Merge all unapplied changes and replace the schedule rows of the affected customers.

        Customers with a change logged at or after ``cutoff`` are always rebuilt, and only they are
        flagged as ``rescheduled`` until the next update.
        """
        edits = filter_valid_edits(changes)
        self._eligibility.merge(edits, slots=collect_buckets(edits))
        version = self._eligibility.version()
        stale = self._eligibility.customers_changed_after(self._table.latest_version())
        recent_edits = edits.filter(
            F.col("logged_at") >= _timestamp_ntz_literal(cutoff)
        )
        flagged = recent_edits.select("customerid", F.lit(version).alias("mark"))
        by_customer = flagged.unionByName(stale, allowMissingColumns=True).groupBy(
            "customerid"
        )
        with scratch_scope():
            affected = materialize(
                by_customer.agg(F.max("mark").alias("rescheduled_in"))
            )
            bucket_pairs = self._eligibility.pairs_by_customer(
                collect_buckets(affected)
            )
            assigned = assign_days(
                bucket_pairs.join(affected, "left_semi"), REPLAYABLE_HEURISTIC
            )
            rebuilt = finalise_schedule(assigned.join(affected), "rescheduled_in")
            self._table.replace(affected, rebuilt, version)

    def read(self) -> DataFrame:
        """Return the current schedule."""
        is_latest = F.col("rescheduled_in").eqNullSafe(self._table.latest_version())
        return (
            self._table.read()
            .withColumn("rescheduled", is_latest)
            .drop("rescheduled_in")
        )


def reschedule_since(
    eligibility: DataFrame, changes: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Update the schedule at ``path``, first initialising it as of ``cutoff`` if missing."""
    store = StoredSchedule(eligibility.sparkSession, path)
    store.start_from(
        eligibility, changes.filter(F.col("logged_at") < _timestamp_ntz_literal(cutoff))
    )
    store.update(changes, cutoff)
    return store.read()


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a local datetime to a literal that is independent of time zone settings."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
