"""SCD Type 2 history of when each customer-product pair was offerable, and on which days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.cluster.scratch import scratch_scope
from visitplan.cluster.skew import Split, split_by_skew
from visitplan.functions.days import format_day_mask
from visitplan.jobs.maintenance import MERGE_BATCHES, batch_by_arrival
from visitplan.operators.changes import EDIT_ORDER, filter_valid_edits
from visitplan.operators.eligibility import PAIR_KEY, offerable_pairs
from visitplan.sources.layout import collect_buckets
from visitplan.sources.stored import AppendTable, KeyedTable

_PAIR_SCHEMA = "customerid bigint, product string"
_EVENT_SCHEMA = f"{_PAIR_SCHEMA}, days int, changed_at timestamp_ntz, change_id bigint"
_PERIOD_SCHEMA = (
    f"{_PAIR_SCHEMA}, version int, valid_days string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, change_id bigint"
)


class EligibilityHistory:
    """A table of validity periods, backed by an event log of the delivery and all ingested edits.

    A late-arriving edit can split, shorten or merge periods, and can make a no-op edit take effect.
    The periods of every pair affected by a batch are therefore rebuilt from its full event log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = AppendTable(spark, f"{path}/log", _EVENT_SCHEMA, by_customer=True)
        self._periods = KeyedTable(
            spark, f"{path}/periods", _PERIOD_SCHEMA, PAIR_KEY, skewed=True
        )

    def start_from(self, eligibility_df: DataFrame) -> None:
        """Initialise the history with an open period per offerable pair, unless it exists."""
        if not self._periods.exists():
            pairs_df = self._log.append(offerable_pairs(eligibility_df), 0)
            initial_cols = {"version": F.lit(1), "valid_days": format_day_mask("days")}
            self._periods.create(pairs_df.withColumns(initial_cols))

    def take_in(self, edits_df: DataFrame) -> None:
        """Apply a batch from `filter_valid_edits`, skipping edits that were already ingested."""
        version = self._periods.latest_version() + 1
        buckets = collect_buckets(edits_df)
        events_df = edits_df.select(
            *PAIR_KEY, F.zeroifnull("days").alias("days"), *EDIT_ORDER
        ).distinct()
        existing_df = self._log.read(buckets, before=version)
        new_events_df = self._log.append(
            events_df.join(existing_df, "change_id", "left_anti"), version
        )
        affected_keys_df = new_events_df.select(*PAIR_KEY).distinct()
        with scratch_scope():
            pair_events = split_by_skew(self._log.read(buckets), *PAIR_KEY).join(
                affected_keys_df, "left_semi"
            )
            self._periods.replace(
                affected_keys_df, build_validity_periods(pair_events), version
            )

    def read(self) -> DataFrame:
        """Return all periods. ``valid_from`` is null for periods from the initial load."""
        return self._periods.read()


def update_history(
    eligibility_df: DataFrame,
    changes_df: DataFrame,
    path: str,
    num_batches: int = MERGE_BATCHES,
) -> DataFrame:
    """Apply the change feed to the history at ``path`` in arrival order, and return the history."""
    history = EligibilityHistory(eligibility_df.sparkSession, path)
    history.start_from(eligibility_df)
    for batch_df in batch_by_arrival(filter_valid_edits(changes_df), num_batches):
        history.take_in(batch_df)
    return history.read()


def build_validity_periods(pair_events: Split) -> DataFrame:
    """Build each pair's maximal periods with the same non-empty day mask, numbered in time order."""

    def get_latest_per_timestamp(events_df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("change_id", "days")).alias("last")
        return (
            events_df.groupBy(*PAIR_KEY, "changed_at")
            .agg(latest)
            .select(*PAIR_KEY, "changed_at", "last.*")
        )

    def filter_and_rerank(split: Split, condition: str) -> Split:
        return split.map(lambda df: df.filter(condition).drop("rank")).with_rank(
            ["changed_at"]
        )

    states = (
        pair_events.colocate().map(get_latest_per_timestamp).with_rank(["changed_at"])
    )
    transitions = filter_and_rerank(
        states.with_neighbour("before", "days", -1), "days != nvl(before, 0)"
    )
    periods = filter_and_rerank(
        transitions.with_neighbour("valid_to", "changed_at", 1), "days > 0"
    )
    return periods.union().select(
        *PAIR_KEY,
        (F.col("rank") + 1).cast("int").alias("version"),
        format_day_mask("days").alias("valid_days"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        "change_id",
    )
