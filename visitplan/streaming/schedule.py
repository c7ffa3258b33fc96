"""A schedule updated incrementally from a stream of eligibility rows."""

from pyspark.sql import DataFrame, SparkSession

from visitplan.cluster.skew import split_by_skew
from visitplan.operators.eligibility import filter_schedulable_rows
from visitplan.operators.fitness import SCHEDULE_SCHEMA, finalise_schedule
from visitplan.operators.heuristic import REPLAYABLE_HEURISTIC, assign_days
from visitplan.sources.layout import collect_buckets
from visitplan.sources.stored import AppendTable, KeyedTable
from visitplan.streaming.job import StreamJob


class LiveSchedule(StreamJob):
    """Maintains the replayable schedule for all rows received so far.

    A new row changes its customer's weights, so each micro-batch reschedules the affected
    customers from all of their stored rows. Other customers' rows are neither read nor rewritten.
    """

    feed_table = "eligibility"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        row_schema = "customerid bigint, product string, days int"
        self._rows = AppendTable(spark, f"{folder}/rows", row_schema, by_customer=True)
        self._schedule = KeyedTable(
            spark, f"{folder}/schedule", SCHEDULE_SCHEMA, ["customerid"], skewed=True
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_schedulable_rows(stream_df)

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        affected_customers_df = (
            self._rows.append(batch_df, version).select("customerid").distinct()
        )
        candidate_rows_df = self._rows.read(collect_buckets(affected_customers_df))
        affected_rows = split_by_skew(candidate_rows_df, "customerid").join(
            affected_customers_df, "left_semi"
        )
        self._schedule.replace(
            affected_customers_df,
            finalise_schedule(assign_days(affected_rows, REPLAYABLE_HEURISTIC)),
            version,
        )

    def result(self) -> DataFrame:
        return self._schedule.read()
