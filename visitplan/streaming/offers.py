"""Streaming jobs on the offer log.

Their results must not depend on when an offer arrives in the stream, so none uses a watermark,
which would drop rows based on the stream's progress. Each persists offers in a table instead of
in memory, and a micro-batch reads back only the offers for its own customers and dates.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.cluster.skew import Split, split_by_skew
from visitplan.operators.accounts import get_daily_caps
from visitplan.operators.eligibility import HAS_PAIR_KEY, PAIR_KEY, offerable_pairs
from visitplan.operators.offers import (
    PAIR_WEEK_KEY,
    VISIT_KEY,
    with_offer_dates,
    offer_violations,
    overload_alerts,
    weekly_fitness,
)
from visitplan.sources.layout import LookupTable, Buckets, collect_buckets
from visitplan.sources.stored import AppendTable, KeyedTable
from visitplan.sources.tables import SCHEMAS
from visitplan.streaming.job import StreamJob

MAX_DELAY = timedelta(hours=72)

_WEEK_KEYS = ["customerid", "week_start"]


class WeeklyFitness(StreamJob):
    """Maintains weekly offer counts, visit counts and fitness for each customer.

    Each micro-batch recomputes the affected weeks. Offers synced more than ``max_delay`` after
    they were made are deduplicated and routed to the ``late`` table instead.
    """

    feed_table = "offer_log"

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta = MAX_DELAY
    ):
        super().__init__(spark, folder)
        week_key_schema = "customerid bigint, week_start date"
        offer_schema = f"offer_id bigint, {week_key_schema}, day_id int"
        metrics_schema = f"{week_key_schema}, offers bigint, visits int, fitness int"
        max_delay_interval = F.make_dt_interval(secs=F.lit(max_delay.total_seconds()))
        self._is_late = F.col("synced_at") > F.col("offered_at") + max_delay_interval
        self.late = KeyedTable(
            spark, f"{folder}/late", SCHEMAS["offer_log"], ["offer_id"]
        )
        self._offers = AppendTable(
            spark, f"{folder}/offers", offer_schema, by_customer=True
        )
        self._weeks = KeyedTable(spark, f"{folder}/weeks", metrics_schema, _WEEK_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_offer_dates(stream_df)

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        self.late.upsert(batch_df.filter(self._is_late).distinct(), version)
        on_time_df = batch_df.filter(~self._is_late).select(
            "offer_id", *_WEEK_KEYS, "day_id"
        )
        appended_df = self._offers.append(on_time_df, version)
        candidate_offers_df = _read_matching_offers(
            self._offers, collect_buckets(appended_df), appended_df, "week_start"
        )
        weekly_metrics_df = weekly_fitness(candidate_offers_df.distinct()).join(
            appended_df.select(*_WEEK_KEYS).distinct(), _WEEK_KEYS
        )
        self._weeks.upsert(weekly_metrics_df, version)

    def result(self) -> DataFrame:
        return self._weeks.read()


class OverloadAlerts(StreamJob):
    """Maintains one alert per visit with more offers than the customer's daily cap."""

    feed_table = "offer_log"

    def __init__(self, spark: SparkSession, folder: str, accounts: DataFrame):
        super().__init__(spark, folder)
        visit_key_schema = "customerid bigint, visit_date date"
        offer_schema = f"offer_id bigint, {visit_key_schema}, offered_at timestamp_ntz"
        alert_schema = f"{visit_key_schema}, daily_cap int, offers bigint, crossed_at timestamp_ntz"
        self._limits = LookupTable(get_daily_caps(accounts))
        self._offers = AppendTable(
            spark, f"{folder}/offers", offer_schema, by_customer=True
        )
        self._alerts = KeyedTable(spark, f"{folder}/alerts", alert_schema, VISIT_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_offer_dates(stream_df).select("offer_id", *VISIT_KEY, "offered_at")

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        appended_df = self._offers.append(batch_df, version)
        buckets = collect_buckets(appended_df)
        visits_df = (
            appended_df.select(*VISIT_KEY)
            .distinct()
            .join(self._limits.read(buckets), "customerid")
        )
        visit_offers = _get_group_offers(
            visits_df,
            VISIT_KEY,
            _read_matching_offers(self._offers, buckets, appended_df, "visit_date"),
        )
        self._alerts.upsert(overload_alerts(visit_offers), version)

    def result(self) -> DataFrame:
        return self._alerts.read()


class OfferAudit(StreamJob):
    """Records offers that violate the rule: eligible products only, on a valid day, once a week.

    A late offer can turn an accepted one into a duplicate, so each micro-batch revalidates the
    whole week for every affected customer-product pair. Violations are never removed.
    """

    feed_table = "offer_log"

    def __init__(self, spark: SparkSession, folder: str, eligibility: DataFrame):
        super().__init__(spark, folder)
        key_schema = "offer_id bigint, customerid bigint, product string"
        offer_schema = (
            f"{key_schema}, week_start date, day_id int, offered_at timestamp_ntz"
        )
        self._pairs = LookupTable(offerable_pairs(eligibility))
        self._offers = AppendTable(
            spark, f"{folder}/offers", offer_schema, by_customer=True
        )
        self._violations = KeyedTable(
            spark,
            f"{folder}/violations",
            f"{key_schema}, violation string",
            ["offer_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        offers_df = with_offer_dates(stream_df).filter(HAS_PAIR_KEY)
        return offers_df.select("offer_id", *PAIR_WEEK_KEY, "day_id", "offered_at")

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        appended_df = self._offers.append(batch_df, version)
        buckets = collect_buckets(appended_df)
        pair_weeks_df = appended_df.select(*PAIR_WEEK_KEY).distinct()
        pair_weeks_with_days_df = pair_weeks_df.join(
            self._pairs.read(buckets).join(pair_weeks_df, PAIR_KEY, "left_semi"),
            PAIR_KEY,
            "left",
        )
        candidate_offers_df = _read_matching_offers(
            self._offers, buckets, appended_df, "week_start"
        )
        self._violations.upsert(
            offer_violations(
                _get_group_offers(
                    pair_weeks_with_days_df, PAIR_WEEK_KEY, candidate_offers_df
                )
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self._violations.read()


def _read_matching_offers(
    offers_table: AppendTable, buckets: Buckets, batch_df: DataFrame, date_col: str
) -> DataFrame:
    """Read the stored offers for a batch's buckets and dates, using predicate pushdown."""
    epoch_days = batch_df.agg(F.collect_set(F.unix_date(date_col))).first()[0]
    dates = [F.date_from_unix_date(F.lit(day)) for day in epoch_days]
    return offers_table.read(buckets).filter(F.col(date_col).isin(dates))


def _get_group_offers(
    groups_df: DataFrame, join_keys: list[str], offers_df: DataFrame
) -> Split:
    """Return the deduplicated offers for the given groups, joined with the groups' other columns."""
    return split_by_skew(offers_df, *join_keys).join(groups_df).distinct()
