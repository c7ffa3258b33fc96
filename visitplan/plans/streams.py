"""Streaming jobs, each run by replaying a full table as several micro-batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from visitplan.cluster.scratch import create_scratch_folder
from visitplan.plans.common_sql import (
    EDITS_CTE,
    INCUMBENT_CTE,
    HAS_PAIR_KEY_SQL,
    MERGED_CTE,
    OFFERS_CTE,
    PAIRS_CTE,
    PROFILE_CTE,
)
from visitplan.plans.drawing import REPLAY_SCHEDULE_SQL
from visitplan.plans.inputs import load_assigned
from visitplan.plans.preparation import READ_ELIGIBILITY_FILES_SQL
from visitplan.sources.tables import load_table
from visitplan.streaming.edits import LiveDayProfile, StaleOffers
from visitplan.streaming.intake import FileIntake
from visitplan.streaming.job import replay_table
from visitplan.streaming.offers import (
    MAX_DELAY,
    OfferAudit,
    OverloadAlerts,
    WeeklyFitness,
)
from visitplan.streaming.schedule import LiveSchedule


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the branch files and return the loaded and quarantined line counts per file."""
    job = FileIntake(spark, create_scratch_folder(spark, "intake"))
    return job.catch_up(replay_table(spark, data_dir, "eligibility_files"))


STREAM_FILE_INTAKE_SQL = f"""
    SELECT file_name, count(*) FILTER (well_formed AND {HAS_PAIR_KEY_SQL}) AS loaded,
           count(well_formed) - loaded AS quarantined
    FROM eligibility_files LEFT JOIN ({READ_ELIGIBILITY_FILES_SQL}) USING (file_name)
    GROUP BY file_name"""


def stream_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the replayable schedule from the eligibility stream."""
    job = LiveSchedule(spark, create_scratch_folder(spark, "live-schedule"))
    return job.catch_up(replay_table(spark, data_dir, "eligibility"))


STREAM_SCHEDULE_SQL = REPLAY_SCHEDULE_SQL


def stream_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's day counts and weights from the change feed."""
    eligibility = load_table(spark, data_dir, "eligibility")
    job = LiveDayProfile(
        spark, create_scratch_folder(spark, "live-profile"), eligibility
    )
    return job.catch_up(replay_table(spark, data_dir, "eligibility_changes"))


STREAM_DAY_PROFILE_SQL = f"""
    WITH {MERGED_CTE}, used AS (FROM merged), {PROFILE_CTE}
    SELECT customerid, day_id, available, weight FROM profile"""


def stream_stale_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers in the existing schedule that the change feed has invalidated."""
    job = StaleOffers(
        spark,
        create_scratch_folder(spark, "stale-offers"),
        load_assigned(spark, data_dir),
    )
    return job.catch_up(replay_table(spark, data_dir, "eligibility_changes"))


STREAM_STALE_OFFERS_SQL = f"""
    WITH {EDITS_CTE}, {INCUMBENT_CTE}
    SELECT DISTINCT customerid, product, day_id,
           if(op = 'delete', 'withdrawn', 'day_closed') AS reason, change_id
    FROM incumbent JOIN winners USING (customerid, product)
    WHERE NOT list_contains(valid, day_id)"""


def stream_weekly_fitness(
    spark: SparkSession, data_dir: str, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Compute each customer's observed weekly fitness from the offer log."""
    job = WeeklyFitness(
        spark, create_scratch_folder(spark, "weekly-fitness"), max_delay
    )
    return job.catch_up(replay_table(spark, data_dir, "offer_log"))


STREAM_WEEKLY_FITNESS_SQL = f"""
    WITH {OFFERS_CTE},
    visits AS (
        SELECT customerid, week_start, visit_date, count(*) AS n
        FROM offers WHERE synced_at <= offered_at + INTERVAL 72 HOUR GROUP BY ALL)
    SELECT customerid, week_start, sum(n)::BIGINT AS offers, count(*)::INT AS visits,
           max(n)::INT AS fitness
    FROM visits GROUP BY ALL"""


def stream_overload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits whose offer count exceeded the customer's daily cap."""
    accounts = load_table(spark, data_dir, "accounts")
    job = OverloadAlerts(
        spark, create_scratch_folder(spark, "overload-alerts"), accounts
    )
    return job.catch_up(replay_table(spark, data_dir, "offer_log"))


STREAM_OVERLOAD_ALERTS_SQL = f"""
    WITH {OFFERS_CTE}
    SELECT customerid, visit_date, daily_cap, count(*) AS offers,
           list(offered_at ORDER BY offered_at)[daily_cap::BIGINT + 1] AS crossed_at
    FROM offers JOIN accounts USING (customerid) WHERE daily_cap >= 0
    GROUP BY customerid, visit_date, daily_cap HAVING count(*) > daily_cap"""


def stream_offer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers made for ineligible products, on invalid days, or repeated within a week."""
    eligibility = load_table(spark, data_dir, "eligibility")
    job = OfferAudit(spark, create_scratch_folder(spark, "offer-audit"), eligibility)
    return job.catch_up(replay_table(spark, data_dir, "offer_log"))


STREAM_OFFER_AUDIT_SQL = f"""
    WITH {OFFERS_CTE}, {PAIRS_CTE}
    SELECT offer_id, customerid, product, CASE
        WHEN valid IS NULL THEN 'not_eligible'
        WHEN NOT list_contains(valid, weekday) THEN 'invalid_day'
        WHEN row_number() OVER (
            PARTITION BY customerid, product, week_start ORDER BY offered_at, offer_id) > 1
        THEN 'duplicate' END AS violation
    FROM offers LEFT JOIN pairs USING (customerid, product)
    WHERE product IS NOT NULL QUALIFY violation IS NOT NULL"""
