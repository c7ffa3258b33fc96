"""Queries over the offer log."""

from pyspark.sql import DataFrame, SparkSession

from visitplan.operators import coverage, offers
from visitplan.plans.common_sql import (
    EDITS_CTE,
    INCUMBENT_CTE,
    HAS_PAIR_KEY_SQL,
    OFFERS_CTE,
    PAIRS_CTE,
)
from visitplan.plans.inputs import load_assigned
from visitplan.sources.tables import load_table, load_tables


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely logged offers follow the existing schedule, by week and district."""
    offer_log, accounts = load_tables(spark, data_dir, "offer_log", "accounts")
    return offers.schedule_adherence(
        offer_log, load_assigned(spark, data_dir), accounts
    )


SCHEDULE_ADHERENCE_SQL = f"""
    WITH {OFFERS_CTE}, {INCUMBENT_CTE},
    planned AS (SELECT customerid, product, list(day_id) AS days FROM incumbent GROUP BY ALL)
    SELECT week_start, coalesce(district, 'unknown') AS district,
           count(*) FILTER (list_contains(days, weekday)) AS on_plan,
           count(*) FILTER (NOT list_contains(days, weekday)) AS other_day,
           count(*) FILTER (days IS NULL) AS unplanned, on_plan / count(*) AS adherence
    FROM offers LEFT JOIN planned USING (customerid, product) LEFT JOIN accounts USING (customerid)
    WHERE product IS NOT NULL GROUP BY 1, 2"""


def offers_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each offer against eligibility as of the offer timestamp."""
    tables = load_tables(
        spark, data_dir, "offer_log", "eligibility", "eligibility_changes"
    )
    return offers.offers_against_history(*tables)


OFFERS_AGAINST_HISTORY_SQL = f"""
    WITH {OFFERS_CTE}, {PAIRS_CTE}, {EDITS_CTE}
    SELECT offer_id, change_id, list_contains(coalesce(e.valid, p.valid, []), weekday) AS was_valid
    FROM offers o LEFT JOIN pairs p USING (customerid, product)
    LEFT JOIN edits e
        ON e.customerid = o.customerid AND e.product = o.product AND changed_at <= offered_at
    WHERE o.product IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY offer_id ORDER BY changed_at DESC, change_id DESC) = 1"""


def overload_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acceptance rate, bucketed by the number of offers per visit."""
    return offers.overload_response_curve(load_table(spark, data_dir, "offer_log"))


OVERLOAD_RESPONSE_CURVE_SQL = f"""
    WITH {OFFERS_CTE},
    sized AS (SELECT *, count(*) OVER (PARTITION BY customerid, visit_date) AS size FROM offers)
    SELECT (2 ** floor(log2(size)))::BIGINT AS size_from,
           count(DISTINCT (customerid, visit_date)) AS visits, count(*) AS offers,
           count(accepted) AS answered, count(*) FILTER (accepted) AS accepted_offers,
           avg(accepted::INT) AS acceptance_rate
    FROM sized GROUP BY 1"""


def weekly_missed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products that were due but not offered, and repeat misses, per customer and week."""
    tables = load_tables(
        spark, data_dir, "offer_log", "eligibility", "eligibility_changes"
    )
    return coverage.weekly_missed_offers(*tables)


WEEKLY_MISSED_OFFERS_SQL = f"""
    WITH {PAIRS_CTE}, {EDITS_CTE}, {OFFERS_CTE},
    made AS (
        SELECT DISTINCT customerid, product, week_start, true AS made FROM offers WHERE {HAS_PAIR_KEY_SQL}),
    weeks AS (
        SELECT DISTINCT customerid, week_start,
               dense_rank() OVER (PARTITION BY customerid ORDER BY week_start) AS turn
        FROM made),
    keys AS (SELECT customerid, product FROM pairs UNION SELECT customerid, product FROM edits),
    in_force AS (
        SELECT customerid, product, week_start,
               first(len(valid) ORDER BY changed_at DESC, change_id DESC) AS edited_days
        FROM weeks JOIN edits USING (customerid) WHERE changed_at < week_start GROUP BY ALL),
    judged AS (
        SELECT *, coalesce(edited_days, len(valid), 0) > 0 AS is_due,
               is_due AND made IS NULL AS is_missed
        FROM weeks LEFT JOIN keys USING (customerid) LEFT JOIN pairs USING (customerid, product)
        LEFT JOIN in_force USING (customerid, product, week_start)
        LEFT JOIN made USING (customerid, product, week_start))
    SELECT customerid, week_start, count(*) FILTER (is_due) AS due,
           count(*) FILTER (is_missed) AS missed,
           count(*) FILTER (is_missed AND was_missed) AS missed_again,
           (due - missed) / nullif(due, 0) AS coverage
    FROM (
        SELECT *, lag(is_missed) OVER (PARTITION BY customerid, product ORDER BY turn) AS was_missed
        FROM judged)
    GROUP BY customerid, week_start"""
