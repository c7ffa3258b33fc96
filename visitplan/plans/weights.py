"""Per-customer day profiles and roulette-wheel selection weights."""

from pyspark.sql import DataFrame, SparkSession

from visitplan.functions.days import DAY_COLUMNS, DAY_IDS
from visitplan.operators import expectation, profile
from visitplan.plans.common_sql import PROFILE_CTE, SCHEDULABLE_CTE
from visitplan.plans.inputs import load_schedulable_rows

_PER_DAY = (
    f"WITH {SCHEDULABLE_CTE}, {PROFILE_CTE} FROM profile SELECT customerid, day_id"
)


def day_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid products per customer and active day."""
    return profile.day_availability(load_schedulable_rows(spark, data_dir))


DAY_AVAILABILITY_SQL = f"{_PER_DAY}, available, total, active_days"


def scarcity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scarcity score per customer and active day."""
    scored = profile.scarcity_scores(day_availability(spark, data_dir))
    return scored.select("customerid", "day_id", "scarcity")


SCARCITY_SCORES_SQL = f"{_PER_DAY}, scarcity"


def day_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the roulette-wheel weight per customer and active day."""
    weighted = profile.day_weights(day_availability(spark, data_dir))
    return weighted.select("customerid", "day_id", "weight")


DAY_WEIGHTS_SQL = f"{_PER_DAY}, weight"


def cumulative_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative weight over each customer's active days."""
    cumulative = profile.cumulative_weights(day_availability(spark, data_dir))
    return cumulative.select("customerid", "day_id", "threshold")


CUMULATIVE_WEIGHTS_SQL = f"{_PER_DAY}, threshold"


def customer_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, scarcity, weight and threshold per customer and active day."""
    return profile.customer_day_profile(load_schedulable_rows(spark, data_dir))


CUSTOMER_DAY_PROFILE_SQL = f"{DAY_AVAILABILITY_SQL}, scarcity, weight, threshold"


def attach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each schedulable row with its customer's six day weights."""
    return profile.attach_profile(load_schedulable_rows(spark, data_dir))


_SIX_WEIGHTS = ", ".join(
    f"coalesce(max(weight) FILTER (day_id = {day}), 0) AS {name}_weight"
    for day, name in zip(DAY_IDS, DAY_COLUMNS)
)
ATTACH_PROFILE_SQL = f"""
    WITH {SCHEDULABLE_CTE}, {PROFILE_CTE}
    FROM (SELECT customerid, product, array_to_string(valid, ',') AS valid_days FROM used)
    JOIN (SELECT customerid, active_days, {_SIX_WEIGHTS} FROM profile GROUP BY ALL)
    USING (customerid)"""


def sorted_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's days by ascending weight, so the scarcest day comes last."""
    return profile.sorted_weights(day_availability(spark, data_dir))


SORTED_WEIGHTS_SQL = f"""
    WITH {SCHEDULABLE_CTE}, {PROFILE_CTE}
    SELECT customerid,
           (row_number() OVER (PARTITION BY customerid ORDER BY weight, day_id))::INT AS place,
           day_id, weight
    FROM profile"""


def split_max_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate each customer's maximum day weight from the remaining weights."""
    return profile.split_max_weight(day_availability(spark, data_dir))


SPLIT_MAX_WEIGHT_SQL = f"""
    WITH placed AS (
        SELECT *, max(weight) OVER (PARTITION BY customerid) AS max_weight
        FROM ({SORTED_WEIGHTS_SQL})),
    largest AS (
        SELECT customerid, max_weight, count(*)::INT AS max_days
        FROM placed WHERE weight = max_weight GROUP BY ALL)
    SELECT customerid, coalesce(place, 0) AS place, weight, max_weight, max_days
    FROM largest LEFT JOIN (FROM placed WHERE weight < max_weight) USING (customerid, max_weight)"""


def rebalance_day_weights(
    spark: SparkSession, data_dir: str, passes: int = 20
) -> DataFrame:
    """Iteratively rescale each customer's day weights to balance the expected daily load."""
    return expectation.level_day_weights(load_schedulable_rows(spark, data_dir), passes)


def _expected_offers_sql(weights: str) -> str:
    return f"""(
        SELECT customerid, day_id, pass, weight, sum(share) AS expected_offers
        FROM (SELECT *, n * weight / sum(weight) OVER (PARTITION BY customerid, valid) AS share
              FROM options JOIN {weights} USING (customerid, day_id))
        GROUP BY ALL)"""


LEVEL_DAY_WEIGHTS_SQL = f"""
    WITH RECURSIVE {SCHEDULABLE_CTE}, {PROFILE_CTE},
    options AS MATERIALIZED (
        SELECT *, unnest(valid) AS day_id
        FROM (SELECT customerid, valid, count(*) AS n FROM used GROUP BY ALL)),
    tuned AS (
        SELECT customerid, day_id, 0 AS pass, weight FROM profile
        UNION ALL
        SELECT customerid, day_id, pass + 1, weight / expected_offers
                   / sum(weight / expected_offers) OVER (PARTITION BY customerid)
        FROM {_expected_offers_sql("tuned")} WHERE pass < 20)
    SELECT * EXCLUDE (pass) FROM {_expected_offers_sql("(FROM tuned WHERE pass = 20)")}"""


def expected_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of each customer's daily load under the heuristic."""
    return expectation.expected_daily_load(load_schedulable_rows(spark, data_dir))


EXPECTED_DAILY_LOAD_SQL = f"""
    WITH {SCHEDULABLE_CTE}, {PROFILE_CTE},
    chances AS (
        SELECT *, len(valid) AS n, CASE
            WHEN n = 1 THEN 1
            WHEN n = active_days THEN weight
            WHEN day_id IN (valid[1], valid[-1]) THEN 1 / (2 * (n - 1))
            ELSE 1 / (n - 1) END AS p
        FROM (SELECT *, unnest(valid) AS day_id FROM used) JOIN profile USING (customerid, day_id))
    SELECT customerid, day_id, count(*) FILTER (n = 1) AS forced, sum(p) AS expected_offers,
           sum(p * (1 - p)) AS load_variance
    FROM chances GROUP BY ALL"""


def approx_expected_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's expected fitness under the heuristic."""
    return expectation.expected_fitness(load_schedulable_rows(spark, data_dir))
