"""Queries that score, audit and format schedules."""

from pyspark.sql import DataFrame, SparkSession

from visitplan.functions.days import DAY_COLUMNS, DAY_IDS
from visitplan.operators import audit, fitness, grids
from visitplan.plans.common_sql import (
    DAY_FLAGS_SQL,
    INCUMBENT_CTE,
    HAS_PAIR_KEY_SQL,
    DAY_NAMES_SQL,
    PAIRS_CTE,
    PLANS_CTE,
    with_fitness,
)
from visitplan.plans.inputs import load_assigned, load_plans, load_schedule
from visitplan.sources.tables import load_table, load_tables

_CELLS = ", ".join(
    f"coalesce(string_agg(product, ', ' ORDER BY product) FILTER (day_id = {day_id}), '-') AS {column}"
    for day_id, column in zip(DAY_IDS, DAY_COLUMNS)
)
_GRID_ENTRIES = f"""entries AS (
    SELECT customerid, trim(piece, ' ') AS product, day_id
    FROM (SELECT *, unnest(string_split(cell, ',')) AS piece
          FROM (SELECT customerid, unnest([{DAY_FLAGS_SQL}]) AS cell, unnest([1, 2, 3, 4, 5, 6]) AS day_id
                FROM manual_grids))
    WHERE customerid IS NOT NULL AND product NOT IN ('', '-'))"""


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per customer and day in the existing schedule."""
    return fitness.daily_load(load_assigned(spark, data_dir))


DAILY_LOAD_SQL = f"""
    WITH {INCUMBENT_CTE}
    SELECT customerid, day_id, {DAY_NAMES_SQL}[day_id] AS day, count(*) AS offers
    FROM incumbent GROUP BY ALL"""


def customer_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's fitness and busiest day in the existing schedule."""
    return fitness.customer_fitness(load_assigned(spark, data_dir))


CUSTOMER_FITNESS_SQL = f"WITH {INCUMBENT_CTE} FROM incumbent_fitness"


def add_day_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the day name to each candidate plan row, or null if it is not a visit day."""
    return fitness.with_day_name(load_table(spark, data_dir, "candidate_schedules"))


LABEL_DAYS_SQL = f"SELECT *, if(day_id > 0, {DAY_NAMES_SQL}[day_id], NULL) AS day FROM candidate_schedules"


def add_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate plans in the output schema, with day names and customer fitness."""
    return fitness.attach_fitness(
        load_plans(spark, data_dir), fitness.PLAN_CUSTOMER_KEY
    )


ATTACH_FITNESS_SQL = f"""
    WITH {PLANS_CTE}
    SELECT plan_name, customerid, product, day, fitness
    FROM {with_fitness("plans", "plan_name, customerid")}"""


def overall_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the existing schedule by mean customer fitness."""
    return fitness.overall_performance(load_schedule(spark, data_dir))


OVERALL_PERFORMANCE_SQL = f"""
    WITH {INCUMBENT_CTE}
    SELECT count(*) AS customers, (SELECT count(*) FROM incumbent) AS offers,
           (SELECT count(*) FROM named_days) - (SELECT count(*) FROM incumbent) AS ignored_rows,
           avg(fitness) AS overall_performance
    FROM incumbent_fitness"""


def audit_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate, ineligible and invalid-day assignments in the existing schedule."""
    eligibility = load_table(spark, data_dir, "eligibility")
    return audit.audit_schedule(load_schedule(spark, data_dir), eligibility)


_BREACHES = f"""
    planned AS (
        SELECT customerid, product, count(*) AS n, list(coalesce(day_id, 0)) AS days
        FROM named_days WHERE {HAS_PAIR_KEY_SQL} GROUP BY ALL)
    SELECT customerid, product, 'missing' AS violation, 0::BIGINT AS schedule_rows
    FROM pairs ANTI JOIN planned USING (customerid, product)
    UNION ALL SELECT customerid, product, 'duplicate', n FROM planned WHERE n > 1
    UNION ALL SELECT customerid, product, 'not_eligible', n
    FROM planned ANTI JOIN pairs USING (customerid, product)
    UNION ALL SELECT customerid, product, 'invalid_day', n
    FROM planned JOIN pairs USING (customerid, product) WHERE NOT list_has_all(valid, days)"""
AUDIT_SCHEDULE_SQL = f"WITH {PAIRS_CTE}, {INCUMBENT_CTE}, {_BREACHES}"


def weekly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the existing schedule to one row per customer, listing each day's products."""
    return grids.weekly_grid(load_assigned(spark, data_dir))


WEEKLY_GRID_SQL = f"""
    WITH {INCUMBENT_CTE}
    SELECT customerid, {_CELLS}, fitness
    FROM {with_fitness("(FROM incumbent WHERE product IS NOT NULL)")} GROUP BY ALL"""


def paginate_weekly_grids(
    spark: SparkSession, data_dir: str, page_size: int = 25
) -> DataFrame:
    """Split the weekly grid into printable pages so row size stays bounded for large customers."""
    return grids.weekly_grid_pages(load_assigned(spark, data_dir), page_size)


WEEKLY_GRID_PAGES_SQL = f"""
    WITH {INCUMBENT_CTE},
    paged AS (
        SELECT *, (row_number() OVER (PARTITION BY customerid, day_id ORDER BY product) + 24) // 25
                      AS page
        FROM incumbent WHERE product IS NOT NULL)
    SELECT customerid, page, {_CELLS} FROM paged GROUP BY ALL"""


def grids_to_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the manually entered weekly grids into the schedule output schema."""
    return grids.grids_to_schedule(load_table(spark, data_dir, "manual_grids"))


GRIDS_TO_SCHEDULE_SQL = f"""
    WITH {_GRID_ENTRIES} SELECT customerid, product, day, fitness FROM {with_fitness("entries")}"""


def audit_manual_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate, ineligible and invalid-day assignments in the manual grids."""
    return grids.audit_grids(
        *load_tables(spark, data_dir, "manual_grids", "eligibility")
    )


AUDIT_MANUAL_GRIDS_SQL = f"""
    FROM (WITH {PAIRS_CTE}, {_GRID_ENTRIES}, named_days AS (FROM entries), {_BREACHES})
    SEMI JOIN manual_grids USING (customerid)"""
