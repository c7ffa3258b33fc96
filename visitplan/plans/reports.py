"""Queries that report on and publish the existing schedule."""

from pyspark.sql import DataFrame, SparkSession

from visitplan.cluster.scratch import create_scratch_folder
from visitplan.functions.days import DAY_COLUMNS, DAY_IDS
from visitplan.jobs import publishing
from visitplan.operators import reports
from visitplan.plans.common_sql import INCUMBENT_CTE, DAY_NAMES_SQL
from visitplan.plans.inputs import load_assigned, load_schedulable_rows
from visitplan.sources.tables import load_table, load_tables

_CUSTOMERS = f"""{INCUMBENT_CTE},
    customers AS (
        SELECT * REPLACE (coalesce(district, 'unknown') AS district,
                          coalesce(channel, 'unknown') AS channel)
        FROM incumbent_fitness LEFT JOIN accounts USING (customerid))"""


def fitness_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by fitness value."""
    return reports.fitness_distribution(load_assigned(spark, data_dir))


FITNESS_DISTRIBUTION_SQL = f"""
    WITH {INCUMBENT_CTE}
    SELECT DISTINCT fitness, count(*) OVER (PARTITION BY fitness) AS customers,
           cume_dist() OVER (ORDER BY fitness) AS cumulative_share,
           sum(fitness) OVER (PARTITION BY fitness) / sum(fitness) OVER () AS score_share
    FROM incumbent_fitness"""


def fitness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fitness by district and channel, with subtotals and a grand total."""
    accounts = load_table(spark, data_dir, "accounts")
    return reports.fitness_rollup(load_assigned(spark, data_dir), accounts)


FITNESS_ROLLUP_SQL = f"""
    WITH {_CUSTOMERS}
    SELECT ['district_channel', 'district', 'channel', 'total'][grouping(district, channel) + 1]
               AS grain,
           coalesce(district, 'all') AS district, coalesce(channel, 'all') AS channel,
           count(*) AS customers, sum(offers)::BIGINT AS offers, avg(fitness) AS mean_fitness,
           max(fitness) AS worst_fitness
    FROM customers GROUP BY CUBE (district, channel) HAVING count(*) > 0"""


def most_overloaded_customers(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` customers in each district by peak daily load."""
    accounts = load_table(spark, data_dir, "accounts")
    return reports.most_overloaded_customers(
        load_assigned(spark, data_dir), accounts, top
    )


MOST_OVERLOADED_CUSTOMERS_SQL = f"""
    WITH {_CUSTOMERS}
    SELECT district,
           (row_number() OVER (PARTITION BY district ORDER BY fitness DESC, customerid))::INT
               AS place,
           customerid, account_name, fitness, busiest_day
    FROM customers QUALIFY place <= 10"""


def territory_day_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and offers per territory and day."""
    accounts = load_table(spark, data_dir, "accounts")
    return reports.territory_day_workload(load_assigned(spark, data_dir), accounts)


TERRITORY_DAY_WORKLOAD_SQL = f"""
    WITH {INCUMBENT_CTE},
    options AS (
        SELECT territory_id, customerid, day_id AS planned, unnest([1, 2, 3, 4, 5, 6]) AS day_id
        FROM incumbent LEFT JOIN accounts USING (customerid))
    SELECT territory_id, day_id, count(DISTINCT customerid) FILTER (planned = day_id) AS visits,
           count(*) FILTER (planned = day_id) AS offers, offers / count(*) AS week_share
    FROM options GROUP BY territory_id, day_id"""


def product_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customers scheduled per product and day."""
    return reports.product_day_demand(load_assigned(spark, data_dir))


_CUSTOMERS_BY_DAY = ", ".join(
    f"count(DISTINCT customerid) FILTER (day_id = {day_id}) AS {column}"
    for day_id, column in zip(DAY_IDS, DAY_COLUMNS)
)
PRODUCT_DAY_DEMAND_SQL = f"""
    WITH {INCUMBENT_CTE}
    SELECT product, {_CUSTOMERS_BY_DAY}, count(DISTINCT customerid) AS customers
    FROM incumbent WHERE product IS NOT NULL GROUP BY product"""


def approx_day_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of eligible customers and products per district, by day and week."""
    return reports.day_reach(
        load_schedulable_rows(spark, data_dir), load_table(spark, data_dir, "accounts")
    )


def publish_visit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the schedule as CSV lists per day and district, returning visit and offer counts."""
    schedule, accounts = load_tables(spark, data_dir, "incumbent_schedule", "accounts")
    return publishing.publish_visit_lists(
        schedule, accounts, create_scratch_folder(spark, "visit-lists")
    )


PUBLISH_VISIT_LISTS_SQL = f"""
    WITH {INCUMBENT_CTE}
    SELECT {DAY_NAMES_SQL}[day_id] AS day, coalesce(nullif(district, ''), 'unknown') AS district,
           count(DISTINCT customerid) AS visits, count(*) AS offers
    FROM (SELECT DISTINCT * FROM incumbent WHERE product IS NOT NULL)
    LEFT JOIN accounts USING (customerid) GROUP BY ALL"""
