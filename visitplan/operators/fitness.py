"""Schedule scoring.

A customer's *fitness* is its maximum number of offers on any one day, and a schedule's score is
the mean fitness of its customers. Lower is better. The input is *assigned* rows: ``customerid``,
``product`` and ``day_id``, plus ``plan_name`` when one table holds several plans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import Split, alias_columns, split_by_skew
from visitplan.functions.days import DAY_IDS, day_name, parse_day_name

SCHEDULE_SCHEMA = "customerid bigint, product string, day string, fitness int"
CUSTOMER_KEY = ("customerid",)
PLAN_CUSTOMER_KEY = ("plan_name", "customerid")
LOAD_COLUMNS = tuple(f"load_{day}" for day in DAY_IDS)


def with_day_id(schedule: DataFrame, day_name_col: str = "day_name") -> DataFrame:
    """Add ``day_id`` from a column of day names; it is null where the name is unknown."""
    return schedule.withColumn("day_id", parse_day_name(day_name_col))


def with_day_name(assigned: DataFrame) -> DataFrame:
    """Add ``day``, the name of ``day_id``."""
    return assigned.withColumn("day", day_name("day_id"))


def filter_assigned_rows(schedule: DataFrame) -> DataFrame:
    """Keep the rows that have a customer and a visiting day."""
    return schedule.filter("customerid IS NOT NULL").filter(
        F.col("day_id").isin(*DAY_IDS)
    )


def day_load_aggregates(day_id_col: str = "day_id") -> dict[str, Column]:
    """Return six aggregate expressions that count the rows on each day."""
    return {
        name: F.expr(f"count_if({day_id_col} = {day})")
        for day, name in zip(DAY_IDS, LOAD_COLUMNS)
    }


def daily_load(assigned: DataFrame) -> DataFrame:
    """Count ``offers`` per customer and day; days without offers are omitted."""
    loads = assigned.groupBy("customerid", "day_id").agg(F.count("*").alias("offers"))
    return with_day_name(loads).select("customerid", "day_id", "day", "offers")


def customer_fitness(
    assigned: DataFrame, keys: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Compute each customer's offers, days used, fitness and earliest busiest day in one shuffle."""
    loads = assigned.groupBy(*keys).agg(*alias_columns(day_load_aggregates()))
    loads_sql = ", ".join(LOAD_COLUMNS)
    return loads.selectExpr(
        *keys,
        " + ".join(LOAD_COLUMNS) + " AS offers",
        f"size(array_remove(array({loads_sql}), 0L)) AS days_used",
        f"int(greatest({loads_sql})) AS fitness",
        f"int(array_position(array({loads_sql}), greatest({loads_sql}))) AS busiest_day",
    )


def finalise_schedule(assigned: Split, *extra_columns: str) -> DataFrame:
    """Build the final schedule: keys, ``product``, ``day`` name, ``fitness`` and ``extra_columns``."""
    with_loads = with_day_name(assigned.with_totals(day_load_aggregates()).union())
    fitness = F.greatest(*LOAD_COLUMNS).cast("int").alias("fitness")
    return with_loads.select(*assigned.keys, "product", "day", fitness, *extra_columns)


def attach_fitness(
    assigned: DataFrame, keys: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Replace ``day_id`` with the day name and add the customer's fitness to each row."""
    return finalise_schedule(split_by_skew(assigned, *keys))


def overall_performance(schedule: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean fitness, counting each customer once, overall or grouped by ``keys``.

    Rows without a customer or a visiting day are counted in ``ignored_rows`` in the same pass.
    """
    scored_customer = F.expr("if(day_id BETWEEN 1 AND 6, customerid, NULL) AS scored")
    loads = schedule.groupBy(*keys, scored_customer).agg(
        F.count("*").alias("size"), *alias_columns(day_load_aggregates())
    )
    return loads.groupBy(*keys).agg(
        F.count("scored").alias("customers"),
        F.expr("nvl(sum(size) FILTER (WHERE scored IS NOT NULL), 0) AS offers"),
        F.expr("nvl(sum(size) FILTER (WHERE scored IS NULL), 0) AS ignored_rows"),
        F.avg(F.when(F.isnotnull("scored"), F.greatest(*LOAD_COLUMNS))).alias(
            "overall_performance"
        ),
    )
