"""Grade candidate plans against the incumbent schedule. Plans are given as assigned rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import alias_columns
from visitplan.functions.grades import grade
from visitplan.operators.accounts import join_accounts
from visitplan.operators.fitness import (
    LOAD_COLUMNS,
    PLAN_CUSTOMER_KEY,
    customer_fitness,
    day_load_aggregates,
    with_day_id,
)


def score_totals(fitness: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a score as an exact fraction: total fitness (``points``) over ``customers``."""
    return fitness.groupBy(*keys).agg(
        F.count("fitness").alias("customers"), F.sum("fitness").alias("points")
    )


def reported_score_totals(schedule: DataFrame) -> DataFrame:
    """Summarise a four-column schedule in one row, using both reported and recomputed fitness.

    The reported score is ``points`` over ``statements``, the distinct (customer, fitness) count.
    Rows without a customer count only as offers; rows without a visiting day add to no daily load.
    """
    grouped = with_day_id(schedule, "day").groupBy("customerid", "fitness")
    loads = grouped.agg(
        F.count("*").alias("offers"), *alias_columns(day_load_aggregates())
    )
    customers = loads.groupBy("customerid").agg(
        F.sum("offers").alias("offers"),
        F.sum("fitness").alias("points"),
        F.count("fitness").alias("statements"),
        F.count("*").alias("claims"),
        F.greatest(*map(F.sum, LOAD_COLUMNS)).alias("true_fitness"),
    )
    customer_filter = "FILTER (WHERE customerid IS NOT NULL)"
    return customers.selectExpr(
        "nvl(sum(offers), 0) AS offers",
        "count(customerid) AS customers",
        f"sum(points) {customer_filter} AS points",
        f"sum(statements) {customer_filter} AS statements",
        f"avg(true_fitness) {customer_filter} AS true_score",
        f"count_if(claims > 1 OR points IS DISTINCT FROM true_fitness) {customer_filter} AS misstated",
    )


def grade_scores(totals: DataFrame, incumbent: DataFrame) -> DataFrame:
    """Add ``score``, ``incumbent_score``, ``gap`` and ``grade`` to the output of `score_totals`."""
    return grade_against(totals, score_totals(customer_fitness(incumbent)))


def grade_against(
    totals: DataFrame, baseline_totals: DataFrame, per: str = "customers"
) -> DataFrame:
    """Grade scores (``points`` divided by the ``per`` column) against one row of `score_totals`."""
    baseline = baseline_totals.selectExpr(
        "CAST(struct(points, customers) AS STRUCT<points: DECIMAL(18), customers: DECIMAL(18)>)"
    )
    exact_gaps = totals.withColumn("base", baseline.scalar()).withColumns(
        {
            "gap_points": F.expr(f"points * base.customers - base.points * {per}"),
            "gap_customers": F.expr(f"{per} * base.customers"),
        }
    )
    return exact_gaps.select(
        *totals.columns,
        F.expr(f"try_divide(points, {per}) AS score"),
        F.expr("try_divide(double(base.points), base.customers) AS incumbent_score"),
        F.expr("try_divide(double(gap_points), gap_customers) AS gap"),
        grade("gap_points", "gap_customers").alias("grade"),
    ).drop("points")


def compare_schedules(plans: DataFrame, incumbent: DataFrame) -> DataFrame:
    """Score each plan over its own customers and grade the gap to the incumbent's score."""
    totals = score_totals(customer_fitness(plans, PLAN_CUSTOMER_KEY), "plan_name")
    return grade_scores(totals, incumbent).drop("customers")


def plan_head_to_head(
    plans: DataFrame, incumbent: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count wins, ties and losses per plan and channel, over customers shared with the incumbent."""
    incumbent_fitness = customer_fitness(incumbent).selectExpr(
        "customerid", "fitness AS current"
    )
    comparisons = customer_fitness(plans, PLAN_CUSTOMER_KEY).join(
        join_accounts(incumbent_fitness, accounts), "customerid"
    )
    totals = comparisons.groupBy("plan_name", "channel").agg(
        F.expr("count_if(fitness < current) AS wins"),
        F.expr("count_if(fitness = current) AS ties"),
        F.expr("count_if(fitness > current) AS losses"),
        F.expr("sum(fitness - current) AS points"),
        F.count("*").alias("customers"),
    )
    grade_columns = {
        "gap": F.expr("points / customers"),
        "grade": grade("points", "customers"),
    }
    return totals.withColumns(grade_columns).drop("points", "customers")
