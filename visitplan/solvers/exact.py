"""Solvers that build a provably optimal schedule for an objective or improve an existing one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.functions.days import ALL_DAYS_MASK, day_name, single_day_mask
from visitplan.operators.accounts import get_daily_caps
from visitplan.operators.eligibility import PAIR_KEY
from visitplan.solvers import kernels
from visitplan.solvers.bounds import (
    DAY_SETS_SQL,
    best_fitness_after_closure_sql,
    customer_bounds,
)
from visitplan.solvers.classes import (
    day_classes,
    init_pairs,
    run_kernel,
    init_pairs_from_schedule,
    solve_and_assign,
    sum_day_loads,
)


def solve_class_quotas(customers: DataFrame, caps_sql: str) -> DataFrame:
    """Add ``quotas`` that assign the most products within six daily caps using the fewest moves."""
    caps = F.expr(caps_sql).cast("array<bigint>")
    return customers.withColumn(
        "quotas", run_kernel(kernels.fit_under_caps, "classes", caps)
    )


def fit_to_best(pairs: DataFrame) -> DataFrame:
    """Compute each customer's optimal ``fitness`` and ``quotas`` that achieve it."""
    customers = customer_bounds(pairs).withColumnRenamed("best_fitness", "fitness")
    return solve_class_quotas(customers, "array_repeat(fitness, 6)")


def optimal_schedule(eligibility: DataFrame) -> DataFrame:
    """Build a schedule that minimises each customer's peak daily load."""
    pairs = init_pairs(eligibility)
    return solve_and_assign(pairs, fit_to_best).select(*PAIR_KEY, "day", "fitness")


def fewest_moves_schedule(schedule: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Build an optimal schedule with the fewest ``moves`` from an existing one."""
    moves = F.expr("""
        aggregate(
            zip_with(classes, quotas, (c, quota) -> c.products - quota[c.start_day - 1]),
            0L, (total, moved) -> total + moved)""")
    pairs = init_pairs_from_schedule(schedule, eligibility)
    assigned = solve_and_assign(
        pairs, lambda df: fit_to_best(df).withColumn("moves", moves)
    )
    return _with_start_day_name(assigned, "moves")


def repair_schedule(schedule: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Keep valid assignments fixed and assign the remaining pairs to minimise peak load."""
    action = F.expr(
        "if(kept_days > 0, 'kept', if(schedule_rows > 0, 'moved', 'added')) AS action"
    )
    allowed_days = F.when(
        F.col("kept_days") > 0, single_day_mask("start_day")
    ).otherwise(F.col("days"))
    pairs = init_pairs_from_schedule(schedule, eligibility).map(
        lambda df: df.withColumn("days", allowed_days)
    )
    return solve_and_assign(pairs, fit_to_best).select(
        *PAIR_KEY, "day", "fitness", action
    )


def rebalance_schedule(schedule: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Move individual pairs to days with at least two fewer pairs until no such move remains."""
    start_fitness = F.expr(
        """
        array_max(transform(sequence(1, 6), day ->
            aggregate(classes, 0L, (total, c) -> total + if(c.start_day = day, c.products, 0))))"""
    )

    def rebalance_loads(df: DataFrame) -> DataFrame:
        rebalanced = day_classes(df).withColumn(
            "quotas", run_kernel(kernels.even_out, "classes")
        )
        fitness = F.array_max(sum_day_loads("quotas")).cast("int")
        return rebalanced.withColumns(
            {"fitness": fitness, "start_fitness": start_fitness.cast("int")}
        )

    pairs = init_pairs_from_schedule(schedule, eligibility)
    return _with_start_day_name(
        solve_and_assign(pairs, rebalance_loads), "start_fitness"
    )


def _with_start_day_name(assigned: DataFrame, metric_column: str) -> DataFrame:
    start_day = day_name("start_day").alias("start_day")
    return assigned.select(*PAIR_KEY, "day", "fitness", start_day, metric_column)


def capped_schedule(eligibility: DataFrame, accounts: DataFrame) -> DataFrame:
    """Schedule as many pairs as each customer's daily cap allows; the rest get a null day.

    Peak daily load is still minimised for customers whose cap is missing or non-binding.
    """

    def solve_with_cap(df: DataFrame) -> DataFrame:
        bounds_with_caps = customer_bounds(df).join(
            get_daily_caps(accounts), "customerid", "left"
        )
        solutions = solve_class_quotas(
            bounds_with_caps, "array_repeat(least(daily_cap, best_fitness), 6)"
        )
        offered_count = F.expr(
            "aggregate(flatten(quotas), 0L, (total, more) -> total + more)"
        )
        return solutions.withColumn("offered", offered_count)

    pairs = init_pairs(eligibility)
    assigned = solve_and_assign(pairs, solve_with_cap)
    return assigned.selectExpr(
        *PAIR_KEY, "day", "offered", "pairs - offered AS waiting"
    )


def fewest_visits_schedule(eligibility: DataFrame) -> DataFrame:
    """Schedule all pairs, minimising weekly ``visits`` first and peak daily load second.

    A set of days can be closed if no pair is confined to it. Among the largest such sets, close
    the one that gives the best fitness.
    """
    closable_sets = F.expr(
        f"array_append(filter({DAY_SETS_SQL}, s -> confined[s] = 0), 0)"
    )
    min_visits = F.expr(
        f"array_min(transform(closable, closed -> bit_count({ALL_DAYS_MASK} - closed)))"
    )
    best_closure = F.expr(
        f"""
        array_min(transform(filter(closable, closed -> bit_count(closed) = 6 - visits), closed ->
            named_struct('fitness', int({best_fitness_after_closure_sql("closed")}), 'closed', closed)))"""
    )
    caps_sql = "transform(sequence(0, 5), bit -> best.fitness * (1 - getbit(best.closed, bit)))"

    def solve_min_visits(df: DataFrame) -> DataFrame:
        customers = customer_bounds(df).withColumn("closable", closable_sets)
        return solve_class_quotas(
            customers.withColumn("visits", min_visits).withColumn("best", best_closure),
            caps_sql,
        )

    pairs = init_pairs(eligibility)
    return solve_and_assign(pairs, solve_min_visits).select(
        *PAIR_KEY, "day", "best.fitness", "visits"
    )
