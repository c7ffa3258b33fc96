"""Compute each customer's optimal fitness without building a schedule.

A pair is *confined* to a set of days if all its valid days are in that set, so it must be
scheduled there. By Hall's theorem the resulting lower bound is tight: the optimal fitness is the
maximum number of confined pairs per day over the 63 non-empty sets, rounded up.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.functions.days import DAY_IDS, ALL_DAYS_MASK, day_ids, format_day_mask
from visitplan.operators.accounts import get_daily_caps
from visitplan.operators.fitness import customer_fitness, daily_load
from visitplan.solvers.classes import day_classes, init_pairs

DAY_SETS_SQL = f"sequence(1, {ALL_DAYS_MASK})"

_CONFINED_COUNTS_SQL = f"""
    transform(sequence(0, {ALL_DAYS_MASK}), s ->
        aggregate(classes, 0L, (total, c) -> if(c.days | s = s, total + c.products, total)))"""
# Rank sets by density (exact, since every set size divides 60), then by bitmask value.
# The union of densest sets is also densest, so the highest mask is a superset of the others.
_BOTTLENECK_SQL = f"""
    int(array_max(transform({DAY_SETS_SQL}, s -> confined[s] * (60 div bit_count(s)) * 64 + s)) % 64)"""


def ceil_per_day_sql(count: str, day_mask: str) -> str:
    """Build SQL for the ceiling division of a count by the number of days in a mask."""
    return f"(({count} + bit_count({day_mask}) - 1) div bit_count({day_mask}))"


def best_fitness_after_closure_sql(closed_mask: str) -> str:
    """Build SQL for the optimal fitness of the pairs still schedulable after closing some days."""
    lower_bound = ceil_per_day_sql(
        f"confined[s | {closed_mask}] - confined[{closed_mask}]", "s"
    )
    return f"array_max(transform({DAY_SETS_SQL}, s -> if(s & {closed_mask} = 0, {lower_bound}, 0)))"


def customer_bounds(pairs: DataFrame) -> DataFrame:
    """Return `day_classes` with the 64 ``confined`` counts, ``bottleneck`` and ``best_fitness``."""
    best_fitness = F.expr(ceil_per_day_sql("confined[bottleneck]", "bottleneck")).cast(
        "int"
    )
    return (
        day_classes(pairs)
        .withColumn("confined", F.expr(_CONFINED_COUNTS_SQL))
        .withColumn("bottleneck", F.expr(_BOTTLENECK_SQL))
        .withColumns(
            {
                "best_fitness": best_fitness,
                "pairs": F.expr(f"confined[{ALL_DAYS_MASK}]"),
                "active_days": F.expr(
                    "bit_count(aggregate(classes, 0, (all, c) -> all | c.days))"
                ),
            }
        )
    )


def _compute_all_bounds(eligibility: DataFrame) -> DataFrame:
    return init_pairs(eligibility).map(customer_bounds).union()


def best_possible_fitness(eligibility: DataFrame) -> DataFrame:
    """Return each customer's optimal fitness and its largest bottleneck set of days."""
    return _compute_all_bounds(eligibility).select(
        "customerid",
        "pairs",
        "active_days",
        format_day_mask("bottleneck").alias("bottleneck_days"),
        F.expr("confined[bottleneck] AS confined"),
        "best_fitness",
    )


def optimality_gap(assigned: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Compute the gap between each customer's scheduled and optimal fitness."""
    joined = customer_fitness(assigned).join(
        _compute_all_bounds(eligibility), "customerid", "full"
    )
    excess = "fitness - best_fitness AS excess"
    return joined.selectExpr("customerid", "fitness", "best_fitness", excess)


def bottleneck_products(eligibility: DataFrame) -> DataFrame:
    """Return products confined to the bottleneck of customers whose load cannot be balanced."""
    is_constrained = "best_fitness > (pairs + active_days - 1) div active_days"
    bottleneck_sql = f"if({is_constrained}, bottleneck, 0) AS squeeze"
    pairs = init_pairs(eligibility)
    bottlenecks = pairs.map(
        lambda df: customer_bounds(df).selectExpr("customerid", bottleneck_sql)
    )
    products = (
        pairs.look_up(bottlenecks)
        .union()
        .groupBy("product")
        .agg(
            F.expr("count_if(days | squeeze = squeeze) AS squeezed_customers"),
            F.count("*").alias("customers"),
        )
    )
    share = F.expr("squeezed_customers / customers")
    return products.filter("squeezed_customers > 0").withColumn("share", share)


def day_unlock_gains(eligibility: DataFrame) -> DataFrame:
    """Count the customers whose optimal fitness improves if a product is allowed on an extra day.

    Adding a day removes one pair from each set that confined it and excludes the new day. Fitness
    improves if every set that is overloaded at the next lower fitness is such a set, and is
    overloaded by exactly one pair.
    """
    excess = "confined[s] - (best_fitness - 1L) * bit_count(s)"
    overloaded_sets = F.expr(f"filter({DAY_SETS_SQL}, s -> {excess} > 0)")

    def compute_unlock_masks(df: DataFrame) -> DataFrame:
        """Compute masks of the days in every overloaded set (``core``) and in none (``spare``)."""
        customers = customer_bounds(df).withColumn("too_full", overloaded_sets)
        return customers.selectExpr(
            "customerid",
            f"aggregate(too_full, {ALL_DAYS_MASK}, (all, s) -> if({excess} = 1, all & s, 0)) AS core",
            f"aggregate(too_full, {ALL_DAYS_MASK}, (rest, s) -> rest & ~s) AS spare",
        )

    pairs = init_pairs(eligibility)
    # Both steps tolerate nulls; otherwise Spark would infer filters that recompute the bounds.
    candidates = (
        pairs.look_up(pairs.map(compute_unlock_masks))
        .union()
        .filter("days & nvl(core, 0) = days")
    )
    unlocks = candidates.select(
        "product", F.explode_outer(day_ids("spare")).alias("day_id")
    ).dropna()
    return unlocks.groupBy("product", "day_id").agg(
        F.count("*").alias("customers_helped")
    )


def cap_breaches(
    assigned: DataFrame, eligibility: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return customers scheduled above their daily cap, flagging avoidable breaches."""
    loads = daily_load(assigned).join(get_daily_caps(accounts), "customerid")
    breaches = (
        loads.filter("offers > daily_cap")
        .groupBy("customerid", "daily_cap")
        .agg(
            F.count("*").alias("days_over"),
            F.expr("sum(offers - daily_cap) AS offers_over"),
        )
    )
    bounds = _compute_all_bounds(eligibility).select("customerid", "best_fitness")
    is_avoidable = F.expr("nvl(best_fitness, 0) <= daily_cap")
    return breaches.join(bounds, "customerid", "left").withColumn(
        "avoidable", is_avoidable
    )


def day_closure_impact(eligibility: DataFrame) -> DataFrame:
    """Compute the impact of closing each day on pairs, customers and the optimal score."""
    fitness_after = {
        f"after_{day}": F.expr(best_fitness_after_closure_sql(str(1 << (day - 1))))
        for day in DAY_IDS
    }
    closures = ", ".join(f"""named_struct(
            'closed_day', {day},
            'lost_pairs', nvl(sum(confined[{1 << (day - 1)}]), 0),
            'lost_customers', count_if(after_{day} = 0),
            'worse_customers', count_if(after_{day} > best_fitness),
            'score_before', avg(if(after_{day} > 0, best_fitness, NULL)),
            'score_after', avg(nullif(after_{day}, 0)))""" for day in DAY_IDS)
    impact = (
        _compute_all_bounds(eligibility)
        .withColumns(fitness_after)
        .agg(F.expr(f"array({closures}) AS days"))
    )
    return impact.select(F.inline("days"))
