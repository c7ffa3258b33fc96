"""Compute the heuristic's expected results analytically from counts, without sampling.

All calculations start from `count_day_patterns`, which gives at most 63 rows per customer here.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitplan.functions.days import DAY_IDS, explode_by_day
from visitplan.functions.estimates import estimate_expected_maximum, balance_day_weights
from visitplan.functions.weights import day_counts, week_totals
from visitplan.operators.eligibility import count_day_patterns
from visitplan.operators.heuristic import STANDARD_HEURISTIC, HeuristicConfig

_PROBABILITY_COLUMNS = [f"chance_{day}" for day in DAY_IDS]


def expected_daily_load(
    rows: DataFrame, heuristic: HeuristicConfig = STANDARD_HEURISTIC
) -> DataFrame:
    """Compute the forced offer count and the load's mean and variance per customer and active day."""
    probabilities = _with_day_probabilities(rows, heuristic).select(
        "*", explode_by_day(_PROBABILITY_COLUMNS, "chance")
    )
    return (
        probabilities.filter("chance > 0")
        .groupBy("customerid", "day_id")
        .agg(
            F.expr("sum(if(bit_count(days) = 1, products, 0)) AS forced"),
            F.expr("sum(products * chance) AS expected_offers"),
            F.expr("sum(products * chance * (1 - chance)) AS load_variance"),
        )
    )


def expected_fitness(
    rows: DataFrame, heuristic: HeuristicConfig = STANDARD_HEURISTIC
) -> DataFrame:
    """Estimate each customer's expected fitness under the heuristic, independent of the seeds."""

    def build_weighted_sums(name: str, terms: list[str]) -> Column:
        sums = ", ".join(f"sum(products * {term})" for term in terms)
        return F.expr(f"array({sums}) AS {name}")

    column_pairs = combinations_with_replacement(_PROBABILITY_COLUMNS, 2)
    cumulants = (
        _with_day_probabilities(rows, heuristic)
        .groupBy("customerid", "active_days")
        .agg(
            F.sum("products").alias("offers"),
            build_weighted_sums("means", _PROBABILITY_COLUMNS),
            build_weighted_sums(
                "covariances", [f"{p} * ({int(p == q)} - {q})" for p, q in column_pairs]
            ),
            build_weighted_sums(
                "skews",
                [f"{p} * (1 - {p}) * (1 - 2 * {p})" for p in _PROBABILITY_COLUMNS],
            ),
        )
    )
    estimated = cumulants.withColumn(
        "estimate", estimate_expected_maximum("means", "covariances", "skews")
    )
    # Clamp between an even split and all offers on one day; zero-variance loads need no estimate.
    lower_bound = "(offers + active_days - 1) div active_days"
    clamped = f"least(greatest(estimate, {lower_bound}), offers)"
    return estimated.selectExpr(
        "customerid",
        "offers",
        f"if(array_max(covariances) = 0, array_max(means), {clamped}) AS expected_fitness",
    )


def level_day_weights(rows: DataFrame, passes: int = 20) -> DataFrame:
    """Iteratively adjust each customer's day weights to balance the expected daily load.

    Each product distributes one offer over its valid days in proportion to their weights. Each
    pass divides every weight by its day's current expected load.
    """
    patterns = F.sort_array(F.collect_list(F.struct("days", "products"))).alias(
        "patterns"
    )
    customers = count_day_patterns(rows).groupBy("customerid").agg(patterns)
    exploded_weights = F.posexplode_outer(
        balance_day_weights("patterns", passes)
    ).alias("position", "levelled")
    day_weights = customers.select("customerid", exploded_weights).filter(
        "levelled.expected_offers > 0"
    )
    return day_weights.selectExpr("customerid", "position + 1 AS day_id", "levelled.*")


def _with_day_probabilities(rows: DataFrame, heuristic: HeuristicConfig) -> DataFrame:
    """Add each day's probability to `count_day_patterns`, in a fixed order for deterministic sums."""
    customer_window = Window.partitionBy("customerid").orderBy("days")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        name: count.over(unbounded_window)
        for name, count in day_counts("products").items()
    }
    profiled = count_day_patterns(rows).withColumns(counts).withColumns(week_totals())
    weighted = profiled.withColumns(
        dict(zip(_PROBABILITY_COLUMNS, map(F.expr, heuristic.stakes)))
    )
    return weighted.withColumns(
        {
            name: F.col(name) / F.expr(" + ".join(_PROBABILITY_COLUMNS))
            for name in _PROBABILITY_COLUMNS
        }
    )
