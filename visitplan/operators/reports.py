"""Schedule reports for managers, visiting teams and promotion owners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitplan.cluster.skew import alias_columns, split_by_skew
from visitplan.functions.days import DAY_COLUMNS, DAY_IDS, day_ids, single_day_mask
from visitplan.operators.accounts import fill_unknown_labels, join_accounts
from visitplan.operators.eligibility import HAS_PAIR_KEY, PAIR_KEY, merge_copies
from visitplan.operators.fitness import (
    LOAD_COLUMNS,
    PLAN_CUSTOMER_KEY,
    customer_fitness,
    day_load_aggregates,
)

# Theta sketches are exact up to 2**14 distinct values, with about 0.8% error beyond that.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def fitness_distribution(assigned: DataFrame) -> DataFrame:
    """Count customers per fitness value, with cumulative customer share and share of the score."""
    counts = (
        customer_fitness(assigned)
        .groupBy("fitness")
        .agg(F.count("*").alias("customers"))
    )
    # These unpartitioned windows stay small: n distinct values require at least n * n / 2 offers.
    return counts.selectExpr(
        "fitness",
        "customers",
        "sum(customers) OVER (ORDER BY fitness) / sum(customers) OVER () AS cumulative_share",
        "fitness * customers / sum(fitness * customers) OVER () AS score_share",
    )


def fitness_rollup(assigned: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate fitness by district and channel, with subtotals for each and a grand total."""
    groups = join_accounts(customer_fitness(assigned), accounts).cube(
        "district", "channel"
    )
    scored = groups.agg(
        F.count("*").alias("customers"),
        F.sum("offers").alias("offers"),
        F.avg("fitness").alias("mean_fitness"),
        F.max("fitness").alias("worst_fitness"),
    )
    grain = """
        nvl2(district,
             nvl2(channel, 'district_channel', 'district'),
             nvl2(channel, 'channel', 'total')) AS grain"""
    return scored.selectExpr(grain, "*").fillna("all", ["district", "channel"])


def most_overloaded_customers(
    assigned: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each district's ``top_n`` customers by fitness. Tasks keep only their local top N."""
    rank_window = Window.partitionBy("district").orderBy(
        F.desc("fitness"), "customerid"
    )
    customers = join_accounts(customer_fitness(assigned), accounts)
    ranked = customers.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= top_n).select(
        "district", "place", "customerid", "account_name", "fitness", "busiest_day"
    )


def territory_day_workload(assigned: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count visits and offers per territory on each of the six days, including days with none."""
    customers = join_accounts(
        assigned.groupBy("customerid").agg(*alias_columns(day_load_aggregates())),
        accounts,
    )
    day_structs_sql = ", ".join(
        f"named_struct('day_id', {day}, 'visits', count_if({load} > 0), 'offers', sum({load}), "
        f"'week_share', sum({load}) / sum({' + '.join(LOAD_COLUMNS)}))"
        for day, load in zip(DAY_IDS, LOAD_COLUMNS)
    )
    workloads = customers.groupBy("territory_id").agg(
        F.expr(f"array({day_structs_sql}) AS week")
    )
    return workloads.select("territory_id", F.inline("week"))


def planned_days(assigned: DataFrame) -> DataFrame:
    """Return the bitmask of scheduled ``days`` per customer and product."""
    return merge_copies(
        assigned.filter(HAS_PAIR_KEY).select(
            *PAIR_KEY, single_day_mask("day_id").alias("days")
        )
    )


def product_day_demand(assigned: DataFrame) -> DataFrame:
    """Count the distinct customers offered each product, per day and for the whole week."""
    daily_counts = [
        F.expr(f"sum(getbit(days, {bit})) AS {day}")
        for bit, day in enumerate(DAY_COLUMNS)
    ]
    return (
        planned_days(assigned)
        .groupBy("product")
        .agg(*daily_counts, F.count("*").alias("customers"))
    )


def fitness_quantiles(
    plans: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of customer fitness for each plan using mergeable summaries."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        customer_fitness(plans, PLAN_CUSTOMER_KEY)
        .groupBy("plan_name")
        .agg(
            F.count("*").alias("customers"),
            F.percentile_approx("fitness", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    exploded = summaries.select("*", F.explode(percentile_map).alias("pct", "fitness"))
    return exploded.select("plan_name", "pct", "customers", "fitness")


def day_reach(eligibility: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate distinct customers and products per district and day; day 0 is the whole week.

    A theta sketch retains the smallest hashes, so the estimate depends only on the set of values
    and is unaffected by duplicates, row order or partitioning.
    """
    districts = accounts.select("customerid", "district")
    with_district = (
        split_by_skew(eligibility.filter(HAS_PAIR_KEY), "customerid")
        .join(districts, "left")
        .union()
    )
    by_day = fill_unknown_labels(with_district).select(
        "district",
        F.explode(F.array_prepend(day_ids("days"), 0)).alias("day_id"),
        F.col("customerid").alias("customers"),
        F.xxhash64("product").alias("products"),
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_sketch_agg(name, _SKETCH_BITS)).alias(name)
        for name in ("customers", "products")
    ]
    return by_day.groupBy("district", "day_id").agg(
        F.count("*").alias("row_count"), *estimates
    )
