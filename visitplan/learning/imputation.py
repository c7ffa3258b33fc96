"""Imputation of missing day flags from the observed ones.

A *cell* is one day flag of one customer-product pair. Two features predict its value: how often the
day is valid for the customer's other products, and how often for those that match on the other five
cells (the ``twin_*`` columns). The model bins these features and learns the fraction of valid cells
per bin. Training features are leave-one-out: each cell is excluded from its own features.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import Split, split_by_skew
from visitplan.functions.days import (
    DAY_COLUMNS,
    ALL_DAYS_MASK,
    day_ids,
    build_day_mask,
    day_mask_from_flags,
    single_day_mask,
)
from visitplan.operators.eligibility import HAS_PAIR_KEY, PAIR_KEY

# Pseudocount for smoothing a bin's learned rate towards the customer's own rate.
_PRIOR_CELLS = 20
# 250 bins: 5 for the number of matching products, 10 for their rate and 5 for the customer's rate.
_BIN_SQL = """
    struct(least(ceil(log2(twin_ones + twin_zeros + 1)), 4) AS twins,
           floor(10 * (twin_ones + 0.5D) / (twin_ones + twin_zeros + 1)) AS twin_rate,
           floor(5 * day_rate) AS day_rate)"""


def impute_missing_flags(eligibility: DataFrame) -> DataFrame:
    """Predict the ``probability`` that each missing cell is valid.

    For validation, one known cell per customer is held out of training and returned with its
    ``truth``: the customer's first product, on a day determined by the customer id.
    """
    pairs = _hold_out_cells(eligibility)
    customer_stats = pairs.map(_count_observed_patterns)

    patterns = customer_stats.union().selectExpr(
        "*", "explode(patterns) AS (code, products)"
    )
    training = patterns.selectExpr(
        "*", "shiftright(code, 6) AS seen", "code % 64 AS seen_ones"
    )
    bin_stats = (
        _with_features(training, cells="seen")
        .groupBy("bin")
        .agg(
            F.expr("sum(products * own_one) AS bin_ones"),
            F.sum("products").alias("bin_cells"),
        )
    )

    incomplete = (
        pairs.map(lambda df: df.filter(f"seen < {ALL_DAYS_MASK}"))
        .look_up(customer_stats)
        .union()
    )
    cells = _with_features(incomplete, cells=f"{ALL_DAYS_MASK} - seen")
    smoothed_ones = f"nvl(bin_ones, 0) + {_PRIOR_CELLS} * day_rate"
    return cells.join(F.broadcast(bin_stats), "bin", "left").selectExpr(
        *PAIR_KEY,
        "day_id",
        "if(known & cell > 0, int(ones & cell > 0), NULL) AS truth",
        f"({smoothed_ones}) / (nvl(bin_cells, 0) + {_PRIOR_CELLS}) AS probability",
    )


def _hold_out_cells(eligibility: DataFrame) -> Split:
    """Build each pair's ``known`` and ``ones`` day masks, and copies without the held-out cell."""
    known_mask = build_day_mask([f"{flag} IS NOT NULL" for flag in DAY_COLUMNS]).alias(
        "known"
    )
    rows = eligibility.filter(HAS_PAIR_KEY).select(
        *PAIR_KEY, known_mask, day_mask_from_flags().alias("ones")
    )
    mask_aggs = [F.bit_or(name).alias(name) for name in ("known", "ones")]
    holdout_mask = (
        "if(product = first_product, shiftleft(1, int(pmod(customerid, 6))), 0)"
    )
    training_exprs = [
        "*",
        f"known & ~{holdout_mask} AS seen",
        f"ones & ~{holdout_mask} AS seen_ones",
    ]
    return (
        split_by_skew(rows, "customerid", like=eligibility)
        .colocate()
        .map(lambda df: df.groupBy(*PAIR_KEY).agg(*mask_aggs))
        .with_totals({"first_product": F.min("product")})
        .map(lambda df: df.selectExpr(*training_exprs))
    )


def _count_observed_patterns(pairs: DataFrame) -> DataFrame:
    """Count each customer's products by day and by valid/invalid/missing pattern (at most 729)."""

    def day_counts_sql(mask: str) -> str:
        return ", ".join(f"sum(products * getbit({mask}, {bit}))" for bit in range(6))

    counts = pairs.groupBy("customerid", "seen", "seen_ones").agg(
        F.count("*").alias("products")
    )
    return counts.groupBy("customerid").agg(
        F.expr(
            "map_from_entries(collect_list((64 * seen + seen_ones, products))) AS patterns"
        ),
        F.expr(f"array({day_counts_sql('seen')}) AS day_cells"),
        F.expr(f"array({day_counts_sql('seen_ones')}) AS day_ones"),
    )


def _with_features(df: DataFrame, cells: str) -> DataFrame:
    """Explode the day mask ``cells`` into one row per day, and add ``day_rate`` and ``bin``."""

    def pattern_count_sql(ones_mask: str) -> str:
        return f"nvl(patterns[64 * (seen | cell) + ({ones_mask})], 0)"

    day_rate = """
        (day_ones[day_id - 1] - own_one + 1) / (day_cells[day_id - 1] - own_one - own_zero + 2)"""
    return (
        df.withColumn("day_id", F.explode(day_ids(cells)))
        .withColumn("cell", single_day_mask("day_id"))
        .selectExpr(
            "*",
            "int(seen_ones & cell > 0) AS own_one",
            "int((seen - seen_ones) & cell > 0) AS own_zero",
        )
        .selectExpr(
            "*",
            f"{pattern_count_sql('seen_ones | cell')} - own_one AS twin_ones",
            f"{pattern_count_sql('seen_ones & ~cell')} - own_zero AS twin_zeros",
            f"{day_rate} AS day_rate",
        )
        .withColumn("bin", F.expr(_BIN_SQL))
    )
