"""Customer day profiles: product availability and roulette-wheel selection weights per day.

`day_availability` returns at most six rows per customer, so the windows here are safe from skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitplan.cluster.skew import Split, alias_columns, split_by_skew
from visitplan.functions.days import DAY_COLUMNS, explode_by_day, format_day_mask
from visitplan.functions.weights import (
    AVAILABLE_COLUMNS,
    day_counts,
    day_weight,
    week_totals,
)
from visitplan.operators.eligibility import PAIR_KEY


def day_availability(eligibility: DataFrame, multiplicity: str = "1") -> DataFrame:
    """Count the products ``available`` per customer and active day, with weekly totals.

    Each row counts ``multiplicity`` times; a negative value subtracts the product from the counts.
    """
    counts = eligibility.groupBy("customerid").agg(
        *alias_columns(day_counts(multiplicity))
    )
    days = counts.select(
        "customerid",
        explode_by_day(AVAILABLE_COLUMNS, "available"),
        *alias_columns(week_totals()),
    )
    return days.filter("available > 0")


def scarcity_scores(availability: DataFrame) -> DataFrame:
    """Add ``scarcity``: the share of the customer's availability that falls on other days."""
    return availability.withColumn("scarcity", F.expr("(total - available) / total"))


def day_weights(availability: DataFrame) -> DataFrame:
    """Add ``weight``: the scarcity scores normalised to sum to 1 per customer."""
    return availability.withColumn("weight", day_weight("available"))


def cumulative_weights(availability: DataFrame) -> DataFrame:
    """Add ``threshold``, the cumulative weight. Summing integers ensures it ends at exactly 1."""
    running_sum_sql = (
        "sum(total - available) OVER (PARTITION BY customerid ORDER BY day_id)"
    )
    threshold = F.expr(
        f"nvl(try_divide({running_sum_sql}, total * (active_days - 1)), 1D)"
    )
    return availability.withColumn("threshold", threshold)


def customer_day_profile(eligibility: DataFrame) -> DataFrame:
    """Compute availability, scarcity, weight and threshold per customer and active day."""
    return cumulative_weights(
        day_weights(scarcity_scores(day_availability(eligibility)))
    )


def sorted_weights(availability: DataFrame) -> DataFrame:
    """Rank each customer's days by ascending weight, breaking ties by earliest day."""
    return _rank_by_weight(availability).select(
        "customerid", "place", "day_id", "weight"
    )


def split_max_weight(availability: DataFrame) -> DataFrame:
    """Move each customer's largest weight to ``max_weight`` and rank the rest in ascending order.

    A customer whose weights are all equal gets one row with ``place`` 0 and a null ``weight``.
    """
    customer_window = Window.partitionBy("customerid")
    is_largest = F.col("available") == F.min("available").over(customer_window)
    flagged = (
        _rank_by_weight(availability)
        .withColumns(
            {
                "is_largest": is_largest,
                "max_weight": F.max("weight").over(customer_window),
            }
        )
        .withColumn(
            "max_days", F.count_if("is_largest").over(customer_window).cast("int")
        )
    )
    return flagged.filter("NOT is_largest OR place = 1").selectExpr(
        "customerid",
        "if(is_largest, 0, place) AS place",
        "if(is_largest, NULL, weight) AS weight",
        "max_weight",
        "max_days",
    )


def _rank_by_weight(availability: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("customerid").orderBy(
        F.desc("available"), "day_id"
    )
    return day_weights(availability).withColumn(
        "place", F.row_number().over(rank_window)
    )


def with_day_counts(eligibility: Split) -> Split:
    """Add the customer's six day counts and weekly totals to each row."""
    return eligibility.with_totals(day_counts()).map(
        lambda df: df.withColumns(week_totals())
    )


def attach_profile(eligibility: DataFrame) -> DataFrame:
    """Return each row with its customer's six day weights; inactive days have weight 0."""
    weights = {
        f"{day}_weight": day_weight(count)
        for day, count in zip(DAY_COLUMNS, AVAILABLE_COLUMNS)
    }
    profiled = with_day_counts(split_by_skew(eligibility, "customerid")).union()
    valid_days = format_day_mask("days").alias("valid_days")
    return profiled.select(
        *PAIR_KEY, valid_days, "active_days", *alias_columns(weights)
    )
