"""Aggregate products into equivalence classes and map solutions back to products.

A customer's products with the same valid days and start day are interchangeable, so a customer of
any size reduces to at most 192 *classes* with their counts. The solver gives each class a quota
per day, and `assign_days_by_quota` fills those quotas with products in rank order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import Split, Transform, split_by_skew
from visitplan.functions.days import DAY_IDS, pick_weighted_day, first_day
from visitplan.operators.audit import reconcile_pairs, union_with_eligibility
from visitplan.operators.eligibility import pairs_by_customer
from visitplan.operators.fitness import with_day_name

_CLASS_KEYS = ["days", "start_day"]


def init_pairs(eligibility: DataFrame) -> Split:
    """Return the schedulable pairs with ``start_day`` set to their earliest valid day."""
    return pairs_by_customer(eligibility).map(
        lambda pairs: pairs.withColumn("start_day", first_day("days"))
    )


def init_pairs_from_schedule(schedule: DataFrame, eligibility: DataFrame) -> Split:
    """Return the schedulable pairs with ``start_day`` set to their earliest valid scheduled day.

    ``kept_days`` holds the valid scheduled days. A pair with none falls back to its earliest
    valid day.
    """

    def with_start_day(unioned: DataFrame) -> DataFrame:
        pairs = reconcile_pairs(unioned).filter("days IS NOT NULL")
        with_kept_days = pairs.withColumn("kept_days", F.expr("days & planned_days"))
        return with_kept_days.withColumn(
            "start_day", first_day("if(kept_days > 0, kept_days, days)")
        )

    unioned = union_with_eligibility(schedule, eligibility)
    return split_by_skew(unioned, "customerid").colocate().map(with_start_day)


def day_classes(pairs: DataFrame) -> DataFrame:
    """Build each customer's sorted ``classes`` array of (``days``, ``start_day``, ``products``)."""
    class_counts = pairs.groupBy("customerid", *_CLASS_KEYS).agg(
        F.count("*").alias("products")
    )
    classes = F.sort_array(F.collect_list(F.struct(*_CLASS_KEYS, "products")))
    return class_counts.groupBy("customerid").agg(classes.alias("classes"))


def run_kernel(kernel: Callable, *columns: str | Column) -> Column:
    """Apply a kernel from `visitplan.solvers.kernels` as an Arrow UDF.

    The result holds six daily loads for each member of the row's group.
    """
    return F.arrow_udf(kernel, "array<array<bigint>>")(*columns)


def sum_day_loads(quotas: str) -> Column:
    """Sum a customer's per-class quotas into six daily loads."""
    merge_sql = (
        "(week, quota) -> zip_with(week, quota, (so_far, more) -> so_far + more)"
    )
    return F.expr(f"aggregate({quotas}, array_repeat(0L, 6), {merge_sql})")


def rank_in_class(pairs: Split) -> Split:
    """Add a zero-based rank within each class, ordered by product."""
    return pairs.with_rank(["product"], within=_CLASS_KEYS)


def join_quotas(ranked: Split, solutions: Split, how: str = "inner") -> DataFrame:
    """Join each pair to its customer's solution and look up its class's entry in ``quotas``."""
    class_codes = F.expr("transform(classes, c -> 8 * c.days + c.start_day)")
    indexed = solutions.map(
        lambda customers: customers.withColumn("class_codes", class_codes)
    )
    position = "int(array_position(class_codes, 8 * days + start_day))"
    quota = F.expr(f"get(quotas, {position} - 1)")
    return ranked.join(indexed, how).union().withColumn("quota", quota)


def assign_days_by_quota(
    ranked: Split, solutions: Split, how: str = "inner"
) -> DataFrame:
    """Assign each pair a ``day`` by rank, or null once its class's quotas are exhausted."""
    day_id = pick_weighted_day("rank", [f"quota[{day - 1}]" for day in DAY_IDS])
    return with_day_name(
        join_quotas(ranked, solutions, how).withColumn("day_id", day_id)
    )


def solve_and_assign(pairs: Split, solver: Transform) -> DataFrame:
    """Assign days to pairs using a solver that returns one row of ``quotas`` per customer."""
    ranked = rank_in_class(pairs)
    return assign_days_by_quota(ranked, ranked.map(solver))
