"""Validate that each eligible product is scheduled exactly once, on one of its valid days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.functions.days import single_day_mask
from visitplan.operators.eligibility import (
    HAS_PAIR_KEY,
    PAIR_KEY,
    filter_schedulable_rows,
)


def union_with_eligibility(schedule: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Union both tables, dropping null keys, so `reconcile_pairs` can compare them without a join."""
    planned = schedule.select(
        *PAIR_KEY, single_day_mask("day_id").alias("planned_days")
    )
    combined = filter_schedulable_rows(eligibility).unionByName(
        planned, allowMissingColumns=True
    )
    return combined.filter(HAS_PAIR_KEY)


def reconcile_pairs(combined: DataFrame) -> DataFrame:
    """Aggregate valid ``days`` (null if ineligible), ``planned_days`` and ``schedule_rows`` per key."""
    return combined.groupBy(*PAIR_KEY).agg(
        F.bit_or("days").alias("days"),
        F.expr("nvl(bit_or(planned_days), 0) AS planned_days"),
        F.count("planned_days").alias("schedule_rows"),
    )


def audit_schedule(schedule: DataFrame, eligibility: DataFrame) -> DataFrame:
    """List each violation as ``missing``, ``duplicate``, ``not_eligible`` or ``invalid_day``.

    ``schedule`` must have a ``day_id``; unknown days are invalid. A key can have two violations.
    """
    violations_expr = """
        explode(array(
            CASE WHEN schedule_rows = 0 THEN 'missing' WHEN schedule_rows > 1 THEN 'duplicate' END,
            CASE WHEN days IS NULL THEN 'not_eligible'
                 WHEN planned_days & ~days != 0 THEN 'invalid_day' END)) AS violation"""
    reconciled = reconcile_pairs(union_with_eligibility(schedule, eligibility))
    return reconciled.selectExpr(*PAIR_KEY, violations_expr, "schedule_rows").filter(
        "violation IS NOT NULL"
    )
