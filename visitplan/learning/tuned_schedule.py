"""Scheduling that maximises expected acceptances instead of balancing the daily load."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.learning.attention import AttentionCurve, learn_attention
from visitplan.operators.eligibility import PAIR_KEY
from visitplan.solvers import kernels
from visitplan.solvers.classes import (
    day_classes,
    init_pairs,
    run_kernel,
    solve_and_assign,
    sum_day_loads,
)


def build_acceptance_tuned_schedule(
    eligibility: DataFrame, offer_log: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build a schedule using weekday, visit size and channel effects fitted on past offers."""
    return schedule_for_acceptance(eligibility, *learn_attention(offer_log, accounts))


def schedule_for_acceptance(
    eligibility: DataFrame, curve: AttentionCurve, channel_effects: DataFrame
) -> DataFrame:
    """Assign every pair a valid day, maximising each customer's expected acceptances.

    Besides ``day`` and ``fitness``, each row has its day's ``visit_size`` and the acceptance
    ``probability`` of an average product in that visit. The probabilities sum to the expected
    acceptances, and no other valid schedule has a higher sum.
    """
    spans, shares = curve.spans, curve.shares

    def maximise_weekly_value(classes: pa.Array, rates: pa.Array) -> pa.Array:
        return kernels.maximise_weekly_value(classes, rates, spans, shares)

    def solve(df: DataFrame) -> DataFrame:
        customers = day_classes(df).join(channel_effects, "customerid", "left")
        quotas = run_kernel(maximise_weekly_value, "classes", curve.day_rates())
        solved = customers.fillna(0, "channel_effect").withColumn("quotas", quotas)
        return solved.withColumn("week", sum_day_loads("quotas"))

    pairs = init_pairs(eligibility)
    assigned = solve_and_assign(pairs, solve).withColumn(
        "visit_size", F.expr("week[day_id - 1]")
    )
    fitness = F.array_max("week").cast("int").alias("fitness")
    return assigned.select(
        *PAIR_KEY, "day", fitness, "visit_size", curve.chance().alias("probability")
    )
