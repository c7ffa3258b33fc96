"""Greedy scheduling: assign the most constrained pairs first, each to its least-loaded valid day.

The rule is sequential, but within a class it is equivalent to water filling. Given the daily loads
before its class, a pair's day depends only on its rank, so all pairs are assigned in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.functions.days import (
    DAY_IDS,
    ALL_DAYS_MASK,
    build_day_mask,
    decode_day_mask,
    nth_day,
)
from visitplan.operators.eligibility import PAIR_KEY
from visitplan.operators.fitness import with_day_name
from visitplan.solvers import kernels
from visitplan.solvers.classes import (
    day_classes,
    init_pairs,
    rank_in_class,
    run_kernel,
    join_quotas,
)

_PLACEMENT_ORDER = sorted(
    range(ALL_DAYS_MASK + 1), key=lambda mask: (mask.bit_count(), decode_day_mask(mask))
)
_PLACEMENT_RANK_SQL = "array({})".format(
    ", ".join(str(_PLACEMENT_ORDER.index(mask)) for mask in range(ALL_DAYS_MASK + 1))
)
# Sentinel load for invalid days: above any fill level, but small enough to sum without overflow.
_INVALID_DAY_PENALTY = 2**60


def greedy_weeks(customers: DataFrame) -> DataFrame:
    """Add the greedy ``fitness`` and ``quotas`` to the output of `day_classes`.

    Here ``quotas`` holds the cumulative daily loads before each class is assigned.
    """
    sorted_classes = F.expr(
        f"array_sort(classes, (a, b) -> {_PLACEMENT_RANK_SQL}[a.days] - {_PLACEMENT_RANK_SQL}[b.days])"
    )
    ordered = customers.withColumn("classes", sorted_classes)
    return ordered.withColumn(
        "weeks", run_kernel(kernels.pour_in_order, "classes")
    ).withColumns(
        {
            "quotas": F.expr("array_prepend(weeks, array_repeat(0L, 6))"),
            "fitness": F.expr("int(array_max(element_at(weeks, -1)))"),
        }
    )


def greedy_schedule(eligibility: DataFrame) -> DataFrame:
    """Assign pairs greedily, ordered by valid day count, then valid days, then product.

    Ties between equally loaded days go to the earliest day.
    """
    pairs = rank_in_class(init_pairs(eligibility))
    ranked = join_quotas(pairs, pairs.map(day_classes).map(greedy_weeks))

    # Earlier-ranked pairs have filled the valid days up to `level`. Their remainder occupies
    # the first days at that level, so this pair is assigned to the next one.
    loads = [
        f"if(getbit(days, {day - 1}) = 1, quota[{day - 1}], {_INVALID_DAY_PENALTY})"
        for day in DAY_IDS
    ]
    sorted_loads = [f"lowest[{day - 1}]" for day in DAY_IDS]
    candidate_levels = ", ".join(
        f"(rank + {' + '.join(sorted_loads[:size])}) div {size}" for size in DAY_IDS
    )
    filled_count = " + ".join(f"greatest(level - {load}, 0)" for load in loads)
    assigned = (
        ranked.withColumn("lowest", F.expr(f"sort_array(array({', '.join(loads)}))"))
        .withColumn("level", F.expr(f"least({candidate_levels})"))
        .withColumn("at_level", build_day_mask([f"{load} <= level" for load in loads]))
        .withColumn("day_id", nth_day("at_level", f"rank - ({filled_count})"))
    )
    return with_day_name(assigned).select(*PAIR_KEY, "day", "fitness")
