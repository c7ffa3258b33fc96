"""Customer day weights, and the weights that each selection rule gives a row's valid days.

A day's probability is its share of the row's total weight. The expressions read the row's ``days``
and its customer's ``available_1`` to ``available_6``, the number of products valid on each day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitplan.functions.days import DAY_IDS

AVAILABLE_COLUMNS = tuple(f"available_{day}" for day in DAY_IDS)

_TOTAL_SQL = "({})".format(" + ".join(AVAILABLE_COLUMNS))
_ACTIVE_DAYS_SQL = "({})".format(
    " + ".join(f"if({count} > 0, 1, 0)" for count in AVAILABLE_COLUMNS)
)

UNIFORM_WEIGHTS = tuple(f"bigint(getbit(days, {day - 1}))" for day in DAY_IDS)
# Rounding a draw to the nearest valid day gives the first and last valid days half weight.
PLAIN_WEIGHTS = tuple(
    f"{is_valid} * if(days % {1 << bit} > 0 AND days >= {2 << bit}, 2, 1)"
    for bit, is_valid in enumerate(UNIFORM_WEIGHTS)
)
# The sum of the other five counts, so days with fewer products weigh more. Requires `week_totals`.
SCARCITY_WEIGHTS = tuple(
    f"{is_valid} * greatest(total - {count}, 1)"
    for is_valid, count in zip(UNIFORM_WEIGHTS, AVAILABLE_COLUMNS)
)


def day_counts(products_per_row: str = "1") -> dict[str, Column]:
    """Return six per-day count aggregates over ``days``, weighting rows by ``products_per_row``."""
    return {
        name: F.expr(f"sum(getbit(days, {bit}) * {products_per_row})")
        for bit, name in enumerate(AVAILABLE_COLUMNS)
    }


def week_totals() -> dict[str, Column]:
    """Return ``total``, the sum of the six counts, and ``active_days``, the number above 0."""
    return {"total": F.expr(_TOTAL_SQL), "active_days": F.expr(_ACTIVE_DAYS_SQL)}


def day_weight(available_col: str) -> Column:
    """Return a day's roulette weight, 1 for a customer's only active day. Requires `week_totals`."""
    return F.expr(f"""
        CASE
            WHEN {available_col} = 0 THEN 0D
            WHEN active_days = 1 THEN 1D
            ELSE (total - {available_col}) / (total * (active_days - 1))
        END""")
