"""The six-day visiting week, with sets of days encoded as bit masks.

Day ids run from 1 (Monday) to 6 (Saturday). A day mask is an integer with bit ``day - 1`` set for
each day it contains, so Tuesday and Thursday are 10. There are only 64 masks, so a customer of any
size can be summarised in a bounded number of counts.

The column helpers take column names or SQL expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visiting day names as they appear in the output schedule.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
DAY_COLUMNS = tuple(name.lower() for name in DAY_NAMES)
DAY_IDS = tuple(range(1, len(DAY_NAMES) + 1))
ALL_DAYS_MASK = (1 << len(DAY_NAMES)) - 1


def decode_day_mask(mask: int) -> list[int]:
    """Return the day ids in a mask, in ascending order."""
    return [day for day in DAY_IDS if mask >> (day - 1) & 1]


_DAY_LISTS = [
    ",".join(map(str, decode_day_mask(mask))) for mask in range(ALL_DAYS_MASK + 1)
]
_TEXT_BY_MASK_SQL = "array({})".format(
    ", ".join(f"'{day_list}'" for day_list in _DAY_LISTS)
)
_IDS_BY_MASK_SQL = "array({})".format(
    ", ".join(f"array({day_list})" for day_list in _DAY_LISTS)
)


def build_day_mask(conditions: Sequence[str]) -> Column:
    """Build a mask of the days whose condition is true, given six conditions with Monday first."""
    return F.expr(
        " + ".join(
            f"if({condition}, {1 << bit}, 0)"
            for bit, condition in enumerate(conditions)
        )
    )


def day_mask_from_flags() -> Column:
    """Build a mask of the days whose flag column is positive. Null flags count as unset."""
    return build_day_mask([f"{flag} > 0" for flag in DAY_COLUMNS])


def single_day_mask(day_id: str) -> Column:
    """Return the mask for one day. An invalid day id maps to a bit outside `ALL_DAYS_MASK`."""
    return F.expr(
        f"if({day_id} BETWEEN 1 AND 6, shiftleft(1, {day_id} - 1), {ALL_DAYS_MASK + 1})"
    )


def has_day(mask: str, day_id: str) -> Column:
    """Check whether a mask contains a day; false if either is null or the day id is invalid."""
    return single_day_mask(day_id).bitwiseAND(F.expr(f"coalesce({mask}, 0)")) != 0


def day_ids(mask: str) -> Column:
    """Return the day ids in a mask as an ascending array."""
    return F.expr(f"get({_IDS_BY_MASK_SQL}, {mask})")


def format_day_mask(mask: str) -> Column:
    """Format a mask as day ids such as ``2,4``; an empty mask gives the empty string."""
    return F.expr(f"get({_TEXT_BY_MASK_SQL}, {mask})")


def nth_day(mask: str, index: str) -> Column:
    """Return the mask's day at a zero-based index in week order, or null if out of range."""
    return F.get(day_ids(mask), F.expr(f"int({index})"))


def first_day(mask: str) -> Column:
    """Return the earliest day in a mask, or null if the mask is empty."""
    return nth_day(mask, "0")


def pick_weighted_day(point: str, weights: Sequence[str]) -> Column:
    """Return the first day whose cumulative weight exceeds ``point``, or null if none does."""
    cases = " ".join(
        f"WHEN {point} < {' + '.join(weights[:day])} THEN {day}" for day in DAY_IDS
    )
    return F.expr(f"CASE {cases} END")


def explode_by_day(values: Sequence[str], value_col: str) -> Column:
    """Unpivot six values, Monday first, into rows of ``day_id`` and ``value_col``."""
    stack_args = ", ".join(f"{day}, {value}" for day, value in zip(DAY_IDS, values))
    return F.expr(f"stack(6, {stack_args}) AS (day_id, {value_col})")


def day_name(day_id: str) -> Column:
    """Map a day id to ``Monday`` through ``Saturday``, or null for any other value."""
    cases = " ".join(
        f"WHEN {day} THEN '{name}'" for day, name in zip(DAY_IDS, DAY_NAMES)
    )
    return F.expr(f"CASE {day_id} {cases} END")


def parse_day_name(column: str) -> Column:
    """Parse a full visiting day name to its id, or null. Ignores case and surrounding spaces."""
    map_args = ", ".join(f"'{name}', {day}" for day, name in zip(DAY_IDS, DAY_COLUMNS))
    return F.expr(f"map({map_args})[lower(trim({column}))]")


def weekday_id(date_col: str) -> Column:
    """Return the day id of a date or timestamp; Sunday is 7."""
    return F.expr(f"weekday({date_col}) + 1")


def week_start(date_col: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.expr(f"date_sub(CAST({date_col} AS DATE), weekday({date_col}))")
