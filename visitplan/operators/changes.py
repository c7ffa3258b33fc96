"""Process the eligibility change feed (CDC). Per pair, the latest edit by event time applies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.functions.days import day_mask_from_flags, has_day
from visitplan.operators.eligibility import (
    HAS_PAIR_KEY,
    PAIR_KEY,
    with_day_bitmask,
    merge_copies,
)

EDIT_ORDER = ["changed_at", "change_id"]


def filter_valid_edits(changes: DataFrame) -> DataFrame:
    """Keep upserts and deletes with non-null keys. ``days`` is the new bitmask, or null for a delete."""
    days = F.when(F.col("op") == "upsert", day_mask_from_flags())
    valid_edits = changes.filter(f"{HAS_PAIR_KEY} AND op IN ('upsert', 'delete')")
    return valid_edits.select(*PAIR_KEY, days.alias("days"), *EDIT_ORDER, "logged_at")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit per pair, regardless of arrival order. Also supports streaming input."""
    latest = F.max(F.struct(*EDIT_ORDER, "days", "logged_at")).alias("edit")
    return edits.groupBy(*PAIR_KEY).agg(latest).select(*PAIR_KEY, "edit.*")


def get_baseline_pairs(eligibility: DataFrame) -> DataFrame:
    """Return the pairs before any edits are applied, including those without a valid day."""
    return merge_copies(with_day_bitmask(eligibility.filter(HAS_PAIR_KEY)))


def filter_newer_edits(edits: DataFrame, current_edits: DataFrame) -> DataFrame:
    """Keep each pair's latest edit if it is newer than the stored edit, or if none is stored."""
    stored = current_edits.select(*PAIR_KEY, F.struct(*EDIT_ORDER).alias("stored"))
    is_newer = F.isnull("stored") | (F.struct(*EDIT_ORDER) > F.col("stored"))
    return (
        get_latest_edits(edits)
        .join(stored, PAIR_KEY, "left")
        .filter(is_newer)
        .drop("stored")
    )


def find_stale_offers(latest_edits: DataFrame, planned: DataFrame) -> DataFrame:
    """Find which distinct planned (pair, ``day_id``) rows the pair's latest edit invalidates."""
    stale = planned.join(latest_edits, PAIR_KEY).filter(~has_day("days", "day_id"))
    reason = "nvl2(days, 'day_closed', 'withdrawn') AS reason"
    return stale.selectExpr(*PAIR_KEY, "day_id", reason, "change_id")
