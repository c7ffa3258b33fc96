"""Incremental batch updates to stored tables from the change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from visitplan.cluster.scratch import create_scratch_folder
from visitplan.functions.days import DAY_COLUMNS, DAY_IDS
from visitplan.jobs import history, maintenance
from visitplan.plans.common_sql import (
    EDITS_CTE,
    MERGED_CTE,
    PAIRS_CTE,
    build_picks_cte,
    with_fitness,
)
from visitplan.sources.tables import load_tables


def merge_eligibility_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed into the stored eligibility table and return the result."""
    eligibility, changes = load_tables(
        spark, data_dir, "eligibility", "eligibility_changes"
    )
    return maintenance.merge_changes(
        eligibility, changes, create_scratch_folder(spark, "eligibility")
    )


_SIX_FLAGS = ", ".join(
    f"list_contains(valid, {day_id})::INT AS {column}"
    for day_id, column in zip(DAY_IDS, DAY_COLUMNS)
)
MERGE_ELIGIBILITY_CHANGES_SQL = f"""
    WITH {MERGED_CTE}
    SELECT customerid, product, {_SIX_FLAGS}, change_id AS last_change_id FROM merged"""


def incremental_reschedule(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2024, 4, 22)
) -> DataFrame:
    """Store the schedule as of ``cut``, then reschedule customers that have changed since."""
    eligibility, changes = load_tables(
        spark, data_dir, "eligibility", "eligibility_changes"
    )
    path = create_scratch_folder(spark, "schedule")
    return maintenance.reschedule_since(eligibility, changes, cut, path)


INCREMENTAL_RESCHEDULE_SQL = f"""
    WITH {MERGED_CTE}, used AS (FROM merged WHERE len(valid) > 0), {build_picks_cte()}
    SELECT customerid, product, day, fitness,
           customerid IN (SELECT customerid FROM edits WHERE logged_at >= TIMESTAMP '2024-04-22')
               AS rescheduled
    FROM {with_fitness("picks")}"""


def eligibility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change feed and return SCD Type 2 history per customer-product pair."""
    eligibility, changes = load_tables(
        spark, data_dir, "eligibility", "eligibility_changes"
    )
    return history.update_history(
        eligibility, changes, create_scratch_folder(spark, "history")
    )


ELIGIBILITY_HISTORY_SQL = f"""
    WITH {PAIRS_CTE}, {EDITS_CTE},
    states AS (
        SELECT customerid, product, valid, changed_at, change_id FROM edits
        QUALIFY row_number() OVER (
            PARTITION BY customerid, product, changed_at ORDER BY change_id DESC) = 1
        UNION ALL BY NAME FROM pairs),
    turns AS (
        FROM states QUALIFY valid IS DISTINCT FROM lag(valid) OVER (
            PARTITION BY customerid, product ORDER BY changed_at NULLS FIRST))
    SELECT customerid, product, (count(*) FILTER (len(valid) > 0) OVER in_time)::INT AS version,
           array_to_string(valid, ',') AS valid_days, changed_at AS valid_from,
           lead(changed_at) OVER in_time AS valid_to, change_id
    FROM turns WINDOW in_time AS (PARTITION BY customerid, product ORDER BY changed_at NULLS FIRST)
    QUALIFY len(valid) > 0"""
