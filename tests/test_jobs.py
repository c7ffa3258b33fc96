"""Tests for batch job output, idempotency and recovery from interrupted runs."""

import csv
from collections import Counter
from datetime import datetime
from pathlib import Path
from statistics import mean

import pytest

from tests.support import (
    assert_same_table,
    collect_multiset,
    busiest,
    collect_by_customer,
    run_sql,
    stopped_before,
    table,
)
from visitplan.jobs import cleaning, maintenance, publishing, scheduling
from visitplan.operators.changes import filter_valid_edits
from visitplan.operators.eligibility import filter_schedulable_rows, cast_eligibility
from visitplan.operators.heuristic import build_schedule
from visitplan.operators.quality import judge_rows
from visitplan.plans.maintenance import (
    INCREMENTAL_RESCHEDULE_SQL,
    MERGE_ELIGIBILITY_CHANGES_SQL,
)
from visitplan.sources.delivery import stage_delivery
from visitplan.sources.tables import load_table, load_tables
from visitplan.sources.versions import VersionStore


@pytest.fixture
def raw(spark, odd_dir):
    return load_table(spark, odd_dir, "eligibility_raw")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_csv_job_writes_and_scores_schedule(spark, raw, output):
    delivery_path = stage_delivery(raw).path
    schedule_df = scheduling.schedule_delivery(
        spark, delivery_path, output, multiline=True
    )
    assert collect_multiset(schedule_df) == collect_multiset(
        build_schedule(filter_schedulable_rows(cast_eligibility(raw)))
    )

    schedules = collect_by_customer(schedule_df).values()
    expected_score = mean(busiest(row.day for row in rows) for rows in schedules)
    score_row = scheduling.score_delivery(spark, delivery_path, multiline=True).first()
    assert tuple(score_row) == (
        len(schedules),
        schedule_df.count(),
        pytest.approx(expected_score),
    )


def test_rerun_overwrites_schedule_atomically(spark, raw, output):
    delivery_path = stage_delivery(raw).path
    first = collect_multiset(
        scheduling.schedule_delivery(spark, delivery_path, output, multiline=True)
    )
    with stopped_before("output", version=1):
        scheduling.schedule_delivery(spark, delivery_path, output, 1, 2, multiline=True)
    assert collect_multiset(scheduling.read_schedule(spark, output)) == first
    second = collect_multiset(
        scheduling.schedule_delivery(spark, delivery_path, output, 1, 2, multiline=True)
    )
    assert collect_multiset(scheduling.read_schedule(spark, output)) == second != first


def test_validation_writes_valid_rows_and_quarantines_raw_invalid_rows(spark, output):
    valid_row = (" 1 ", "a", "1.0", "0", "0", "0", "0", "0")
    invalid_row = ("2", " a", "x", "1", "0", "0", "0", "")
    for delivery in ([valid_row, valid_row, invalid_row], [valid_row, invalid_row]):
        cleaning.validate_delivery(table(spark, "eligibility_raw", delivery), output)
    valid_df, quarantined_df = cleaning.read_validated(spark, output)
    assert collect_multiset(valid_df) == Counter([(1, "a", 1, 0, 0, 0, 0, 0)])
    assert collect_multiset(quarantined_df) == Counter([(*invalid_row, "bad_flag")])


def test_validation_publishes_nothing_when_reconciliation_fails(
    spark, raw, output, monkeypatch
):
    monkeypatch.setattr(cleaning, "judge_rows", lambda df: judge_rows(df).dropna())
    with pytest.raises(cleaning.ReconciliationError):
        cleaning.validate_delivery(raw, output)
    assert not VersionStore(spark, output).listed()


def test_consolidation_row_counts_match_input(spark, odd_dir, output):
    eligibility = load_table(spark, odd_dir, "eligibility")
    keyed_count = sum(
        row.copies for row in cleaning.store_consolidated(eligibility, output).collect()
    )
    null_key_count = spark.read.parquet(
        f"{VersionStore(spark, output).latest()}/keyless"
    ).count()
    assert null_key_count > 0 and keyed_count + null_key_count == eligibility.count()


def test_published_lists_are_standard_csv_without_stale_rows(spark, output):
    name, product = ' Café "Zed", Ltd', 'x,"y"\\'
    accounts = table(spark, "accounts", [(1, name, "North", 4)])
    rows = [
        (1, product, "monday"),
        (1, product, "Monday"),
        (1, "b", "Tue"),
        (None, "c", "Friday"),
    ]
    for schedule_rows in ([(1, "old", "Friday")], rows):
        schedule_df = table(spark, "incumbent_schedule", schedule_rows)
        publishing.publish_visit_lists(schedule_df, accounts, output)

    version_dir = Path(VersionStore(spark, output).latest())
    [csv_path] = version_dir.rglob("*.csv")
    assert csv_path.parent == version_dir / "lists" / "day=Monday" / "district=North"
    assert list(csv.reader(csv_path.read_text(encoding="utf-8").splitlines())) == [
        ["customerid", "product", "account_name", "territory_id", "district_name"],
        ["1", product, name, "4", "North"],
    ]
    assert collect_multiset(
        spark.read.parquet(str(version_dir / "unpublished"))
    ) == Counter(rows[2:])


def test_merge_ignores_stale_and_duplicate_edits(spark, output):
    def make_edits_df(*rows):
        changes = [
            (
                change_id,
                1,
                product,
                op,
                0,
                1,
                0,
                0,
                0,
                0,
                datetime(2024, 3, day),
                datetime(2024, 4, 1),
            )
            for change_id, product, op, day in rows
        ]
        return filter_valid_edits(table(spark, "eligibility_changes", changes))

    store = maintenance.StoredEligibility(spark, output)
    store.start_from(table(spark, "eligibility", [(1, "a", 1), (1, "b", 1)]))
    edits_df = make_edits_df((1, "a", "delete", 9), (2, "b", "upsert", 9))
    assert store.merge(edits_df).count() == 2
    assert store.merge(edits_df).isEmpty()
    assert store.merge(
        make_edits_df((3, "a", "upsert", 8), (4, "b", "delete", 8))
    ).isEmpty()
    assert collect_multiset(store.read()) == Counter([(1, "b", 0, 1, 0, 0, 0, 0, 2)])


def test_interrupted_merge_stays_readable_and_resumes(spark, odd_dir, output):
    tables = load_tables(spark, odd_dir, "eligibility", "eligibility_changes")
    with stopped_before("output", version=2):
        maintenance.merge_changes(*tables, output)
    partial_df = maintenance.StoredEligibility(spark, output).read()
    assert not partial_df.filter("last_change_id IS NOT NULL").isEmpty()
    resumed_df = maintenance.merge_changes(*tables, output, batches=2)
    assert_same_table(resumed_df, run_sql(MERGE_ELIGIBILITY_CHANGES_SQL, odd_dir))


def test_rescheduling_is_idempotent_and_writes_only_affected_customers(
    spark, odd_dir, output
):
    tables = load_tables(spark, odd_dir, "eligibility", "eligibility_changes")
    with stopped_before("schedule", version=1):
        maintenance.reschedule_since(*tables, datetime(2024, 4, 22), output)
    for _ in range(2):
        updated_df = maintenance.reschedule_since(
            *tables, datetime(2024, 4, 22), output
        )
        assert_same_table(updated_df, run_sql(INCREMENTAL_RESCHEDULE_SQL, odd_dir))
    delta_df = spark.read.parquet(VersionStore(spark, f"{output}/schedule").latest())
    assert (
        delta_df.filter("_live").count()
        == updated_df.filter("rescheduled").count()
        < updated_df.count()
    )
