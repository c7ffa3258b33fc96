"""Tests for incremental table updates with out-of-order changes and an advancing cutoff."""

from collections import Counter
from datetime import datetime

import pytest

from tests.support import (
    collect_multiset,
    make_eligibility_df,
    to_day_flags,
    stopped_before,
    table,
)
from visitplan.jobs.history import update_history
from visitplan.jobs.maintenance import merge_changes, reschedule_since


def april_timestamp(day):
    return datetime(2024, 4, day)


def make_change_record(change_id, customer_id, product, days, changed, logged=None):
    op = "delete" if days is None else "upsert"
    timestamps = april_timestamp(changed), april_timestamp(logged or changed)
    return change_id, customer_id, product, op, *to_day_flags(days or []), *timestamps


@pytest.fixture
def delivery(spark):
    return make_eligibility_df(
        spark, {1: {"a": [1], "b": [1]}, 2: {"a": [2]}, 3: {"a": [3]}}
    )


def test_out_of_order_changes_are_merged(spark, delivery, tmp_path):
    def run_merge(*changes):
        changes_df = table(spark, "eligibility_changes", changes)
        return collect_multiset(
            merge_changes(delivery, changes_df, str(tmp_path), batches=1)
        )

    latest_change = make_change_record(9, 1, "a", [4], changed=25)
    run_merge(latest_change)
    merged = run_merge(
        make_change_record(1, 2, "a", None, changed=2),
        make_change_record(2, 1, "a", [5], changed=3),
    )
    expected = [
        (1, "a", *to_day_flags([4]), 9),
        (1, "b", *to_day_flags([1]), None),
        (3, "a", *to_day_flags([3]), None),
    ]
    assert merged == run_merge(latest_change) == Counter(expected)


def test_reschedule_applies_changes_between_last_run_and_new_cutoff(
    spark, delivery, tmp_path
):
    def run_reschedule(changes, cutoff, dir_name="store"):
        changes_df = table(spark, "eligibility_changes", changes)
        return collect_multiset(
            reschedule_since(
                delivery, changes_df, april_timestamp(cutoff), str(tmp_path / dir_name)
            )
        )

    change_feed = [make_change_record(1, 1, "a", [6], changed=23)]
    assert run_reschedule(change_feed, cutoff=22) == Counter(
        [
            (1, "a", "Saturday", 1, True),
            (1, "b", "Monday", 1, True),
            (2, "a", "Tuesday", 1, False),
            (3, "a", "Wednesday", 1, False),
        ]
    )
    change_feed += [make_change_record(2, 2, "a", None, changed=26)]
    with stopped_before("schedule", version=2):
        run_reschedule(change_feed, cutoff=29)
    change_feed += [
        make_change_record(3, 3, "b", [3], changed=30),
        make_change_record(4, 1, "b", [6], changed=1),
    ]
    expected = [
        (1, "a", "Saturday", 2, False),
        (1, "b", "Saturday", 2, False),
        (3, "a", "Wednesday", 2, True),
        (3, "b", "Wednesday", 2, True),
    ]
    assert (
        run_reschedule(change_feed, cutoff=29)
        == run_reschedule(change_feed, cutoff=29, dir_name="rebuilt")
        == Counter(expected)
    )


def test_late_arriving_changes_split_shorten_and_merge_validity_periods(
    spark, tmp_path
):
    def run_history_update(*changes):
        changes_df = table(spark, "eligibility_changes", changes)
        history_df = update_history(
            make_eligibility_df(spark, {1: {"a": [1]}}), changes_df, str(tmp_path), 1
        )
        return sorted(row[2:] for row in history_df.collect())

    assert run_history_update(make_change_record(1, 1, "a", [1], changed=20)) == [
        (1, "1", None, None, None)
    ]
    late_delete = make_change_record(2, 1, "a", None, changed=10, logged=21)
    with stopped_before("periods", version=2):
        run_history_update(late_delete)
    split_periods = [
        (1, "1", None, april_timestamp(10), None),
        (2, "1", april_timestamp(20), None, 1),
    ]
    assert run_history_update(late_delete, late_delete) == split_periods
    correction = make_change_record(3, 1, "a", [1], changed=10, logged=22)
    assert run_history_update(late_delete, correction) == [(1, "1", None, None, None)]
