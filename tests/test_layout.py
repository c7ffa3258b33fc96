"""Tests for partition pruning: a single-customer batch reads only that customer's stored data."""

from datetime import datetime
from pathlib import Path

import pytest

from visitplan.functions.days import DAY_COLUMNS
from visitplan.jobs.maintenance import StoredSchedule
from visitplan.sources.layout import TableStorage, LookupTable, collect_buckets
from visitplan.streaming.edits import LiveDayProfile, StaleOffers
from visitplan.streaming.offers import OfferAudit, OverloadAlerts, WeeklyFitness
from visitplan.streaming.schedule import LiveSchedule


def make_combined_input_df(spark, num_customers, hour):
    """Return one row per customer with the combined columns of all input tables."""
    return spark.range(num_customers).selectExpr(
        "id AS customerid",
        "'tea' AS product",
        "'upsert' AS op",
        *(f"1 AS {name}" for name in (*DAY_COLUMNS, "day_id", "daily_cap")),
        *(f"id + {hour} * 100000 AS {name}" for name in ("offer_id", "change_id")),
        *(
            f"TIMESTAMP_NTZ '2024-03-04 0{hour}:00' AS {name}"
            for name in ("offered_at", "synced_at", "changed_at", "logged_at")
        ),
    )


def assert_reads_only_the_first_customer(operation, monkeypatch):
    captured_dfs = []
    original_read = TableStorage.read

    def read_spy(storage, folders, slots=None):
        captured_dfs.append(original_read(storage, folders, slots))
        return captured_dfs[-1]

    monkeypatch.setattr(TableStorage, "read", read_spy)
    operation()
    input_dirs = {
        Path(file).parent.name for df in captured_dfs for file in df.inputFiles()
    }
    assert len({name for name in input_dirs if name.startswith("_part=")}) == 1
    assert {row.customerid for df in captured_dfs for row in df.collect()} == {0}


@pytest.mark.parametrize(
    ("job_type", "needs_table"),
    [
        (LiveSchedule, False),
        (LiveDayProfile, True),
        (StaleOffers, True),
        (WeeklyFitness, False),
        (OverloadAlerts, True),
        (OfferAudit, True),
    ],
)
def test_batch_reads_only_affected_customer(
    spark, tmp_path, monkeypatch, job_type, needs_table
):
    customers_df = make_combined_input_df(spark, 2_000, hour=1)
    job = job_type(spark, str(tmp_path), *[customers_df] * needs_table)
    job.absorb(job.prepare(customers_df), 1)
    batch_df = job.prepare(make_combined_input_df(spark, 1, hour=2))
    assert_reads_only_the_first_customer(lambda: job.absorb(batch_df, 2), monkeypatch)


def test_rescheduling_reads_only_affected_customer(spark, tmp_path, monkeypatch):
    store = StoredSchedule(spark, str(tmp_path))
    customers_df = make_combined_input_df(spark, 2_000, hour=1)
    store.start_from(customers_df, customers_df)
    edits_df = make_combined_input_df(spark, 1, hour=2)
    cutoff = datetime(2024, 3, 4, 2)
    assert_reads_only_the_first_customer(
        lambda: store.update(edits_df, cutoff), monkeypatch
    )


def test_bucket_filter_is_pushed_down_and_large_batch_reads_all_rows(spark, capsys):
    customers_df = make_combined_input_df(spark, 2_000, hour=1)
    lookup_table = LookupTable(customers_df)
    assert lookup_table.read(collect_buckets(customers_df)).count() == 2_000
    assert lookup_table.read([]).isEmpty()
    lookup_table.read([5]).explain("formatted")
    assert "EqualTo(_slot,5)" in capsys.readouterr().out
