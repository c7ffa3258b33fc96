"""Tests for mid-batch failure recovery and late-arriving data in streaming jobs."""

from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_same_table,
    collect_multiset,
    run_sql,
    settings,
    stopped_before,
    table,
)
from visitplan.plans import streams
from visitplan.plans.inputs import load_assigned
from visitplan.sources.tables import load_table
from visitplan.streaming.edits import LiveDayProfile, StaleOffers
from visitplan.streaming.intake import FileIntake
from visitplan.streaming.job import read_feed, replay_table
from visitplan.streaming.offers import OfferAudit, OverloadAlerts, WeeklyFitness
from visitplan.streaming.schedule import LiveSchedule

MONDAY = datetime(2024, 3, 4)


def timestamp_at(hours):
    return MONDAY + timedelta(hours=hours)


def ingest_batch(job, feed_dir, rows):
    """Write rows to a new feed file, process all pending files, and return the job's result."""
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(job.feed_table, rows),
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
    )
    return collect_multiset(
        job.catch_up(
            read_feed(job.spark, str(feed_dir), job.feed_table, files_per_batch=1)
        )
    )


@pytest.mark.parametrize(
    ("job_type", "static", "last_table", "sql"),
    [
        (FileIntake, [], "ledger", streams.STREAM_FILE_INTAKE_SQL),
        (LiveSchedule, [], "schedule", streams.STREAM_SCHEDULE_SQL),
        (LiveDayProfile, ["eligibility"], "profile", streams.STREAM_DAY_PROFILE_SQL),
        (StaleOffers, ["assigned"], "stale", streams.STREAM_STALE_OFFERS_SQL),
        (WeeklyFitness, [], "weeks", streams.STREAM_WEEKLY_FITNESS_SQL),
        (OverloadAlerts, ["accounts"], "alerts", streams.STREAM_OVERLOAD_ALERTS_SQL),
        (OfferAudit, ["eligibility"], "violations", streams.STREAM_OFFER_AUDIT_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_resumes_after_mid_batch_failure(
    spark, odd_dir, tmp_path, job_type, static, last_table, sql
):
    inputs = {
        name: load_table(spark, odd_dir, name) for name in ("eligibility", "accounts")
    }
    inputs["assigned"] = load_assigned(spark, odd_dir)
    stream = replay_table(spark, odd_dir, job_type.feed_table)

    def run_job():
        return job_type(spark, str(tmp_path), *map(inputs.get, static)).catch_up(stream)

    with stopped_before(last_table, version=2):
        run_job()
    assert not spark.streams.active
    assert_same_table(run_job(), run_sql(sql, odd_dir))


def test_job_resumes_with_cluster_checkpoint_file_manager(spark, odd_dir, tmp_path):
    package = "org.apache.spark.sql.execution.streaming.checkpointing"
    manager_class = f"{package}.FileContextBasedCheckpointFileManager"
    stream = replay_table(spark, odd_dir, "offer_log")
    with settings(
        spark, {"spark.sql.streaming.checkpointFileManagerClass": manager_class}
    ):
        with stopped_before("offers", version=2):
            WeeklyFitness(spark, str(tmp_path)).catch_up(stream)
        resumed_df = WeeklyFitness(spark, str(tmp_path)).catch_up(stream)
    assert_same_table(resumed_df, run_sql(streams.STREAM_WEEKLY_FITNESS_SQL, odd_dir))
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_intake_loads_valid_lines_and_quarantines_raw_malformed_lines(spark, tmp_path):
    job = FileIntake(spark, str(tmp_path / "job"))
    files = [
        ("f", MONDAY, 'product,customerid\na,1\n"open,2\n,3'),
        ("empty", MONDAY, None),
    ]
    assert ingest_batch(job, tmp_path / "feed", files) == Counter(
        [("f", 1, 2), ("empty", 0, 0)]
    )
    assert [row[:3] for row in job.loaded.read().collect()] == [("f", "1", "a")]
    assert collect_multiset(job.quarantined.read()) == Counter(
        [("f", '"open,2'), ("f", ",3")]
    )


def test_stale_offer_is_cleared_only_by_newer_change(spark, tmp_path):
    def make_change_batch(change_id, monday, hour):
        return [
            (
                change_id,
                1,
                "a",
                "upsert",
                monday,
                0,
                0,
                0,
                0,
                0,
                timestamp_at(hour),
                timestamp_at(20),
            )
        ]

    assigned_df = table(
        spark, "customerid bigint, product string, day_id int", [(1, "a", 1)]
    )
    job = StaleOffers(spark, str(tmp_path / "job"), assigned_df)
    feed_dir = tmp_path / "feed"
    expected_stale = Counter([(1, "a", 1, "day_closed", 1)])
    assert (
        ingest_batch(job, feed_dir, make_change_batch(1, monday=0, hour=5))
        == expected_stale
    )
    assert (
        ingest_batch(job, feed_dir, make_change_batch(2, monday=1, hour=4))
        == expected_stale
    )
    assert not ingest_batch(job, feed_dir, make_change_batch(3, monday=1, hour=6))


def test_offers_exceeding_max_delay_are_quarantined_once(spark, tmp_path):
    job = WeeklyFitness(spark, str(tmp_path / "job"), timedelta(hours=2))
    feed_dir = tmp_path / "feed"
    offers = [
        (1, 1, "a", timestamp_at(9), timestamp_at(11)),
        (2, 1, "b", timestamp_at(9), timestamp_at(11.01)),
    ]
    for _ in range(2):
        assert ingest_batch(job, feed_dir, offers * 2) == Counter(
            [(1, date(2024, 3, 4), 1, 1, 1)]
        )
    assert [row.offer_id for row in job.late.read().collect()] == [2]


def test_late_arriving_offer_backdates_alert(spark, tmp_path):
    accounts_df = table(spark, "customerid bigint, daily_cap int", [(1, 1)])
    job = OverloadAlerts(spark, str(tmp_path / "job"), accounts_df)
    feed_dir = tmp_path / "feed"
    initial_alerts = ingest_batch(
        job,
        feed_dir,
        [
            (1, 1, "a", timestamp_at(9), timestamp_at(9)),
            (2, 1, "b", timestamp_at(10), timestamp_at(10)),
        ],
    )
    assert initial_alerts == Counter([(1, date(2024, 3, 4), 1, 2, timestamp_at(10))])
    updated_alerts = ingest_batch(
        job, feed_dir, [(3, 1, "c", timestamp_at(8), timestamp_at(300))]
    )
    assert updated_alerts == Counter([(1, date(2024, 3, 4), 1, 3, timestamp_at(9))])
