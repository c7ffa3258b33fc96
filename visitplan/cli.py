"""Plan, score and audit weekly product offers with Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from visitplan.functions.draws import PLAIN_SEED, ROULETTE_SEED
from visitplan.jobs import (
    cleaning,
    grading,
    history,
    maintenance,
    publishing,
    scheduling,
)
from visitplan.plans.catalog import QUERIES
from visitplan.plans.inputs import load_assigned
from visitplan.plans.optimisation import catch_up_schedule
from visitplan.plans.preparation import customer_lookup
from visitplan.session import get_spark_session
from visitplan.sources.branch_files import read_files
from visitplan.sources.delivery import MissingColumnError, read_eligibility
from visitplan.sources.tables import load_table, load_tables
from visitplan.sources.versions import VersionStore
from visitplan.streaming.edits import LiveDayProfile, StaleOffers
from visitplan.streaming.intake import FileIntake
from visitplan.streaming.job import StreamJob, read_feed
from visitplan.streaming.offers import (
    MAX_DELAY,
    OfferAudit,
    OverloadAlerts,
    WeeklyFitness,
)
from visitplan.streaming.schedule import LiveSchedule

Args = argparse.Namespace

_STREAM_JOBS: dict[str, Callable[[SparkSession, Args], StreamJob]] = {
    "file-intake": lambda spark, args: FileIntake(spark, args.output),
    "schedule": lambda spark, args: LiveSchedule(spark, args.output),
    "day-profile": lambda spark, args: LiveDayProfile(
        spark, args.output, load_table(spark, args.data, "eligibility")
    ),
    "stale-offers": lambda spark, args: StaleOffers(
        spark, args.output, load_assigned(spark, args.data)
    ),
    "weekly-fitness": lambda spark, args: WeeklyFitness(
        spark, args.output, args.max_delay_hours
    ),
    "overload-alerts": lambda spark, args: OverloadAlerts(
        spark, args.output, load_table(spark, args.data, "accounts")
    ),
    "offer-audit": lambda spark, args: OfferAudit(
        spark, args.output, load_table(spark, args.data, "eligibility")
    ),
}


def _parse_baseline(text: str) -> Fraction | str:
    return Fraction(text) if text.replace(".", "", 1).isdecimal() else text


_ARGUMENTS = {
    "csv": {"help": "a CSV file or a folder of them"},
    "data": {"help": "the folder of input tables"},
    "output": {"help": "the folder that holds the output's versions"},
    "stored": {"nargs": "+", "help": "stored four-column schedules, read as one"},
    "--baseline": {
        "type": _parse_baseline,
        "required": True,
        "help": "a score or a schedule's path",
    },
    "--today": {"type": date.fromisoformat, "required": True},
    "feed": {"help": "the folder in which Parquet files arrive"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": list(_STREAM_JOBS)},
    "customerid": {"type": int},
    "--output": {"help": "also store the result as a new version in this folder"},
    "--plain-seed": {"type": int, "default": PLAIN_SEED},
    "--roulette-seed": {"type": int, "default": ROULETTE_SEED},
    "--multiline": {
        "action": "store_true",
        "help": "quoted values may hold line breaks",
    },
    "--batches": {"type": int, "default": maintenance.MERGE_BATCHES},
    "--cut": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "when new edits begin",
    },
    "--files-per-batch": {"type": int, "default": 100},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--max-delay-hours": {
        "type": lambda text: timedelta(hours=float(text)),
        "default": MAX_DELAY,
    },
    "--show": {"type": int, "default": 20, "help": "how many result rows to print"},
}


def _schedule(spark: SparkSession, args: Args) -> DataFrame:
    """Build and save a schedule from an eligibility CSV."""
    seeds = args.plain_seed, args.roulette_seed
    return scheduling.schedule_delivery(
        spark, args.csv, args.output, *seeds, args.multiline
    )


def _run_score(spark: SparkSession, args: Args) -> DataFrame:
    """Build a schedule from an eligibility CSV and print its mean fitness."""
    seeds = args.plain_seed, args.roulette_seed
    return scheduling.score_delivery(spark, args.csv, *seeds, args.multiline)


def _run_score_stored(spark: SparkSession, args: Args) -> DataFrame:
    """Score a stored schedule and validate its reported fitness."""
    return grading.score_stored_schedules(spark, args.stored)


def _run_grade(spark: SparkSession, args: Args) -> DataFrame:
    """Grade a stored schedule against a baseline."""
    return grading.grade_stored_schedules(spark, args.stored, args.baseline)


def _run_catch_up(spark: SparkSession, args: Args) -> DataFrame:
    """Reschedule the rest of the week, accounting for offers already made."""
    return _store_if_requested(
        catch_up_schedule(spark, args.data, args.today), args.output
    )


def _run_validate(spark: SparkSession, args: Args) -> DataFrame:
    """Save the valid rows of an eligibility CSV and quarantine the rest."""
    raw_df = read_eligibility(spark, args.csv, args.multiline)
    return cleaning.validate_delivery(raw_df, args.output).groupBy("verdict").count()


def _run_read_files(spark: SparkSession, args: Args) -> DataFrame:
    """Read a directory of branch files, resolving columns from each file's header."""
    return _store_if_requested(read_files(spark, args.csv), args.output)


def _run_lookup(spark: SparkSession, args: Args) -> DataFrame:
    """List the eligible products for one customer."""
    return _store_if_requested(
        customer_lookup(spark, args.data, args.customerid), args.output
    )


def _run_consolidate(spark: SparkSession, args: Args) -> DataFrame:
    """Consolidate eligibility to one row per customer and product and save it."""
    return cleaning.store_consolidated(
        load_table(spark, args.data, "eligibility"), args.output
    )


def _run_merge(spark: SparkSession, args: Args) -> DataFrame:
    """Merge the change feed into a stored eligibility table."""
    eligibility_df, changes_df = load_tables(
        spark, args.data, "eligibility", "eligibility_changes"
    )
    return maintenance.merge_changes(
        eligibility_df, changes_df, args.output, args.batches
    )


def _run_history(spark: SparkSession, args: Args) -> DataFrame:
    """Apply the change feed to a stored eligibility history table."""
    eligibility_df, changes_df = load_tables(
        spark, args.data, "eligibility", "eligibility_changes"
    )
    return history.update_history(eligibility_df, changes_df, args.output, args.batches)


def _run_reschedule(spark: SparkSession, args: Args) -> DataFrame:
    """Update a stored schedule for customers with new eligibility changes."""
    eligibility_df, changes_df = load_tables(
        spark, args.data, "eligibility", "eligibility_changes"
    )
    return maintenance.reschedule_since(
        eligibility_df, changes_df, args.cut, args.output
    )


def _run_publish(spark: SparkSession, args: Args) -> DataFrame:
    """Publish the existing schedule as CSV visit lists partitioned by day and district."""
    schedule_df, accounts_df = load_tables(
        spark, args.data, "incumbent_schedule", "accounts"
    )
    return publishing.publish_visit_lists(schedule_df, accounts_df, args.output)


def _run_stream(spark: SparkSession, args: Args) -> DataFrame:
    """Start or resume a streaming job; without --every, process available data and stop."""
    job = _STREAM_JOBS[args.job](spark, args)
    stream = read_feed(spark, args.feed, job.feed_table, args.files_per_batch)
    if not args.every:
        return job.catch_up(stream)
    job.start(stream, processingTime=args.every)
    spark.streams.awaitAnyTermination()
    return job.result()


def _run_query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a named query on the input tables."""
    return _store_if_requested(QUERIES[args.name](spark, args.data), args.output)


_COMMANDS = {
    "schedule": (_schedule, "csv output --plain-seed --roulette-seed --multiline"),
    "score": (_run_score, "csv --plain-seed --roulette-seed --multiline"),
    "score-stored": (_run_score_stored, "stored"),
    "grade": (_run_grade, "stored --baseline"),
    "catch-up": (_run_catch_up, "data --today --output"),
    "validate": (_run_validate, "csv output --multiline"),
    "read-files": (_run_read_files, "csv --output"),
    "lookup": (_run_lookup, "data customerid --output"),
    "consolidate": (_run_consolidate, "data output"),
    "merge": (_run_merge, "data output --batches"),
    "history": (_run_history, "data output --batches"),
    "reschedule": (_run_reschedule, "data output --cut"),
    "publish": (_run_publish, "data output"),
    "stream": (
        _run_stream,
        "job feed data output --files-per-batch --every --max-delay-hours",
    ),
    "query": (_run_query, "name data --output"),
}


def _store_if_requested(df: DataFrame, output_dir: str | None) -> DataFrame:
    return VersionStore(df.sparkSession, output_dir).store(df) if output_dir else df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="visitplan", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for argument in [*arguments.split(), "--show"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("visitplan").setLevel(logging.INFO)
    try:
        args.run(get_spark_session(), args).show(args.show, truncate=60)
    except (FileNotFoundError, MissingColumnError) as error:
        print(f"visitplan: {error}", file=sys.stderr)
        return 1
    return 0
