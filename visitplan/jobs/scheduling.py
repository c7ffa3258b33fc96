"""The main job: build or score a schedule from an eligibility CSV delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize, scratch_scope
from visitplan.cluster.skew import Split, split_by_skew
from visitplan.functions.days import day_mask_from_flags
from visitplan.functions.draws import PLAIN_SEED, ROULETTE_SEED
from visitplan.operators.eligibility import (
    PAIR_KEY,
    filter_schedulable_rows,
    cast_eligibility,
    typed_columns,
)
from visitplan.operators.fitness import finalise_schedule, overall_performance
from visitplan.operators.heuristic import (
    REPLAYABLE_HEURISTIC,
    HeuristicConfig,
    assign_days,
)
from visitplan.sources.branch_files import parse_files
from visitplan.sources.delivery import read_eligibility
from visitplan.sources.versions import VersionStore


def schedule_delivery(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    plain_seed: int = PLAIN_SEED,
    roulette_seed: int = ROULETTE_SEED,
    multiline: bool = False,
) -> DataFrame:
    """Schedule a delivery, publish it as the new version of ``output_path`` and return it."""
    with scratch_scope():
        assigned = _read_and_assign_days(
            spark, input_path, HeuristicConfig(plain_seed, roulette_seed), multiline
        )
        return VersionStore(spark, output_path).store(finalise_schedule(assigned))


def read_schedule(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest schedule committed by `schedule_delivery`."""
    return spark.read.parquet(VersionStore(spark, output_path).latest())


def score_delivery(
    spark: SparkSession,
    input_path: str,
    plain_seed: int = PLAIN_SEED,
    roulette_seed: int = ROULETTE_SEED,
    multiline: bool = False,
) -> DataFrame:
    """Return the customer count, offer count and mean fitness for a `schedule_delivery` dry run."""
    assigned = _read_and_assign_days(
        spark, input_path, HeuristicConfig(plain_seed, roulette_seed), multiline
    )
    return overall_performance(assigned.union()).drop("ignored_rows")


def schedule_branch_files(files: DataFrame) -> DataFrame:
    """Build a replayable schedule from each customer's latest branch file.

    Ties on delivery time go to the file name that sorts last. Malformed lines are ignored.
    """
    lines = (
        parse_files(files, "delivered_at")
        .filter("well_formed")
        .withColumns(typed_columns())
    )
    file_key = F.struct("delivered_at", "file_name").alias("file")
    rows = materialize(
        lines.select(*PAIR_KEY, day_mask_from_flags().alias("days"), file_key)
    )
    latest_rows = (
        split_by_skew(rows.filter("customerid IS NOT NULL"), "customerid")
        .with_totals({"newest": F.max("file")})
        .map(lambda df: df.filter("file = newest AND days > 0"))
    )
    return finalise_schedule(assign_days(latest_rows, REPLAYABLE_HEURISTIC))


def _read_and_assign_days(
    spark: SparkSession, path: str, config: HeuristicConfig, multiline: bool
) -> Split:
    # The rows are scanned more than once, so materialize them in columnar form to avoid reparsing.
    rows = materialize(
        filter_schedulable_rows(
            cast_eligibility(read_eligibility(spark, path, multiline))
        )
    )
    return assign_days(split_by_skew(rows, "customerid"), config)
