"""Queries that build schedules with the randomised heuristic and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.cluster.scratch import create_scratch_folder
from visitplan.cluster.skew import Split, split_by_skew
from visitplan.functions.draws import PLAIN_SEED, ROULETTE_SEED, replayable_draw
from visitplan.jobs import scheduling
from visitplan.operators import heuristic, trials
from visitplan.operators.eligibility import PAIR_KEY, pairs_from_shipments
from visitplan.operators.fitness import CUSTOMER_KEY, finalise_schedule
from visitplan.operators.heuristic import (
    REPLAYABLE_HEURISTIC,
    HeuristicConfig,
    RouletteCondition,
)
from visitplan.operators.profile import with_day_counts
from visitplan.plans.common_sql import (
    TYPED_CTE,
    SCHEDULABLE_CTE,
    fitness_summary_sql,
    number,
    build_picks_cte,
    with_fitness,
)
from visitplan.plans.inputs import load_schedulable_rows
from visitplan.plans.preparation import READ_ELIGIBILITY_FILES_SQL
from visitplan.sources.delivery import stage_delivery
from visitplan.sources.tables import load_table, load_tables

_PICKS = f"WITH {SCHEDULABLE_CTE}, {build_picks_cte()} SELECT customerid, product"


def build_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job: read the latest delivery as CSV, then build and write the schedule."""
    path, multiline = stage_delivery(load_table(spark, data_dir, "eligibility_raw"))
    output_path = create_scratch_folder(spark, "schedule")
    return scheduling.schedule_delivery(spark, path, output_path, multiline=multiline)


def score_built_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule the latest delivery and return the mean customer fitness."""
    path, multiline = stage_delivery(load_table(spark, data_dir, "eligibility_raw"))
    return scheduling.score_delivery(spark, path, multiline=multiline)


def selection_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selection rule, both random draws and the selected day for each product."""
    return heuristic.selection_trace(load_schedulable_rows(spark, data_dir))


def unweighted_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule every product with the unweighted draw, as a baseline for weighted selection."""
    return heuristic.build_schedule(
        load_schedulable_rows(spark, data_dir),
        HeuristicConfig(roulette=RouletteCondition.NONE),
    )


def uniform_fallback_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a schedule using roulette selection where it applies and uniform sampling otherwise."""
    return heuristic.build_schedule(
        load_schedulable_rows(spark, data_dir), HeuristicConfig(uniform=True)
    )


def fully_weighted_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule every product by roulette selection over its valid days."""
    return heuristic.build_schedule(
        load_schedulable_rows(spark, data_dir),
        HeuristicConfig(roulette=RouletteCondition.ALL),
    )


def random_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a day for each product using the reproducible unweighted draw."""
    draw = replayable_draw(F.lit(PLAIN_SEED))
    return heuristic.random_pick(load_schedulable_rows(spark, data_dir), draw).select(
        *PAIR_KEY, "day_id"
    )


RANDOM_PICK_SQL = f"{_PICKS}, plain_day AS day_id FROM picks"


def roulette_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reproducible roulette selection to each product that is valid on all active days."""
    day_counts_df = with_day_counts(
        split_by_skew(load_schedulable_rows(spark, data_dir), "customerid")
    ).union()
    flexible_df = day_counts_df.filter(RouletteCondition.FULLY_FLEXIBLE.value)
    draw = replayable_draw(F.lit(ROULETTE_SEED))
    return heuristic.roulette_pick(flexible_df, draw).select(*PAIR_KEY, "day_id")


ROULETTE_PICK_SQL = f"{_PICKS}, day_id FROM picks WHERE spins"


def assign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a day ID to each product using the reproducible heuristic."""
    skew_split = split_by_skew(load_schedulable_rows(spark, data_dir), "customerid")
    return heuristic.assign_days(skew_split, REPLAYABLE_HEURISTIC).union()


ASSIGN_DAYS_SQL = f"{_PICKS}, day_id FROM picks"


def replay_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a schedule with reproducible draws so other systems can verify each assignment."""
    return heuristic.build_schedule(
        load_schedulable_rows(spark, data_dir), REPLAYABLE_HEURISTIC
    )


REPLAY_SCHEDULE_SQL = f"{_PICKS}, day, fitness FROM {with_fitness('picks')}"


def schedule_from_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reproducible schedule of product groups, deriving valid days from past shipments."""
    pairs = pairs_from_shipments(*load_tables(spark, data_dir, "orders", "lineitem"))
    # Each customer has at most ten product groups, so there are no skewed keys.
    return finalise_schedule(
        heuristic.assign_days(Split(CUSTOMER_KEY, pairs), REPLAYABLE_HEURISTIC)
    )


SCHEDULE_FROM_ORDER_HISTORY_SQL = f"""
    WITH used AS (
        SELECT o_custkey AS customerid, right(l_partkey::TEXT, 1) AS product,
               list_sort(list(DISTINCT isodow(l_shipdate)::INT)) AS valid
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey
        WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isodow(l_shipdate) < 7
        GROUP BY ALL),
    {build_picks_cte()}
    SELECT customerid, product, day, fitness FROM {with_fitness("picks")}"""


def schedule_from_branch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reproducible schedule from the latest branch file for each customer."""
    return scheduling.schedule_branch_files(
        load_table(spark, data_dir, "eligibility_files")
    )


SCHEDULE_FROM_BRANCH_FILES_SQL = f"""
    WITH eligibility_raw AS (
        FROM ({READ_ELIGIBILITY_FILES_SQL}) JOIN eligibility_files USING (file_name)
        WHERE well_formed QUALIFY rank() OVER (
            PARTITION BY {number("customerid", "BIGINT")}
            ORDER BY delivered_at DESC, file_name DESC) = 1),
    {TYPED_CTE}, eligibility AS (FROM typed)
    FROM ({REPLAY_SCHEDULE_SQL})"""


def best_of_draws(spark: SparkSession, data_dir: str, runs: int = 10) -> DataFrame:
    """Return each customer's best weekly schedule across several reproducible runs."""
    return trials.best_of_draws(load_schedulable_rows(spark, data_dir), runs)


BEST_OF_DRAWS_SQL = f"""
    WITH {SCHEDULABLE_CTE}, {build_picks_cte(runs=10)}
    SELECT customerid, product, day, fitness, run FROM {with_fitness("picks", "customerid, run")}
    QUALIFY rank() OVER (PARTITION BY customerid ORDER BY fitness, run) = 1"""


def seed_sensitivity(spark: SparkSession, data_dir: str, runs: int = 10) -> DataFrame:
    """Score the reproducible heuristic across several seed pairs."""
    return trials.seed_sensitivity(load_schedulable_rows(spark, data_dir), runs)


SEED_SENSITIVITY_SQL = f"""
    WITH {SCHEDULABLE_CTE}, {build_picks_cte(runs=10)},
    scored AS (
        SELECT *, first(fitness) OVER (PARTITION BY customerid ORDER BY run) AS first_fitness
        FROM {fitness_summary_sql("picks", "customerid, run")})
    SELECT run, avg(fitness) AS overall_performance, max(fitness) AS worst_fitness,
           count(*) FILTER (fitness < first_fitness) AS better,
           count(*) FILTER (fitness > first_fitness) AS worse
    FROM scored GROUP BY run"""
