"""Run the scheduling heuristic with multiple seeds.

Rows are replicated per run only within a task, just before aggregation, so the shuffle does not
grow with the number of runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitplan.cluster.skew import Split, split_by_skew
from visitplan.operators.eligibility import PAIR_KEY
from visitplan.operators.fitness import customer_fitness, with_day_name
from visitplan.operators.heuristic import REPLAYABLE_HEURISTIC, HeuristicConfig
from visitplan.operators.profile import with_day_counts

# Per-run offset added to both seeds.
_SEED_OFFSET = "100 * run"


def seed_sensitivity(
    eligibility: DataFrame,
    runs: int = 10,
    heuristic: HeuristicConfig = REPLAYABLE_HEURISTIC,
) -> DataFrame:
    """Score each run and count the customers with better or worse fitness than in run 0."""
    first_fitness = F.first("fitness").over(
        Window.partitionBy("customerid").orderBy("run")
    )
    return (
        _fitness_by_run(
            with_day_counts(split_by_skew(eligibility, "customerid")), runs, heuristic
        )
        .map(lambda df: df.withColumn("first_fitness", first_fitness))
        .union()
        .groupBy("run")
        .agg(
            F.avg("fitness").alias("overall_performance"),
            F.max("fitness").alias("worst_fitness"),
            F.expr("count_if(fitness < first_fitness) AS better"),
            F.expr("count_if(fitness > first_fitness) AS worse"),
        )
    )


def best_of_draws(
    eligibility: DataFrame,
    runs: int = 10,
    heuristic: HeuristicConfig = REPLAYABLE_HEURISTIC,
) -> DataFrame:
    """Return each customer's best schedule and its ``run``, breaking ties by earliest run."""

    def find_best_run(run_fitness: DataFrame) -> DataFrame:
        best = F.min(F.struct("fitness", "run")).alias("best")
        return (
            run_fitness.groupBy("customerid").agg(best).select("customerid", "best.*")
        )

    profiled = with_day_counts(split_by_skew(eligibility, "customerid"))
    with_best_run = profiled.join(
        _fitness_by_run(profiled, runs, heuristic).map(find_best_run)
    ).union()
    return with_day_name(heuristic.pick(with_best_run, _SEED_OFFSET)).select(
        *PAIR_KEY, "day", "fitness", "run"
    )


def _fitness_by_run(profiled: Split, runs: int, heuristic: HeuristicConfig) -> Split:
    if runs < 1:
        raise ValueError("At least one run is needed")

    def score_runs(df: DataFrame) -> DataFrame:
        replicated = df.withColumn("run", F.expr(f"explode(sequence(0, {runs - 1}))"))
        return customer_fitness(
            heuristic.pick(replicated, _SEED_OFFSET), ["customerid", "run"]
        )

    return profiled.map(score_runs)
