"""Comparison of the scheduling methods."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.operators.comparison import grade_scores
from visitplan.operators.eligibility import filter_schedulable_rows
from visitplan.operators.fitness import day_load_aggregates
from visitplan.operators.heuristic import REPLAYABLE_HEURISTIC, RouletteCondition
from visitplan.operators.profile import with_day_counts
from visitplan.solvers.bounds import customer_bounds
from visitplan.solvers.classes import init_pairs
from visitplan.solvers.greedy import greedy_weeks


def compare_methods(eligibility: DataFrame, incumbent: DataFrame) -> DataFrame:
    """Score two random and two load-aware methods, and grade each against the incumbent.

    The load-aware scores are computed from counts alone, without assigning days to products.
    """
    pairs = init_pairs(eligibility)
    sampled_fitness = (
        with_day_counts(pairs.route(filter_schedulable_rows(eligibility)))
        .map(_sample_fitness)
        .union()
    )
    solver_fitness = greedy_weeks(pairs.map(customer_bounds).union()).selectExpr(
        "fitness AS greedy", "best_fitness AS optimal"
    )
    return grade_scores(
        _aggregate_scores(sampled_fitness).union(_aggregate_scores(solver_fitness)),
        incumbent,
    )


def _sample_fitness(profiled: DataFrame) -> DataFrame:
    plain_draw = replace(REPLAYABLE_HEURISTIC, roulette=RouletteCondition.NONE).pick(
        profiled
    )
    both_draws = REPLAYABLE_HEURISTIC.pick(
        plain_draw.withColumnRenamed("day_id", "plain_day")
    )
    customers = both_draws.groupBy("customerid").agg(
        F.greatest(*day_load_aggregates("day_id").values()).alias("scarcity_draw"),
        F.greatest(*day_load_aggregates("plain_day").values()).alias("plain_draw"),
    )
    return customers.drop("customerid")


def _aggregate_scores(fitness: DataFrame) -> DataFrame:
    """Return one row of score totals per fitness column, even if the input is empty."""
    method_structs = ", ".join(
        f"named_struct('method', '{method}', 'customers', count(*), 'points', sum({method}))"
        for method in fitness.columns
    )
    return fitness.agg(F.expr(f"array({method_structs}) AS methods")).select(
        F.inline("methods")
    )
