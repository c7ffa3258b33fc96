"""Test scheduling from CSV input, and the grid, score and grade of stored schedules."""

from collections import Counter
from fractions import Fraction

import pytest

from tests.odd_tables import HEADER
from tests.support import collect_multiset, table
from visitplan.jobs.grading import grade_stored_schedules, score_stored_schedules
from visitplan.operators.eligibility import filter_schedulable_rows, cast_eligibility
from visitplan.operators.fitness import SCHEDULE_SCHEMA, daily_load, with_day_id
from visitplan.operators.grids import weekly_grid
from visitplan.operators.heuristic import REPLAYABLE_HEURISTIC, build_schedule
from visitplan.sources.delivery import MissingColumnError, read_eligibility

# Worked example: one customer's eligibility, and two customers' weekly schedules with their fitness.
ELIGIBILITY = [
    "505,A,0,1,0,1,0,0",
    "505,B,1,0,0,1,0,0",
    "505,C,0,1,1,0,0,0",
    "505,D,0,0,0,0,1,0",
]
GRID = [
    (505, "B", "A, C", "-", "-", "D", "-", 2),
    (6780, "A", "P", "J", "E", "B, K, Y", "-", 3),
]
SCHEDULE = [
    (customer, product, day, fitness)
    for customer, *cells, fitness in GRID
    for day, cell in zip(
        ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"], cells
    )
    for product in cell.split(", ")
    if cell != "-"
]


@pytest.fixture
def store(spark, tmp_path):
    def write_parquet(name, rows, schema=SCHEDULE_SCHEMA):
        table(spark, schema, rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


def test_example_input_produces_published_assignments(spark, tmp_path):
    (tmp_path / "in.csv").write_text("\n".join([HEADER, *ELIGIBILITY]))
    schedulable_df = filter_schedulable_rows(
        cast_eligibility(read_eligibility(spark, str(tmp_path)))
    )
    assignments = {"A": "Tuesday", "B": "Thursday", "C": "Wednesday", "D": "Friday"}
    expected = Counter((505, *assignment, 1) for assignment in assignments.items())
    assert (
        collect_multiset(build_schedule(schedulable_df, REPLAYABLE_HEURISTIC))
        == expected
    )


def test_example_schedule_produces_expected_grid_and_score(spark, store):
    path = store("schedule", SCHEDULE)
    assignments_df = with_day_id(spark.read.parquet(path).drop("fitness"), "day")
    assert collect_multiset(weekly_grid(assignments_df)) == Counter(GRID)
    assert daily_load(assignments_df).count() == 8
    assert tuple(score_stored_schedules(spark, [path]).first()) == (11, 2, 2.5, 2.5, 0)


def test_reported_fitness_is_scored_validated_and_graded(spark, store):
    extra_rows = [(505, None, "Tuesday", 1), (None, "A", "Monday", 9)]
    paths = [store("schedule", SCHEDULE), store("more", extra_rows)]
    expected_metrics = (13, 2, 2.0, 3.0, 1)
    assert tuple(grade_stored_schedules(spark, paths, paths[0]).first()) == (
        *expected_metrics,
        2.5,
        -0.5,
        100,
    )
    assert tuple(grade_stored_schedules(spark, paths, Fraction("1.5")).first()) == (
        *expected_metrics,
        1.5,
        0.5,
        95,
    )


def test_error_identifies_missing_path_or_column(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        score_stored_schedules(spark, [str(tmp_path / "nowhere")])
    with pytest.raises(MissingColumnError, match="lacks: fitness"):
        score_stored_schedules(spark, [store("plain", [], "incumbent_schedule")])
