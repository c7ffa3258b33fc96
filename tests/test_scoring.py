"""Example-based tests for fitness scores, weekly grids, audits and grades."""

from collections import Counter

import pytest

from tests.support import (
    ASSIGNMENT_SCHEMA,
    collect_multiset,
    make_eligibility_df,
    table,
)
from visitplan.functions.grades import grade
from visitplan.operators import fitness, grids
from visitplan.operators.audit import audit_schedule
from visitplan.operators.comparison import grade_scores
from visitplan.plans.optimisation import optimal_schedule
from visitplan.sources.tables import load_table

VALID_DAYS = {1: {"tea": [2, 4], "jam": [1, 4], "oil": [2, 3], "rye": [5]}}
FIRST_WEEK = [(1, "tea", 2), (1, "jam", 1), (1, "oil", 2), (1, "rye", 5)]
SECOND_WEEK = [(2, "9", 6), (2, "10", 6), (2, "9", 6), (2, "tea", 1), (2, "jam", 3)]


def test_score_counts_each_customer_once(spark):
    rows = [
        *FIRST_WEEK,
        *SECOND_WEEK,
        (None, "tea", 1),
        (3, "tea", 7),
        (3, "tea", None),
    ]
    score = fitness.overall_performance(table(spark, ASSIGNMENT_SCHEMA, rows)).first()
    assert tuple(score) == (2, 9, 3, 2.5)


def test_grid_sorts_products_lexicographically(spark, either_route, monkeypatch):
    monkeypatch.setattr(grids, "PAGE_SIZE", 2)
    assert set(
        collect_multiset(
            grids.weekly_grid(table(spark, ASSIGNMENT_SCHEMA, FIRST_WEEK + SECOND_WEEK))
        )
    ) == {
        (1, "jam", "oil, tea", "-", "-", "rye", "-", 2),
        (2, "tea", "-", "jam", "-", "-", "10, 9, 9", 3),
    }


def test_schedule_round_trips_through_grid(spark):
    assignments_df = table(spark, ASSIGNMENT_SCHEMA, FIRST_WEEK + SECOND_WEEK)
    for grid_df in (
        grids.weekly_grid(assignments_df),
        grids.weekly_grid_pages(assignments_df, page_size=2),
    ):
        assert collect_multiset(grids.grids_to_schedule(grid_df)) == collect_multiset(
            fitness.attach_fitness(assignments_df)
        )


@pytest.mark.parametrize(
    ("rows", "breaches"),
    [
        (FIRST_WEEK, []),
        (FIRST_WEEK[1:], [(1, "tea", "missing", 0)]),
        ([*FIRST_WEEK, (1, "jam", 4)], [(1, "jam", "duplicate", 2)]),
        ([*FIRST_WEEK[:3], (1, "rye", 1)], [(1, "rye", "invalid_day", 1)]),
        ([*FIRST_WEEK, (1, "gin", 1)], [(1, "gin", "not_eligible", 1)]),
        (
            [*FIRST_WEEK, (1, "jam", 7)],
            [(1, "jam", "duplicate", 2), (1, "jam", "invalid_day", 2)],
        ),
    ],
)
def test_audit_reports_each_violation(spark, rows, breaches):
    violations_df = audit_schedule(
        table(spark, ASSIGNMENT_SCHEMA, rows), make_eligibility_df(spark, VALID_DAYS)
    )
    assert collect_multiset(violations_df) == Counter(breaches)


def test_optimal_schedule_passes_audit(spark, odd_dir):
    schedule_df = fitness.with_day_id(optimal_schedule(spark, odd_dir), "day")
    assert audit_schedule(
        schedule_df, load_table(spark, odd_dir, "eligibility")
    ).isEmpty()


def test_grades_at_band_boundaries(spark):
    expected = {
        -2: 100,
        0: 100,
        1: 95,
        9: 95,
        10: 90,
        20: 85,
        40: 80,
        60: 70,
        79: 70,
        80: 60,
    }
    gaps_df = table(spark, "halves int", [(gap,) for gap in expected])
    assert dict(gaps_df.select("halves", grade("halves", "2")).collect()) == expected


def test_grading_is_exact_beyond_double_precision(spark):
    num_customers = 10**17
    totals_df = table(
        spark,
        "customers bigint, points bigint",
        [(num_customers, 7 * num_customers - 1)],
    )
    result = grade_scores(
        totals_df, table(spark, ASSIGNMENT_SCHEMA, FIRST_WEEK)
    ).first()
    assert (result.gap, result.grade) == (5.0, 95)
