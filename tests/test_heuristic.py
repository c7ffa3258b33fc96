"""Test the randomised heuristic: worked examples, exact arithmetic and selection probabilities."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY_ID_BY_NAME,
    collect_multiset,
    make_eligibility_df,
    table,
    collect_validated_schedules,
)
from visitplan.cluster.skew import split_by_skew
from visitplan.functions import draws
from visitplan.operators import heuristic, profile
from visitplan.operators.eligibility import filter_schedulable_rows
from visitplan.operators.heuristic import (
    REPLAYABLE_HEURISTIC,
    HeuristicConfig,
    RouletteCondition,
)

BRANCH_COVERAGE_CUSTOMERS = {
    1: {"10": [1, 2, 3], "11": [1, 2], "12": [1], "13": []},
    2: {"10": [5], "11": [5]},
    3: {"10": [1, 2, 3, 4, 5, 6]},
    4: {"10": []},
    -5: {"10": [2, 6], "11": [2], "12": [2]},
}
# Day counts are 4, 2, 1 and 3 out of 10, so days 1, 2, 4 and 6 have weights 6, 8, 9 and 7.
PRODUCTS = {"all": [1, 2, 4, 6], "three": [1, 2, 6], "two": [1, 6], "one": [1]}
IDENTICAL_CUSTOMERS = dict.fromkeys(range(6_000), PRODUCTS)


def make_schedulable_df(spark, customers):
    return filter_schedulable_rows(make_eligibility_df(spark, customers))


def assert_within_binomial_tolerance(count, trials, probability):
    assert abs(count - trials * probability) <= 4 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_day_profile_matches_worked_example(spark):
    schedulable_df = make_schedulable_df(
        spark, {1: {"tea": [2, 4], "jam": [1, 4], "oil": [2, 3], "rye": [5]}}
    )
    days = profile.customer_day_profile(schedulable_df).orderBy("day_id").collect()
    assert [day.available for day in days] == [1, 2, 1, 2, 1]
    assert [day.weight for day in days] == [n / 28 for n in (6, 5, 6, 5, 6)]
    assert [day.threshold for day in days] == [n / 28 for n in (6, 11, 17, 22, 28)]


def test_replayable_schedule_is_correct_for_every_branch(spark, either_route):
    schedule_df = heuristic.build_schedule(
        make_schedulable_df(spark, BRANCH_COVERAGE_CUSTOMERS), REPLAYABLE_HEURISTIC
    )
    expected = [(1, product, "Monday", 3) for product in ("10", "11", "12")]
    expected += [(-5, product, "Tuesday", 3) for product in ("10", "11", "12")]
    expected += [
        (2, "10", "Friday", 2),
        (2, "11", "Friday", 2),
        (3, "10", "Thursday", 1),
    ]
    assert collect_multiset(schedule_df) == Counter(expected)


@pytest.mark.parametrize(
    ("fraction", "day"), [(0.0, 1), (0.2499, 1), (0.25, 2), (1 - 2**-32, 3)]
)
def test_roulette_requires_threshold_strictly_above_draw(spark, fraction, day):
    skew_split = split_by_skew(
        make_schedulable_df(spark, {1: BRANCH_COVERAGE_CUSTOMERS[1]}), "customerid"
    )
    draw = draws.fraction_to_draw(F.lit(fraction))
    assignments_df = heuristic.roulette_pick(
        profile.with_day_counts(skew_split).union(), draw
    )
    assert assignments_df.filter("product = '10'").first().day_id == day


@pytest.mark.parametrize(
    ("fraction", "day"), [(0.2499, 1), (0.25, 3), (0.7499, 3), (0.75, 6)]
)
def test_random_pick_rounds_half_up(spark, fraction, day):
    draw = draws.fraction_to_draw(F.lit(fraction))
    assert (
        heuristic.random_pick(make_schedulable_df(spark, {1: {"a": [1, 3, 6]}}), draw)
        .first()
        .day_id
        == day
    )


def test_roulette_arithmetic_is_exact_for_large_customers(spark):
    spans = [1, 28, 2**31 - 1, 2**31, 2**40 + 12_345, 2**62 - 1]
    cases = [
        (span, draw)
        for span in spans
        for draw in (0, 1, 2**31, 3_141_592_653, 2**32 - 1)
    ]
    scaled_df = table(spark, "span bigint, draw bigint", cases).withColumn(
        "point", draws.scale_draw("span", "draw")
    )
    assert all(
        point == span * draw // 2**32 for span, draw, point in scaled_df.collect()
    )


@pytest.mark.parametrize(
    ("variant", "odds"),
    [
        (HeuristicConfig(), {"all": [6, 8, 9, 7], "three": [1, 2, 1], "two": [1, 1]}),
        (
            HeuristicConfig(uniform=True),
            {"all": [6, 8, 9, 7], "three": [1, 1, 1], "two": [1, 1]},
        ),
        (
            HeuristicConfig(roulette=RouletteCondition.NONE),
            {"all": [1, 2, 2, 1], "three": [1, 2, 1]},
        ),
        (
            HeuristicConfig(roulette=RouletteCondition.ALL),
            {"three": [6, 8, 7], "two": [6, 7]},
        ),
    ],
    ids=["standard", "uniform", "unweighted", "fully weighted"],
)
def test_selected_days_follow_expected_distribution(spark, variant, odds):
    schedules = collect_validated_schedules(
        heuristic.build_schedule(
            make_schedulable_df(spark, IDENTICAL_CUSTOMERS), variant
        ),
        IDENTICAL_CUSTOMERS,
    )
    assignment_counts = Counter(
        (row.product, DAY_ID_BY_NAME[row.day])
        for rows in schedules.values()
        for row in rows
    )
    for product, weights in odds.items():
        for day, weight in zip(PRODUCTS[product], weights):
            assert_within_binomial_tolerance(
                assignment_counts[product, day],
                len(IDENTICAL_CUSTOMERS),
                weight / sum(weights),
            )


def test_selection_trace_matches_schedule(spark):
    schedulable_df = make_schedulable_df(spark, IDENTICAL_CUSTOMERS)
    trace = heuristic.selection_trace(schedulable_df).collect()
    branches = {"all": "roulette", "three": "plain", "two": "plain", "one": "single"}
    for row in trace:
        days = PRODUCTS[row.product]
        assert row.branch == branches[row.product]
        assert row.plain_day == days[math.floor(row.plain_draw * (len(days) - 1) + 0.5)]
        roulette_index = sum(row.dice * 30 >= threshold for threshold in (6, 14, 23))
        assert row.day_id == (
            days[roulette_index] if row.branch == "roulette" else row.plain_day
        )

    scheduled_days = {
        (c, p): DAY_ID_BY_NAME[day]
        for c, p, day, _ in heuristic.build_schedule(schedulable_df).collect()
    }
    assert {
        (row.customerid, row.product): row.day_id for row in trace
    } == scheduled_days
    joint_histogram = Counter(
        (int(row.plain_draw * 5), int(row.dice * 5)) for row in trace
    )
    assert len(joint_histogram) == 25
    for count in joint_histogram.values():
        assert_within_binomial_tolerance(count, len(trace), 1 / 25)
