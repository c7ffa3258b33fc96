"""Tests against a small hand-computed example covering each tie-breaking and null-handling rule."""

import hashlib
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import accumulate

import pytest

from tests import odd_tables
from tests.support import collect_multiset, busiest, to_day_flags
from visitplan.functions.days import DAY_NAMES
from visitplan.plans.catalog import QUERIES

WEEK_1 = date(2024, 3, 4)
WEEK_2 = date(2024, 3, 11)


def timestamp_at(hours):
    return datetime(2024, 3, 4) + timedelta(hours=hours)


USED_ROWS = {
    1: [("a", [1]), ("a", [2]), ("b", [1]), ("c", [1, 2, 3]), (None, [3])],
    2: [("a", [5]), ("a", [5])],
    3: [("a", [1]), ("b", [1]), ("c", [1, 2, 3])],
}
SHARED_ASSIGNMENTS = [
    (1, "a", 2),
    (1, "b", 1),
    (1, "c", 3),
    (2, "a", 5),
    (3, "a", 1),
    (3, "b", 1),
]
TABLES = {
    "eligibility": [
        *(
            (customer_id, product, *to_day_flags(days))
            for customer_id, rows in USED_ROWS.items()
            for product, days in rows
        ),
        (1, "z", -1, None, 0, 0, 0, 0),
        (None, "a", 0, 0, 0, 2, 0, 9),
    ],
    "eligibility_raw": [
        (" 1 ", " a ", "1", "1.0"),
        ("1.0", "b", "0", "1"),
        ("2", "a", "0", "0", "0", "0", "x"),
        ("3", "a", "1"),
        ("3", "A", "1"),
        ("3", "b", "2"),
        ("3", "c", "1", "1", "1"),
        ("x", "a", "1"),
    ],
    "incumbent_schedule": [
        (1, "a", " monday "),
        (1, "a", "TUESDAY"),
        (1, "b", "Monday"),
        (1, None, "Tuesday"),
        (1, "c", "Wed"),
        (2, "a", None),
        (3, "a", "Monday"),
        *[(4, "x", "Saturday")] * 2,
        (5, "x", "Friday"),
        (None, "a", "Monday"),
    ],
    "candidate_schedules": [
        *(
            ("b", *assignment)
            for assignment in [*SHARED_ASSIGNMENTS, (2, None, 5), (3, "c", 1)]
        ),
        *(
            ("B", *assignment)
            for assignment in [*SHARED_ASSIGNMENTS, (2, "a", 5), (3, "c", 2)]
        ),
        ("c", 1, "a", 7),
        ("c", None, "a", 1),
        ("d", 1, "a", None),
    ],
    "accounts": [
        (1, "One", "North", 7, "shop", 1),
        (2, "Two", "North", 7, None, -1),
        (3, "Three", None, 7, "shop", 0),
    ],
    "eligibility_changes": [
        (1, 1, "a", "upsert", *to_day_flags([3]), timestamp_at(34), timestamp_at(90)),
        (2, 1, "a", "upsert", *to_day_flags([2]), timestamp_at(34), timestamp_at(40)),
        (3, 1, "b", "delete", *[None] * 6, timestamp_at(9), timestamp_at(300)),
        (4, 3, "c", "UPSERT", *to_day_flags([6]), timestamp_at(1), timestamp_at(1)),
        (5, None, "a", "delete", *[None] * 6, timestamp_at(1), timestamp_at(1)),
        (6, 2, "a", "upsert", *[None] * 6, timestamp_at(200), timestamp_at(200)),
    ],
    "offer_log": [
        (1, 1, "a", timestamp_at(8), timestamp_at(500)),
        *[(2, 1, "a", timestamp_at(34), timestamp_at(35))] * 2,
        (3, 1, "b", timestamp_at(9), timestamp_at(10)),
        (4, 1, "b", timestamp_at(9), timestamp_at(9)),
        (5, 3, "a", timestamp_at(150), timestamp_at(150)),
        (6, 4, "x", timestamp_at(130), timestamp_at(130)),
        (7, 1, None, timestamp_at(8), timestamp_at(8)),
        (8, 1, "c", None, timestamp_at(8)),
        (9, 3, "c", timestamp_at(200), timestamp_at(200)),
        (10, 1, "a", timestamp_at(176), timestamp_at(176)),
    ],
}

WEIGHTS = {1: (3, 4 / 14, 5 / 14, 5 / 14, 0, 0, 0), 2: (1, 0, 0, 0, 0, 1, 0)}
WEIGHTS[3] = (3, 0.2, 0.4, 0.4, 0, 0, 0)
SHARED_MOVES = [
    (1, 2, 1, 1),
    (1, 1, 2, 2),
    (0, 3, 1, 1),
    (0, 5, 1, 1),
    (6, 0, 1, 1),
    (5, 0, 1, 1),
]
EXPECTED = {
    "attach_profile": [
        (customer_id, product, ",".join(map(str, days)), *WEIGHTS[customer_id])
        for customer_id, rows in USED_ROWS.items()
        for product, days in rows
    ],
    "sorted_weights": [
        *[(1, 1, 1, 4 / 14), (1, 2, 2, 5 / 14), (1, 3, 3, 5 / 14)],
        (2, 1, 5, 1),
        *[(3, 1, 1, 0.2), (3, 2, 2, 0.4), (3, 3, 3, 0.4)],
    ],
    "split_max_weight": [
        (1, 1, 4 / 14, 5 / 14, 2),
        (2, 0, None, 1, 1),
        (3, 1, 0.2, 0.4, 2),
    ],
    "daily_load": [
        (1, 1, "Monday", 2),
        (1, 2, "Tuesday", 2),
        (3, 1, "Monday", 1),
        (4, 6, "Saturday", 2),
        (5, 5, "Friday", 1),
    ],
    "customer_fitness": [
        (1, 4, 2, 2, 1),
        (3, 1, 1, 1, 1),
        (4, 2, 1, 2, 6),
        (5, 1, 1, 1, 5),
    ],
    "fitness_rollup": [
        ("district_channel", "North", "shop", 1, 4, 2, 2),
        ("district_channel", "unknown", "shop", 1, 1, 1, 1),
        ("district_channel", "unknown", "unknown", 2, 3, 1.5, 2),
        ("district", "North", "all", 1, 4, 2, 2),
        ("district", "unknown", "all", 3, 4, 4 / 3, 2),
        ("channel", "all", "shop", 2, 5, 1.5, 2),
        ("channel", "all", "unknown", 2, 3, 1.5, 2),
        ("total", "all", "all", 4, 8, 1.5, 2),
    ],
    "most_overloaded_customers": [
        ("North", 1, 1, "One", 2, 1),
        ("unknown", 1, 4, None, 2, 6),
        ("unknown", 2, 3, "Three", 1, 1),
        ("unknown", 3, 5, None, 1, 5),
    ],
    "optimality_gap": [
        (1, 2, 1, 1),
        (2, None, 1, None),
        (3, 1, 2, -1),
        (4, 2, None, None),
        (5, 1, None, None),
    ],
    "cap_breaches": [(1, 1, 2, 2, 1, True), (3, 0, 1, 1, 2, False)],
    "bottleneck_products": [("a", 1, 3, 1 / 3), ("b", 1, 2, 0.5)],
    "day_closure_impact": [
        (1, 3, 0, 0, 4 / 3, 1),
        (2, 0, 0, 1, 4 / 3, 5 / 3),
        (3, 0, 0, 1, 4 / 3, 5 / 3),
        (4, 0, 0, 0, 4 / 3, 4 / 3),
        (5, 1, 1, 0, 1.5, 1.5),
        (6, 0, 0, 0, 4 / 3, 4 / 3),
    ],
    "plan_leaderboard": [
        ("b", 7, 1, True, 2, 1),
        ("B", 6, 6 / 7, False, 5 / 3, 2),
        ("c", 0, 0, False, None, 3),
        ("d", 0, 0, False, None, 4),
    ],
    "plan_head_to_head": [
        ("b", "shop", 1, 0, 1, 0.5, 95),
        ("B", "shop", 1, 0, 1, 0, 100),
    ],
    "best_plan_per_customer": [
        *[
            (1, "a", "Tuesday", 1, "B"),
            (1, "b", "Monday", 1, "B"),
            (1, "c", "Wednesday", 1, "B"),
        ],
        (2, "a", None, None, None),
        *[
            (3, "a", "Monday", 2, "B"),
            (3, "b", "Monday", 2, "B"),
            (3, "c", "Tuesday", 2, "B"),
        ],
    ],
    "schedule_moves": [
        *(("b", *move) for move in [*SHARED_MOVES, (0, 1, 2, 1)]),
        *(("B", *move) for move in [*SHARED_MOVES, (0, 1, 1, 1), (0, 2, 1, 1)]),
    ],
    "pick_position_bias": [
        *[
            ("b", 2, 1, 0, 0, 1),
            ("b", 2, 2, 1, 1, 1),
            ("B", 2, 1, 0, 0, 1),
            ("B", 2, 2, 1, 1, 1),
        ],
        *[("b", 3, 1, 1, 0.5, 1), ("b", 3, 2, 0, 0, 1), ("b", 3, 3, 1, 0.5, 1)],
        *[("B", 3, 1, 0, 0, 1), ("B", 3, 2, 1, 0.5, 1), ("B", 3, 3, 1, 0.5, 1)],
    ],
    "offers_against_history": [
        *[(1, None, True), (2, 2, True), (3, 3, False), (4, 3, False)],
        *[(5, None, False), (6, None, False), (9, None, True), (10, 2, False)],
    ],
    "schedule_adherence": [
        (WEEK_1, "North", 4, 0, 0, 1),
        (WEEK_1, "unknown", 1, 1, 0, 0.5),
        (WEEK_2, "North", 1, 0, 0, 1),
        (WEEK_2, "unknown", 0, 0, 1, 0),
    ],
    "weekly_missed_offers": [
        (1, WEEK_1, 3, 1, 0, 2 / 3),
        (1, WEEK_2, 2, 1, 1, 0.5),
        (3, WEEK_1, 3, 2, 0, 1 / 3),
        (3, WEEK_2, 3, 2, 1, 1 / 3),
        (4, WEEK_1, 0, 0, 0, None),
    ],
    "stream_offer_audit": [
        (2, 1, "a", "duplicate"),
        (4, 1, "b", "duplicate"),
        (5, 3, "a", "invalid_day"),
        (6, 4, "x", "not_eligible"),
    ],
    "stream_day_profile": [
        *[(1, 1, 1, 3 / 8), (1, 2, 2, 2 / 8), (1, 3, 1, 3 / 8)],
        *[(3, 1, 3, 0.2), (3, 2, 1, 0.4), (3, 3, 1, 0.4)],
    ],
    "delivery_diff": [
        (1, "b", "changed", "1", "2"),
        (1, "c", "removed", "1,2,3", None),
        (2, "a", "removed", "5", None),
        (3, "A", "added", None, "1"),
    ],
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("company"), TABLES)


def to_rounded_multiset(rows):
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(spark, company, name):
    assert to_rounded_multiset(
        QUERIES[name](spark, company).collect()
    ) == to_rounded_multiset(EXPECTED[name])


def test_encode_days_maps_only_positive_flags_to_day_ids(spark, company):
    encoded_df = QUERIES["encode_days"](spark, company).filter(
        "customerid IS NULL OR product = 'z'"
    )
    codes = dict(encoded_df["product", "day_codes"].collect())
    assert codes == {"a": "0,0,0,4,0,6", "z": "0,0,0,0,0,0"}


def compute_reference_days(customer_id, run):
    """Compute a customer's days for one run using the documented rule and exact arithmetic."""
    day_counts = Counter(day for _, days in USED_ROWS[customer_id] for day in days)
    total, assigned_days = day_counts.total(), []
    for product, days in USED_ROWS[customer_id]:
        use_roulette = len(days) == len(day_counts) > 1
        hash_key = (
            f"{(42 if use_roulette else 75) + 100 * run}:{customer_id}:{product or ''}"
        )
        draw = Fraction(int(hashlib.md5(hash_key.encode()).hexdigest()[:8], 16), 2**32)
        if use_roulette:
            cumulative_weights = accumulate(
                Fraction(total - day_counts[d], total * (len(days) - 1)) for d in days
            )
            assigned_days.append(
                days[sum(threshold <= draw for threshold in cumulative_weights)]
            )
        else:
            assigned_days.append(days[int(draw * (len(days) - 1) + Fraction(1, 2))])
    return assigned_days


def test_repeated_draws_match_reference_and_break_ties_by_earliest_run(spark, company):
    fitness = {
        customer_id: [
            busiest(compute_reference_days(customer_id, run)) for run in range(10)
        ]
        for customer_id in USED_ROWS
    }
    best_runs = {
        customer_id: scores.index(min(scores))
        for customer_id, scores in fitness.items()
    }
    assert best_runs[2] == 0
    assert collect_multiset(QUERIES["best_of_draws"](spark, company)) == Counter(
        (customer_id, product, DAY_NAMES[day - 1], fitness[customer_id][run], run)
        for customer_id, run in best_runs.items()
        for (product, _), day in zip(
            USED_ROWS[customer_id], compute_reference_days(customer_id, run)
        )
    )
    fitness_by_run = list(zip(*fitness.values()))
    deltas_by_run = [
        [score - baseline for score, baseline in zip(scores, fitness_by_run[0])]
        for scores in fitness_by_run
    ]
    assert to_rounded_multiset(
        QUERIES["seed_sensitivity"](spark, company).collect()
    ) == to_rounded_multiset(
        (
            run,
            sum(scores) / 3,
            max(scores),
            sum(delta < 0 for delta in deltas),
            sum(delta > 0 for delta in deltas),
        )
        for run, (scores, deltas) in enumerate(zip(fitness_by_run, deltas_by_run))
    )
