"""Test mid-week rescheduling against hand-computed and brute-force results."""

from collections import Counter
from datetime import date, datetime

from tests.support import (
    DAY_ID_BY_NAME,
    enumerate_assignments,
    collect_multiset,
    busiest,
    collect_by_customer,
    make_eligibility_df,
    generate_customers,
    table,
)
from visitplan.solvers.catch_up import catch_up_schedule

THURSDAY = date(2024, 4, 25)


def test_counts_only_current_week_offers_before_today(spark):
    products = {"done": [6], "today": [4], "last week": [1, 5], "late": [1, 2]}
    offer_days = [
        ("done", 24),
        ("done", 23),
        ("today", 25),
        ("last week", 21),
        (None, 23),
        ("other", 23),
    ]
    offers = [
        (n, 1, product, datetime(2024, 4, day, 23))
        for n, (product, day) in enumerate(offer_days)
    ]
    eligibility_df = make_eligibility_df(spark, {1: products, 2: {"late": [3]}})
    offer_log_df = table(spark, "offer_log", offers * 2)
    assert collect_multiset(
        catch_up_schedule(eligibility_df, offer_log_df, THURSDAY)
    ) == Counter(
        [
            (1, "done", "offered", "Tuesday", 1, 3),
            (1, "today", "planned", "Thursday", 1, 3),
            (1, "last week", "planned", "Friday", 1, 3),
            (1, "late", "missed", None, 1, 3),
            (2, "late", "missed", None, 0, 0),
        ]
    )
    sunday_df = catch_up_schedule(eligibility_df, offer_log_df, date(2024, 4, 28))
    assert collect_multiset(sunday_df["status", "remaining_peak"]) == {
        ("offered", 0): 2,
        ("missed", 0): 3,
    }


def test_remaining_peak_matches_brute_force_minimum(spark, either_route):
    customers = generate_customers(80, 8, seed=21)
    empty_offers_df = table(spark, "offer_log", [])
    schedules = collect_by_customer(
        catch_up_schedule(
            make_eligibility_df(spark, customers), empty_offers_df, THURSDAY
        )
    )
    for customer, products in customers.items():
        remaining_days = {
            p: [d for d in days if d >= 4]
            for p, days in products.items()
            if days[-1] >= 4
        }
        planned = {
            row.product: DAY_ID_BY_NAME[row.day]
            for row in schedules[customer]
            if row.day
        }
        assert (
            len(schedules[customer]) == len(products)
            and planned.keys() == remaining_days.keys()
        )
        assert all(day in remaining_days[product] for product, day in planned.items())
        min_peak = min(map(busiest, enumerate_assignments(remaining_days)))
        assert busiest(planned.values()) == min_peak
        assert {row.remaining_peak for row in schedules[customer]} == {min_peak}
