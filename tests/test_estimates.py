"""Compare approximate results with exact or simulated values."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    collect_multiset,
    make_eligibility_df,
    eligibility_to_dict,
    generate_customers,
    run_sql,
    table,
)
from visitplan.operators import reports
from visitplan.operators.eligibility import filter_schedulable_rows
from visitplan.operators.expectation import expected_fitness, level_day_weights
from visitplan.plans import comparison
from visitplan.plans.common_sql import PLANS_CTE, SCHEDULABLE_CTE
from visitplan.plans.reports import approx_day_reach
from visitplan.sources.tables import load_table


def simulate_fitness(products, rng, num_weeks=6_000):
    day_counts = Counter(day for days in products.values() for day in days)
    loads = np.zeros((num_weeks, 7), np.int64)
    for days, num_products in Counter(map(tuple, products.values())).items():
        if len(days) == len(day_counts) > 1:
            weights = np.array([day_counts.total() - day_counts[day] for day in days])
        else:
            weights = np.array([1 if day in (days[0], days[-1]) else 2 for day in days])
        loads[:, days] += rng.multinomial(
            num_products, weights / weights.sum(), num_weeks
        )
    return loads.max(axis=1).mean()


def test_expected_fitness_is_close_to_simulation(spark, medium_dir):
    flexible_customers = {
        10**12
        + 100 * num_days
        + num_products: {
            f"p{n}": list(range(1, num_days + 1)) for n in range(num_products)
        }
        for num_days in range(1, 7)
        for num_products in range(1, 30)
    }
    sample_customers = eligibility_to_dict(load_table(spark, medium_dir, "eligibility"))
    customers = {
        **generate_customers(400, 12, seed=5),
        **flexible_customers,
        **sample_customers,
    }
    estimates = expected_fitness(
        filter_schedulable_rows(make_eligibility_df(spark, customers))
    ).collect()
    assert len(estimates) == len(customers)
    rng = np.random.default_rng(6)
    for customer, num_offers, estimate in estimates:
        products = customers[customer]
        simulated = simulate_fitness(products, rng)
        assert num_offers == len(products)
        assert estimate == pytest.approx(simulated, rel=0.05, abs=0.25)
        assert estimate == simulated or any(len(days) > 1 for days in products.values())


def test_rebalancing_handles_weight_underflow(spark):
    products = {**{f"p{n}": [1, 2] for n in range(2_000)}, "free": [1, 2, 3]}
    day_weights_df = level_day_weights(
        filter_schedulable_rows(make_eligibility_df(spark, {1: products})), passes=400
    )
    loads = {row.day_id: row.expected_offers for row in day_weights_df.collect()}
    assert loads == pytest.approx({1: 1_000, 2: 1_000, 3: 1})


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_dir):
    fitness_by_plan = defaultdict(list)
    for row in run_sql(
        f"WITH {PLANS_CTE} FROM plan_fitness ORDER BY fitness", medium_dir
    ).to_pylist():
        fitness_by_plan[row["plan_name"]].append(row["fitness"])
    quantiles = comparison.approx_fitness_quantiles(spark, medium_dir).collect()
    assert len(quantiles) == 4 * len(fitness_by_plan)
    for plan, percentile, num_customers, fitness in quantiles:
        ranks = [
            rank
            for rank, value in enumerate(fitness_by_plan[plan], 1)
            if value == fitness
        ]
        assert num_customers == len(fitness_by_plan[plan])
        assert (
            min(abs(rank - num_customers * percentile / 100) for rank in ranks)
            <= num_customers / 1000 + 1
        )


def test_reach_is_exact_at_low_cardinality(spark, odd_dir):
    exact_sql = f"""
        WITH {SCHEDULABLE_CTE}
        SELECT coalesce(district, 'unknown'), day_id, count(*), count(DISTINCT customerid),
               count(DISTINCT product)
        FROM (SELECT *, unnest(list_prepend(0, valid)) AS day_id FROM used)
        LEFT JOIN accounts USING (customerid) WHERE product IS NOT NULL GROUP BY ALL"""
    expected = Counter(
        tuple(row.values()) for row in run_sql(exact_sql, odd_dir).to_pylist()
    )
    assert collect_multiset(approx_day_reach(spark, odd_dir)) == expected


def test_reach_is_close_at_high_cardinality_and_ignores_duplicates(spark):
    df = spark.range(150_000).selectExpr(
        "id % 25000 AS customerid", "string(id) AS product", "1 AS days"
    )
    accounts_df = table(spark, "accounts", [])
    reach = reports.day_reach(df, accounts_df).first()
    reach_with_duplicates = reports.day_reach(
        df.union(df).repartition(5), accounts_df
    ).first()
    assert (reach.customers, reach.products) == pytest.approx(
        (25_000, 150_000), rel=0.03
    )
    assert (reach_with_duplicates.customers, reach_with_duplicates.products) == (
        reach.customers,
        reach.products,
    )
