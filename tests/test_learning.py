"""Tests for the ML models on held-out data and on synthetic data with known ground truth."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import product as every_choice
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    ASSIGNMENT_SCHEMA,
    DAY_ID_BY_NAME,
    enumerate_assignments,
    collect_multiset,
    collect_by_customer,
    make_eligibility_df,
    eligibility_to_dict,
    generate_customers,
    table,
    collect_validated_schedules,
)
from visitplan.functions.days import DAY_IDS
from visitplan.learning import acceptance, attention, segments
from visitplan.learning.day_weights import learn_day_weights
from visitplan.learning.imputation import impute_missing_flags
from visitplan.learning.tuned_schedule import (
    build_acceptance_tuned_schedule,
    schedule_for_acceptance,
)
from visitplan.operators.eligibility import filter_schedulable_rows
from visitplan.operators.fitness import with_day_id
from visitplan.solvers.exact import optimal_schedule
from visitplan.sources.tables import load_table, load_tables

CUTOFF_DATE = date(2024, 4, 15)


def log_loss(predictions):
    return mean(-math.log(prob if label else 1 - prob) for prob, label in predictions)


def compute_profile(products):
    counts = np.array(
        [sum(day in days for days in products.values()) for day in DAY_IDS]
    )
    return counts / counts.sum()


def segment(spark, customers, num_segments):
    """Segment customers and return aligned arrays of profiles, labels and centroid distances."""
    df = filter_schedulable_rows(make_eligibility_df(spark, customers))
    rows = segments.segment_customers(df, num_segments).collect()
    assert sorted(row.customerid for row in rows) == sorted(customers)
    columns = zip(
        *(
            (compute_profile(customers[r.customerid]), r.segment, r.distance)
            for r in rows
        )
    )
    return tuple(map(np.array, columns))


def compute_inertia(profiles, labels):
    return sum(
        profiles[labels == n].var(axis=0).sum() * (labels == n).sum()
        for n in set(labels)
    )


def test_segments_converge_to_nearest_centroids(spark, medium_dir):
    customers = eligibility_to_dict(load_table(spark, medium_dir, "eligibility"))
    profiles, labels, distances = segment(spark, customers, 8)
    assert set(labels) == set(range(1, 9))
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(1, 9)]
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(labels)), labels - 1], abs=1e-12
    )
    assert np.mean(distances <= distance_matrix.min(axis=1) + 1e-12) >= 0.99


def test_segment_inertia_is_near_optimal(spark):
    profiles, labels, _ = segment(spark, generate_customers(8, 5, seed=7), 3)
    min_inertia = min(
        compute_inertia(profiles, np.array(candidate))
        for candidate in every_choice(range(3), repeat=8)
    )
    assert compute_inertia(profiles, labels) <= 1.1 * min_inertia


def test_one_segment_per_profile_when_fewer_profiles_than_segments(spark):
    customers = {
        1: {"a": [1, 2]},
        2: {"a": [1], "b": [2]},
        3: {"a": [1, 2, 3]},
        4: {"a": [6]},
    }
    _, labels, distances = segment(spark, customers, 8)
    assert sorted(Counter(labels).values()) == [1, 1, 2] and set(labels) == {1, 2, 3}
    assert distances == pytest.approx(0)


def test_segmentation_recovers_small_clusters_among_many_profiles(spark):
    rng = np.random.default_rng(3)
    centres = np.vstack(
        [40 * np.eye(6, dtype=int), [[20, 20, 0, 0, 0, 0], [0, 0, 0, 0, 20, 20]]]
    )
    true_labels = np.repeat(np.arange(8), [3_000, 2_000, 1_000, 500, 30, 30, 30, 30])
    counts = centres[true_labels] + rng.integers(0, 4, (len(true_labels), 6))
    profiles = counts / counts.sum(axis=1, keepdims=True)
    assert len(np.unique(profiles, axis=0)) > 4_096
    df = (
        table(spark, "customerid bigint, counts array<int>", enumerate(counts.tolist()))
        .selectExpr("customerid", "posexplode(counts)")
        .selectExpr(
            "customerid", "explode(array_repeat(shiftleft(1, pos), col)) AS days"
        )
    )
    labels = [
        row.segment for row in sorted(segments.segment_customers(df, 8).collect())
    ]
    assert compute_inertia(profiles, np.array(labels)) <= 1.01 * compute_inertia(
        profiles, true_labels
    )


def test_finds_all_segments_when_summary_is_too_coarse(spark, monkeypatch):
    original_summary = segments._summary
    monkeypatch.setattr(
        segments, "_summary", lambda profiles, _: original_summary(profiles, 1)[:1]
    )
    customers = {n: {"a": [1, 2], **{f"p{k}": [1] for k in range(n)}} for n in range(6)}
    assert set(segment(spark, customers, 4)[1]) == {1, 2, 3, 4}


def test_day_weights_maximise_likelihood_and_recover_true_weights(spark):
    true_weights = [0.3, 0.25, 0.2, 0.12, 0.08, 0.05]
    rng = random.Random(8)
    customers = generate_customers(2_000, 20, seed=9)
    assignments = [
        (
            customer,
            product,
            rng.choices(days, [true_weights[day - 1] for day in days])[0],
        )
        for customer, products in customers.items()
        for product, days in products.items()
    ]
    schedulable_df = filter_schedulable_rows(make_eligibility_df(spark, customers))
    assignments_df = table(
        spark, ASSIGNMENT_SCHEMA, [*assignments, (0, None, 1), (0, "unlisted", 1)]
    )
    days = sorted(learn_day_weights(assignments_df, schedulable_df).collect())
    weights = {day.day_id: day.weight for day in days}
    assert list(weights.values()) == pytest.approx(true_weights, abs=0.02)

    choices = [
        days
        for products in customers.values()
        for days in products.values()
        if days[1:]
    ]
    for day_id, count, weight in days:
        expected = sum(
            weight / sum(map(weights.get, days)) for days in choices if day_id in days
        )
        assert expected + 6 * weight == pytest.approx(count + 1, rel=1e-9)


def test_imputation_beats_customer_rate_baseline_on_held_out_cells(spark, medium_dir):
    eligibility = load_table(spark, medium_dir, "eligibility")
    cell_flags = defaultdict(list)
    for customer, product, *day_flags in eligibility.dropna(
        subset=["customerid", "product"]
    ).collect():
        for day, flag in zip(DAY_IDS, day_flags):
            cell_flags[customer, product, day] += (
                [] if flag is None else [int(flag > 0)]
            )
    cells = {
        cell: max(flags, default=None)
        for cell, flags in sorted(cell_flags.items(), reverse=True)
    }
    held_out = {(c, p, 1 + c % 6) for c, p in {c: p for c, p, _ in cells}.items()}
    train_labels = defaultdict(list)
    for (customer, product, day), value in cells.items():
        if value is not None and (customer, product, day) not in held_out:
            train_labels[customer, day].append(value)

    rows = impute_missing_flags(eligibility).collect()
    expected = {
        cell: value
        for cell, value in cells.items()
        if value is None or cell in held_out
    }
    assert (
        len(rows) == len(expected) and {row[:3]: row.truth for row in rows} == expected
    )
    assert all(0 < row.probability < 1 for row in rows)
    test_set = [
        (row, train_labels[row.customerid, row.day_id])
        for row in rows
        if row.truth is not None
    ]
    baseline = log_loss(
        ((sum(labels) + 1) / (len(labels) + 2), row.truth) for row, labels in test_set
    )
    assert log_loss((row.probability, row.truth) for row, _ in test_set) < baseline


def test_held_out_cells_do_not_leak_into_training(spark):
    def collect_predictions(monday):
        rows = [(6 * n, "a", monday, 1, None, 0, 0, 0) for n in range(30)]
        rows += [(6 * n, "b", n % 2, 1, 1, 0, 0, 0) for n in range(30)]
        return collect_multiset(
            impute_missing_flags(table(spark, "eligibility", rows)).drop("truth")
        )

    assert collect_predictions(monday=0) == collect_predictions(monday=1)


def test_acceptance_model_beats_visit_size_baseline(spark, medium_dir):
    offer_log, accounts = load_tables(spark, medium_dir, "offer_log", "accounts")
    offers = offer_log.dropna(subset=["customerid", "offered_at"]).distinct().collect()
    visit_sizes = Counter(
        (offer.customerid, offer.offered_at.date()) for offer in offers
    )
    train_labels, held_out = defaultdict(list), {}
    for offer in offers:
        size = visit_sizes[offer.customerid, offer.offered_at.date()]
        if offer.offered_at.date() >= CUTOFF_DATE:
            held_out[offer.offer_id] = (size, offer.accepted)
        elif offer.accepted is not None:
            train_labels[size.bit_length()].append(offer.accepted)

    rows = acceptance.score_later_offers(offer_log, accounts, CUTOFF_DATE).collect()
    assert (
        len(rows) == len(held_out)
        and {row.offer_id: row[1:3] for row in rows} == held_out
    )
    assert all(0 < row.probability < 1 for row in rows)
    test_set = [
        (r, train_labels[r.visit_size.bit_length()])
        for r in rows
        if r.accepted is not None
    ]
    baseline = log_loss(
        ((sum(labels) + 1) / (len(labels) + 2), row.accepted)
        for row, labels in test_set
    )
    assert log_loss((row.probability, row.accepted) for row, _ in test_set) < baseline


def test_held_out_labels_do_not_affect_acceptance_predictions(spark, odd_dir):
    offer_log, accounts = load_tables(spark, odd_dir, "offer_log", "accounts")
    modified_label = F.when(
        F.to_date("offered_at") < CUTOFF_DATE, F.col("accepted")
    ).otherwise(True)
    first, second = (
        collect_multiset(
            acceptance.score_later_offers(log, accounts, CUTOFF_DATE).drop("accepted")
        )
        for log in (offer_log, offer_log.withColumn("accepted", modified_label))
    )
    assert first == second


def test_learns_separate_effect_for_each_of_100_channels(spark):
    rates = {f"channel {n}": 5 + n * 37 % 91 for n in range(99)} | {None: 50}
    schema = "customerid bigint, channel string, rate int"
    accounts = table(
        spark, schema, [(n, *entry) for n, entry in enumerate(rates.items())]
    )
    offer_log = accounts.selectExpr("*", "explode(sequence(0, 400)) AS n").selectExpr(
        "1000 * customerid + n AS offer_id",
        "customerid",
        "'tea' AS product",
        "if(n < 400, TIMESTAMP_NTZ '2024-04-08', TIMESTAMP_NTZ '2024-04-15') AS offered_at",
        "n % 100 < rate AS accepted",
    )
    offers_df = acceptance.enrich_offers(offer_log, accounts).filter("visit_size = 400")
    model = acceptance.fit_acceptance(offers_df)
    predicted_rates_df = model.predict(offers_df).groupBy("channel").avg("probability")
    expected = {channel: rate / 100 for channel, rate in rates.items()}
    assert dict(predicted_rates_df.collect()) == pytest.approx(expected, abs=0.01)


CURVE = attention.AttentionCurve(
    weekdays=np.array([-0.9, 0.1, 0.6, 0.0, 0.3, -0.2]),
    scale=1.2,
    spans=np.array([2.0, 8.0]),
    shares=np.array([0.6, 0.4]),
)
CHANNEL_EFFECT_SCHEMA = "customerid bigint, channel_effect double"


def test_schedule_is_nearly_balanced_when_extrapolating_to_large_visit_sizes(spark):
    eligibility = make_eligibility_df(
        spark, {1: {f"p{n}": DAY_IDS for n in range(30_000)}}
    )
    loads = collect_multiset(
        schedule_for_acceptance(
            eligibility, CURVE, table(spark, CHANNEL_EFFECT_SCHEMA, [])
        ).select("day")
    )
    assert loads.most_common()[0][0] == ("Wednesday",) and loads.most_common()[-1][
        0
    ] == ("Monday",)
    assert len(loads) == 6 and 4_000 < min(loads.values()) < max(loads.values()) < 6_000


def test_tuned_schedule_maximises_expected_acceptances(spark, either_route):
    customers = generate_customers(100, 7, seed=10)
    effects_df = table(
        spark,
        CHANNEL_EFFECT_SCHEMA,
        [(customer, -1.5) for customer in customers if customer % 2],
    )

    def score_assignment(is_odd, days):
        scaled = 1.2 / (1 + np.exp(1.5 * is_odd - CURVE.weekdays))
        rates = scaled / (1 + scaled**8) ** (1 / 8)
        return sum(
            rates[day - 1]
            * n
            * (0.6 / math.hypot(1, n / 2) + 0.4 / math.hypot(1, n / 8))
            for day, n in Counter(days).items()
        )

    schedule_df = schedule_for_acceptance(
        make_eligibility_df(spark, customers), CURVE, effects_df
    )
    for customer, rows in collect_validated_schedules(schedule_df, customers).items():
        best_score = max(
            score_assignment(customer % 2, days)
            for days in enumerate_assignments(customers[customer])
        )
        assert score_assignment(
            customer % 2, [DAY_ID_BY_NAME[row.day] for row in rows]
        ) == pytest.approx(best_score)
        assert sum(row.probability for row in rows) == pytest.approx(best_score)


def test_tuned_schedule_has_more_expected_acceptances_than_balanced_schedule(
    spark, medium_dir
):
    tables = load_tables(spark, medium_dir, "eligibility", "offer_log", "accounts")
    eligibility, offer_log, accounts = tables
    tuned_df = build_acceptance_tuned_schedule(*tables).withColumn(
        "plan_name", F.lit("tuned")
    )
    balanced_df = optimal_schedule(eligibility).withColumn("plan_name", F.lit("even"))
    plans_df = with_day_id(
        tuned_df.unionByName(balanced_df, allowMissingColumns=True), "day"
    )
    scored_df = attention.estimate_acceptances(plans_df, offer_log, accounts)
    expected = dict(scored_df.select("plan_name", "expected_accepted").collect())

    schedules = collect_validated_schedules(
        tuned_df, eligibility_to_dict(eligibility)
    ).values()
    assert expected["tuned"] == pytest.approx(
        sum(row.probability for s in schedules for row in s)
    )
    assert expected["tuned"] > expected["even"]

    curve, effects_df = attention.learn_attention(offer_log, accounts)
    by_visit = plans_df.groupBy("plan_name", "customerid", "day_id")
    visit_sizes_df = by_visit.agg(F.count("*").alias("visit_size"))
    enriched_df = visit_sizes_df.join(effects_df, "customerid", "left").fillna(
        0, "channel_effect"
    )
    gain = F.expr("if(plan_name = 'tuned', visit_size, -visit_size)") * curve.chance()
    gains = collect_by_customer(enriched_df.withColumn("gain", gain)).values()
    assert min(sum(row.gain for row in rows) for rows in gains) > -1e-9


def test_attention_curve_log_loss_is_close_to_unconstrained_model(spark, medium_dir):
    offer_log, accounts = load_tables(spark, medium_dir, "offer_log", "accounts")
    offers_df = acceptance.enrich_offers(offer_log, accounts)
    curve, effects_df = attention.learn_attention(offer_log, accounts)
    joined_df = (
        acceptance.fit_visit_effects(offers_df)
        .with_logit(offers_df)
        .join(effects_df, "customerid")
    )
    labelled_df = joined_df.filter("accepted IS NOT NULL AND day_id <= 6")
    rows = labelled_df[
        curve.chance(), acceptance.logistic(F.col("logit")), "accepted"
    ].collect()
    assert log_loss(row[::2] for row in rows) < 1.01 * log_loss(row[1:] for row in rows)
