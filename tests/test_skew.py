"""Tests that skewed keys are distributed across tasks and physical plans have the expected shape."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, settings
from visitplan.cluster import skew
from visitplan.cluster.skew import HEAVY_ROWS_SETTING, Split, split_by_skew
from visitplan.operators.eligibility import customer_lookup
from visitplan.operators.heuristic import build_schedule
from visitplan.plans import optimisation
from visitplan.plans.catalog import QUERIES
from visitplan.sources.tables import load_table

NUM_ROWS = 24_000
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}
TRANSFORMS = {
    "totals": lambda split: split.with_totals({"total": F.sum("days")}),
    "rank": lambda split: split.with_rank(["product"]),
    "running max": lambda split: split.with_running_max("top", "rare", ["product"]),
    "join": lambda split: split.join(split.union().groupBy("customerid").count()),
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which one customer has 1/3 of the rows and another has 1/15."""
    with settings(spark, {**LARGE_SCALE_CONF, HEAVY_ROWS_SETTING: 1_000}):
        yield spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 0 THEN -2 ELSE id % 997 END AS customerid",
            "string(id) AS product",
            "int(id % 63 + 1) AS days",
            "if(id % 1001 = 0, hash(id), NULL) AS rare",
        )


def get_max_task_rows(df):
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values())


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("step", TRANSFORMS.values(), ids=TRANSFORMS)
def test_skew_handling_preserves_results_and_balances_partitions(skewed, step):
    balanced_df = step(split_by_skew(skewed, "customerid")).union()
    baseline_df = step(Split(("customerid",), skewed)).union()
    assert collect_multiset(balanced_df) == collect_multiset(baseline_df)
    assert (
        get_max_task_rows(balanced_df)
        < NUM_ROWS / 6
        < NUM_ROWS / 3
        <= get_max_task_rows(baseline_df)
    )


def test_duplicate_sort_keys_are_ranked_across_tasks(skewed):
    split = split_by_skew(skewed.withColumn("product", F.lit("same")), "customerid")
    ranked_df = split.with_rank(["product"]).heavy.filter("customerid = -1")
    assert sorted(row.rank for row in ranked_df.collect()) == list(range(NUM_ROWS // 3))
    assert get_max_task_rows(ranked_df) < NUM_ROWS / 6


def test_default_skew_threshold_detects_keys_larger_than_shuffle_partition(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 0 THEN -2 ELSE id END AS customerid"
    skewed_df = split_by_skew(
        spark.range(900_000).selectExpr(key_expr), "customerid"
    ).heavy
    assert collect_multiset(skewed_df.groupBy("customerid").count()) == {
        (-1, 300_000): 1
    }
    assert (
        split_by_skew(spark.range(900).selectExpr(key_expr), "customerid").heavy is None
    )


def test_results_are_unchanged_when_skewed_keys_exceed_limit(skewed, monkeypatch):
    expected = collect_multiset(build_schedule(skewed))
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 1)
    assert split_by_skew(skewed, "customerid").heavy.count() == NUM_ROWS / 3
    assert collect_multiset(build_schedule(skewed)) == expected


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [
        ("replay_schedule", 0),
        ("best_of_draws", 0),
        ("attach_profile", 0),
        ("customer_day_profile", 0),
        ("audit_schedule", 0),
        ("weekly_grid", 0),
        ("best_plan_per_customer", 0),
        ("best_possible_fitness", 0),
        ("greedy_schedule", 1),
        ("optimal_schedule", 1),
        ("fewest_moves_schedule", 1),
        ("repair_schedule", 1),
    ],
)
def test_input_is_shuffled_once(spark, small_dir, capsys, name, python_steps):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_query_plan(QUERIES[name](spark, small_dir), capsys)
    # A solver needs an extra shuffle to join its one row per customer back to the product rows.
    assert plan.count("- Exchange ") == 1 + python_steps
    assert plan.count("EvalPython") == python_steps
    assert "Broadcast" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [("replay_schedule", 5, 4), ("best_of_draws", 6, 6), ("optimal_schedule", 6, 8)],
)
def test_skewed_rows_use_broadcast_join_for_totals(
    spark, small_dir, capsys, name, scans, shuffles
):
    with settings(spark, LARGE_SCALE_CONF):
        baseline_plan = get_query_plan(QUERIES[name](spark, small_dir), capsys)
        with settings(spark, {skew.HEAVY_ROWS_SETTING: 200}):
            plan = get_query_plan(QUERIES[name](spark, small_dir), capsys)
    assert "BroadcastHashJoin" in plan and "Cartesian" not in plan
    for shuffle_op in ("REPARTITION_BY_COL", "SortMergeJoin"):
        assert plan.count(shuffle_op) == baseline_plan.count(shuffle_op)
    assert plan.count("FileScan") <= scans and plan.count("- Exchange ") <= shuffles


def test_detects_skewed_key_among_unique_keys_by_shuffling_only_sketches(spark, capsys):
    df = spark.range(0, 600_000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id) AS customerid"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert collect_multiset(split_by_skew(df, "customerid").heavy.distinct()) == {
            (-1,): 1
        }
    plan = get_query_plan(skew._estimate_frequent_keys(df.toDF("key")), capsys)
    assert plan.count("Range (") == 1 and "hashpartitioning(key" not in plan


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__ == optimisation.__name__
    ],
)
def test_filters_do_not_recompute_day_set_expressions(spark, small_dir, capsys, name):
    with settings(spark, LARGE_SCALE_CONF):
        plan_lines = get_query_plan(
            QUERIES[name](spark, small_dir), capsys
        ).splitlines()
    assert not [
        line for line in plan_lines if " Filter " in line and "lambdafunction" in line
    ]


def test_customer_lookup_uses_predicate_pushdown(spark, small_dir, capsys):
    customer_lookup(load_table(spark, small_dir, "eligibility"), -(2**63)).explain(
        "formatted"
    )
    assert f"EqualTo(customerid,{-(2**63)})" in capsys.readouterr().out
