"""Tests that task count scales with table size, keeping tasks bounded and results unchanged."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.support import collect_multiset, settings, table
from visitplan.cluster.skew import TASK_ROWS_SETTING, split_by_skew
from visitplan.functions.days import DAY_COLUMNS
from visitplan.jobs.publishing import publish_visit_lists, read_visit_lists
from visitplan.learning.imputation import impute_missing_flags
from visitplan.operators.coverage import weekly_missed_offers
from visitplan.operators.eligibility import PAIR_KEY
from visitplan.operators.plan_review import schedule_moves
from visitplan.solvers import bounds
from visitplan.solvers.catch_up import catch_up_schedule

NUM_ROWS = 12_000
NUM_CUSTOMERS = 2_000
ROWS_PER_TASK = 750
NUM_TASKS = NUM_ROWS // ROWS_PER_TASK
SMALL_TASK_CONF = {
    TASK_ROWS_SETTING: ROWS_PER_TASK,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    # A join reshuffles the side with fewer partitions, so set Spark's default above NUM_TASKS.
    "spark.sql.shuffle.partitions": 3 * NUM_TASKS,
}


@pytest.fixture
def pairs(spark):
    return spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id",
        f"id % {NUM_CUSTOMERS} AS customerid",
        f"string(id div {NUM_CUSTOMERS}) AS product",
    )


@pytest.fixture
def eligibility(pairs):
    """Return eligibility with half of the products valid only on Monday and some null flags."""
    flag_exprs = [
        f"if(product < '3', {int(bit == 0)}, nullif(pmod(hash(id, {bit}), 3), 2)) AS {day}"
        for bit, day in enumerate(DAY_COLUMNS)
    ]
    return pairs.selectExpr("customerid", "product", *flag_exprs)


@pytest.fixture
def offer_log(pairs):
    """Return two offers per customer, on Monday 15 and Monday 22 April 2024."""
    offered_at_expr = (
        "make_timestamp_ntz(2024, 4, 15 + 7 * int(product), 9, 0, 0) AS offered_at"
    )
    return pairs.filter("product < '2'").selectExpr(
        "id AS offer_id", *PAIR_KEY, offered_at_expr
    )


def get_customer_shuffle_partitions(df, capsys):
    """Return the partition counts of shuffles on customerid, or 0 where AQE may coalesce them."""
    df.explain()
    shuffle_pattern = r"Exchange hashpartitioning\(customerid#\w+, (\d+)\), (\w+)"
    matches = re.findall(shuffle_pattern, capsys.readouterr().out)
    return {
        int(num_partitions) if origin == "REPARTITION_BY_NUM" else 0
        for num_partitions, origin in matches
    }


def get_max_task_fraction(df):
    """Return the fraction of rows in the largest partition."""
    rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    return max(Counter(row.task for row in rows).values()) / len(rows)


@pytest.mark.parametrize("size", [NUM_ROWS, 4 * NUM_ROWS])
def test_colocated_partition_size_stays_bounded_as_table_grows(spark, size):
    df = spark.range(size).selectExpr("id div 3 AS customerid", "id")
    with settings(spark, SMALL_TASK_CONF):
        colocated_df = split_by_skew(df, "customerid").distinct().union()
        assert get_max_task_fraction(colocated_df) * size < 1.5 * ROWS_PER_TASK


def test_key_exceeding_task_row_limit_is_skewed_even_with_few_partitions(spark):
    df = spark.range(700_000).selectExpr("if(id % 10 = 0, -1, id) AS customerid")
    with settings(
        spark, {TASK_ROWS_SETTING: 60_000, "spark.sql.shuffle.partitions": 2}
    ):
        assert collect_multiset(split_by_skew(df, "customerid").heavy.distinct()) == {
            (-1,): 1
        }


def test_publish_visit_lists_bounds_file_size_and_count(spark, pairs, tmp_path):
    day_name_expr = "if(id % 7 = 0, 'Friday', 'Monday') AS day_name"
    schedule_df = pairs.selectExpr("customerid", "product", day_name_expr)
    accounts_df = spark.range(NUM_CUSTOMERS).selectExpr(
        "id AS customerid",
        "string(id) AS account_name",
        "if(id % 10 = 0, 'South', 'North') AS district",
        "id AS territory_id",
    )
    baseline_dir = str(tmp_path / "whole")
    small_task_dir = str(tmp_path / "cut")
    expected = collect_multiset(
        publish_visit_lists(schedule_df, accounts_df, baseline_dir)
    )
    with settings(spark, SMALL_TASK_CONF):
        assert (
            collect_multiset(
                publish_visit_lists(schedule_df, accounts_df, small_task_dir)
            )
            == expected
        )
    assert collect_multiset(
        read_visit_lists(spark, small_task_dir)
    ) == collect_multiset(read_visit_lists(spark, baseline_dir))
    line_counts = [
        len(file.read_text().splitlines())
        for file in Path(small_task_dir).rglob("*.csv")
    ]
    assert max(line_counts) < 1.5 * ROWS_PER_TASK
    assert len(line_counts) < NUM_TASKS + len(expected)


def test_bottleneck_products_uses_bounded_partitions(spark, eligibility, capsys):
    expected = collect_multiset(bounds.bottleneck_products(eligibility))
    with settings(spark, SMALL_TASK_CONF):
        products_df = bounds.bottleneck_products(eligibility)
        assert expected and collect_multiset(products_df) == expected
        assert get_customer_shuffle_partitions(products_df, capsys) == {NUM_TASKS}


def test_day_unlock_gains_uses_bounded_partitions(spark, eligibility, capsys):
    expected = collect_multiset(bounds.day_unlock_gains(eligibility))
    with settings(spark, SMALL_TASK_CONF):
        gains_df = bounds.day_unlock_gains(eligibility)
        assert expected and collect_multiset(gains_df) == expected
        assert get_customer_shuffle_partitions(gains_df, capsys) == {NUM_TASKS}


def test_weekly_missed_offers_keeps_partitions_bounded_in_calendar_join(
    spark, eligibility, offer_log
):
    tables = offer_log, eligibility, table(spark, "eligibility_changes", [])
    expected = collect_multiset(weekly_missed_offers(*tables))
    with settings(spark, SMALL_TASK_CONF):
        missed_offers_df = weekly_missed_offers(*tables)
        assert collect_multiset(missed_offers_df) == expected
        assert get_max_task_fraction(missed_offers_df) < 1.5 / NUM_TASKS


def test_impute_missing_flags_uses_bounded_partitions(spark, eligibility, capsys):
    expected = collect_multiset(impute_missing_flags(eligibility))
    with settings(spark, SMALL_TASK_CONF):
        imputed_df = impute_missing_flags(eligibility)
        assert collect_multiset(imputed_df) == expected
        assert get_customer_shuffle_partitions(imputed_df, capsys) == {NUM_TASKS}
        assert get_max_task_fraction(imputed_df) < 1.5 / NUM_TASKS


def test_catch_up_schedule_keeps_partitions_bounded_in_visit_join(
    spark, eligibility, offer_log
):
    thursday = date(2024, 4, 25)
    expected = collect_multiset(catch_up_schedule(eligibility, offer_log, thursday))
    with settings(spark, SMALL_TASK_CONF):
        schedule_df = catch_up_schedule(eligibility, offer_log, thursday)
        assert collect_multiset(schedule_df) == expected
        assert get_max_task_fraction(schedule_df) < 1.5 / NUM_TASKS


def test_schedule_moves_partition_count_scales_with_rows_across_all_plans(
    spark, pairs, capsys
):
    incumbent_df = pairs.selectExpr(*PAIR_KEY, "int(id % 6 + 1) AS day_id")
    exploded_df = pairs.selectExpr(
        "*", "explode(array('first', 'second')) AS plan_name"
    )
    plans_df = exploded_df.selectExpr(
        "plan_name", *PAIR_KEY, "pmod(hash(id, plan_name), 6) + 1 AS day_id"
    )
    expected = collect_multiset(schedule_moves(plans_df, incumbent_df))
    with settings(spark, SMALL_TASK_CONF):
        moves_df = schedule_moves(plans_df, incumbent_df)
        assert expected and collect_multiset(moves_df) == expected
        assert get_customer_shuffle_partitions(moves_df, capsys) == {3 * NUM_TASKS}


def get_customer_join_types(df, capsys):
    """Return the physical join strategies used for joins on customerid."""
    df.explain()
    return set(re.findall(r"(\w+Join) \[customerid#", capsys.readouterr().out))


def test_bottleneck_products_uses_shuffled_hash_join(spark, eligibility, capsys):
    with settings(spark, SMALL_TASK_CONF):
        products_df = bounds.bottleneck_products(eligibility)
        assert get_customer_join_types(products_df, capsys) == {"ShuffledHashJoin"}


def test_day_unlock_gains_uses_shuffled_hash_join(spark, eligibility, capsys):
    with settings(spark, SMALL_TASK_CONF):
        gains_df = bounds.day_unlock_gains(eligibility)
        assert get_customer_join_types(gains_df, capsys) == {"ShuffledHashJoin"}


def test_impute_missing_flags_uses_shuffled_hash_join(spark, eligibility, capsys):
    with settings(spark, SMALL_TASK_CONF):
        imputed_df = impute_missing_flags(eligibility)
        assert get_customer_join_types(imputed_df, capsys) == {"ShuffledHashJoin"}
