"""Compare candidate plans, pair by pair, against eligibility or the current schedule.

The baseline is unioned with the candidates as an additional plan with a null ``plan_name``.
A single shuffle then colocates each customer's rows across all plans. After aggregation, a pair
has only a few rows per plan, and a window function propagates the baseline values to those rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitplan.cluster.skew import Split, alias_columns, split_by_skew
from visitplan.functions.days import DAY_IDS, first_day, single_day_mask
from visitplan.functions.weights import day_counts
from visitplan.operators.eligibility import HAS_PAIR_KEY, PAIR_KEY
from visitplan.operators.fitness import (
    LOAD_COLUMNS,
    PLAN_CUSTOMER_KEY,
    day_load_aggregates,
    with_day_name,
    overall_performance,
)

_ON_VALID_DAY = "plan_name IS NOT NULL AND days & valid != 0"


def plan_leaderboard(
    plans: DataFrame, eligibility: DataFrame, min_coverage: float = 0.95
) -> DataFrame:
    """Rank plans by score, listing those that cover at least ``min_coverage`` of the pairs first."""
    coverage_stats = (
        _union_with_baseline(
            _plans_to_day_bitmasks(plans.filter(HAS_PAIR_KEY)), eligibility
        )
        .map(_entries)
        .union()
        .groupBy("plan_name")
        .agg(F.count_if("is_placed").alias("placed"), F.count("*").alias("entries"))
        .withColumn("coverage", F.col("placed") / _baseline_value("entries"))
    )
    scored_plans = (
        overall_performance(plans, "plan_name")
        .withColumnRenamed("overall_performance", "score")
        .join(coverage_stats, "plan_name", "left")
        .fillna(0, ["placed", "coverage"])
        .withColumn("qualified", F.col("coverage") >= min_coverage)
    )
    # Both unpartitioned windows process only one row per plan.
    rank_window = Window.orderBy(
        F.desc("qualified"), F.asc_nulls_last("score"), "plan_name"
    )
    rank = F.row_number().over(rank_window).alias("place")
    return scored_plans.select(
        "plan_name", "placed", "coverage", "qualified", "score", rank
    )


def best_plan_per_customer(plans: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Build a schedule from each customer's valid plan with the best (lowest) fitness.

    A plan is valid for a customer if it schedules each of their pairs exactly once on a valid day
    and has no extra rows for them. If no plan is valid, fall back to the baseline, which lists
    the pairs without assigned days.
    """

    def find_best_plan(stacked: DataFrame) -> DataFrame:
        by_plan_and_customer = _entries(stacked).groupBy(*PLAN_CUSTOMER_KEY)
        plan_stats = by_plan_and_customer.agg(
            F.count("*").alias("entries"),
            F.every("is_placed").alias("all_placed"),
            F.greatest(*day_counts().values()).cast("int").alias("fitness"),
        ).withColumn("pairs", _baseline_value("entries", "customerid"))
        best_plan_sql = "min(struct(fitness, plan_name)) FILTER (WHERE all_placed AND entries = pairs)"
        return plan_stats.groupBy("customerid").agg(F.expr(best_plan_sql).alias("best"))

    def select_best_plan_rows(candidates: DataFrame) -> DataFrame:
        # A plain equality would be optimized into a join key and cause an extra shuffle.
        selected = candidates.filter(
            "if(best IS NULL, plan_name IS NULL, plan_name = best.plan_name)"
        )
        day_id = first_day("nvl2(plan_name, days, 0)").alias("day_id")
        return selected.select(
            *PAIR_KEY, day_id, "best.fitness", "plan_name"
        ).distinct()

    stacked = _union_with_baseline(
        _plans_to_day_bitmasks(plans.filter("customerid IS NOT NULL")), eligibility
    )
    schedule = with_day_name(
        stacked.join(stacked.map(find_best_plan)).map(select_best_plan_rows).union()
    )
    return schedule.select(*PAIR_KEY, "day", "fitness", "plan_name")


def pick_position_bias(plans: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Count how often each plan picks the nth valid day, with a chi-square uniformity statistic."""

    def count_picks(stacked: DataFrame) -> DataFrame:
        pick_counts = stacked.groupBy(*PAIR_KEY, "plan_name", "days").agg(
            F.count("*").alias("copies")
        )
        return pick_counts.withColumn("valid", _baseline_value("days", *PAIR_KEY))

    slot_counts_sql = ", ".join(
        f"sum(if(slot = {slot}, copies, 0))" for slot in DAY_IDS
    )
    slot_counts = (
        _union_with_baseline(
            _plans_to_day_bitmasks(plans.filter(HAS_PAIR_KEY)), eligibility
        )
        .map(count_picks)
        .union()
        .filter(f"{_ON_VALID_DAY} AND bit_count(valid) > 1")
        .withColumn("slot", F.expr("bit_count(valid & (2 * days - 1))"))
        .groupBy("plan_name", F.bit_count("valid").alias("valid_count"))
        .agg(
            F.expr(f"array({slot_counts_sql}) AS slots"), F.sum("copies").alias("total")
        )
    )
    observed_and_expected = slot_counts.withColumns(
        {
            "slots": F.expr("slice(slots, 1, valid_count)"),
            "even": F.expr("total / valid_count"),
        }
    )
    return observed_and_expected.selectExpr(
        "*", "posexplode(slots) AS (position, picks)"
    ).selectExpr(
        "plan_name",
        "valid_count",
        "position + 1 AS slot",
        "picks",
        "picks / total AS share",
        "aggregate(slots, 0D, (chi, seen) -> chi + pow(seen - even, 2) / even) AS chi_square",
    )


def schedule_moves(plans: DataFrame, current_schedule: DataFrame) -> DataFrame:
    """Count the pairs each plan moves, by source and target day; day 0 means unscheduled.

    Both inputs contain day assignments, and each pair is counted on its earliest day. Dropped
    counts are derived by subtracting a plan's retained counts from the current schedule's totals,
    which avoids replicating the current schedule for each plan.
    """

    def get_moved_or_dropped_count(metric: str) -> Column:
        dropped_count = _baseline_value(metric, "from_day", "to_day") - F.col(metric)
        return F.when(F.col("to_day") > 0, F.col(metric)).otherwise(dropped_count)

    stacked = _union_with_baseline(
        plans.filter(HAS_PAIR_KEY), current_schedule.select(*PAIR_KEY, "day_id")
    )
    retained_counts = _aggregate_moves(
        stacked.map(_count_retained_per_customer).union()
    )
    # Pad with zero-count rows so drops are reported even if a plan retains no pairs from a day.
    columns_sql = "from_day, to_day, offers, customers"
    zero_rows_sql = ", ".join(f"{day}, 0, 0L, 0L" for day in DAY_IDS)
    padded = retained_counts.selectExpr(
        "plan_name", f"stack(7, {columns_sql}, {zero_rows_sql}) AS ({columns_sql})"
    )
    return (
        _aggregate_moves(padded)
        .withColumns(
            {
                metric: get_moved_or_dropped_count(metric)
                for metric in ("offers", "customers")
            }
        )
        .filter("plan_name IS NOT NULL AND offers > 0")
    )


def _count_retained_per_customer(stacked: DataFrame) -> DataFrame:
    """Count each customer's pairs by plan, source day and target day.

    In rows with ``to_day`` 0, ``offers`` is the number of pairs from ``from_day`` that the plan
    retains, and ``customers`` is 1 if it retains all of them.
    """
    earliest_days = stacked.groupBy(*PAIR_KEY, "plan_name").agg(
        F.min("day_id").alias("day_id")
    )
    to_day_rows_sql = ", ".join(
        f"{day}, {load}, int({load} > 0)" for day, load in zip(DAY_IDS, LOAD_COLUMNS)
    )
    unpivot_sql = f"stack(7, 0, kept, int(kept = held), {to_day_rows_sql}) AS (to_day, offers, customers)"
    return (
        earliest_days.withColumn(
            "from_day", F.zeroifnull(_baseline_value("day_id", *PAIR_KEY))
        )
        .groupBy(*PLAN_CUSTOMER_KEY, "from_day")
        .agg(F.count("*").alias("kept"), *alias_columns(day_load_aggregates()))
        .withColumn("held", _baseline_value("kept", "customerid", "from_day"))
        .selectExpr("plan_name", "from_day", unpivot_sql)
    )


def _aggregate_moves(moves: DataFrame) -> DataFrame:
    totals = [F.sum(metric).alias(metric) for metric in ("offers", "customers")]
    return moves.groupBy("plan_name", "from_day", "to_day").agg(*totals)


def _plans_to_day_bitmasks(plans: DataFrame) -> DataFrame:
    """Encode each assigned day as a single-day bitmask to match the eligibility schema."""
    return plans.select("plan_name", *PAIR_KEY, single_day_mask("day_id").alias("days"))


def _union_with_baseline(plans: DataFrame, baseline: DataFrame) -> Split:
    stacked = plans.unionByName(baseline.filter(HAS_PAIR_KEY), allowMissingColumns=True)
    return split_by_skew(stacked, "customerid").colocate()


def _baseline_value(column: str, *partition_keys: str) -> Column:
    """Return the baseline's integer value per window partition, OR-ing multiple day bitmasks."""
    return F.bit_or(F.when(F.isnull("plan_name"), F.col(column))).over(
        Window.partitionBy(*partition_keys)
    )


def _entries(stacked: DataFrame) -> DataFrame:
    """Aggregate to one row per plan and pair key.

    ``is_placed`` is true if the plan schedules the pair exactly once, on a valid day.
    """
    entries = stacked.groupBy(*PAIR_KEY, "plan_name").agg(
        F.count("*").alias("copies"), F.bit_or("days").alias("days")
    )
    with_valid_days = entries.withColumn(
        "valid", F.zeroifnull(_baseline_value("days", *PAIR_KEY))
    )
    return with_valid_days.withColumn(
        "is_placed", F.expr(f"copies = 1 AND {_ON_VALID_DAY}")
    )
