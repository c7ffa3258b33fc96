"""Queries that compare candidate plans with the incumbent schedule and with eligibility."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from visitplan.cluster.scratch import create_scratch_folder
from visitplan.jobs.grading import grade_stored_schedules
from visitplan.operators import comparison, plan_review, reports
from visitplan.plans import drawing, scoring
from visitplan.plans.common_sql import (
    GRADE_CASE_SQL,
    INCUMBENT_CTE,
    HAS_PAIR_KEY_SQL,
    DAY_NAMES_SQL,
    PAIRS_CTE,
    PLANS_CTE,
    fitness_summary_sql,
)
from visitplan.plans.inputs import load_assigned, load_plans, load_schedulable_rows
from visitplan.sources.tables import load_table, table_path
from visitplan.sources.versions import VersionStore

_PLACED = """placed AS (
    SELECT plan_name, customerid, product, min(day_id) AS day_id
    FROM candidate_schedules JOIN pairs USING (customerid, product)
    GROUP BY ALL HAVING count(*) = 1 AND bool_or(list_contains(valid, day_id)))"""


def compare_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each plan and grade it against the incumbent schedule."""
    return comparison.compare_schedules(
        load_plans(spark, data_dir), load_assigned(spark, data_dir)
    )


COMPARE_SCHEDULES_SQL = f"""
    WITH {INCUMBENT_CTE}, {PLANS_CTE},
    scores AS (
        SELECT plan_name, avg(fitness) AS score,
               (SELECT avg(fitness) FROM incumbent_fitness) AS incumbent_score
        FROM plan_fitness GROUP BY plan_name)
    SELECT *, round(score - incumbent_score, 12) AS gap, {GRADE_CASE_SQL} AS grade FROM scores"""


def plan_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan with the incumbent schedule per customer, and grade it per channel."""
    return comparison.plan_head_to_head(
        load_plans(spark, data_dir),
        load_assigned(spark, data_dir),
        load_table(spark, data_dir, "accounts"),
    )


PLAN_HEAD_TO_HEAD_SQL = f"""
    WITH {INCUMBENT_CTE}, {PLANS_CTE},
    tally AS (
        SELECT plan_name, coalesce(channel, 'unknown') AS channel,
               count(*) FILTER (p.fitness < i.fitness) AS wins,
               count(*) FILTER (p.fitness = i.fitness) AS ties,
               count(*) FILTER (p.fitness > i.fitness) AS losses, avg(p.fitness - i.fitness) AS gap
        FROM plan_fitness p JOIN incumbent_fitness i USING (customerid)
        LEFT JOIN accounts USING (customerid) GROUP BY ALL)
    SELECT *, {GRADE_CASE_SQL} AS grade FROM tally"""


def schedule_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products each plan would move, by source and target day."""
    return plan_review.schedule_moves(
        load_plans(spark, data_dir), load_assigned(spark, data_dir)
    )


SCHEDULE_MOVES_SQL = f"""
    WITH {INCUMBENT_CTE}, {PLANS_CTE},
    old AS (
        SELECT *, unnest((SELECT list(DISTINCT plan_name) FROM plans WHERE {HAS_PAIR_KEY_SQL})) AS plan_name
        FROM (SELECT customerid, product, min(day_id) AS from_day
              FROM incumbent WHERE {HAS_PAIR_KEY_SQL} GROUP BY ALL)),
    new AS (
        SELECT plan_name, customerid, product, min(day_id) AS to_day
        FROM plans WHERE {HAS_PAIR_KEY_SQL} GROUP BY ALL)
    SELECT plan_name, coalesce(from_day, 0) AS from_day, coalesce(to_day, 0) AS to_day,
           count(*) AS offers, count(DISTINCT customerid) AS customers
    FROM old FULL JOIN new USING (plan_name, customerid, product) GROUP BY ALL"""


def plan_leaderboard(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.95
) -> DataFrame:
    """Rank the plans, using a coverage threshold so that none can win by omitting products."""
    plans = load_table(spark, data_dir, "candidate_schedules")
    return plan_review.plan_leaderboard(
        plans, load_schedulable_rows(spark, data_dir), min_coverage
    )


PLAN_LEADERBOARD_SQL = f"""
    WITH {PAIRS_CTE}, {PLANS_CTE}, {_PLACED},
    counted AS (
        SELECT plan_name, (SELECT count(*) FROM placed WHERE plan_name = n.plan_name) AS placed,
               (SELECT avg(fitness) FROM plan_fitness WHERE plan_name = n.plan_name) AS score,
               (SELECT greatest(count(*), 1) FROM pairs) AS needed
        FROM (SELECT DISTINCT plan_name FROM candidate_schedules) n)
    SELECT plan_name, placed, placed / needed AS coverage, coverage >= 0.95 AS qualified, score,
           (row_number() OVER (ORDER BY qualified DESC, score NULLS LAST, plan_name))::INT AS place
    FROM counted"""


def best_plan_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one schedule from each customer's best plan that passes validation."""
    plans = load_table(spark, data_dir, "candidate_schedules")
    return plan_review.best_plan_per_customer(
        plans, load_schedulable_rows(spark, data_dir)
    )


BEST_PLAN_PER_CUSTOMER_SQL = f"""
    WITH {PAIRS_CTE}, {PLANS_CTE}, {_PLACED},
    chosen AS (
        SELECT plan_name, customerid, fitness
        FROM (SELECT plan_name, customerid, count(*) AS n FROM placed GROUP BY ALL)
        JOIN (SELECT plan_name, customerid, count(*) AS n FROM candidate_schedules GROUP BY ALL)
            USING (plan_name, customerid, n)
        JOIN (SELECT customerid, count(*) AS n FROM pairs GROUP BY ALL) USING (customerid, n)
        JOIN plan_fitness USING (plan_name, customerid)
        QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY fitness, plan_name) = 1)
    SELECT customerid, product, {DAY_NAMES_SQL}[day_id] AS day, fitness, plan_name
    FROM pairs LEFT JOIN chosen USING (customerid)
    LEFT JOIN placed USING (plan_name, customerid, product)"""


def pick_position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each plan picks uniformly among valid days or favours some positions."""
    return plan_review.pick_position_bias(
        load_plans(spark, data_dir), load_schedulable_rows(spark, data_dir)
    )


PICK_POSITION_BIAS_SQL = f"""
    WITH {PAIRS_CTE},
    picked AS (
        SELECT plan_name, day_id, len(valid)::INT AS valid_count,
               list_position(valid, day_id) AS slot
        FROM candidate_schedules JOIN pairs USING (customerid, product)
        WHERE valid_count > 1 AND slot IS NOT NULL),
    slots AS (
        SELECT *, total / valid_count AS even, unnest(range(1, valid_count + 1))::INT AS slot
        FROM (SELECT plan_name, valid_count, count(*) AS total FROM picked GROUP BY ALL))
    SELECT plan_name, valid_count, slot, count(day_id) AS picks, picks / total AS share,
           sum((picks - even) ** 2 / even) OVER (PARTITION BY plan_name, valid_count) AS chi_square
    FROM slots LEFT JOIN picked USING (plan_name, valid_count, slot)
    GROUP BY plan_name, valid_count, slot, total, even"""


def approx_fitness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of customer fitness for each plan."""
    return reports.fitness_quantiles(load_plans(spark, data_dir))


def grade_stored_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the replayable and manual schedules, then grade them separately and combined."""
    scratch_dir = create_scratch_folder(spark, "schedules")
    replay_path = f"{scratch_dir}/replay"
    manual_path = f"{scratch_dir}/manual"
    VersionStore(spark, replay_path).store(drawing.replay_schedule(spark, data_dir))
    VersionStore(spark, manual_path).store(scoring.grids_to_schedule(spark, data_dir))
    baseline_path = table_path(data_dir, "incumbent_schedule")
    schedule_paths = {
        "replay": [replay_path],
        "manual": [manual_path],
        "combined": [replay_path, manual_path],
    }
    graded = [
        grade_stored_schedules(spark, paths, baseline_path).selectExpr(
            f"'{name}' AS schedule_name", "*"
        )
        for name, paths in schedule_paths.items()
    ]
    return reduce(DataFrame.union, graded)


GRADE_STORED_SCHEDULE_SQL = f"""
    WITH {INCUMBENT_CTE},
    stored AS (
        SELECT unnest(['replay', 'combined']) AS schedule_name, *
        FROM ({drawing.REPLAY_SCHEDULE_SQL})
        UNION ALL
        SELECT unnest(['manual', 'combined']), * FROM ({scoring.GRIDS_TO_SCHEDULE_SQL})),
    counted AS {fitness_summary_sql("(SELECT *, day AS day_id FROM stored)", "schedule_name, customerid")},
    stated AS (
        SELECT schedule_name, avg(said) AS score,
               count(DISTINCT customerid) FILTER (said != fitness) AS misstated
        FROM (SELECT DISTINCT schedule_name, customerid, fitness AS said FROM stored)
        JOIN counted USING (schedule_name, customerid) GROUP BY ALL),
    totals AS (
        SELECT schedule_name, sum(offers)::BIGINT AS offers, count(*) AS customers,
               avg(fitness) AS true_score
        FROM counted GROUP BY ALL)
    SELECT schedule_name, coalesce(offers, 0) AS offers, coalesce(customers, 0) AS customers,
           score, true_score, coalesce(misstated, 0) AS misstated, incumbent_score,
           score - incumbent_score AS gap, {GRADE_CASE_SQL} AS grade
    FROM (
        SELECT unnest(['replay', 'manual', 'combined']) AS schedule_name,
               (SELECT avg(fitness) FROM incumbent_fitness) AS incumbent_score)
    LEFT JOIN totals USING (schedule_name) LEFT JOIN stated USING (schedule_name)"""
