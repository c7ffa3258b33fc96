"""Queries for load-aware scheduling and lower bounds on fitness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitplan.plans.common_sql import INCUMBENT_CTE, PAIRS_CTE, DAY_IDS_SQL
from visitplan.plans.inputs import load_assigned, load_schedule
from visitplan.solvers import bounds, catch_up, exact, greedy, methods, territories
from visitplan.sources.tables import load_table, load_tables


def greedy_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to its least-loaded valid day, most constrained products first."""
    return greedy.greedy_schedule(load_table(spark, data_dir, "eligibility"))


def optimal_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a schedule with optimal fitness for every customer."""
    return exact.optimal_schedule(load_table(spark, data_dir, "eligibility"))


def repair_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix violations in the existing schedule while preserving all valid assignments."""
    eligibility = load_table(spark, data_dir, "eligibility")
    return exact.repair_schedule(load_schedule(spark, data_dir), eligibility)


def rebalance_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the existing schedule by applying all single-product moves to less-loaded days."""
    eligibility = load_table(spark, data_dir, "eligibility")
    return exact.rebalance_schedule(load_schedule(spark, data_dir), eligibility)


def fewest_moves_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the optimal schedule with the fewest changes to the existing one."""
    eligibility = load_table(spark, data_dir, "eligibility")
    return exact.fewest_moves_schedule(load_schedule(spark, data_dir), eligibility)


def capped_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule as many offers as the daily caps allow and report the deferred products."""
    return exact.capped_schedule(
        *load_tables(spark, data_dir, "eligibility", "accounts")
    )


def fewest_visits_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all products in the fewest weekly visits while keeping peak load low."""
    return exact.fewest_visits_schedule(load_table(spark, data_dir, "eligibility"))


def territory_balanced_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an optimal schedule that also minimises each territory's peak daily load."""
    tables = load_tables(spark, data_dir, "eligibility", "accounts")
    return territories.territory_balanced_schedule(*tables)


def catch_up_schedule(
    spark: SparkSession, data_dir: str, today: date = date(2024, 4, 25)
) -> DataFrame:
    """Reschedule the rest of the current week, accounting for offers already made."""
    tables = load_tables(spark, data_dir, "eligibility", "offer_log")
    return catch_up.catch_up_schedule(*tables, today)


def compare_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score four scheduling methods and compare them with the existing schedule."""
    eligibility = load_table(spark, data_dir, "eligibility")
    return methods.compare_methods(eligibility, load_assigned(spark, data_dir))


def _bottlenecks_sql(pairs: str, keys: str = "customerid") -> str:
    return f"""(
        SELECT {keys}, day_set, sum(n)::BIGINT AS confined,
               ceil(confined / len(day_set))::INT AS best_fitness
        FROM (SELECT *, unnest(list_transform(range(1, 64), lambda s:
                  list_filter([1, 2, 3, 4, 5, 6], lambda d: (s >> (d - 1)) & 1 = 1))) AS day_set
              FROM (SELECT {keys}, valid, count(*) AS n FROM {pairs} GROUP BY ALL))
        WHERE list_has_all(day_set, valid) GROUP BY {keys}, day_set
        QUALIFY row_number() OVER (
            PARTITION BY {keys} ORDER BY confined / len(day_set) DESC, len(day_set) DESC) = 1)"""


_BOUNDS = f"""{PAIRS_CTE},
    bounds AS (
        FROM (SELECT customerid, count(*) AS pairs,
                     list_unique(flatten(list(valid)))::INT AS active_days
              FROM pairs GROUP BY ALL)
        JOIN {_bottlenecks_sql("pairs")} USING (customerid))"""


def best_possible_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's minimum achievable fitness and bottleneck days."""
    return bounds.best_possible_fitness(load_table(spark, data_dir, "eligibility"))


BEST_POSSIBLE_FITNESS_SQL = f"""
    WITH {_BOUNDS}
    SELECT customerid, pairs, active_days, array_to_string(day_set, ',') AS bottleneck_days,
           confined, best_fitness
    FROM bounds"""


def optimality_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between existing and optimal fitness for each customer."""
    eligibility = load_table(spark, data_dir, "eligibility")
    return bounds.optimality_gap(load_assigned(spark, data_dir), eligibility)


OPTIMALITY_GAP_SQL = f"""
    WITH {_BOUNDS}, {INCUMBENT_CTE}
    SELECT customerid, fitness, best_fitness, fitness - best_fitness AS excess
    FROM incumbent_fitness FULL JOIN bounds USING (customerid)"""


def bottleneck_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products whose limited valid days most often prevent a balanced schedule."""
    return bounds.bottleneck_products(load_table(spark, data_dir, "eligibility"))


BOTTLENECK_PRODUCTS_SQL = f"""
    WITH {_BOUNDS}
    SELECT product,
           count(*) FILTER (best_fitness > ceil(bounds.pairs / active_days)
                            AND list_has_all(day_set, valid)) AS squeezed_customers,
           count(*) AS customers, squeezed_customers / customers AS share
    FROM pairs JOIN bounds USING (customerid) GROUP BY product HAVING squeezed_customers > 0"""


def day_unlock_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers whose optimal fitness would improve, per product and added valid day."""
    return bounds.day_unlock_gains(load_table(spark, data_dir, "eligibility"))


def cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose existing schedule exceeds their daily cap and flag avoidable cases."""
    eligibility, accounts = load_tables(spark, data_dir, "eligibility", "accounts")
    return bounds.cap_breaches(load_assigned(spark, data_dir), eligibility, accounts)


CAP_BREACHES_SQL = f"""
    WITH {_BOUNDS}, {INCUMBENT_CTE},
    surplus AS (
        FROM incumbent JOIN accounts USING (customerid) WHERE daily_cap >= 0
        QUALIFY row_number() OVER (PARTITION BY customerid, day_id) > daily_cap)
    SELECT customerid, daily_cap, count(DISTINCT day_id) AS days_over, count(*) AS offers_over,
           best_fitness, coalesce(best_fitness <= daily_cap, true) AS avoidable
    FROM surplus LEFT JOIN bounds USING (customerid) GROUP BY ALL"""


def day_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lost offers and the change in optimal score from closing each weekday."""
    return bounds.day_closure_impact(load_table(spark, data_dir, "eligibility"))


DAY_CLOSURE_IMPACT_SQL = f"""
    WITH {_BOUNDS},
    closed AS (
        SELECT customerid, day_id, list_filter(valid, lambda d: d != day_id) AS valid
        FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS day_id FROM pairs)),
    losses AS (SELECT customerid, day_id, count(*) FILTER (valid = []) AS lost FROM closed
               GROUP BY ALL),
    remaining AS {_bottlenecks_sql("(FROM closed WHERE valid != [])", "customerid, day_id")}
    SELECT day_id AS closed_day, coalesce(sum(lost), 0)::BIGINT AS lost_pairs,
           count(*) FILTER (lost = b.pairs) AS lost_customers,
           count(*) FILTER (r.best_fitness > b.best_fitness) AS worse_customers,
           avg(b.best_fitness) FILTER (lost < b.pairs) AS score_before,
           avg(r.best_fitness) AS score_after
    FROM {DAY_IDS_SQL} LEFT JOIN losses USING (day_id) LEFT JOIN bounds b USING (customerid)
    LEFT JOIN remaining r USING (customerid, day_id) GROUP BY day_id"""
