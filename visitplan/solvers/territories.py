"""Balance each team's weekly load without worsening any customer's fitness.

At its best fitness, a customer has a lower bound on the load of each subset of days (the
``floors`` column), and any daily loads that satisfy all 64 bounds are feasible. The bounds are
additive: a team's daily loads are feasible exactly when they satisfy the sum of its customers'
bounds. This gives the team's minimum peak in closed form, and lets a large team be solved top
down as a tree of bounded-size blocks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.cluster.skew import split_by_skew
from visitplan.functions.days import ALL_DAYS_MASK
from visitplan.operators.accounts import join_accounts
from visitplan.operators.eligibility import PAIR_KEY
from visitplan.solvers import kernels
from visitplan.solvers.bounds import customer_bounds, ceil_per_day_sql
from visitplan.solvers.classes import (
    assign_days_by_quota,
    init_pairs,
    rank_in_class,
    run_kernel,
)
from visitplan.solvers.exact import solve_class_quotas

BLOCK_SIZE = 1_024

# A day subset's load is at least the load confined to any superset, minus best_fitness per extra day.
_LOWER_BOUNDS_SQL = """
    aggregate(array(1, 2, 4, 8, 16, 32), confined, (floors, day) ->
        transform(floors, (own, s) -> greatest(own, floors[s | day] - best_fitness)))"""


def territory_balanced_schedule(
    eligibility: DataFrame, accounts: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Minimize each territory's peak daily load while keeping every customer at its best fitness.

    A customer without a territory is treated as its own team. Each task solves at most roughly
    ``block_size`` members of a team.
    """
    if block_size < 2:
        raise ValueError("A block must hold at least two members")
    pairs = rank_in_class(init_pairs(eligibility))
    customers = materialize(
        join_accounts(pairs.map(customer_bounds).union(), accounts).selectExpr(
            "customerid",
            "classes",
            "best_fitness AS fitness",
            "territory_id",
            "struct(isnull(territory_id) AS alone, nvl(territory_id, customerid) AS id) AS team",
            f"{_LOWER_BOUNDS_SQL} AS floors",
        )
    )
    members = customers.selectExpr("team", "customerid AS member", "floors")
    weeks = _solve_member_weeks(members, block_size).withColumnRenamed(
        "member", "customerid"
    )
    quotas = solve_class_quotas(customers.join(weeks, "customerid"), "week").drop(
        "team", "floors", "week"
    )
    assigned = assign_days_by_quota(pairs, pairs.route(materialize(quotas)))
    return assigned.select(
        *PAIR_KEY, "day", "fitness", "territory_id", "territory_peak"
    )


def _solve_member_weeks(members: DataFrame, block_size: int) -> DataFrame:
    """Compute each member's daily loads (``week``) and its team's ``territory_peak``."""
    if members.groupBy("team").count().filter(F.col("count") > block_size).isEmpty():
        return _solve_teams(members)

    with_size = (
        split_by_skew(members, "team").with_totals({"size": F.count("*")}).union()
    )
    is_large = F.col("size") > block_size
    block_id = F.expr(f"pmod(xxhash64(member), ceil(size / {block_size}))")
    blocks = materialize(
        _pool_members(
            with_size.filter(is_large).withColumn("block", block_id), "team", "block"
        )
    )
    block_weeks = _solve_member_weeks(
        blocks.selectExpr("team", "block AS member", "floors"), block_size
    )
    solved_blocks = blocks.join(
        block_weeks.withColumnRenamed("member", "block"), ["team", "block"]
    )
    return _solve_teams(with_size.filter(~is_large)).unionByName(
        _split_pool_loads(solved_blocks)
    )


def _solve_teams(members: DataFrame) -> DataFrame:
    peak = F.expr(
        f"array_max(transform(floors, (n, s) -> if(s = 0, 0, {ceil_per_day_sql('n', 's')})))"
    )
    teams = _pool_members(members, "team").withColumn("territory_peak", peak)
    return _split_pool_loads(
        teams.withColumn("week", F.array_repeat("territory_peak", 6))
    )


def _pool_members(members: DataFrame, *keys: str) -> DataFrame:
    """Collect bounded groups of ``members``, sorted for deterministic retries, and sum their ``floors``."""
    sorted_members = F.sort_array(F.collect_list(F.struct("member", "floors"))).alias(
        "members"
    )
    summed_bounds = F.expr(f"""
        transform(sequence(0, {ALL_DAYS_MASK}), s ->
            aggregate(members, 0L, (total, m) -> total + m.floors[s]))""")
    return (
        members.groupBy(*keys).agg(sorted_members).withColumn("floors", summed_bounds)
    )


def _split_pool_loads(pools: DataFrame) -> DataFrame:
    """Allocate each pool's daily loads (``week``) among its members."""
    allocated = pools.withColumn(
        "weeks", run_kernel(kernels.share_out, "members.floors", "week")
    )
    explode_members_sql = "inline(arrays_zip(members.member, weeks)) AS (member, week)"
    return allocated.selectExpr("team", "territory_peak", explode_members_sql)
