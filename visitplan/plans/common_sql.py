"""Shared fragments of the DuckDB reference SQL that the named queries are tested against.

From `TYPED_CTE` onward, each constant holds one or more CTEs for a ``WITH`` clause.
"""

from visitplan.functions.days import DAY_COLUMNS, DAY_NAMES

DAY_NAMES_SQL = str(list(DAY_NAMES))
DAY_FLAGS_SQL = ", ".join(DAY_COLUMNS)
VALID = f"list_filter([1, 2, 3, 4, 5, 6], lambda d: [{DAY_FLAGS_SQL}][d] > 0)"
DAY_IDS_SQL = "(SELECT unnest([1, 2, 3, 4, 5, 6]) AS day_id)"
HAS_PAIR_KEY_SQL = "customerid IS NOT NULL AND product IS NOT NULL"
VALID_DAYS_UNION_SQL = "list_sort(list_distinct(flatten(list(valid))))"
GRADE_CASE_SQL = """CASE WHEN gap <= 0 THEN 100 WHEN gap < 5 THEN 95 WHEN gap < 10 THEN 90
    WHEN gap < 20 THEN 85 WHEN gap < 30 THEN 80 WHEN gap < 40 THEN 70 WHEN gap >= 40 THEN 60 END"""


def ascii_lower(text: str) -> str:
    """Build SQL that trims spaces from ``text`` and lowercases only its ASCII letters."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate(trim({text}, ' '), '{letters.upper()}', '{letters}')"


def number(text: str, sql_type: str) -> str:
    """Build SQL that parses the integer part of a numeric string, or returns null if invalid."""
    digits = rf"regexp_extract({text}, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1)"
    return f"try_cast({digits} AS {sql_type})"


def with_fitness(relation: str, keys: str = "customerid") -> str:
    """Build a subquery that adds the day name and fitness per ``keys``, based on ``day_id``."""
    return f"""(
        SELECT *, {DAY_NAMES_SQL}[day_id] AS day, (max(day_load) OVER (PARTITION BY {keys}))::INT AS fitness
        FROM (SELECT *, count(*) OVER (PARTITION BY {keys}, day_id) AS day_load FROM {relation}))"""


def fitness_summary_sql(relation: str, keys: str = "customerid") -> str:
    """Build a subquery that returns offers, days used, fitness and busiest day per ``keys``."""
    return f"""(
        SELECT {keys}, sum(n)::BIGINT AS offers, count(*)::INT AS days_used, max(n)::INT AS fitness,
               first(day_id ORDER BY n DESC, day_id) AS busiest_day
        FROM (SELECT {keys}, day_id, count(*) AS n FROM {relation} GROUP BY ALL) GROUP BY ALL)"""


def draw(seed: str) -> str:
    """Build SQL that hashes the seed and pair key to a reproducible 32-bit random draw."""
    key = f"concat({seed}, ':', customerid, ':', product)"
    return f"('0x' || substr(md5({key}), 1, 8))::BIGINT"


def build_picks_cte(runs: int = 1) -> str:
    """Build the ``picks`` CTE, applying the replayable heuristic to ``used`` once per ``run``."""
    return f"""{PROFILE_CTE},
    wheels AS (
        SELECT customerid, active_days, total, list(staked ORDER BY day_id) AS edges
        FROM profile GROUP BY ALL),
    drawn AS (
        SELECT *, {draw("75 + 100 * run")} AS plain, {draw("42 + 100 * run")} AS dice
        FROM (SELECT *, unnest(range({runs}))::INT AS run FROM used)
        JOIN wheels USING (customerid)),
    picks AS (
        SELECT *,
               valid[1 + (plain * (len(valid) - 1) + 2147483648) // 4294967296] AS plain_day,
               len(valid) = active_days AND active_days > 1 AS spins,
               if(spins, valid[1 + len(list_filter(
                   edges, lambda e: e * 4294967296 <= dice * total * (active_days - 1)))],
                  plain_day) AS day_id
        FROM drawn)"""


TYPED_CTE = """typed AS (
    SELECT {} AS customerid, nullif(trim(product, ' '), '') AS product, {}
    FROM eligibility_raw)""".format(
    number("customerid", "BIGINT"),
    ", ".join(f"{number(day, 'INT')} AS {day}" for day in DAY_COLUMNS),
)

LISTED_CTE = (
    f"listed AS (SELECT customerid, product, {VALID} AS valid FROM eligibility)"
)

SCHEDULABLE_CTE = f"{LISTED_CTE}, used AS (FROM listed WHERE customerid IS NOT NULL AND len(valid) > 0)"

PAIRS_CTE = f"""{SCHEDULABLE_CTE},
    pairs AS (
        SELECT customerid, product, {VALID_DAYS_UNION_SQL} AS valid FROM used WHERE {HAS_PAIR_KEY_SQL} GROUP BY ALL)"""

PROFILE_CTE = """profile AS (
    SELECT *, sum(total - available) OVER (PARTITION BY customerid ORDER BY day_id) AS staked,
           (total - available) / total AS scarcity,
           if(active_days = 1, 1, (total - available) / (total * (active_days - 1))) AS weight,
           if(active_days = 1, 1, staked / (total * (active_days - 1))) AS threshold
    FROM (
        SELECT customerid, day_id, count(*) AS available,
               (sum(count(*)) OVER (PARTITION BY customerid))::BIGINT AS total,
               (count(*) OVER (PARTITION BY customerid))::INT AS active_days
        FROM (SELECT customerid, unnest(valid) AS day_id FROM used) GROUP BY customerid, day_id))"""

INCUMBENT_CTE = f"""named_days AS (
        SELECT customerid, product,
               list_position({list(DAY_COLUMNS)}, {ascii_lower("day_name")}) AS day_id
        FROM incumbent_schedule),
    incumbent AS (FROM named_days WHERE customerid IS NOT NULL AND day_id IS NOT NULL),
    incumbent_fitness AS {fitness_summary_sql("incumbent")}"""

PLANS_CTE = f"""plans AS (
        FROM candidate_schedules WHERE customerid IS NOT NULL AND day_id BETWEEN 1 AND 6),
    plan_fitness AS {fitness_summary_sql("plans", "plan_name, customerid")}"""

EDITS_CTE = f"""edits AS (
        SELECT *, if(op = 'upsert', {VALID}, []) AS valid
        FROM eligibility_changes WHERE {HAS_PAIR_KEY_SQL} AND op IN ('upsert', 'delete')),
    winners AS (
        FROM edits QUALIFY row_number() OVER (
            PARTITION BY customerid, product ORDER BY changed_at DESC, change_id DESC) = 1)"""

MERGED_CTE = f"""{LISTED_CTE}, {EDITS_CTE},
    merged AS (
        SELECT customerid, product, {VALID_DAYS_UNION_SQL} AS valid, NULL::BIGINT AS change_id
        FROM listed ANTI JOIN winners USING (customerid, product) WHERE {HAS_PAIR_KEY_SQL} GROUP BY ALL
        UNION ALL
        SELECT customerid, product, valid, change_id FROM winners WHERE op = 'upsert')"""

OFFERS_CTE = """offers AS (
    SELECT DISTINCT *, offered_at::DATE AS visit_date, isodow(offered_at) AS weekday,
           date_trunc('week', offered_at)::DATE AS week_start
    FROM offer_log WHERE customerid IS NOT NULL AND offered_at IS NOT NULL)"""
