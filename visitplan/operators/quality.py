"""Data quality checks for eligibility deliveries, and diffs between deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitplan.cluster.skew import alias_columns, split_by_skew
from visitplan.functions.days import DAY_COLUMNS, format_day_mask
from visitplan.functions.parsing import parse_text
from visitplan.operators.eligibility import (
    HAS_PAIR_KEY,
    PAIR_KEY,
    with_day_bitmask,
    count_day_patterns,
    typed_columns,
)
from visitplan.sources.tables import ELIGIBILITY_COLUMNS


def judge_rows(raw: DataFrame) -> DataFrame:
    """Cast and validate each row, adding a ``verdict`` and the raw values as struct ``original``.

    The verdict is the first match among ``bad_customer``, ``no_product``, ``bad_flag``,
    ``no_valid_day`` and ``repeated_key``, otherwise ``ok``. Only rows that pass the other checks
    count as duplicates.
    """
    invalid_flag_sql = " OR ".join(
        f"nvl({flag}, -1) NOT IN (0, 1)" for flag in DAY_COLUMNS
    )
    error_reason = F.expr(f"""
        CASE
            WHEN customerid IS NULL THEN 'bad_customer'
            WHEN product IS NULL THEN 'no_product'
            WHEN {invalid_flag_sql} THEN 'bad_flag'
            WHEN greatest({", ".join(DAY_COLUMNS)}) = 0 THEN 'no_valid_day'
        END""")
    typed = raw.select(
        *alias_columns(typed_columns()),
        F.struct(*ELIGIBILITY_COLUMNS).alias("original"),
    )
    # Replace null keys with placeholders so invalid rows don't need a separate scan.
    keys = {
        "id_key": F.expr("nvl(customerid, 0)"),
        "product_key": F.expr("nvl(product, '')"),
    }
    flagged = split_by_skew(typed.withColumns({"fault": error_reason, **keys}), *keys)
    with_key_counts = flagged.with_totals(
        {"sound_copies": F.count_if(F.isnull("fault"))}
    ).union()
    verdict = F.expr(
        "nvl(fault, if(sound_copies > 1, 'repeated_key', 'ok')) AS verdict"
    )
    return with_key_counts.select(*typed.columns, verdict)


def quality_report(raw: DataFrame) -> DataFrame:
    """Count blank, malformed, out-of-range and usable values per column in a single scan."""
    typed = {f"typed_{name}": column for name, column in typed_columns().items()}
    profiles = F.array(*(_column_profile(name) for name in ELIGIBILITY_COLUMNS))
    return (
        raw.withColumns(typed)
        .agg(profiles.alias("profiles"))
        .select(F.inline("profiles"))
    )


def _column_profile(name: str) -> Column:
    non_blank_count = f"count_if(trim({name}) != '')"
    parsed_count = f"count(typed_{name})"
    usable_count = (
        f"count_if(typed_{name} IN (0, 1))" if name in DAY_COLUMNS else parsed_count
    )
    return F.expr(f"""
        named_struct(
            'column_name', '{name}',
            'blank', count(*) - {non_blank_count},
            'malformed', {non_blank_count} - {parsed_count},
            'out_of_range', {parsed_count} - {usable_count},
            'usable', {usable_count},
            'longest', max(length({name})))""")


def consolidate_duplicates(eligibility: DataFrame) -> DataFrame:
    """Deduplicate by customer and product, reporting the union and intersection of valid days.

    Each of the 64 day bitmasks maps to one bit of a long, so ``variants`` needs no distinct count.
    """
    merged = (
        with_day_bitmask(eligibility.filter(HAS_PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.expr("bit_count(bit_or(shiftleft(1L, days))) AS variants"),
            F.bit_or("days").alias("valid_days"),
            F.bit_and("days").alias("agreed_days"),
        )
    )
    return merged.withColumns(
        {name: format_day_mask(name) for name in ("valid_days", "agreed_days")}
    )


def unschedulable_customers(eligibility: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return customers that cannot be scheduled because they have no products or no valid days."""
    customer_stats = (
        with_day_bitmask(eligibility.filter("customerid IS NOT NULL"))
        .groupBy("customerid")
        .agg(F.count("*").alias("product_rows"), F.bit_or("days").alias("days"))
    )
    all_customers = customer_stats.join(
        accounts.selectExpr("customerid", "true AS known"), "customerid", "full"
    )
    return all_customers.filter("nvl(days, 0) = 0").selectExpr(
        "customerid",
        "nvl2(product_rows, 'no_valid_day', 'no_products') AS reason",
        "nvl(product_rows, 0) AS product_rows",
        "nvl(known, false) AS has_account",
    )


def delivery_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pairs that were added, removed or changed days between two typed deliveries."""

    def normalise_delivery(eligibility: DataFrame, days_alias: str) -> DataFrame:
        trimmed = eligibility.withColumn("product", parse_text("product"))
        return with_day_bitmask(trimmed.filter(HAS_PAIR_KEY)).withColumnRenamed(
            "days", days_alias
        )

    combined = normalise_delivery(old, "old").unionByName(
        normalise_delivery(new, "new"), allowMissingColumns=True
    )
    pair_masks = combined.groupBy(*PAIR_KEY).agg(
        F.expr("nullif(bit_or(old), 0) AS old"), F.expr("nullif(bit_or(new), 0) AS new")
    )
    return pair_masks.filter("NOT old <=> new").select(
        *PAIR_KEY,
        F.expr("nvl2(old, nvl2(new, 'changed', 'removed'), 'added') AS difference"),
        format_day_mask("old").alias("old_days"),
        format_day_mask("new").alias("new_days"),
    )


def day_pattern_frequencies(eligibility: DataFrame) -> DataFrame:
    """Count the rows per valid-day pattern, and how many of them use roulette-wheel selection."""
    patterns = count_day_patterns(
        with_day_bitmask(eligibility.filter("customerid IS NOT NULL"))
    )
    active_mask = F.bit_or("days").over(Window.partitionBy("customerid"))
    pattern_counts = (
        patterns.withColumn("active", active_mask)
        .groupBy("days")
        .agg(
            F.sum("products").alias("row_count"),
            F.count("*").alias("customers"),
            F.expr(
                "sum(if(days = active AND bit_count(days) > 1, products, 0)) AS roulette_rows"
            ),
        )
    )
    # The unpartitioned window is safe: it processes one row per pattern, 64 at most.
    return pattern_counts.selectExpr(
        "reverse(lpad(bin(days), 6, '0')) AS day_pattern",
        "row_count",
        "customers",
        "row_count / sum(row_count) OVER () AS share",
        "roulette_rows",
    )
