"""Transform raw eligibility data into schedulable rows.

This module produces two forms, both with the schema (``customerid``, ``product``, ``days``):

* *rows* keep duplicates and null products, as the random heuristic schedules them;
* *pairs* are deduplicated by customer and product, with the union of their rows' valid days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import Split, alias_columns, split_by_skew
from visitplan.functions.days import (
    DAY_COLUMNS,
    DAY_IDS,
    format_day_mask,
    day_mask_from_flags,
    single_day_mask,
    weekday_id,
)
from visitplan.functions.parsing import parse_flag, parse_id, parse_text

PAIR_KEY = ["customerid", "product"]
HAS_PAIR_KEY = "customerid IS NOT NULL AND product IS NOT NULL"


def typed_columns() -> dict[str, Column]:
    """Parse the eight eligibility columns. ``product`` stays a string to preserve leading zeros."""
    flags = {day: parse_flag(day) for day in DAY_COLUMNS}
    return {
        "customerid": parse_id("customerid"),
        "product": parse_text("product"),
        **flags,
    }


def cast_eligibility(raw: DataFrame) -> DataFrame:
    """Cast raw eligibility columns to their types; unparseable values become null."""
    return raw.select(*alias_columns(typed_columns()))


def filter_offerable_products(eligibility: DataFrame) -> DataFrame:
    """Keep the rows that are valid on at least one day."""
    return eligibility.filter(" OR ".join(f"{flag} > 0" for flag in DAY_COLUMNS))


def encode_days(eligibility: DataFrame) -> DataFrame:
    """Add ``day_codes``: each day's number if it is valid, else 0, as in ``0,2,0,4,0,0``."""
    codes = ", ".join(
        f"if({flag} > 0, '{day}', '0')" for day, flag in zip(DAY_IDS, DAY_COLUMNS)
    )
    return eligibility.withColumn("day_codes", F.expr(f"concat_ws(',', {codes})"))


def with_valid_days(eligibility: DataFrame) -> DataFrame:
    """Add ``valid_days``, as in ``2,4``, and their count, ``valid_count``."""
    new_columns = {
        "valid_days": format_day_mask("_days"),
        "valid_count": F.bit_count("_days"),
    }
    return (
        eligibility.withColumn("_days", day_mask_from_flags())
        .withColumns(new_columns)
        .drop("_days")
    )


def prepare_eligibility(raw: DataFrame) -> DataFrame:
    """Cast raw eligibility data, keep the offerable products and list their valid days."""
    offerable = filter_offerable_products(cast_eligibility(raw))
    return with_valid_days(encode_days(offerable)).drop(*DAY_COLUMNS)


def customer_lookup(eligibility: DataFrame, customerid: int | None) -> DataFrame:
    """Return one customer's offerable products and their valid days, using predicate pushdown."""
    offerable = filter_offerable_products(
        eligibility.filter(F.col("customerid") == F.lit(customerid))
    )
    return with_valid_days(offerable).drop(*DAY_COLUMNS)


def with_day_bitmask(eligibility: DataFrame) -> DataFrame:
    """Select each row's pair key and pack its six day flags into the ``days`` bitmask."""
    return eligibility.select(*PAIR_KEY, day_mask_from_flags().alias("days"))


def day_flags() -> list[Column]:
    """Unpack the ``days`` bitmask into six 0/1 columns."""
    return [
        F.expr(f"int(getbit(days, {bit})) AS {day}")
        for bit, day in enumerate(DAY_COLUMNS)
    ]


def filter_schedulable_rows(eligibility: DataFrame) -> DataFrame:
    """Keep the rows that have a customer and a valid day, with their flags packed into ``days``."""
    return with_day_bitmask(
        filter_offerable_products(eligibility).filter("customerid IS NOT NULL")
    )


def merge_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate by customer and product, taking the union of the valid days."""
    return rows.groupBy(*PAIR_KEY).agg(F.bit_or("days").alias("days"))


def offerable_pairs(eligibility: DataFrame) -> DataFrame:
    """Return the distinct customer-product pairs that have non-null keys and a valid day."""
    return merge_copies(filter_schedulable_rows(eligibility).filter(HAS_PAIR_KEY))


def pairs_by_customer(eligibility: DataFrame) -> Split:
    """Return `offerable_pairs`, partitioned so that per-customer operations need no extra shuffle."""
    rows = filter_schedulable_rows(eligibility).filter(HAS_PAIR_KEY)
    return (
        split_by_skew(rows, "customerid", like=eligibility).colocate().map(merge_copies)
    )


def count_day_patterns(rows: DataFrame) -> DataFrame:
    """Count ``products`` per customer and day bitmask, giving at most 64 rows per customer."""
    return rows.groupBy("customerid", "days").agg(F.count("*").alias("products"))


def pairs_from_shipments(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Infer pairs from history: a product group is valid on the weekdays it has shipped on.

    The group is the last digit of the part number. Line items are pre-aggregated to at most ten
    rows per order, so a very large order cannot skew the join.
    """
    shipments = line_items.select(
        F.col("l_orderkey").alias("o_orderkey"),
        F.expr("abs(l_partkey % 10) AS digit"),
        weekday_id("l_shipdate").alias("day_id"),
    ).filter("digit IS NOT NULL AND day_id <= 6")
    per_order = shipments.groupBy("o_orderkey", "digit").agg(
        F.bit_or(single_day_mask("day_id")).alias("days")
    )
    joined = per_order.join(orders.filter("o_custkey IS NOT NULL"), "o_orderkey")
    rows = joined.selectExpr(
        "o_custkey AS customerid", "string(digit) AS product", "days"
    )
    return merge_copies(rows)
