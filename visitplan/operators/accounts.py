"""Lookups against the customer master table, which has at most one row per customer."""

from pyspark.sql import DataFrame

UNKNOWN = "unknown"


def join_accounts(per_customer: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left-join the account columns onto a table that has only a few rows per customer."""
    return fill_unknown_labels(per_customer.join(accounts, "customerid", "left"))


def fill_unknown_labels(df: DataFrame) -> DataFrame:
    """Fill null ``district`` and ``channel`` values with `UNKNOWN`."""
    return df.fillna(
        UNKNOWN, [name for name in ("district", "channel") if name in df.columns]
    )


def get_daily_caps(accounts: DataFrame) -> DataFrame:
    """Return the customers that have a ``daily_cap``; a null or negative cap means no limit."""
    return accounts.filter("daily_cap >= 0").select("customerid", "daily_cap")
