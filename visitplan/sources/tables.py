"""Schemas and loaders for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from visitplan.cluster.scans import read_parquet
from visitplan.functions.days import DAY_COLUMNS

ELIGIBILITY_COLUMNS = ("customerid", "product", *DAY_COLUMNS)

_DAY_FLAGS_SCHEMA = ", ".join(f"{day} int" for day in DAY_COLUMNS)
_DAY_STRINGS_SCHEMA = ", ".join(f"{day} string" for day in DAY_COLUMNS)

SCHEMAS = {
    "eligibility_raw": f"customerid string, product string, {_DAY_STRINGS_SCHEMA}",
    "eligibility": f"customerid bigint, product string, {_DAY_FLAGS_SCHEMA}",
    "eligibility_files": "file_name string, delivered_at timestamp_ntz, csv_text string",
    "eligibility_changes": (
        f"change_id bigint, customerid bigint, product string, op string, {_DAY_FLAGS_SCHEMA}, "
        "changed_at timestamp_ntz, logged_at timestamp_ntz"
    ),
    "incumbent_schedule": "customerid bigint, product string, day_name string",
    "candidate_schedules": "plan_name string, customerid bigint, product string, day_id int",
    "manual_grids": f"customerid bigint, {_DAY_STRINGS_SCHEMA}",
    "accounts": (
        "customerid bigint, account_name string, district string, territory_id bigint, "
        "channel string, daily_cap int"
    ),
    "offer_log": (
        "offer_id bigint, customerid bigint, product string, offered_at timestamp_ntz, "
        "synced_at timestamp_ntz, accepted boolean, remark string"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_shipdate timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, either a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return read_parquet(spark, SCHEMAS[name], table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [load_table(spark, data_dir, name) for name in names]
