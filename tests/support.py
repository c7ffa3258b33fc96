"""Helpers for building small inputs and comparing results."""

import itertools
import math
import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitplan.cluster.folders import Folder
from visitplan.functions.days import DAY_IDS, DAY_NAMES
from visitplan.sources.tables import SCHEMAS, table_path

DAY_ID_BY_NAME = dict(zip(DAY_NAMES, DAY_IDS))
ASSIGNMENT_SCHEMA = "customerid bigint, product string, day_id int"


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, schema, rows):
    """Build a DataFrame from tuples using `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def to_day_flags(days):
    return tuple(int(day in days) for day in DAY_IDS)


def make_eligibility_df(spark, customers):
    """Build an eligibility DataFrame from ``{customer: {product: valid days}}``."""
    rows = [
        (customer, product, *to_day_flags(days))
        for customer, products in customers.items()
        for product, days in products.items()
    ]
    return table(spark, "eligibility", rows)


def generate_customers(num_customers, max_products, seed):
    rng = random.Random(seed)
    customers = {}
    for customer in range(-2, num_customers - 2):
        customer_days = rng.sample(DAY_IDS, rng.randint(1, 6))
        customers[customer] = {
            f"p{i}": sorted(
                rng.sample(customer_days, rng.randint(1, min(3, len(customer_days))))
            )
            for i in range(rng.randint(1, max_products))
        }
    return customers


def enumerate_assignments(products):
    """Enumerate all assignments of one valid day to each product."""
    return itertools.product(*products.values())


def eligibility_to_dict(eligibility_df):
    """Convert any eligibility DataFrame to the input of `make_eligibility_df`, in pure Python."""
    customers = defaultdict(dict)
    for customer, product, *day_flags in eligibility_df.collect():
        days = {day for day, flag in zip(DAY_IDS, day_flags) if flag and flag > 0}
        if days and customer is not None and product is not None:
            customers[customer][product] = sorted(
                days.union(customers[customer].get(product, ()))
            )
    return dict(customers)


def collect_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def collect_by_customer(df):
    rows_by_customer = defaultdict(list)
    for row in df.collect():
        rows_by_customer[row.customerid].append(row)
    return dict(rows_by_customer)


def busiest(days):
    return max(Counter(days).values(), default=0)


def collect_validated_schedules(schedule_df, customers):
    """Return rows by customer, asserting that each product appears once and on a valid day."""
    schedules = collect_by_customer(schedule_df)
    assert schedules.keys() == customers.keys()
    for customer, rows in schedules.items():
        assert sorted(row.product for row in rows) == sorted(customers[customer])
        assert all(
            DAY_ID_BY_NAME[row.day] in customers[customer][row.product] for row in rows
        )
        assert {row.fitness for row in rows} == {busiest(row.day for row in rows)}
    return schedules


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_table(result, expected):
    """Assert that names, types and rows match an Arrow table, ignoring row order and rounding."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _sort_rows(arrow_table):
    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)),
        key=non_float_sort_key,
    )


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_before(table_name, version):
    """Simulate a failure after a table version is written but before it is published."""
    original_touch = Folder.touch

    def touch_or_fail(folder, name):
        if folder.path.endswith(f"{table_name}/_complete") and name.startswith(
            f"{version:08d}"
        ):
            raise InterruptedError("stopped on purpose")
        original_touch(folder, name)

    with patch.object(Folder, "touch", touch_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
