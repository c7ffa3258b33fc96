"""Tests that large tables are read in small input splits without modifying the Spark session."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_multiset, settings
from visitplan.plans.catalog import QUERIES
from visitplan.plans.inputs import load_plans
from visitplan.sources.tables import load_table, table_path

NUM_ROWS = 4_000_000
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Simulate a table large enough to use all cores, where Spark does not shrink splits for parallelism.
LARGE_SCALE_CONF = {"spark.sql.files.minPartitionNum": 1}


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write candidate schedules to a single 32 MB Parquet file and return its directory."""
    data_dir = str(tmp_path_factory.mktemp("large"))
    constants = {"plan_name": "only", "product": "tea", "day_id": np.int32(1)}
    columns = {name: pa.repeat(value, NUM_ROWS) for name, value in constants.items()}
    pq.write_table(
        pa.table({"customerid": np.arange(NUM_ROWS), **columns}),
        table_path(data_dir, "candidate_schedules"),
        row_group_size=NUM_ROWS // 40,
        compression="none",
        use_dictionary=list(constants),
    )
    return data_dir


def count_rows_per_task(df):
    counts_df = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    return [size for _, size in counts_df.collect()]


@pytest.mark.parametrize(
    ("split", "share"), [("134217728b", 0.6), ("1GB", 0.6), ("4m", 0.2)]
)
def test_plans_are_read_in_small_splits(spark, large_dir, split, share):
    with settings(spark, {**LARGE_SCALE_CONF, SPLIT_SETTING: split}):
        partition_sizes = count_rows_per_task(load_plans(spark, large_dir))
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < share * NUM_ROWS


@pytest.mark.parametrize(
    "name", ["bottleneck_products", "catch_up_schedule", "schedule_moves"]
)
def test_small_splits_do_not_change_query_plan(spark, small_dir, capsys, name):
    def get_normalised_plan(split_size):
        with settings(
            spark, {SPLIT_SETTING: split_size, "spark.sql.adaptive.enabled": False}
        ):
            QUERIES[name](spark, small_dir).explain("formatted")
        return re.sub(r"\d+", "", capsys.readouterr().out)

    assert get_normalised_plan("128m") == get_normalised_plan("16m")


def test_load_table_does_not_modify_session(spark, large_dir):
    # Use a new session because other tests may have bound RDD.toDF to theirs.
    spark = spark.newSession()
    original_conf = spark.conf.getAll
    plans_df = load_table(spark, large_dir, "candidate_schedules")
    assert spark.conf.getAll == original_conf
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        for df in (plans_df, spark.sparkContext.parallelize([(1,)], 1).toDF("id int")):
            assert collect_multiset(df.limit(1).selectExpr("current_timezone()")) == {
                ("Asia/Tokyo",): 1
            }


def test_load_table_respects_session_conf(spark, tmp_path):
    # Write a deliberately corrupt file.
    (tmp_path / "eligibility.parquet").write_text("not a Parquet file")
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        assert not load_table(spark, str(tmp_path), "eligibility").collect()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_table(spark, str(tmp_path), "eligibility").collect()
