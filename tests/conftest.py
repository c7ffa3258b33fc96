"""Shared Spark session and input dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests import odd_tables
from tests.support import settings
from visitplan.cluster.skew import HEAVY_ROWS_SETTING, MIN_HEAVY_ROWS
from visitplan.session import get_spark_session


@pytest.fixture(scope="session")
def spark():
    session = get_spark_session(
        {
            # Retry failed tasks once to mimic a cluster.
            "spark.master": os.environ.get("TEST_SPARK_MASTER", "local[*,2]"),
            "spark.driver.memory": "3g",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=[MIN_HEAVY_ROWS, 3], ids=["light", "heavy"])
def either_route(request, spark):
    """Run a test twice: with no hot keys, then treating keys with over three rows as hot."""
    with settings(spark, {HEAVY_ROWS_SETTING: request.param}):
        yield


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
