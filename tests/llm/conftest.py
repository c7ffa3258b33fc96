"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest

from tests.support import settings
from visitplan.cluster.skew import HEAVY_ROWS_SETTING
from visitplan.llm.joins import BROADCAST_ROWS_SETTING

_LARGE_SCALE_CONF = {
    BROADCAST_ROWS_SETTING: -1,
    HEAVY_ROWS_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(params=[{}, _LARGE_SCALE_CONF], ids=["broadcast", "shuffled"])
def either_plan(request, spark):
    """Run a test twice: with broadcast joins, then with shuffle joins and skew handling."""
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def tokenizer_path():
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
