"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from visitplan.cluster.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_SETTING = "spark.visitplan.localScratch"

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when its `scratch_scope` or the application exits."""
    folder = TemporaryFolder(
        spark, f"{_get_scratch_root(spark)}/visitplan-{purpose}-{uuid.uuid4().hex}"
    )
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so that they do not accumulate."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so that it is computed only once."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return spark.conf.get(LOCAL_SCRATCH_SETTING, None) or tempfile.gettempdir()
