"""SparkSession configuration. The library works with any session and preserves its settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FS_CHECKPOINT_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def get_spark_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and resource settings to ``spark-submit``."""
    builder = SparkSession.builder.appName("visitplan")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def quick_local_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Use the FileSystem-based checkpoint manager for local-mode streams started in this context.

    It uses plain renames. Without Hadoop's native library, the default manager spawns several
    shell commands per state file, which takes longer than processing a small micro-batch.
    This is a no-op on a cluster or if a checkpoint manager is already configured.
    """
    if not spark.sparkContext.master.startswith("local") or spark.conf.get(
        _CHECKPOINT_MANAGER_KEY, ""
    ):
        yield
        return
    spark.conf.set(_CHECKPOINT_MANAGER_KEY, _FS_CHECKPOINT_MANAGER_CLASS)
    try:
        yield
    finally:
        spark.conf.unset(_CHECKPOINT_MANAGER_KEY)
