"""Base class and sources for checkpointed streaming jobs with idempotent micro-batches."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitplan.cluster.scratch import create_scratch_folder, scratch_scope
from visitplan.session import quick_local_checkpoints
from visitplan.sources.tables import SCHEMAS, load_table, table_path


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one shared folder.

    Micro-batch n writes version n + 1 of each table, computed from the earlier versions. On
    restart, Spark replays the unfinished batch, which rewrites the same version and so gives
    exactly-once semantics. Starting a job on a folder it has used before resumes from the checkpoint.
    ``feed_table`` names the input table that defines the stream's schema.
    """

    feed_table: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless transformations to the stream before its rows are passed to `absorb`."""

    @abstractmethod
    def absorb(self, batch: DataFrame, version: int) -> None:
        """Process one micro-batch and write its results as the given version."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        with quick_local_checkpoints(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.absorb(batch, batch_id + 1)


def read_feed(
    spark: SparkSession, path: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using an input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, for example for a backfill.

    A table with enough files is read in place. Otherwise it is first split into smaller files
    in scratch space.
    """
    df = load_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = f"{create_scratch_folder(spark, 'feed')}/{name}"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_feed(spark, path, name, math.ceil(len(df.inputFiles()) / num_batches))
