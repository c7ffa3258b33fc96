"""Versioned outputs with atomic commits, safe against interrupted or retried runs.

Every run writes to a new folder under the output path, then commits it by creating one empty
marker file. Readers only see folders that have a marker, so partial writes are never visible.
Nothing is overwritten, renamed or deleted, so the protocol also works on object stores.
Each output supports only one writer at a time.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from visitplan.cluster.folders import Folder

_log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A committed write that either supersedes earlier versions or is a delta on top of them."""

    number: int
    is_whole: bool
    path: str


class VersionStore:
    """Manages the numbered versions under one output path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._markers = Folder(spark, f"{path}/_complete")
        self._names: list[str] = []

    def listed(self) -> list[Version]:
        """List committed versions, oldest first, keeping the latest attempt of each."""
        by_number = {}
        for name in sorted(self._published()):
            number, _, kind, _ = name.split("-")
            by_number[number] = Version(
                int(number), kind == "whole", f"{self._path}/{name}"
            )
        return sorted(by_number.values())

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        return max((version.number + 1 for version in self.listed()), default=0)

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.listed()
        if not versions:
            raise FileNotFoundError(f"No completed version below {self._path}")
        return versions[-1].path

    def store(self, df: DataFrame) -> DataFrame:
        """Commit a DataFrame as the next version and return it, read back from storage."""
        with self.write() as folder:
            df.write.parquet(folder)
        return self._spark.read.schema(df.schema).parquet(folder)

    @contextmanager
    def write(self, number: int | None = None, whole: bool = True) -> Iterator[str]:
        """Yield a new folder to write to, and commit it if the block exits without error."""
        number = self.next_number() if number is None else number
        attempt = len(self._published())
        kind = "whole" if whole else "added"
        name = f"{number:08d}-{attempt:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield f"{self._path}/{name}"
        self._markers.touch(name)
        self._names.append(name)
        _log.info("Published %s/%s", self._path, name)

    def _published(self) -> list[str]:
        if self._markers.count() != len(self._names):
            self._names = self._markers.names()
        return self._names
