"""Incrementally updated Parquet tables, built on `VersionStore`.

Each batch writes only its own rows. Writes are idempotent: rewriting a version number, as a stream
does when retrying an interrupted batch, supersedes the earlier attempt. Tables used for lookups
are stored ``by_customer``, so reads can be pruned to the batch's ``buckets``.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitplan.cluster.skew import split_by_skew
from visitplan.sources.layout import TableStorage, Buckets
from visitplan.sources.versions import VersionStore

_METADATA_SCHEMA = "_version bigint, _clears boolean, _live boolean"


class AppendTable:
    """An append-only table with tiered compaction.

    A version whose number is a multiple of one of the ``tiers`` compacts that many batches, ending
    with its own. This avoids reading one folder per batch for a long-running stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        tiers: Sequence[int] = (16, 256),
        by_customer: bool = False,
    ):
        self._files = TableStorage(
            spark, StructType.fromDDL(f"{schema}, _version bigint"), by_customer
        )
        self._tiers = tiers
        self._versions = VersionStore(spark, path)

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append a batch and return its rows, read back from storage."""
        versioned_df = df.withColumn("_version", F.lit(version).cast("bigint"))
        if folders_to_compact := self._folders(
            range(self._first_held_by(version), version)
        ):
            versioned_df = versioned_df.unionByName(
                self._files.read(folders_to_compact)
            )
        with self._versions.write(version, whole=False) as folder:
            self._files.write(versioned_df, folder)
        return (
            self._files.read([folder])
            .filter(F.col("_version") == version)
            .drop("_version")
        )

    def read(
        self, buckets: Buckets | None = None, before: int = sys.maxsize
    ) -> DataFrame:
        """Read all committed batches, or only those before the given version."""
        return self._files.read(self._folders(range(before)), buckets).drop("_version")

    def _first_held_by(self, version: int) -> int:
        return (
            version
            + 1
            - max((tier for tier in self._tiers if version % tier == 0), default=1)
        )

    def _folders(self, version_range: range) -> list[str]:
        """Return the folders that together contain each batch in the range exactly once."""
        folders = []
        for version in reversed(self._versions.listed() if version_range else []):
            if version.number in version_range:
                folders.append(version.path)
                version_range = range(
                    version_range.start, self._first_held_by(version.number)
                )
        return folders


class KeyedTable:
    """A merge-on-read table in which each batch replaces rows by key. Keys must not be null.

    It is stored as an immutable base snapshot followed by patches. A patch row can be a tombstone
    for its key's earlier rows, a live row, or both. Beyond ``max_patches``, patches are compacted
    into one to bound read cost. Set ``skewed`` if a key can have many rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_cols: Sequence[str],
        skewed: bool = False,
        max_patches: int = 16,
        by_customer: bool = False,
    ):
        self._columns = StructType.fromDDL(schema).names
        self._schema = StructType.fromDDL(f"{schema}, {_METADATA_SCHEMA}")
        self._files = TableStorage(spark, self._schema, by_customer)
        self._keys = list(key_cols)
        self._skewed = skewed
        self._max_patches = max_patches
        self._versions = VersionStore(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions.listed())

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return self._versions.next_number() - 1

    def create(self, df: DataFrame) -> None:
        """Write the base snapshot as version 0, filling missing columns with nulls."""
        self._write(self._marked(df, 0), 0, whole=True)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert rows, which must be unique by key, and return them read back from storage."""
        version = self._versions.next_number() if version is None else version
        folder = self._patch(self._marked(df, version, clears=True), version)
        upserted_df = self._files.read([folder]).filter(F.col("_version") == version)
        return upserted_df.select(*self._columns)

    def replace(
        self, keys_df: DataFrame, df: DataFrame, version: int | None = None
    ) -> None:
        """Replace all rows matching ``keys_df`` with ``df``. Keys with no new rows are deleted."""
        version = self._versions.next_number() if version is None else version
        tombstones = self._marked(
            keys_df.select(*self._keys), version, clears=True, live=False
        )
        self._patch(self._marked(df, version).union(tombstones), version)

    def read(
        self, before: int | None = None, buckets: Buckets | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the given version."""
        base_paths, patch_paths = self._in_force(before)
        df = self._files.read(base_paths + patch_paths, buckets).filter("_live")
        if len(base_paths + patch_paths) > 1:
            df = self._not_cleared(df, self._files.read(patch_paths, buckets))
        return df.select(*self._columns)

    def unmerged(self, buckets: Buckets | None = None) -> DataFrame:
        """Read the stored rows, including superseded ones, for cheap size estimates."""
        base_paths, patch_paths = self._in_force(None)
        return (
            self._files.read(base_paths + patch_paths, buckets)
            .filter("_live")
            .select(*self._columns)
        )

    def keys_patched_after(self, version: int) -> DataFrame:
        """Return the keys written after the given version, possibly with duplicates."""
        patches = self._files.read(self._in_force(None)[1])
        return patches.filter(F.col("_version") > version).select(*self._keys)

    def _patch(self, patch: DataFrame, version: int) -> str:
        _, patch_paths = self._in_force(version)
        if len(patch_paths) < self._max_patches:
            return self._write(patch, version, whole=False)
        patches = self._files.read(patch_paths).union(patch)
        return self._write(self._not_cleared(patches, patches), version, whole=True)

    def _not_cleared(self, df: DataFrame, patches: DataFrame) -> DataFrame:
        max_version = F.max("_version").alias("_cleared_in")
        tombstones = patches.filter("_clears").groupBy(*self._keys).agg(max_version)
        if self._skewed:
            df = split_by_skew(df, *self._keys).join(tombstones, "left").union()
        else:
            df = df.join(tombstones, self._keys, "left")
        return df.filter("_version >= nvl(_cleared_in, 0)").select(*self._schema.names)

    def _in_force(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the paths of the base snapshot, if any, and of patches not superseded by compaction."""
        base_paths, patch_paths = [], []
        for version, is_compacted, path in self._versions.listed():
            if before is not None and version >= before:
                break
            if version == 0:
                base_paths = [path]
            else:
                patch_paths = [path] if is_compacted else [*patch_paths, path]
        return base_paths, patch_paths

    def _marked(
        self, df: DataFrame, version: int, clears: bool = False, live: bool = True
    ) -> DataFrame:
        metadata = {"_version": version, "_clears": clears, "_live": live}
        column_exprs = {**{name: name for name in df.columns}, **metadata}
        return df.selectExpr(
            *(
                f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) "
                f"AS {field.name}"
                for field in self._schema
            )
        )

    def _write(self, versioned_df: DataFrame, version: int, whole: bool) -> str:
        with self._versions.write(version, whole) as folder:
            self._files.write(versioned_df, folder)
        return folder
