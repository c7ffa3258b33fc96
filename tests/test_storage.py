"""Tests for versioned outputs, stored tables and scratch directories."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import collect_multiset, table
from visitplan.cluster import scratch
from visitplan.cluster.scratch import create_scratch_folder, scratch_scope
from visitplan.sources.stored import AppendTable, KeyedTable
from visitplan.sources.versions import VersionStore

SCHEMA = "customerid bigint, product string"


def test_uncommitted_version_is_never_read(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest()
    store.store(spark.range(1))
    with pytest.raises(InterruptedError), store.write() as version_dir:
        spark.range(2).write.parquet(version_dir)
        raise InterruptedError
    assert spark.read.parquet(store.latest()).count() == 1
    store.store(spark.range(3))
    assert spark.read.parquet(store.latest()).count() == 3


def test_retried_append_replaces_previous_attempt(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert append_table.read().isEmpty()
    for version, product in [(1, "a"), (2, "a"), (2, "b")]:
        append_table.append(table(spark, SCHEMA, [(version, product)]), version)
    assert collect_multiset(append_table.read()) == Counter([(1, "a"), (2, "b")])


def test_only_latest_write_attempt_is_listed(spark, tmp_path):
    for attempt in range(20):
        with VersionStore(spark, str(tmp_path)).write(
            7, whole=attempt % 2 == 0
        ) as version_dir:
            pass
        assert [
            version.path for version in VersionStore(spark, str(tmp_path)).listed()
        ] == [version_dir]


def test_appended_batches_are_compacted_in_tiers(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA, tiers=(2, 4))
    for version in (1, 2, 3, 4, 4, 5, 6, 7):
        batch = [(version, "a")]
        assert collect_multiset(
            append_table.append(table(spark, SCHEMA, batch), version)
        ) == Counter(batch)
        assert collect_multiset(append_table.read()) == Counter(
            (n, "a") for n in range(1, version + 1)
        )
    assert len({Path(file).parent for file in append_table.read().inputFiles()}) == 3


@pytest.mark.parametrize("max_patches", [1, 16])
def test_replace_overwrites_all_rows_for_given_keys(
    spark, tmp_path, max_patches, either_route
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["customerid"], True, max_patches
    )
    expected = [(1, "a"), (1, "a"), (1, "b"), (1, None), (2, "a"), (3, "a")]
    keyed_table.create(table(spark, SCHEMA, expected))
    for keys, rows in [
        ([1, 2], [(1, "c"), (1, "c")]),
        ([4], [(4, "d")]),
        ([2, 4], [(2, "e")]),
    ]:
        keyed_table.replace(
            table(spark, SCHEMA, [(key,) for key in keys]), table(spark, SCHEMA, rows)
        )
        previous_rows, expected = (
            expected,
            [row for row in expected if row[0] not in keys] + rows,
        )
        assert collect_multiset(keyed_table.read()) == Counter(expected)
    assert collect_multiset(keyed_table.read(before=3)) == Counter(previous_rows)


def test_upsert_returns_only_upserted_rows_even_after_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["customerid"], max_patches=1
    )
    for rows in ([(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(1, "d")]):
        assert collect_multiset(
            keyed_table.upsert(table(spark, SCHEMA, rows))
        ) == Counter(rows)
    assert collect_multiset(keyed_table.read()) == Counter(
        [(1, "d"), (2, "b"), (3, "c")]
    )


def test_scratch_scope_deletes_only_directories_created_inside_it(spark):
    outer_dir = Path(urlparse(create_scratch_folder(spark, "kept")).path)
    with scratch_scope():
        scoped_dir = Path(urlparse(create_scratch_folder(spark, "discarded")).path)
        assert scoped_dir.is_dir()
    assert outer_dir.is_dir() and not scoped_dir.exists()


def test_local_mode_uses_local_scratch_unless_checkpoint_dir_is_set():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={scratch.LOCAL_SCRATCH_SETTING: "/mine"}
    )
    assert scratch._get_scratch_root(session) == "/mine"
    session.conf[scratch.CHECKPOINT_SETTING] = "/shared"
    assert scratch._get_scratch_root(session) == "/shared"


def test_cluster_scratch_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")
