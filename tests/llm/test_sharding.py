"""Test that shard assignment is a deterministic, well-mixed permutation of the input."""

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENT_SCHEMA, documents
from tests.support import collect_multiset, settings, table
from visitplan.llm.sharding import assign_shards, permute, write_shards


def test_permutation_is_bijective_across_sizes(spark):
    row_counts = [1, 2, 3, 5, 16, 17, 1_025]
    permuted_dfs = [
        spark.range(n).select(F.lit(n), permute(F.col("id"), n, seed=1))
        for n in row_counts
    ]
    actual = collect_multiset(reduce(lambda acc, df: acc.union(df), permuted_dfs))
    assert actual == Counter((n, position) for n in row_counts for position in range(n))


def test_permutation_stays_in_range_beyond_32_bits(spark):
    row_count = 40_000_000_001
    permuted_df = spark.range(row_count - 500, row_count).select(
        permute(F.col("id"), row_count, seed=1)
    )
    assert (
        len(
            {
                position
                for position, in permuted_df.collect()
                if 0 <= position < row_count
            }
        )
        == 500
    )


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n}", "a") for n in range(900)]
    rows += [(7, "other", "b"), (None, None, None)] * 51
    sharded_rows = assign_shards(table(spark, DOCUMENT_SCHEMA, rows)).collect()
    assert sorted(row.slot * 8 + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )
    sorted_rows = sorted(sharded_rows, key=lambda row: row.row_number)
    assert [row.doc_id for row in sorted_rows] == [None] * 51 + sorted(
        [*range(900), *[7] * 51]
    )
    assert (
        abs(np.corrcoef(range(len(rows)), [row.slot for row in sorted_rows])[0, 1])
        < 0.1
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        repartitioned_df = table(spark, DOCUMENT_SCHEMA, rows[::-1]).repartition(5)
        assert collect_multiset(assign_shards(repartitioned_df)) == Counter(
            map(tuple, sharded_rows)
        )
    assert collect_multiset(assign_shards(repartitioned_df, seed=1)) != Counter(
        map(tuple, sharded_rows)
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, "abcdefg"), shards=2), str(tmp_path / "out")
    )
    for shard, size in enumerate([4, 3]):
        shard_table = pq.read_table(tmp_path / "out" / f"shard={shard}")
        assert shard_table["slot"].to_pylist() == list(range(size))
