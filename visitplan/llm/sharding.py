"""Deterministic shuffling and sharding using a keyed permutation of global row numbers.

The permutation is a Feistel network over the smallest square domain that covers all row numbers.
Out-of-range values are re-encrypted until they fall in range (cycle walking; Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import rank_with_range_partitioning
from visitplan.llm.columns import pack_row, row_hash, unpack_row

_FEISTEL_STEPS = 8


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns.

    Rows are numbered from 0 in ``doc_id`` order, nulls first, with a row hash as the tiebreaker.
    The permuted number ``p`` maps to shard ``p mod shards`` and slot ``p div shards``, so shard
    sizes differ by at most one row and slots are contiguous. Duplicate rows each get a slot.
    The result depends only on the rows and the seed, not on input order or partitioning.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = docs.select(pack_row(), "doc_id").withColumn("tie", row_hash())
    ranked = rank_with_range_partitioning(rows, ["doc_id", "tie"])
    permuted = ranked.withColumn(
        "position", permute(F.col("rank"), ranked.count(), seed)
    )
    output_columns = {
        "row_number": F.col("rank"),
        "shard": (F.col("position") % shards).cast("int"),
        "slot": _quotient(F.col("position"), shards),
    }
    return unpack_row(permuted, output_columns)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file name order following slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def permute(row_number: Column, row_count: int, seed: int) -> Column:
    """Map ``row_number`` through a keyed permutation of ``range(row_count)``."""
    radix = math.isqrt(max(row_count - 1, 0)) + 1

    def apply_round(value: Column, round_index: Column) -> Column:
        left = _quotient(value, radix)
        right = value % radix
        round_hash = F.pmod(F.xxhash64(F.lit(seed), round_index, right), F.lit(radix))
        return right * radix + (left + round_hash) % radix

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_STEPS)), value, apply_round
        )

    # Cycle walking never revisits an out-of-range value, so their count bounds the number of steps.
    walk_steps = F.sequence(F.lit(0), F.lit(radix * radix - row_count))
    encrypted = encrypt(row_number.cast("bigint"))
    cycle_walked = F.aggregate(
        walk_steps,
        encrypted,
        lambda value, _: F.when(value < row_count, value).otherwise(encrypt(value)),
    )
    return F.when(encrypted < row_count, encrypted).otherwise(cycle_walked)


def _quotient(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
