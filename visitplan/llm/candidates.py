"""Generate candidate pairs with MinHash LSH banding and prune them by posterior probability.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search", 2012). Buckets of any size are split into bounded tiles that are processed in
parallel. Pairs are only materialized in chunks within a task; those that pass are emitted as lists.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import split_by_skew
from visitplan.llm.columns import explode_range
from visitplan.llm.minhash import SimilarityConfig

_PAIRS_PER_CHUNK = 1 << 20


def find_candidate_pairs(
    nodes: DataFrame, config: SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Return ``block``, ``node`` and ``hosts``, the texts in that block to compare the node with.

    ``nodes`` must have ``node``, ``block`` and ``sketch`` columns. Each candidate pair is listed
    once, and every host has a row in its own block, even if its ``hosts`` list is empty.
    """
    min_matches = config.least_matches()

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            yield from _prune_tiles(batch, min_matches)

    tiles = (
        _split_buckets_into_tiles(nodes, config, tile_texts)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    candidates = tiles.mapInArrow(
        prune_partition, "block bigint, node bigint, hosts array<bigint>"
    )
    hosts = F.array_distinct(F.flatten(F.collect_list("hosts")))
    return candidates.groupBy("node", "block").agg(hosts.alias("hosts"))


def _split_buckets_into_tiles(
    nodes: DataFrame, config: SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Split each bucket with multiple members by node hash and assign the splits to tiles.

    A tile holds either one split or two, distinguished by ``side``.
    """
    band_bytes = 2 * config.band_size
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("sketch", 1 + band * band_bytes, band_bytes)
        )
        for band in range(config.bands)
    ]
    members = nodes.select(
        "node", F.posexplode(F.array(*buckets)).alias("band", "bucket")
    )
    with_counts = (
        split_by_skew(members, "bucket").with_totals({"members": F.count("*")}).union()
    )
    collisions = with_counts.filter(F.col("members") > 1).join(nodes, "node")
    num_splits = F.ceil(F.col("members") / tile_texts)
    own_split = F.pmod(F.xxhash64("node"), num_splits)
    other_split = F.col("other")
    return collisions.withColumn("other", explode_range(0, num_splits - 1)).select(
        F.xxhash64(
            "bucket",
            F.least(own_split, other_split),
            F.greatest(own_split, other_split),
        ).alias("tile"),
        F.signum(own_split - other_split).cast("tinyint").alias("side"),
        "band",
        "node",
        "block",
        "sketch",
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans a batch boundary."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        remainder = rows[last_tile_start:]
        if last_tile_start:
            yield rows[:last_tile_start]
    if remainder is not None:
        yield remainder


def _prune_tiles(
    batch: pa.RecordBatch, min_matches: list[int]
) -> Iterator[pa.RecordBatch]:
    columns = ("tile", "side", "band", "node", "block")
    tile, side, band, node, block = (batch[name].to_numpy() for name in columns)
    values = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint16).reshape(
        len(batch), -1
    )
    sketches = np.ascontiguousarray(values.T).reshape(len(min_matches), -1, len(batch))
    _, group_ids, group_sizes = np.unique(
        tile ^ block, return_inverse=True, return_counts=True
    )
    ranks = np.argsort(np.lexsort([node, group_sizes[group_ids]]))

    for left, right in _iter_pair_chunks(tile):
        is_valid_pair = (side[left] + side[right] == 0) & (node[left] != node[right])
        left, right = _filter_pairs_by_band(
            sketches, band, left[is_valid_pair], right[is_valid_pair], min_matches
        )
        # The host is the text whose block has more rows in the tile, so fewer texts are shuffled.
        left_is_host = ranks[left] > ranks[right]
        hosts = np.where(left_is_host, left, right)
        probes = np.where(left_is_host, right, left)
        if len(hosts):
            yield _build_candidate_batch(hosts, probes, node, block)


def _iter_pair_chunks(tile: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of indices that pair each row with every later row in its tile."""
    indices = np.arange(len(tile))
    pair_counts = np.searchsorted(tile, tile, side="right") - indices - 1
    for chunk in np.split(
        indices, np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIRS_PER_CHUNK)) + 1
    ):
        counts = pair_counts[chunk]
        left = np.repeat(chunk, counts)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(
            counts.cumsum() - counts, counts
        )


def _filter_pairs_by_band(
    sketches: np.ndarray,
    band: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare sketches band by band, pruning a pair as soon as it has too few matches.

    To avoid duplicates, a pair that collides in an earlier band is left to that band's tile.
    """
    matches = np.zeros(len(left), np.int16)
    for band_index, (values, threshold) in enumerate(zip(sketches, min_matches)):
        band_matches = (values.take(left, 1) == values.take(right, 1)).sum(
            0, dtype=np.int16
        )
        matches += band_matches
        belongs_to_tile = (band_matches < len(values)) | (band[left] <= band_index)
        retained = np.flatnonzero((matches >= threshold) & belongs_to_tile)
        left = left[retained]
        right = right[retained]
        matches = matches[retained]
    return left, right


def _build_candidate_batch(
    hosts: np.ndarray, probes: np.ndarray, node: np.ndarray, block: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort([node[probes], block[hosts]])
    hosts, probes = hosts[order], probes[order]
    is_new_group = (np.diff(block[hosts]) != 0) | (np.diff(node[probes]) != 0)
    group_starts = np.flatnonzero(np.concatenate([[True], is_new_group]))
    unique_hosts = np.flatnonzero(np.bincount(hosts))
    offsets = np.concatenate([group_starts, np.full(len(unique_hosts) + 1, len(hosts))])
    return pa.record_batch(
        {
            "block": block[np.concatenate([hosts[group_starts], unique_hosts])],
            "node": node[np.concatenate([probes[group_starts], unique_hosts])],
            "hosts": pa.ListArray.from_arrays(offsets.astype(np.int32), node[hosts]),
        }
    )
