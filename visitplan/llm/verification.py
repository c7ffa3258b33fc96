"""Compute exact Jaccard similarities of candidates, holding one bounded block in memory at a time.

As in a hash join, a block's own texts (``hosts``) form the build side. Each probe text
(``is_guest``) is streamed once, however many build texts it is compared with. A block with many
probe texts is salted into sub-blocks (``shifts``), with the build side replicated to each.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from visitplan.llm.minhash import SimilarityConfig
from visitplan.llm.workers import chunk_texts

_LINK_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "anchor": pa.int64(),
        "links": pa.int64(),
        "partners": pa.list_(pa.int64()),
        "similarities": pa.list_(pa.float64()),
    }
)
_ROWS_PER_BATCH = 1_000


class _ShingledText(NamedTuple):
    block: int
    shift: int
    is_guest: bool
    node: int
    copies: int
    hosts: np.ndarray
    shingles: np.ndarray


def verify_candidates(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Link the ``candidates`` whose exact Jaccard similarity meets the threshold.

    The input includes ``is_guest``, ``shifts``, ``copies`` and ``text``. Summing ``links`` over a
    node's result rows gives its number of linked documents. Each link appears once, in the
    ``partners`` of one endpoint. The ``node``-to-``anchor`` edges form the same connected
    components as the links, with far fewer edges.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = groupby(
            _iter_shingled_texts(batches, similarity), attrgetter("block", "shift")
        )
        links = (
            link
            for _, texts in blocks
            for link in _find_block_links(texts, similarity.threshold)
        )
        while rows := list(islice(links, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pydict(
                dict(zip(_LINK_SCHEMA.names, zip(*rows))), _LINK_SCHEMA
            )

    partitioned = _split_into_sub_blocks(candidates).repartition("block", "shift")
    ordered = partitioned.sortWithinPartitions("block", "shift", "is_guest", "node")
    return ordered.mapInArrow(verify_partition, from_arrow_schema(_LINK_SCHEMA))


def _split_into_sub_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each text's comparisons to one sub-block, and replicate build texts to all of them."""
    salt = F.pmod(F.xxhash64("node"), "shifts")
    sub_blocks = F.when(F.col("is_guest"), F.array(salt)).otherwise(
        F.expr("sequence(0, shifts - 1)")
    )
    hosts = F.when(F.col("shift") == salt, F.col("hosts")).otherwise(F.array())
    return candidates.withColumn("shift", F.explode(sub_blocks)).withColumn(
        "hosts", hosts
    )


def _iter_shingled_texts(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[_ShingledText]:
    for batch in batches:
        shingle_sets = (
            shingles
            for texts in chunk_texts(batch["text"])
            for shingles in similarity.shingle_sets(texts)
        )
        columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in _ShingledText._fields[:-1]
        )
        yield from map(_ShingledText, *columns, shingle_sets)


def _find_block_links(
    texts: Iterable[_ShingledText], threshold: float
) -> Iterator[tuple]:
    for is_probe, group in groupby(texts, attrgetter("is_guest")):
        if not is_probe:
            group = list(group)
            block = _ComparisonBlock(group)
        for text in group:
            if len(text.hosts):
                yield from block.link(text, threshold)
    yield from block.host_links()


class _ComparisonBlock:
    """The build side of a block: its shingle index, link counts and connected components."""

    def __init__(self, hosts: list[_ShingledText]):
        self._nodes = np.array([host.node for host in hosts])
        self._copies = np.array([host.copies for host in hosts])
        self._sizes = np.array([len(host.shingles) for host in hosts])
        shingles = np.concatenate([host.shingles for host in hosts])
        self._vocabulary, codes = np.unique(shingles, return_inverse=True)
        self._codes = np.split(codes, self._sizes.cumsum())
        self._marked = np.zeros(len(self._vocabulary), bool)
        self._links = np.zeros(len(hosts), np.int64)
        self._classes = np.arange(len(hosts))

    def link(self, text: _ShingledText, threshold: float) -> Iterator[tuple]:
        """Link a text to its matching build-side candidates, and yield a row if there are any."""
        build_indices = np.searchsorted(self._nodes, text.hosts)
        similarities = self._similarities(text.shingles, build_indices)
        is_match = similarities >= threshold
        matched = build_indices[is_match]
        if not len(matched):
            return
        self._links[matched] += text.copies
        merge_mask = np.zeros(len(self._nodes), bool)
        merge_mask[self._classes[matched]] = True
        self._classes[merge_mask[self._classes]] = root = merge_mask.argmax()
        document_count = self._copies[matched].sum()
        yield text.node, self._nodes[root], document_count, self._nodes[
            matched
        ], similarities[is_match]

    def host_links(self) -> Iterator[tuple]:
        """Yield a result row for each build text that was matched."""
        for i in np.flatnonzero(self._links):
            yield self._nodes[i], self._nodes[self._classes[i]], self._links[
                i
            ], None, None

    def _similarities(self, shingles: np.ndarray, hosts: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._vocabulary[:-1], shingles)
        probe_codes = positions[self._vocabulary[positions] == shingles]
        sizes = self._sizes[hosts]
        self._marked[probe_codes] = True
        is_shared = self._marked[
            np.concatenate([self._codes[i] for i in hosts.tolist()])
        ]
        self._marked[probe_codes] = False
        intersection_sizes = np.add.reduceat(
            is_shared, sizes.cumsum() - sizes, dtype=np.int64
        )
        return intersection_sizes / (sizes + len(shingles) - intersection_sizes)
