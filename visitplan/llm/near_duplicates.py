"""Near-duplicate detection and clustering using a Jaccard similarity self-join on word shingles.

Documents with identical shingle sets (*copies*) are collapsed into one *node* before pairing.
Nodes that share a MinHash band become candidate pairs. Pairs that pass sketch-based pruning are
verified exactly, so there are no false positives. Verified pairs form the edges of a similarity
graph, and each connected component is a duplicate *cluster*, identified by ``class_id``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.llm.candidates import find_candidate_pairs
from visitplan.llm.columns import document_key, pack_row, row_hash
from visitplan.llm.components import connected_components
from visitplan.llm.joins import SideTable, exclude_documents
from visitplan.llm.minhash import SimilarityConfig
from visitplan.llm.verification import verify_candidates
from visitplan.llm.workers import map_texts, python_text

BLOCK_TEXTS = 512
# Texts with more shingles than this occupy multiple slots in their block.
_SHINGLES_PER_PLACE = 1_024


class JaccardJoin(NamedTuple):
    """The result of `jaccard_join`. Both DataFrames are evaluated lazily.

    ``documents`` has one row per input row: ``doc_id``; ``class_id``, the minimum id in its
    cluster; ``copy_of``, the minimum id among its copies; ``n_links``, the number of other rows
    at or above the threshold, including copies; ``kept``, true for the cluster's representative;
    and ``key``, its id and text hash.

    ``pairs`` has one row per edge between distinct shingle sets: ``doc_id`` and ``other_id``, the
    ``copy_of`` values of its endpoints in ascending order, and their exact ``similarity``.
    """

    documents: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> JaccardJoin:
    """Find document pairs that meet the similarity threshold and group them into clusters.

    Texts are split on ASCII whitespace without normalisation. A text shorter than one shingle
    only matches texts with the same words, so null, empty and blank texts form one cluster.
    Duplicate rows count as copies. ``class_id`` is null only if every id in the cluster is null.
    ``block_texts`` bounds per-task memory use and does not affect the result.
    """
    signatures = materialize(_signatures(docs, similarity))
    nodes = materialize(_nodes(signatures, block_texts))
    sketches = nodes.select("node", "block", "sketch")
    candidates = materialize(find_candidate_pairs(sketches, similarity, block_texts))
    shifts = F.expr(f"greatest(count(*) div {block_texts}, 1) AS shifts")
    planned = SideTable(candidates.groupBy("block").agg(shifts)).attach(
        candidates, "block"
    )
    edges = materialize(
        verify_candidates(_attach_candidate_texts(planned, nodes, docs), similarity)
    )
    return JaccardJoin(
        _build_document_results(signatures, nodes, edges), _pairs(nodes, edges)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per cluster, the one with the minimum id, dropping any repeats."""
    key_counts = jaccard_join(docs, similarity).documents.groupBy("key", "kept").count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    keys_to_dedupe = SideTable(duplicate_keys.filter("kept").select("key"))
    if not keys_to_dedupe.size:
        return unique_docs
    rows = keys_to_dedupe.attach(
        docs.select(pack_row(), document_key().alias("key")), "key"
    )
    deduplicated = rows.groupBy("key").agg(F.min_by("row", row_hash()).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def _signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_signatures(texts: pa.Array) -> dict[str, list]:
        shingle_sets = similarity.shingle_sets(texts)
        return {
            "content": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "size": [len(shingles) for shingles in shingle_sets],
            "sketch": [
                sketch.tobytes() for sketch in similarity.sketches(shingle_sets)
            ],
        }

    fields = {"content": pa.binary(), "size": pa.int64(), "sketch": pa.binary()}
    keyed_docs = docs.select(document_key().alias("key"), "text")
    return keyed_docs.withColumns(map_texts(compute_signatures, fields)).drop("text")


def _min_document_key() -> Column:
    return F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]


def _nodes(signatures: DataFrame, block_texts: int) -> DataFrame:
    """Assign node and block ids per shingle set. Sorting by sketch helps colocate similar texts."""
    distinct = signatures.groupBy("content", "size", "sketch").agg(
        _min_document_key().alias("key"), F.count("*").alias("copies")
    )

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 36
        n_rows = used_slots = 0
        for batch in batches:
            slots = -(-batch["size"].to_numpy() // _SHINGLES_PER_PLACE)
            block_ids = base_id + (used_slots + slots.cumsum() - slots) // block_texts
            indexed = batch.append_column(
                "node", pa.array(base_id + n_rows + np.arange(len(batch)))
            )
            yield indexed.append_column("block", pa.array(block_ids))
            n_rows = n_rows + len(batch)
            used_slots = used_slots + slots.sum()

    sort_keys = ("sketch", "content")
    id_columns = dict.fromkeys(("node", "block"), F.lit(0).cast("bigint"))
    sorted_nodes = distinct.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_nodes.mapInArrow(assign_ids, distinct.withColumns(id_columns).schema)


def _attach_candidate_texts(
    candidates: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Join each candidate row to its node's text, shuffling only the candidates' texts."""
    node_metadata = nodes.select("key", "node", "copies", F.col("block").alias("home"))
    candidate_nodes = SideTable(node_metadata.join(candidates, "node", "left_semi"))
    texts = candidate_nodes.attach(
        docs.select(document_key().alias("key"), python_text()), "key"
    )
    node_texts = texts.drop("key").dropDuplicates(["node"])
    is_cross_block = (F.col("home") != F.col("block")).alias("is_guest")
    return candidates.join(node_texts, "node").select("*", is_cross_block).drop("home")


def _build_document_results(
    signatures: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    components = connected_components(edges.select("node", "anchor").toDF("a", "b"))
    degrees = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    node_stats = nodes.join(degrees, "node", "left").select(
        "content",
        "key",
        F.coalesce("component", "node").alias("component"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    matched = materialize(node_stats.filter(F.col("n_links") > 0))
    canonical_keys = SideTable(
        matched.groupBy("component").agg(_min_document_key().alias("head"))
    )
    clusters = SideTable(
        canonical_keys.attach(matched, "component").withColumnRenamed("key", "original")
    )
    canonical_key = F.coalesce("head", "key")
    return clusters.attach(
        signatures.select("key", "content"), "content", "left"
    ).select(
        "key.doc_id",
        canonical_key["doc_id"].alias("class_id"),
        F.coalesce("original", "key")["doc_id"].alias("copy_of"),
        F.zeroifnull("n_links").alias("n_links"),
        (canonical_key == F.col("key")).alias("kept"),
        "key",
    )


def _pairs(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    ids = nodes.select("node", "key.doc_id")
    node_pairs = edges.select(
        "node", F.inline(F.arrays_zip("partners", "similarities"))
    )
    doc_pairs = node_pairs.join(ids, "node").join(
        ids.toDF("partners", "other_id"), "partners"
    )
    return doc_pairs.select(
        F.sort_array(F.array("doc_id", "other_id"))[0].alias("doc_id"),
        F.greatest("doc_id", "other_id").alias("other_id"),
        F.col("similarities").alias("similarity"),
    )
