"""Detect benchmark contamination in training documents using spaced seeds.

A document *overlaps* a benchmark item if they share `WINDOW_SIZE` consecutive words with at most
`MAX_SUBSTITUTIONS` substitutions. A shorter item is compared over its full length with at most one
substitution. A majority of its words must match, so items of one or two words must match exactly.
Words are lowercased runs of letters and digits.

A seed is the hash of the words at the 1 positions of a mask. For any placement of substitutions in
a window, some mask fits in the window without a 1 on any of them, so every overlap shares a seed
with its item. Each seed hit is verified against the surrounding words. Short items use shorter
masks, which are only applied to the corpus if the benchmark contains such items.
"""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.llm.columns import (
    document_key,
    pack_row,
    explode_range,
    unpack_row,
    text_or_empty,
)
from visitplan.llm.joins import SideTable, exclude_documents

WINDOW_SIZE = 13
MAX_SUBSTITUTIONS = 2
MASKS = ("1111111", "111010111", "111010000111")
# Keyed by the number of words compared: the item's word count, capped at `WINDOW_SIZE`.
MASKS_BY_SPAN = {
    1: ("1",),
    2: ("11",),
    3: ("11", "101"),
    4: ("111", "1011", "1101"),
    5: ("111", "1101"),
    **{span: ("1" * (span // 2),) for span in range(6, WINDOW_SIZE)},
    WINDOW_SIZE: MASKS,
}
SEEDS_PER_PASS = 4_000_000

# A window containing a seed can start up to this many words before it.
_MARGIN = max(
    span - len(mask) for span, masks in MASKS_BY_SPAN.items() for mask in masks
)
_CONTEXT_SIZE = _MARGIN + WINDOW_SIZE


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds_per_pass: int = SEEDS_PER_PASS
) -> DataFrame:
    """Return one row per document, benchmark item and alignment at which the two overlap.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The result has ``key`` (the document's
    id and text hash), ``item_id``, the overlap's ``start_word`` and exclusive ``end_word`` in the
    document, its ``item_start_word``, and the minimum ``substitutions`` across its windows.
    Duplicate rows in either input count once.

    Benchmark seeds are broadcast in batches of about ``seeds_per_pass``, with one corpus scan per
    batch, and scan tasks only emit the words around each hit. For passages that are frequent in
    the corpus, verification is distributed across many tasks regardless of benchmark size.
    """
    items = benchmark.select("item_id", "text").distinct()
    items = items.withColumn("span", F.least(F.size(_tokenize()), F.lit(WINDOW_SIZE)))
    spans = [
        row.span for row in items.select("span").distinct().collect() if row.span
    ] or [WINDOW_SIZE]

    def generate_item_seeds(span: int) -> DataFrame:
        return _generate_seeds(items.filter(F.col("span") == span), MASKS_BY_SPAN[span])

    item_seeds = reduce(DataFrame.union, map(generate_item_seeds, spans))
    seed_index = SideTable(
        _with_context(item_seeds).withColumnsRenamed(
            {"at": "item_at", "context": "item_context"}
        )
    )
    masks = sorted({mask for span in spans for mask in MASKS_BY_SPAN[span]})
    doc_seeds = _generate_seeds(docs.select(document_key().alias("key"), "text"), masks)
    num_passes = max(1, math.ceil(seed_index.size / seeds_per_pass))

    def find_hits(pass_index: int) -> DataFrame:
        pass_seeds = (
            seed_index.rows.select("seed")
            .filter(F.pmod("seed", num_passes) == pass_index)
            .distinct()
        )
        return materialize(
            _with_context(doc_seeds.join(F.broadcast(pass_seeds), "seed", "left_semi"))
        )

    hits = reduce(DataFrame.union, map(find_hits, range(num_passes)))
    return _verify_matches(seed_index.match(hits, "seed"))


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (overlapping items) and ``longest_overlap`` (in words).

    Null and empty texts are never flagged, and an empty benchmark flags nothing.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark)
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max(F.col("end_word") - F.col("start_word")).alias("longest_overlap"),
        )
    )
    keyed = docs.select(pack_row(), document_key().alias("key"))
    result_columns = {
        "contaminated": F.col("n_items").isNotNull(),
        "n_items": F.zeroifnull("n_items"),
        "longest_overlap": F.zeroifnull("longest_overlap"),
    }
    return unpack_row(
        SideTable(overlap_stats).attach(keyed, "key", "left"), result_columns
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap any benchmark item, leaving the rest unchanged."""
    return exclude_documents(docs, find_overlaps(docs, benchmark))


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)


def _generate_seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Generate one row per mask and word position ``at``, replacing ``text`` with padded ``words``."""
    min_mask_length = min(map(len, masks))
    pad_sizes = (_MARGIN, WINDOW_SIZE - min_mask_length)
    left_pad, right_pad = (
        F.array_repeat(F.lit(None).cast("bigint"), size) for size in pad_sizes
    )
    hashes = F.transform(_tokenize(), lambda word: F.xxhash64(word))
    hashed = texts.withColumn("words", F.concat(left_pad, hashes, right_pad)).drop(
        "text"
    )
    last_position = F.size("words") - sum(pad_sizes) - min_mask_length
    with_positions = hashed.select("*", explode_range(0, last_position).alias("at"))

    def compute_seed(mask: str) -> Column:
        word_indices = [
            F.col("at") + (_MARGIN + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        return F.xxhash64(
            F.lit(int(mask, 2)), *(F.col("words")[index] for index in word_indices)
        )

    return with_positions.select(
        "*", F.explode(F.array(*map(compute_seed, masks))).alias("seed")
    )


def _with_context(seeds: DataFrame) -> DataFrame:
    return seeds.withColumn(
        "context", F.slice("words", F.col("at") + 1, _CONTEXT_SIZE)
    ).drop("words")


def _verify_matches(hits: DataFrame) -> DataFrame:
    """Compare contexts word by word using bitmasks and keep windows within the substitution limit."""

    def build_bitmask(predicate: Callable[[Column], Column]) -> Column:
        comparisons = (
            F.col("context")[i] == F.col("item_context")[i]
            for i in range(_CONTEXT_SIZE)
        )
        flags = (
            F.when(predicate(is_equal), 1 << i).otherwise(0)
            for i, is_equal in enumerate(comparisons)
        )
        return reduce(operator.add, flags)

    compared = hits.select(
        "key",
        "item_id",
        "span",
        "at",
        (F.col("at") - F.col("item_at")).alias("shift"),
        build_bitmask(lambda is_equal: is_equal).alias("same"),
        build_bitmask(lambda is_equal: is_equal.isNotNull()).alias("aligned"),
        F.explode(F.lit(list(range(_MARGIN + 1)))).alias("offset"),
    )

    def count_window_bits(name: str) -> Column:
        shifted = F.call_function("shiftright", F.col(name), F.col("offset"))
        return F.bit_count(shifted.bitwiseAND((1 << WINDOW_SIZE) - 1))

    num_matches = count_window_bits("same")
    num_aligned = count_window_bits("aligned")
    span = F.col("span")
    max_substitutions = (
        F.when(span == WINDOW_SIZE, MAX_SUBSTITUTIONS).when(span > 2, 1).otherwise(0)
    )
    start = F.col("at") - _MARGIN + F.col("offset")
    item_start = start - F.col("shift")
    is_match = (
        (item_start >= 0)
        & (num_aligned == span)
        & (num_matches >= span - max_substitutions)
    )
    alignments = compared.filter(is_match).groupBy("key", "item_id", "shift")
    return alignments.agg(
        F.min(start).alias("start_word"),
        F.max(start + num_aligned).alias("end_word"),
        F.min(item_start).alias("item_start_word"),
        F.min(num_aligned - num_matches).alias("substitutions"),
    ).drop("shift")
