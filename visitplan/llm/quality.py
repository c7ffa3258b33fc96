"""Quality filtering using text statistics and a hashed n-gram likelihood ratio.

Unigrams and bigrams of words and punctuation runs are hashed into buckets. Two multinomials are
fitted over the buckets, one on trusted documents and one on the full raw corpus. A document's
score is its mean trusted-to-raw log-likelihood ratio per n-gram: near 0 for text resembling the
trusted set, and strongly negative for n-grams found only in the raw corpus. The features follow
Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.llm.hashing import hash_words, mix64, ngrams
from visitplan.llm.workers import chunk_texts, map_texts, python_text

BUCKETS = 1 << 16
THRESHOLD = -0.45
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_PSEUDO_COUNT = 3.0
_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
# Log ratios are quantised to integer multiples of this step so that sums are order-independent.
_QUANTISATION_STEP = 2.0**-20


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Estimate the trusted-to-raw log probability ratio for each hash bucket.

    Uses every document in both DataFrames. Both multinomials get the same additive smoothing,
    which limits the influence of rare buckets. Returns all zeros if either input has no words.
    """
    target = _bucket_counts(trusted, buckets)
    background = _bucket_counts(raw, buckets)
    if not target.any() or not background.any():
        return np.zeros(buckets)
    expected = background * (target.sum() / background.sum())
    return np.log((target + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT))


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the `STATISTICS`, ``log_ratio``, ``base_failed`` and ``kept`` columns without a shuffle.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated trigram.

    ``base_failed`` is true if there are fewer than `MIN_WORDS` words or more than
    `MAX_REPEATED_PERCENT` percent are repeated. Other documents are kept if ``log_ratio`` is at
    least ``threshold``. Null and empty texts get zero for every metric and are not kept.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        np.rint(log_ratios / _QUANTISATION_STEP)
    )

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        features, text_ids = _hash_ngram_features(texts, len(broadcast_ratios.value))
        totals = (
            np.bincount(text_ids, broadcast_ratios.value[features], len(texts))
            * _QUANTISATION_STEP
        )
        ngram_counts = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
        return {**_compute_text_statistics(texts), "log_ratio": totals / ngram_counts}

    fields = {**dict.fromkeys(STATISTICS, pa.int64()), "log_ratio": pa.float64()}
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    quality_flags = {
        "base_failed": failed,
        "kept": ~failed & (F.col("log_ratio") >= threshold),
    }
    return docs.withColumns(map_texts(score_batch, fields)).withColumns(quality_flags)


def _hash_ngram_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    tokens = hash_words(texts, split_punctuation=True)
    bigrams, starts = ngrams(tokens, 2)
    hashes = np.concatenate([tokens.hashes, bigrams])
    text_ids = np.concatenate([tokens.owners, tokens.owners[starts]])
    return (hashes % np.uint64(buckets)).astype(np.int64), text_ids


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in chunk_texts(batch["text"]):
                counts += np.bincount(
                    _hash_ngram_features(texts, buckets)[0], minlength=buckets
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = docs.select(python_text()).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)


def _compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = hash_words(texts)
    trigrams, starts = ngrams(words, 3)
    trigram_keys = mix64(trigrams) + words.owners[starts].astype(np.uint64)
    _, inverse, occurrences = np.unique(
        trigram_keys, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[starts[occurrences[inverse] > 1, None] + np.arange(3)] = True

    encoded = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": np.bincount(words.owners, minlength=len(texts)),
        "word_chars": pc.utf8_length(texts).to_numpy()
        - _count_characters(encoded, _WHITE_SPACE),
        "n_symbols": _count_characters(encoded, _SYMBOLS),
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, encoded), np.int64),
        "n_repeat_words": np.bincount(words.owners[is_repeated], minlength=len(texts)),
    }


def _count_characters(texts: list[bytes], characters: bytes) -> np.ndarray:
    counts = (len(text) - len(text.translate(None, characters)) for text in texts)
    return np.fromiter(counts, np.int64)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))
