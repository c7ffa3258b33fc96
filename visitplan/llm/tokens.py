"""Exact token counts for byte-level BPE, using a lookup table of encoded pre-token lengths.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens.
Frequent pre-tokens are looked up in a small broadcast hash table. Workers encode the rest locally
and store the results in a bounded LRU cache. Neither texts nor pre-tokens are shuffled.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from visitplan.llm.hashing import hash_spans, concat_utf8
from visitplan.llm.workers import chunk_texts, map_texts, cache_per_worker, python_text

TABLE_SLOTS = 1 << 17
CACHE_ENTRIES = 1 << 19
# Pre-tokens longer than this many bytes bypass the cache.
_MAX_CACHED_LENGTH = 64

# Contraction suffixes that byte-level BPE splits into separate pre-tokens.
_CONTRACTION = re.compile("'s|'t|'re|'ve|'m|'ll|'d")
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_SLOT_DTYPE = np.dtype([("fingerprint", "u8"), ("length", "u1")])
_VOTED_SLOT_DTYPE = np.dtype([*_SLOT_DTYPE.descr, ("votes", "i8")])


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table: np.ndarray | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text encoded without adding special tokens.

    ``table`` is a `build_token_length_table` result for the same tokenizer and is built from
    ``docs`` by default. It only affects performance, so it can be reused across corpora. Null and
    empty texts have zero tokens. A special token within a text counts as one, as in the tokenizer.
    """
    if table is None:
        table = build_token_length_table(docs, tokenizer_path)
    get_encoder = cache_per_worker(
        docs.sparkSession, _Encoder, _read_tokenizer_definition(tokenizer_path)
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(table)

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        pre_tokens = get_encoder().split(texts)
        lengths = get_encoder().lengths(
            pre_tokens, np.arange(len(pre_tokens.prints)), broadcast_table.value
        )
        return {
            "n_tokens": np.diff(
                np.concatenate([[0], lengths.cumsum()])[pre_tokens.text_bounds]
            )
        }

    return docs.withColumns(map_texts(count_batch, {"n_tokens": pa.int64()}))


def build_token_length_table(
    docs: DataFrame, tokenizer_path: str, n_slots: int = TABLE_SLOTS
) -> np.ndarray:
    """Build a direct-mapped hash table of token counts for frequent pre-tokens (9 bytes per slot).

    Each task builds a table from its partition. The tables are merged by tree aggregation, with
    slot collisions resolved by majority vote.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _Encoder, _read_tokenizer_definition(tokenizer_path)
    )

    def build_partition_table(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(n_slots, _VOTED_SLOT_DTYPE)
        for batch in batches:
            for texts in chunk_texts(batch["text"]):
                table = _merge_vote_tables(
                    table,
                    _build_vote_table(get_encoder().split(texts), get_encoder(), table),
                )
        if table["votes"].any():
            yield pa.record_batch({"table": [table.tobytes()]})

    serialised_tables = docs.select(python_text()).mapInArrow(
        build_partition_table, "table binary"
    )
    tables = serialised_tables.rdd.map(
        lambda row: np.frombuffer(row.table, _VOTED_SLOT_DTYPE)
    )
    merged = tables.treeAggregate(
        np.zeros(n_slots, _VOTED_SLOT_DTYPE),
        _merge_vote_tables,
        _merge_vote_tables,
        depth=3,
    )
    return merged[list(_SLOT_DTYPE.names)].astype(_SLOT_DTYPE)


class _PreTokens(NamedTuple):
    """A chunk's pre-tokens: byte offsets into ``data``, fingerprints and per-text start indices."""

    data: bytes
    offsets: np.ndarray
    prints: np.ndarray
    text_bounds: np.ndarray


class _Encoder:
    """A per-worker tokenizer with an LRU cache of token counts."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content for token in added_tokens]
        self._cached_length = lru_cache(CACHE_ENTRIES)(self._encoded_length)
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def split(self, texts: pa.Array) -> _PreTokens:
        """Split texts into pre-tokens, leaving texts with special tokens whole for the tokenizer."""
        data, byte_bounds = concat_utf8(texts)
        joined_text = data.decode()
        offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) >> 6 != 0b10)
        char_bounds = np.searchsorted(offsets, byte_bounds)
        is_start = self._beginnings(joined_text, char_bounds)
        for start, end in zip(char_bounds.tolist(), char_bounds[1:].tolist()):
            if any(joined_text.find(token, start, end) >= 0 for token in self._special):
                is_start[start + 1 : end] = False
        offsets = offsets[np.flatnonzero(is_start)]
        fingerprints = hash_spans(data, offsets[:-1], offsets[1:])
        return _PreTokens(
            data, offsets, fingerprints, np.searchsorted(offsets, byte_bounds)
        )

    def lengths(
        self, pre_tokens: _PreTokens, indices: np.ndarray, table: np.ndarray
    ) -> np.ndarray:
        """Look up token counts for the pre-tokens at ``indices``, using the cache on a table miss."""
        fingerprints = pre_tokens.prints[indices]
        slots = _slot_indices(fingerprints, table)
        lengths = (
            table["length"][slots] * (table["fingerprint"][slots] == fingerprints)
        ).astype(int)
        misses = np.flatnonzero(lengths == 0)
        _, first_indices, inverse = np.unique(
            fingerprints[misses], return_index=True, return_inverse=True
        )
        unique_misses = indices[misses[first_indices]]
        spans = zip(
            pre_tokens.offsets[unique_misses].tolist(),
            pre_tokens.offsets[unique_misses + 1].tolist(),
        )
        encoded_lengths = np.fromiter(
            (self._length(pre_tokens.data[start:end]) for start, end in spans), int
        )
        lengths[misses] = encoded_lengths[inverse]
        return lengths

    def _length(self, pre_token: bytes) -> int:
        is_cacheable = len(pre_token) <= _MAX_CACHED_LENGTH
        return (
            self._cached_length(pre_token)
            if is_cacheable
            else self._encoded_length(pre_token)
        )

    def _encoded_length(self, pre_token: bytes) -> int:
        return len(self._tokenizer.encode(pre_token.decode(), add_special_tokens=False))

    def _beginnings(self, joined_text: str, char_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token start positions, where the character class changes.

        The last whitespace before a word also starts one, which includes the word if it is a space.
        """
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == _UNKNOWN]
        ):
            self._kinds[code_point] = self._kind(chr(code_point))
        char_classes = self._kinds.take(code_points)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[char_bounds] = True
        is_start = is_text_start.copy()
        is_whitespace = char_classes == _SPACE
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        is_start[:-2] |= precedes_word
        is_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))
        for start, end in map(re.Match.span, _CONTRACTION.finditer(joined_text)):
            if is_start[start] and not is_text_start[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        return is_start

    def _kind(self, character: str) -> int:
        """Classify a character with the tokenizer, whose Unicode version may differ from Python's."""
        for char_class, example in {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}.items():
            if (
                len(self._tokenizer.pre_tokenizer.pre_tokenize_str(example + character))
                == 1
            ):
                return char_class
        return _SPACE


def _read_tokenizer_definition(path: str) -> str:
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return definition


def _build_vote_table(
    pre_tokens: _PreTokens, encoder: _Encoder, table: np.ndarray
) -> np.ndarray:
    """Build a vote table of a chunk's repeated pre-tokens, keeping the most frequent per slot."""
    _, first_indices, counts = np.unique(
        pre_tokens.prints, return_index=True, return_counts=True
    )
    is_cacheable = np.diff(pre_tokens.offsets)[first_indices] <= _MAX_CACHED_LENGTH
    candidates = np.flatnonzero((counts > 1) & is_cacheable)
    candidates = candidates[np.argsort(-counts[candidates])]
    slots, top_per_slot = np.unique(
        _slot_indices(pre_tokens.prints[first_indices[candidates]], table),
        return_index=True,
    )
    selected = first_indices[candidates[top_per_slot]]
    vote_table = np.zeros_like(table)
    vote_table["fingerprint"][slots] = pre_tokens.prints[selected]
    vote_table["length"][slots] = encoder.lengths(pre_tokens, selected, table)
    vote_table["votes"][slots] = counts[candidates[top_per_slot]]
    return vote_table


def _merge_vote_tables(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged = np.where(left["votes"] >= right["votes"], left, right)
    sign = np.where(left["fingerprint"] == right["fingerprint"], 1, -1)
    merged["votes"] = np.abs(left["votes"] + sign * right["votes"])
    return merged


def _slot_indices(fingerprints: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (fingerprints % np.uint64(len(table))).astype(int)
