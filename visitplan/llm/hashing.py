"""Hash the words and word n-grams of a batch of texts into flat arrays."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 32
# Byte lookup tables: 0 for whitespace, 1 for word bytes. The second table adds 2 for punctuation.
_BYTE_CLASSES = bytes(chr(code) not in string.whitespace for code in range(256))
_BYTE_CLASSES_WITH_PUNCTUATION = bytes(
    byte_class + (chr(code) in string.punctuation)
    for code, byte_class in enumerate(_BYTE_CLASSES)
)


class HashedTokens(NamedTuple):
    """64-bit token hashes in text order, with the index of each token's text in ``owners``."""

    hashes: np.ndarray
    owners: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively using the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, plus the final end offset."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b"".join(encoded), np.cumsum([0, *map(len, encoded)])


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per span. Short spans are hashed in vectorised eight-byte steps."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    hashes, pending = mix64(lengths.astype(np.uint64)), np.arange(len(starts))
    for offset in range(0, _SHORT_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    long_spans = (data[start:end] for start, end in zip(starts[pending], ends[pending]))
    hashes[pending] = np.fromiter(map(xxhash.xxh3_64_intdigest, long_spans), np.uint64)
    return hashes


def hash_words(texts: pa.Array, split_punctuation: bool = False) -> HashedTokens:
    """Hash words split on ASCII whitespace, optionally making punctuation runs separate tokens."""
    data, offsets = concat_utf8(texts)
    byte_classes = np.frombuffer(
        data.translate(
            _BYTE_CLASSES_WITH_PUNCTUATION if split_punctuation else _BYTE_CLASSES
        ),
        np.uint8,
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] > 0)
    starts = boundaries[word_indices]
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return HashedTokens(
        hash_spans(data, starts, boundaries[word_indices + 1]), text_indices
    )


def ngrams(words: HashedTokens, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every word n-gram that lies within a single text."""
    count = max(len(words.hashes) - n + 1, 0)
    hashes = words.hashes[:count]
    for offset in range(1, n):
        hashes = mix64(hashes) + words.hashes[offset : offset + count]
    starts = np.flatnonzero(words.owners[:count] == words.owners[n - 1 : n - 1 + count])
    return hashes[starts], starts
