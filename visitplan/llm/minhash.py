"""Word shingling, MinHash sketches and Bayesian pruning thresholds for LSH candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from visitplan.llm.hashing import HashedTokens, hash_words, mix64, ngrams


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold``. A pair exactly at the threshold shares no LSH band with probability at most
    ``tolerance``, and a candidate is pruned when its match probability falls below ``tolerance``.
    """

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1 or not 0 < self.tolerance < 1:
            raise ValueError(f"Out of range: {self}")

    @property
    def band_size(self) -> int:
        """MinHash values per band, targeting a collision rate of about 1/3 at the threshold."""
        return max([1, *(size for size in range(1, 9) if self.threshold**size >= 0.3)])

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to keep the false-negative rate within the tolerance."""
        miss_probability = max(1 - self.threshold**self.band_size, self.tolerance)
        return math.ceil(math.log(self.tolerance) / math.log(miss_probability))

    def posterior(self, matches: int, compared: int) -> float:
        """Return the probability that a pair meets the threshold, under a uniform prior.

        This is the upper tail of a beta distribution, computed as the equivalent binomial sum.
        """
        n, t = compared + 1, self.threshold
        return sum(
            math.comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(matches + 1)
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative match count needed to avoid pruning after each band."""
        min_matches, matches = [], 0
        for band in range(1, self.bands + 1):
            while self.posterior(matches, band * self.band_size) < self.tolerance:
                matches += 1
            min_matches.append(matches)
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return sorted, distinct shingle hashes per text, padding short texts to one shingle."""
        words = hash_words(texts)
        counts = np.bincount(words.owners, minlength=len(texts))
        pad_owners = np.repeat(
            np.arange(len(texts)), np.maximum(self.words - counts, 0)
        )
        ends = counts.cumsum()[pad_owners]
        padded = HashedTokens(
            np.insert(words.hashes, ends, 0), np.insert(words.owners, ends, pad_owners)
        )
        hashes = mix64(ngrams(padded, self.words)[0])
        bounds = np.maximum(counts - self.words + 1, 1).cumsum()
        return [_distinct(text_hashes) for text_hashes in np.split(hashes, bounds)[:-1]]

    def sketches(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one sketch row per shingle set, keeping the low 16 bits of each MinHash value."""
        n_hashes = self.bands * self.band_size
        sketches = np.empty((len(sets), n_hashes), np.uint16)
        if sets:
            shingles = np.concatenate(sets).astype(np.uint32)
            starts = np.cumsum([0, *map(len, sets[:-1])])
            multipliers = (
                mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
            )
            permuted = np.empty_like(shingles)
            for hash_index, multiplier in enumerate(multipliers):
                np.multiply(shingles, multiplier, out=permuted)
                sketches[:, hash_index] = np.minimum.reduceat(permuted, starts)
        return sketches


def _distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[
        np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    ]
