"""Word shingling, MinHash signatures, LSH banding and Bayesian candidate pruning."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.words import WHITE_SPACE, split_words

# Odd multiplier for Fibonacci hashing: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SHINGLE_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are compared as sets of shingles, each made of ``shingle_words`` consecutive lowercased,
    whitespace-delimited words. A shorter text yields one shingle. A pair exactly at ``threshold``
    shares no band with probability (1 - threshold^band_rows)^bands. This false negative rate is
    3 in a million by default, and much lower above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    # Prune a pair once its probability of meeting the threshold falls below this value.
    tolerance: float = 1e-6
    # Number of additional MinHash values compared in each pruning step.
    step: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the tolerance in [0, 1)"
            )
        if (
            not 1 <= self.bands <= 63
            or min(self.shingle_words, self.band_rows, self.step) < 1
        ):
            raise ValueError("all sizes must be positive, with at most 63 bands")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = split_words(pc.utf8_lower(texts), WHITE_SPACE)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        return [
            self._shingles(hashes[start:stop]) for start, stop in pairwise(words.bounds)
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature matrix, with one row per shingle set."""
        min_hashes = np.full(
            (len(shingle_sets), len(self._multipliers)), 0xFFFFFFFF, np.uint32
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None]
                    * self._multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature band to an LSH bucket. Sets sharing a bucket are candidate pairs."""
        bands = signatures.reshape(len(signatures), self.bands, self.band_rows)
        keys = np.arange(self.bands, dtype=np.uint64) * _HASH_MULTIPLIER
        for row in range(self.band_rows):
            keys = (keys + bands[:, :, row]) * _HASH_MULTIPLIER
            keys ^= keys >> np.uint64(29)
        return keys.view(np.int64)

    def plausible(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` of signature row indices that pass every pruning step."""
        retained = []
        for batch in np.array_split(pairs, 1 + len(pairs) // _PAIR_BATCH_SIZE):
            matches = np.zeros(len(batch), np.int64)
            for columns, min_matches in self.steps:
                hashes = signatures[:, columns]
                matches += (hashes[batch[:, 0]] == hashes[batch[:, 1]]).sum(axis=1)
                batch = batch[matches >= min_matches]
                matches = matches[matches >= min_matches]
            retained.append(batch)
        return np.concatenate(retained)

    @cached_property
    def steps(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning step.

        Given m matches in n values and a uniform prior, the posterior similarity is
        Beta(m + 1, n - m + 1). Its mass above t equals the Binomial(n + 1, t) CDF at m.
        """
        n_hashes = self.bands * self.band_rows
        t = self.threshold
        steps = []
        for start in range(0, n_hashes, self.step):
            n = min(start + self.step, n_hashes)
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            steps.append(
                (slice(start, n), sum(p < self.tolerance for p in accumulate(pmf)))
            )
        return steps

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = range(self.bands * self.band_rows)
        return np.array(
            [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32
        )

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        n_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        shingles = word_hashes[:n_shingles].copy()
        for offset in range(1, len(word_hashes) - n_shingles + 1):
            shingles *= _HASH_MULTIPLIER
            shingles += word_hashes[offset : offset + n_shingles]
        shingles.sort()
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]
