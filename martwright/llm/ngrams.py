"""Feature hashing of character n-grams within word boundaries."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tasks import (
    Batches,
    sizes_to_offsets,
    map_batches,
    split_text_batches,
)

# Odd multiplier for Fibonacci hashing: about 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Code point that replaces every non-word character.
_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class SparseCounts:
    """Bucket counts in CSR layout. Text i spans ``bounds[i]:bounds[i + 1]``, sorted by bucket."""

    buckets: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def lists(self, values: np.ndarray) -> pa.Array:
        """Split ``values``, which must be aligned with ``buckets``, into one list per text."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


@dataclass(frozen=True)
class CharacterNGrams:
    """Hashes the n-grams of lowercased words, each padded with a separator on both sides."""

    shortest: int
    longest: int
    # N-grams are hashed into 2^bits buckets. Bucket 0 means "no n-gram".
    bits: int
    # First letters of the Unicode categories that count as word characters.
    categories: str = "LM"
    # Whether to include each whole word as an additional n-gram.
    whole_words: bool = False

    @property
    def size(self) -> int:
        """The number of buckets."""
        return 1 << self.bits

    def at_each_character(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets indexed by n-gram length and start position, and the text offsets."""
        code_points, offsets = self._code_points(texts)
        n_chars = offsets[-1]
        in_word = code_points != _SEPARATOR
        buckets = np.zeros(
            (self.longest - self.shortest + 1 + self.whole_words, n_chars), np.uint32
        )
        hashes = np.ones(n_chars, np.uint32)
        valid = in_word[:n_chars]
        for length in range(1, self.longest + 1):
            hashes ^= hashes >> np.uint32(15)
            hashes += code_points[length - 1 : n_chars + length - 1]
            hashes *= _HASH_MULTIPLIER
            if length == 2:
                valid = valid | in_word[1 : n_chars + 1]
            elif length > 2:
                valid &= in_word[length - 2 : n_chars + length - 2]
            if length >= self.shortest:
                buckets[length - self.shortest] = (
                    hashes >> np.uint32(32 - self.bits)
                ) * valid
        if self.whole_words:
            starts, hashes = _word_hashes(code_points, in_word)
            buckets[-1, starts] = hashes >> np.uint32(32 - self.bits)
        return buckets, offsets

    def bags(self, texts: pa.Array) -> SparseCounts:
        """Count the occurrences of each n-gram bucket in each text."""
        buckets, offsets = self.at_each_character(texts)
        key_type = np.uint32 if (len(texts) + 1) << self.bits <= 1 << 32 else np.uint64
        base_keys = np.arange(len(texts) + 1, dtype=key_type) << key_type(self.bits)
        keys = (buckets + np.repeat(base_keys[:-1], np.diff(offsets))).ravel()
        keys.sort()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[starts], np.diff(starts, append=len(keys))
        bucket_ids = (keys & key_type(self.size - 1)).astype(np.int32)
        valid = bucket_ids > 0
        return SparseCounts(
            bucket_ids[valid], counts[valid], np.searchsorted(keys[valid], base_keys)
        )

    def _code_points(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        encoded = "".join([*padded, " " * self.longest]).encode("utf-32-le")
        code_points = _word_character_table(self.categories).take(
            np.frombuffer(encoded, "<u4")
        )
        return code_points, sizes_to_offsets(np.fromiter(map(len, padded), np.int64))


def document_frequencies(
    examples: DataFrame, ngrams: CharacterNGrams, n_classes: int, max_count: int = 1
) -> np.ndarray:
    """Count the ``text`` values containing each bucket, for each ``label`` below ``n_classes``.

    A text contributes one count per occurrence, capped at ``max_count``. Bucket 0 holds the label's
    total number of texts. Each task pre-aggregates its counts, so the shuffle and result sizes are
    bounded by the number of buckets.
    """

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(n_classes * ngrams.size, np.int64)
        for batch in split_text_batches(batches):
            bags = ngrams.bags(batch["text"])
            label_offsets = batch["label"].to_numpy() * ngrams.size
            indices = np.repeat(label_offsets, np.diff(bags.bounds)) + bags.buckets
            np.add.at(totals, indices, bags.counts.clip(max=max_count))
            np.add.at(totals, label_offsets, 1)
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": indices, "texts": totals[indices]})

    partials = map_batches(
        examples.select("label", "text"), count_partition, "cell bigint, texts bigint"
    )
    sums = partials.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros(n_classes * ngrams.size, np.int64)
    frequencies[sums["cell"].to_numpy()] = sums["texts"].to_numpy()
    return frequencies.reshape(n_classes, ngrams.size)


def _word_hashes(
    code_points: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and the sum of its position-dependent character hashes."""
    starts = 1 + np.flatnonzero(in_word[1:] > in_word[:-1])
    offsets = np.concatenate([[0], starts, [len(code_points)]]).astype(np.uint32)
    positions = np.arange(len(code_points), dtype=np.uint32) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    hashes = (code_points + positions * _HASH_MULTIPLIER) * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint32(15)
    return starts, np.add.reduceat(
        hashes * _HASH_MULTIPLIER * in_word, starts, dtype=np.uint32
    )


@cache
def _word_character_table(categories: str) -> np.ndarray:
    """Map code points in ``categories`` to themselves and all others to ``_SEPARATOR``."""
    code_points = range(sys.maxunicode + 1)
    char_categories = map(unicodedata.category, map(chr, code_points))
    in_word = np.fromiter(
        (category[0] in categories for category in char_categories), bool
    )
    return np.where(
        in_word, np.arange(len(code_points), dtype=np.uint32), np.uint32(_SEPARATOR)
    )
