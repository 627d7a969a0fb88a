"""Positional inverted index with phrase and proximity search.

The index is partitioned by document. A *segment* holds a few megabytes of whole documents and has
one row per term, containing that term's posting list. Building the index therefore needs no
shuffle, and posting list size is bounded by segment size, even for very frequent terms. A search
reads only the posting lists of the query terms. For each phrase, it intersects those lists in
ascending order of term frequency, shifting each by the term's offset in the phrase.

A word is a run of digits, ASCII letters (lower-cased) and non-ASCII characters.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tasks import (
    ROW_BYTES,
    Batches,
    bounded_slices,
    sizes_to_offsets,
    from_byte_buffer,
    map_batches,
    map_groups,
    to_byte_buffer,
    make_struct_array,
    coalesce_text_batches,
)
from martwright.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts, split_words
from martwright.operators.aggregates import union_by_name, sum_or_zero
from martwright.sources.scratch import materialize, target_or_scratch

# Positions are word offsets within a segment, delta-encoded as 32-bit integers in ``steps``.
# Each segment also has a metadata row with an empty term, which lists its documents in order.
_INDEX_SCHEMA = (
    "segment bigint, term string, steps binary,"
    " documents array<struct<doc_id: bigint, n_words: bigint>>"
)

_CANDIDATE_BATCH_SIZE = 1 << 19


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    segment_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build the inverted index, write it as Parquet to a new ``folder`` and return it.

    Null text is treated as empty. Each row is indexed as a separate document, even if its integer
    id is null or duplicated. Other columns are ignored.
    """

    def index_partition(batches: Batches) -> Batches:
        base_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            coalesce_text_batches(batches, segment_bytes), base_id
        ):
            yield _build_inverted_segment(
                segment_id, batch["doc_id"], _tokenize(batch["text"])
            )

    spark = docs.sparkSession
    path = target_or_scratch(spark, folder)
    texts = docs.select(F.col(id_column).cast("bigint"), text_column).toDF(
        "doc_id", "text"
    )
    writer = map_batches(texts, index_partition, _INDEX_SCHEMA).write.option(
        "parquet.enable.dictionary", False
    )
    writer.parquet(path, compression="zstd")
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's unique key (``segment``, ``slot``), ``doc_id`` and ``n_words``."""
    exploded_df = index.select(
        "segment", F.posexplode("documents").alias("slot", "document")
    )
    return exploded_df.selectExpr("segment", "bigint(slot) AS slot", "document.*")


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Find document spans that match ``window`` consecutive words of ``items`` (item_id, text).

    An item shorter than ``window`` forms a single window, and an item with no words never matches.
    A match is either ``exact`` or has the window's words in order with up to ``slop`` intervening
    words. Each output row identifies a document as in ``indexed_documents``, an ``item_id``, and
    the word range [``start``, ``end``) covered by matches of that item and match type. Ranges may
    overlap. Items are broadcast to all segments in blocks of about ``block_bytes``.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "the window must be positive and the slop must not be negative"
        )
    items = items.select("item_id", "text").filter("text IS NOT NULL").distinct()
    total_bytes = items.agg(sum_or_zero(F.octet_length("text") + ROW_BYTES)).first()[0]
    n_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return union_by_name(
        _search_block(index, items.filter(block_id == i), window, slop)
        for i in range(n_blocks)
    )


def _search_block(
    index: DataFrame, block: DataFrame, window: int, slop: int
) -> DataFrame:
    spark, items = index.sparkSession, block.toArrow()
    phrases = _Phrases.of(items, window)
    phrases_bc = spark.sparkContext.broadcast(phrases)
    terms = pa.concat_arrays([phrases.terms, pa.array([""])])
    query_terms_df = F.broadcast(spark.createDataFrame(pa.table({"term": terms})))
    schema = (
        "segment bigint, slot bigint, doc_id bigint,"
        f" item_id {dict(block.dtypes)['item_id']}, start bigint, end bigint, exact boolean"
    )
    postings_df = index.join(query_terms_df, "term", "left_semi")
    matches_df = materialize(
        map_groups(
            postings_df,
            "segment",
            lambda rows: _find_segment_matches(rows, phrases_bc.value, slop),
            schema,
        )
    )
    phrases_bc.destroy()
    return matches_df


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ASCII_NON_ALPHANUMERIC)


def _build_inverted_segment(
    segment_id: int, doc_ids: pa.Array, words: TokenizedTexts
) -> pa.RecordBatch:
    keys = words.codes.astype(np.int64) << 32
    keys |= np.arange(len(keys))
    keys.sort()
    positions = keys.astype("<u4")
    offsets = sizes_to_offsets(np.bincount(words.codes))
    deltas = np.diff(positions, prepend=np.uint32(0))
    deltas[offsets[:-1]] = positions[offsets[:-1]]
    doc_list_offsets = np.append(
        np.zeros(len(offsets), np.int32), np.int32(len(doc_ids))
    )
    documents = make_struct_array(doc_id=doc_ids, n_words=np.diff(words.bounds))
    return pa.record_batch(
        {
            "segment": np.full(len(offsets), segment_id),
            "term": pa.concat_arrays(
                [words.vocabulary.view(pa.string()), pa.array([""])]
            ),
            "steps": from_byte_buffer(
                deltas, np.append(offsets, offsets[-1]) * deltas.itemsize
            ),
            "documents": pa.ListArray.from_arrays(doc_list_offsets, documents),
        }
    )


@dataclass(frozen=True)
class _Phrases:
    """Sliding windows over the query items, as rows of indices into ``terms`` padded with -1."""

    terms: pa.Array
    windows: np.ndarray
    # For each window, the index of its item in ``item_ids``.
    owners: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = _tokenize(items["text"].combine_chunks())
        lengths = np.diff(words.bounds)
        counts = np.where(lengths, np.maximum(lengths - window + 1, 1), 0)
        item_idx = np.repeat(np.arange(len(items)), counts)
        starts = (
            words.bounds[item_idx]
            + np.arange(len(item_idx))
            - sizes_to_offsets(counts)[item_idx]
        )
        positions = starts[:, None] + np.arange(window)
        in_bounds = positions < words.bounds[item_idx + 1, None]
        windows = np.where(in_bounds, words.codes.take(positions, mode="clip"), -1)
        item_ids = items["item_id"].combine_chunks()
        return cls(words.vocabulary.view(pa.string()), windows, item_idx, item_ids)


class _Postings:
    """A segment's posting lists, stored as one sorted array of keys: term id * 2^32 + position."""

    def __init__(self, posting_lists: pa.Table, terms: pa.Array):
        term_ids = pc.index_in(posting_lists["term"], terms).to_numpy().astype(np.int64)
        order = np.argsort(term_ids)
        data, offsets = to_byte_buffer(
            posting_lists["steps"].take(order).combine_chunks()
        )
        deltas = np.frombuffer(data, "<u4")
        offsets = offsets // deltas.itemsize
        prefix_sums = sizes_to_offsets(deltas)
        shifts = np.repeat(
            (term_ids[order] << 32) - prefix_sums[offsets[:-1]], np.diff(offsets)
        )
        self.keys = np.append(prefix_sums[1:] + shifts, np.iinfo(np.int64).max)
        # The last count belongs to the padding id -1, so that it sorts as the most frequent term.
        self.counts = np.append(np.zeros(len(terms), np.int64), len(self.keys))
        self.counts[term_ids[order]] = np.diff(offsets)

    def occurrences(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all occurrences as parallel arrays of indices into ``terms`` and positions."""
        counts = self.counts[terms]
        term_idx = np.repeat(np.arange(len(terms)), counts)
        shifts = np.searchsorted(self.keys, terms << 32) - sizes_to_offsets(counts)[:-1]
        return (
            term_idx,
            self.keys[shifts[term_idx] + np.arange(len(term_idx))] & 0xFFFFFFFF,
        )

    def next_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is a sentinel past the end of the segment.
        """
        next_keys = self.keys[
            np.searchsorted(self.keys, (terms << 32) + positions.clip(min=0))
        ]
        return (next_keys - (terms << 32)).clip(max=1 << 31)

    def last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before the given position.

        If there is none, the result is a large negative sentinel.
        """
        idx = np.searchsorted(self.keys, (terms << 32) + positions) - 1
        return np.where(idx < 0, -1 << 31, self.keys[idx] - (terms << 32)).clip(
            min=-1 << 31
        )


def _find_segment_matches(segment: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    """Return the phrase matches within one index segment."""
    documents = pc.list_flatten(segment["documents"]).combine_chunks()
    doc_offsets = sizes_to_offsets(documents.field("n_words").to_numpy())
    postings = _Postings(
        segment.filter(pc.not_equal(segment["term"], "")), phrases.terms
    )
    min_term_counts = postings.counts[phrases.windows].min(axis=1)
    candidates = np.flatnonzero(min_term_counts)

    spans = [np.zeros((0, 5), np.int64)]
    for batch in bounded_slices(min_term_counts[candidates], _CANDIDATE_BATCH_SIZE):
        windows = phrases.windows[candidates[batch]].astype(np.int64)
        window_idx, starts, ends = _intersect_postings(postings, windows, slop)
        slots = np.searchsorted(doc_offsets, starts, "right") - 1
        exact = ends - starts == (windows >= 0).sum(axis=1)[window_idx]
        matches = np.column_stack(
            [slots, phrases.owners[candidates[batch]][window_idx], exact, starts, ends]
        )
        spans.append(_merge_overlapping(matches[ends <= doc_offsets[slots + 1]]))
    slots, item_idx, exact, starts, ends = np.concatenate(spans).T.copy()
    return pa.table(
        {
            "segment": pa.repeat(segment["segment"][0], len(slots)),
            "slot": slots,
            "doc_id": documents.field("doc_id").take(slots),
            "item_id": phrases.item_ids.take(item_idx),
            "start": starts - doc_offsets[slots],
            "end": ends - doc_offsets[slots],
            "exact": exact > 0,
        }
    )


def _intersect_postings(
    postings: _Postings, windows: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the shortest match around each occurrence of a window's least frequent term.

    Returns the window indices, start positions and exclusive end positions of the matches.
    """
    frequency_order = np.argsort(postings.counts[windows], axis=1, kind="stable")
    anchors = frequency_order[:, 0]
    window_idx, positions = postings.occurrences(
        windows[np.arange(len(windows)), anchors]
    )
    for offsets in frequency_order.T[1:]:
        terms = windows[window_idx, offsets[window_idx]]
        shifts = (offsets - anchors)[window_idx]
        earliest = positions + shifts - slop * (shifts < 0)
        is_candidate = (terms < 0) | (
            postings.next_from(terms, earliest) <= earliest + slop
        )
        window_idx = window_idx[is_candidate]
        positions = positions[is_candidate]

    starts = positions
    last_positions = positions.copy()
    anchors = anchors[window_idx]
    lengths = (windows >= 0).sum(axis=1)[window_idx]
    for distance in range(1, windows.shape[1]):
        has_left = anchors >= distance
        has_right = anchors + distance < lengths
        terms = windows[window_idx[has_left], anchors[has_left] - distance]
        starts[has_left] = postings.last_before(terms, starts[has_left])
        terms = windows[window_idx[has_right], anchors[has_right] + distance]
        last_positions[has_right] = postings.next_from(
            terms, last_positions[has_right] + 1
        )
    within_slop = last_positions - starts < lengths + slop
    return window_idx[within_slop], starts[within_slop], last_positions[within_slop] + 1


def _merge_overlapping(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping (slot, item, exact, start, end) spans with the same (slot, item, exact)."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort(spans.T[::-1])]
    key_changed = (spans[1:, :3] != spans[:-1, :3]).any(axis=1)
    run_starts = np.flatnonzero(
        np.append(True, key_changed | (spans[1:, 3] > spans[:-1, 4]))
    )
    return np.column_stack(
        [spans[run_starts, :4], np.maximum.reduceat(spans[:, 4], run_starts)]
    )
