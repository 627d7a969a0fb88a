"""Build binary training data as token id matrices, using best-fit decreasing bin packing.

Only documents longer than a sequence are split. Pieces are assigned, longest first, to the fullest
sequence they fit in, which a segment tree over the remaining capacities finds in logarithmic time
(Ding et al., "Fewer truncations improve language modeling", 2024). Pieces are hash-partitioned into
size-bounded shards that are packed independently, which also shuffles the corpus.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tasks import (
    ROW_BYTES,
    sizes_to_offsets,
    from_byte_buffer,
    map_groups,
    to_byte_buffer,
)
from martwright.llm.tokens import Vocabulary, tokenize_into_pieces
from martwright.operators.aggregates import sum_or_zero
from martwright.sources.scratch import target_or_scratch

_MAX_TASKS = 50_000

_SEQUENCE_SCHEMA = (
    "shard int, row bigint, n_tokens bigint, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<bigint>"
)


def write_token_matrices(
    docs: DataFrame,
    folder: str | None,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 4096,
    shard_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences, write them as Parquet to a new ``folder`` and return them.

    Each output row is one ``row`` of its ``shard``'s matrices, which ``as_matrix`` converts to
    NumPy arrays:

    - ``input_ids``: ``n_tokens`` ids in the vocabulary's dtype, padded to ``capacity`` with
      ``end_id``;
    - ``position_ids``: same dtype, restarting at 0 in each segment and padded with 0;
    - ``cu_seqlens``: each segment's start offset, followed by the last segment's end offset;
    - ``doc_ids`` and ``doc_starts``: each segment's document id and token offset in that document.

    ``end_id`` is appended to every document, so null or empty text produces only that token. Every
    row is packed, even if its id is null or duplicated, and other columns are ignored. Each shard
    covers about ``shard_bytes`` of text. Empty input gives an empty table. ``docs`` is read twice.
    """
    if capacity > np.iinfo(vocabulary.id_type).max + 1:
        raise ValueError(
            f"positions up to {capacity} do not fit the type {vocabulary.id_type}"
        )
    spark = docs.sparkSession
    total_bytes = docs.agg(
        sum_or_zero(F.zeroifnull(F.octet_length(text_column)) + ROW_BYTES)
    ).first()[0]
    n_shards = max(math.ceil(total_bytes / shard_bytes), 1)
    shard_id = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_shards)).cast("int")
    pack = partial(
        _pack_shard, capacity=capacity, id_type=vocabulary.id_type, end_id=end_id
    )
    pieces = tokenize_into_pieces(
        docs, vocabulary, end_id, capacity, id_column, text_column
    )
    # Assign shards to partitions round-robin rather than by hash, to balance them across tasks.
    sharded_df = pieces.withColumn("shard", shard_id).repartitionById(
        min(n_shards, _MAX_TASKS), "shard"
    )
    sequences = map_groups(sharded_df, "shard", pack, _SEQUENCE_SCHEMA)
    path = target_or_scratch(spark, folder)
    sequences.write.parquet(path, compression="zstd")
    return spark.read.schema(_SEQUENCE_SCHEMA).parquet(path)


def as_matrix(
    rows: pa.Array | pa.ChunkedArray, id_type: str, capacity: int
) -> np.ndarray:
    """Decode stored ``input_ids`` or ``position_ids`` into a matrix with one row per sequence."""
    data, _ = to_byte_buffer(pa.chunked_array(rows).combine_chunks())
    return np.frombuffer(data, id_type).reshape(len(rows), capacity)


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Assign each length in order to the fullest bin it fits in, or a new bin; return bin ids."""
    tree = _CapacitySegmentTree(capacity)
    bins_by_remaining = defaultdict(list)
    assignments = []
    n_bins = 0
    for length in lengths:
        remaining = tree.least_from(length)
        if remaining:
            assignments.append(bins_by_remaining[remaining].pop())
            tree.mark(remaining, bool(bins_by_remaining[remaining]))
        else:
            assignments.append(n_bins)
            remaining, n_bins = capacity, n_bins + 1
        bins_by_remaining[remaining - length].append(assignments[-1])
        tree.mark(remaining - length, True)
    return assignments


class _CapacitySegmentTree:
    """Segment tree over remaining bin capacities. Each node holds the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)

    def mark(self, remaining: int, is_available: bool) -> None:
        node = self._leaves + remaining
        self._greatest[node] = remaining if is_available else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )

    def least_from(self, length: int) -> int:
        """Return the smallest available capacity of at least ``length``, or 0 if there is none."""
        if self._greatest[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        return node - self._leaves


def _pack_shard(pieces: pa.Table, capacity: int, id_type: str, end_id: int) -> pa.Table:
    tiebreakers = [(name, "ascending") for name in ("doc_id", "start", "ids")]
    pieces = pieces.sort_by([("length", "descending"), *tiebreakers])
    row_idx = np.array(best_fit(pieces["length"].to_pylist(), capacity))
    [pieces] = (
        pieces.take(np.argsort(row_idx, kind="stable")).combine_chunks().to_batches()
    )
    row_idx.sort()

    input_ids = np.full((row_idx[-1] + 1, capacity), end_id, id_type)
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(capacity).astype(id_type)
    cu_seqlens = [[0] for _ in input_ids]
    for row, piece in zip(row_idx.tolist(), pieces["ids"]):
        segment = np.frombuffer(piece.as_buffer(), id_type)
        start = cu_seqlens[row][-1]
        cu_seqlens[row].append(start + len(segment))
        input_ids[row, start : cu_seqlens[row][-1]] = segment
        position_ids[row, start : cu_seqlens[row][-1]] = position_range[: len(segment)]

    byte_offsets = np.arange(len(input_ids) + 1) * input_ids[0].nbytes
    segment_offsets = sizes_to_offsets(np.bincount(row_idx)).astype(np.int32)
    return pa.table(
        {
            "shard": pa.repeat(pieces["shard"][0], len(input_ids)),
            "row": np.arange(len(input_ids)),
            "n_tokens": [offsets[-1] for offsets in cu_seqlens],
            "input_ids": from_byte_buffer(input_ids.ravel(), byte_offsets),
            "position_ids": from_byte_buffer(position_ids.ravel(), byte_offsets),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": pa.ListArray.from_arrays(segment_offsets, pieces["doc_id"]),
            "doc_starts": pa.ListArray.from_arrays(segment_offsets, pieces["start"]),
        }
    )
