"""Pack document pieces into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece, and a subset-sum search over the other
lengths minimises the unused capacity (Fleszar and Hindi, "New heuristics for one-dimensional
bin-packing", 2002). Pieces of equal length are interchangeable, so the search needs only a length
histogram: at most ``capacity`` counts, regardless of corpus size. Each packing pattern is repeated
while enough pieces remain, and Spark assigns pieces to their planned positions by rank.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.tasks import sizes_to_offsets, map_column, make_struct_array
from martwright.operators.sequences import add_row_numbers
from martwright.sources.scratch import materialize, releases_scratch

_POSITION_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class PackingPattern:
    """Piece counts by length for one sequence, and the number of sequences using this pattern."""

    pieces: Mapping[int, int]
    sequences: int


@releases_scratch
def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` (contiguous from 0) and an ``offset`` in that sequence.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``, as produced
    by ``tokenize_into_pieces``; any other length raises ``ValueError``. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are preserved. Duplicate rows are packed
    separately, and the result is independent of input partitioning. Empty input returns no rows.
    """
    payload = F.struct(
        *(F.col(f"`{name}`") for name in pieces.drop(*_POSITION_COLUMNS).columns)
    )
    materialized_df = materialize(pieces.select(payload.alias("piece")))
    valid_length = F.when(
        F.col("piece.length").between(1, capacity), F.col("piece.length")
    )
    counts = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    ranked_df = add_row_numbers(
        materialized_df, ["piece.length", "piece.doc_id", "piece.start"], "rank"
    )
    position = _position_for_rank(F.col("rank") - 1, plan_sequences(counts, capacity))
    return ranked_df.withColumn("place", position).select("piece.*", "place.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``doc_ids``, ``length`` and ``ids``.

    The input must include each piece's token ``ids``.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("length")
    )
    ids_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
    return sequences.selectExpr(
        "sequence_id", "pieces.doc_id AS doc_ids", "length", ids_expr
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover every piece in the length histogram ``counts``."""
    remaining = dict(counts)
    lengths = sorted(counts)
    plan = []
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pieces = solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pieces[longest] += 1
        plan.append(
            PackingPattern(
                pieces, min(remaining[length] // n for length, n in pieces.items())
            )
        )
        for length, n in pieces.items():
            remaining[length] -= n * plan[-1].sequences
            if not remaining[length]:
                lengths.remove(length)
    return plan


def solve_subset_sum(
    lengths: list[int], counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the piece counts by length that maximise total length without exceeding ``capacity``.

    ``lengths`` must be sorted ascending. Bit s of the ``reachable`` bitset is set if a subset of
    the pieces considered so far sums to s. Equal-length pieces are added in groups of 1, 2, 4 and
    so on (binary splitting). Longer pieces are tried first, saving short ones to fill small gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        available = min(counts[length], capacity // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            available = available - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _position_for_rank(rank: Column, plan: list[PackingPattern]) -> Column:
    """Map a piece's zero-based ``rank`` by length to its ``sequence_id`` and ``offset``."""
    runs, base_id = [], 0
    for pattern in plan:
        offset = 0
        for length, n in sorted(pattern.pieces.items(), reverse=True):
            runs.append((length, base_id, offset, n, pattern.sequences))
            offset += length * n
        base_id += pattern.sequences
    lengths, base_ids, offsets, piece_counts, n_sequences = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_ranks = sizes_to_offsets(piece_counts * n_sequences)

    def lookup_positions(ranks: pa.Array) -> pa.Array:
        run = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        sequence_idx, piece_idx = np.divmod(
            ranks.to_numpy() - first_ranks[run], piece_counts[run]
        )
        return make_struct_array(
            sequence_id=base_ids[run] + sequence_idx,
            offset=offsets[run] + piece_idx * lengths[run],
        )

    return map_column(rank, lookup_positions, "sequence_id bigint, offset bigint")
