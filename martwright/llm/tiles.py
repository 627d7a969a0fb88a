"""Pairwise comparison within arbitrarily large cells, with bounded memory per task.

A large cell is split into blocks, and each pair of blocks is compared in a separate *tile*. This
spreads the work for skewed cells across the cluster. No task holds more than two blocks at a time,
and pairs are only materialized as arrays inside a task.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.tasks import Batches, map_batches
from martwright.operators.joins import lookup_join, materialize_sized

_ROWS_PER_BATCH = 50_000


@dataclass(frozen=True)
class Tile:
    """The rows of two blocks, or of one block paired with itself, each sorted by ``node``."""

    rows: pa.RecordBatch
    left: slice
    right: slice

    @classmethod
    def of_one_block(cls, rows: pa.RecordBatch) -> "Tile":
        """Create a diagonal tile that compares ``rows`` with each other."""
        return cls(rows, slice(0, len(rows)), slice(0, len(rows)))

    @property
    def is_diagonal(self) -> bool:
        """Whether this tile compares a block with itself."""
        return self.left == self.right


def with_block_counts(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Add ``blocks``, the block count of each row's ``cell``. ``members`` is read twice."""
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.sum(block_fraction)).alias("blocks")
    )
    oversized_cells = materialize_sized(block_counts.filter("blocks > 1"))
    return lookup_join(members, oversized_cells, ["cell"], "left").fillna({"blocks": 1})


def compare_in_tiles(
    members: DataFrame, compare: Callable[[Tile], Mapping[str, np.ndarray]], schema: str
) -> DataFrame:
    """Apply ``compare`` to every tile and return its output columns as a DataFrame.

    Each pair of members within a cell is compared in exactly one tile. ``members`` must have the
    integer columns ``cell``, ``node`` and ``blocks``, plus any columns that ``compare`` needs.
    """
    tiled_df = (
        members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn(
            "tile", F.expr("least(block, other) * blocks + greatest(block, other)")
        )
        .drop("blocks")
        .repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile", "block", "node")
    )

    def compare_partition(batches: Batches) -> Batches:
        results, n_rows = [], 0
        for tile in filter(None, map(_as_tile, _group_rows_by_tile(batches))):
            results.append(compare(tile))
            n_rows += 1 + len(next(iter(results[-1].values())))
            if n_rows >= _ROWS_PER_BATCH:
                yield _as_batch(results)
                results, n_rows = [], 0
        if results:
            yield _as_batch(results)

    return map_batches(tiled_df, compare_partition, schema)


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges (src, dst)."""
    roots = np.arange(n_nodes)
    while (unmerged_edges := roots[src] != roots[dst]).any():
        endpoint_roots = roots[src[unmerged_edges]], roots[dst[unmerged_edges]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _group_rows_by_tile(batches: Batches) -> Batches:
    pending, current_key = [], None
    for batch in batches:
        keys = np.column_stack([batch["cell"].to_numpy(), batch["tile"].to_numpy()])
        starts = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        for start, stop, key in zip(
            starts, [*starts[1:], len(keys)], keys[starts].tolist()
        ):
            if pending and key != current_key:
                yield pa.concat_batches(pending) if len(pending) > 1 else pending[0]
                pending = []
            pending.append(batch.slice(start, stop - start))
            current_key = key
    if pending:
        yield pa.concat_batches(pending)


def _as_tile(rows: pa.RecordBatch) -> Tile | None:
    """Build a tile from ``rows``, or return None if either of its two blocks is empty."""
    if rows["block"][0] == rows["other"][0]:
        return Tile.of_one_block(rows)
    block_ids = rows["block"].to_numpy()
    split = int(np.searchsorted(block_ids, block_ids[0], "right"))
    return (
        Tile(rows, slice(0, split), slice(split, len(rows)))
        if split < len(rows)
        else None
    )


def _as_batch(results: list[Mapping[str, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.concatenate([r[name] for r in results]) for name in results[0]}
    )
