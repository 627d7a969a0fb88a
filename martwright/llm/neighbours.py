"""Find near-duplicate embeddings with NN-descent.

A neighbour's neighbour is likely to be a neighbour too (Dong, Charikar and Li, "Efficient
k-nearest neighbor graph construction for generic similarity measures", 2011). Random projection
trees initialize each vector's neighbour list. Each iteration then runs a local join over a vector's
neighbours and reverse neighbours and keeps the nearest. A list grows as it fills with *links*,
edges that meet the similarity threshold. Only the trees can find an isolated pair, and they split
such pairs more often in clustered data, so the tree count is calibrated on the input.

Once an iteration finds no new links, a recall audit compares sampled *probes* with all vectors
until enough probes have links outside large groups. If recall is too low, their missed links are
added and more trees are built. If near-duplicates are so rare that every vector is probed, the
result is exact.

To avoid storing all pairs of a very large near-duplicate group, a node with too many links is
marked *dense* (``is_crowded``). Instead of further links, it stores a *connectivity edge* to the
smallest node they reach, which preserves its connected component. Links between the dense nodes of
a component are then counted exactly, in tiles, without being materialized as rows.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.tasks import Batches, map_batches, map_column
from martwright.llm.tiles import (
    Tile,
    compare_in_tiles,
    find_component_roots,
    with_block_counts,
)
from martwright.operators.aggregates import union_by_name, sum_or_zero
from martwright.operators.graphs import connected_components
from martwright.operators.joins import (
    lookup_join,
    materialize_sized,
    measure_size,
    salted_join,
)
from martwright.sources.scratch import materialize, releases_scratch

log = logging.getLogger(__name__)

_EDGE_SCHEMA = "node bigint, neighbour bigint, cosine double"

# Sentinel cosine value that marks a connectivity edge.
_CONNECTIVITY_SENTINEL = 2.0

# Depth of a projection tree. Each level contributes one bit of a vector's hyperplane hash.
_TREE_DEPTH = 48

# Number of trees evaluated per scan when estimating the tree count.
_TRIAL_TREES = 16

# Approximate cap on the total probe vector elements per scan, since probes are sent to every task.
_PROBE_COMPONENTS = 1 << 21


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold, search parameters and recall audit settings for NN-descent."""

    threshold: float = 0.98
    # Initial neighbour list size. A list grows once links fill more than half of it.
    neighbours: int = 4
    leaf_size: int = 64
    # Target probability that a pair at the threshold shares a leaf. Determines the tree count.
    seed_recall: float = 0.99
    # Initial number of probes compared with all vectors, and the recall needed to pass the audit.
    audit_size: int = 512
    min_recall: float = 0.99
    max_audits: int = 4
    # A task compares two blocks of about this many vectors at a time.
    block_rows: int = 512
    # A node is dense if it has more links than this in its neighbour list or in a single tile.
    crowd_links: int = 64
    # The audit samples until this many probes have a degree between 1 and ``neighbours``.
    audit_evidence: int = 300

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.seed_recall < 1):
            raise ValueError(
                "the threshold and the seed recall must lie between 0 and 1"
            )
        if (
            min(self.neighbours, self.leaf_size) < 2
            or min(self.audit_size, self.max_audits) < 1
        ):
            raise ValueError(
                "lists and leaves need two places, and there must be an audit"
            )

    def trees(self, n_vectors: int) -> int:
        """Return the tree count that reaches ``seed_recall`` for uniformly distributed vectors."""
        depth = max(math.log2(max(n_vectors, 1) / self.leaf_size), 0) + 1
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** depth
        return math.ceil(math.log1p(-self.seed_recall) / math.log1p(-collision_prob))


@releases_scratch
def near_duplicate_vectors(
    embeddings: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link same-label vectors that meet the cosine threshold. Return one row per integer id with:

    - ``n_links``: the number of other vectors directly linked to it;
    - ``component_id``: the smallest id in its connected component;
    - ``kept``: whether it is the component's representative, i.e. has that smallest id;
    - ``audited_recall``: the mean link recall of the audited vectors, inside or outside large
      groups, whichever is lower. Null if none has links other than to exact duplicates.

    Cosines are computed exactly, in double precision. A vector gets no links if its label is null,
    or if it is null, empty, all zeros or has a null or non-finite element. Vectors of different
    dimensions are not compared. Rows with a null id are dropped, and the rest are deduplicated by
    id, keeping the smallest (label, vector). Other columns are ignored.
    """
    vectors = materialize(
        _prepare_vectors(embeddings, id_column, vector_column, label_column)
    )
    nodes = materialize(
        vectors.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.expr("min(struct(node, kind, vector)) AS first"),
            F.count("*").alias("copies"),
        )
        .select("fingerprint", "first.*", "copies")
    )
    linked, recall = _search_links(nodes, descent)
    ids = vectors.select("node", "fingerprint")
    stats = measure_size(linked.drop("node", "links"))
    component = F.coalesce("component", "node")
    return lookup_join(ids, stats, ["fingerprint"], "left").select(
        F.col("node").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("node")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _prepare_vectors(
    rows: DataFrame, id_column: str, vector: str, label: str | None
) -> DataFrame:
    """Deduplicate by id, add the blocking key ``kind``, and fingerprint the valid vectors."""
    record = F.struct(
        (F.col(label) if label else F.lit("")).cast("string").alias("label"),
        F.col(vector).alias("vector"),
    )
    is_valid = F.expr(
        "label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    digest = F.unhex(F.sha2(F.concat("kind", F.col("vector").cast("string")), 256))
    return (
        rows.groupBy(F.col(id_column).cast("bigint").alias("node"))
        .agg(F.min(record).alias("first"))
        .select("node", "first.*")
        .filter("node IS NOT NULL")
        .withColumn("kind", F.expr("concat(array_size(vector), ':', label)"))
        .select("node", "kind", "vector", F.when(is_valid, digest).alias("fingerprint"))
    )


def _search_links(
    nodes: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Search until an audit passes or ``max_audits`` is reached. Return linked nodes and recall."""
    kind_counts = nodes.groupBy("kind").count()
    total, max_kind_size = kind_counts.agg(
        sum_or_zero("count"), F.zeroifnull(F.max("count"))
    ).first()
    n_trees = max(
        descent.trees(max_kind_size),
        _estimate_tree_count(nodes, max_kind_size, descent),
    )
    graph = nodes.sparkSession.createDataFrame([], _EDGE_SCHEMA).filter(F.lit(False))
    audited, all_probed = None, False
    for attempt in range(descent.max_audits):
        proposed = (
            [] if audited is None else [_find_missed_links(nodes, audited, descent)]
        )
        if not all_probed:
            forest = range(attempt * n_trees, (attempt + 1) * n_trees)
            proposed.append(_leaf_neighbours(nodes, forest, descent))
            ground_truth, all_probed = _sample_ground_truth(
                nodes, total, descent, attempt
            )
        graph = _run_nn_descent(nodes, graph, union_by_name(proposed), descent)
        linked = _linked_nodes(
            nodes, graph.filter(F.col("cosine") >= descent.threshold), descent
        )
        audited = _with_found_links(ground_truth, linked)
        recall = _estimate_recall(audited, descent)
        if recall is None or recall >= (1 if all_probed else descent.min_recall):
            break
    else:
        log.warning(
            "the audited recall is only %.3f after %d audits",
            recall,
            descent.max_audits,
        )
    return linked, recall


def _estimate_tree_count(
    nodes: DataFrame, max_kind_size: int, descent: NNDescentConfig
) -> int:
    """Estimate the tree count for ``seed_recall`` using synthetic neighbours at the threshold.

    Nodes in large groups are excluded from the sample because NN-descent finds their links. The
    count is capped where the leaves would hold as many pairs as the largest ``kind`` has.
    """
    sample = nodes.orderBy(F.xxhash64("node")).limit(descent.audit_size).toArrow()
    high_degree = (
        _count_links(nodes, sample, descent).filter(_in_large_group(descent)).toArrow()
    )
    sample = sample.filter(
        ~np.isin(sample["node"].to_numpy(), high_degree["node"].to_numpy())
    )
    n_trees, miss_probs = 0, np.ones(len(sample))
    while len(sample) and n_trees * descent.leaf_size < max_kind_size:
        forest = range(n_trees, n_trees + _TRIAL_TREES)
        for gaps in _synthetic_neighbour_gaps(
            nodes, sample, forest, descent.threshold
        ).T:
            n_trees = n_trees + 1
            miss_probs = miss_probs * np.minimum(gaps / descent.leaf_size, 1)
            if 1 - miss_probs.mean() >= descent.seed_recall:
                return n_trees
    return n_trees


def _synthetic_neighbour_gaps(
    nodes: DataFrame, sample: pa.Table, forest: range, cosine: float
) -> np.ndarray:
    """Return the rank distance from each sampled node to its synthetic neighbour in each tree."""
    hash_ranges = {}
    for kind, (ids, unit_vectors) in _group_vectors_by_kind(sample).items():
        rng = np.random.default_rng(ids.view(np.uint64))
        orthogonal = rng.standard_normal(unit_vectors.shape)
        orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(
            axis=1, keepdims=True
        )
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-30)
        synthetic = cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
        hash_ranges[kind] = ids, np.sort(
            [
                _hyperplane_hashes(unit_vectors, forest).T,
                _hyperplane_hashes(synthetic, forest).T,
            ],
            axis=0,
        )

    def count_in_ranges(batches: Batches) -> Batches:
        gaps = {}
        for batch in batches:
            for kind, (_, unit_vectors) in _group_vectors_by_kind(batch).items():
                if kind in hash_ranges:
                    per_tree = zip(
                        np.sort(_hyperplane_hashes(unit_vectors, forest).T),
                        *hash_ranges[kind][1]
                    )
                    counts = [
                        h.searchsorted(hi, "right") - h.searchsorted(lo)
                        for h, lo, hi in per_tree
                    ]
                    gaps[kind] = gaps.get(kind, 0) + np.column_stack(counts)
        for kind, counts in gaps.items():
            yield pa.record_batch({"node": hash_ranges[kind][0], "gaps": list(counts)})

    partials = map_batches(
        nodes.drop("fingerprint"), count_in_ranges, "node bigint, gaps array<bigint>"
    )
    sums = partials.groupBy("node").agg(
        *(F.sum(F.col("gaps")[n]) for n in range(len(forest)))
    )
    return np.array(sorted(sums.collect()))[:, 1:]


def _leaf_neighbours(
    nodes: DataFrame, forest: range, descent: NNDescentConfig
) -> DataFrame:
    """Find the nearest neighbours within each leaf.

    Sorting vectors by their hyperplane hash and splitting them into fixed-size chunks keeps the
    leaves balanced, however the vectors cluster.
    """

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        hashes = np.zeros((len(vectors), len(forest)), np.int64)
        for length in np.unique(lengths).tolist():
            unit_vectors = _normalize_rows(vectors.filter(lengths == length))
            hashes[lengths == length] = _hyperplane_hashes(unit_vectors, forest)
        return pa.array(list(hashes))

    def compare_leaf(leaf: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(_propose_neighbours(descent, Tile.of_one_block(leaf)))

    def compare_leaves(batches: Batches) -> Batches:
        # Carry over the last leaf, since it may continue in the next batch.
        pending = None
        for incoming in batches:
            batch = pa.concat_batches([pending, incoming]) if pending else incoming
            kinds = batch["kind"].dictionary_encode().indices.to_numpy()
            boundaries = (
                np.flatnonzero(np.diff(kinds) | np.diff(batch["tree"].to_numpy())) + 1
            )
            *leaves, pending = (
                batch[offset : min(offset + descent.leaf_size, stop)]
                for start, stop in zip([0, *boundaries], [*boundaries, len(batch)])
                for offset in range(start, stop, descent.leaf_size)
            )
            if leaves:
                yield pa.concat_batches([compare_leaf(leaf) for leaf in leaves])
        if pending:
            yield compare_leaf(pending)

    tree_hashes = map_column(F.col("vector"), hash_vectors, "array<bigint>")
    sorted_nodes = (
        nodes.select(
            "node", "kind", "vector", F.posexplode(tree_hashes).alias("tree", "place")
        )
        .repartitionByRange("tree", "kind", "place", "node")
        .sortWithinPartitions("tree", "kind", "place", "node")
        .selectExpr(
            "* EXCEPT (place)",
            "-1D AS to_beat",
            "true AS is_new",
            "false AS is_crowded",
        )
    )
    return map_batches(sorted_nodes, compare_leaves, _EDGE_SCHEMA)


@releases_scratch
def _run_nn_descent(
    nodes: DataFrame, graph: DataFrame, proposed: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Refine the neighbour lists until an iteration finds no new links.

    The first iteration joins all lists. After that, a list is skipped until it has a link, so one
    slowly converging near-duplicate group does not force all unrelated vectors to be reprocessed.
    """
    is_neighbour = F.col("cosine") != _CONNECTIVITY_SENTINEL
    is_link = is_neighbour & (F.col("cosine") >= descent.threshold)
    graph = materialize(_select_best_neighbours(graph, proposed, descent))
    cells = None
    active_edges = graph.filter(is_neighbour)
    while True:
        cells = materialize(
            _neighbourhoods(active_edges, active_edges.filter(is_link), cells)
        )
        # A full list only accepts candidates that beat its least similar entry.
        is_full = F.count_if(~is_link) >= _spare_slots(descent, F.count_if(is_link))
        cutoffs = graph.groupBy("node").agg(
            F.when(is_full, F.min("cosine")).alias("to_beat"),
            (F.some(~is_neighbour) | (F.count_if(is_link) > descent.crowd_links)).alias(
                "is_crowded"
            ),
        )
        members = salted_join(
            _filter_changed_cells(cells, descent), cutoffs, ["node"], "left"
        )
        members = materialize_sized(
            members.fillna({"to_beat": -1.0, "is_crowded": False})
        )
        if members.is_empty:
            return graph
        members = lookup_join(
            nodes.select("node", "vector"), members, ["node"], "inner"
        )
        proposed = compare_in_tiles(
            members, partial(_propose_neighbours, descent), _EDGE_SCHEMA
        )
        graph = materialize(_select_best_neighbours(graph, proposed, descent))
        if graph.filter(is_link & F.col("is_fresh")).isEmpty():
            return graph
        active_edges = graph.filter(is_neighbour & F.col("has_links"))


def _filter_changed_cells(members: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Keep cells with a new member and add their ``blocks`` count. Others have no new pairs."""
    cells = members.groupBy("cell").agg(
        F.ceil(F.count("*") / descent.block_rows).alias("blocks"),
        F.some("is_new").alias("changed"),
    )
    changed = materialize_sized(cells.filter("changed").drop("changed"))
    return lookup_join(members, changed, ["cell"], "inner")


def _select_best_neighbours(
    graph: DataFrame, proposed: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Keep each node's links and connectivity edges, and fill spare slots with the next nearest.

    ``has_links`` flags edges whose node has a link, and ``is_fresh`` flags edges not in ``graph``.
    """
    n_links = F.count_if(F.col("cosine") >= descent.threshold).over(
        Window.partitionBy("node")
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("cosine"), "neighbour")
    )
    within_capacity = rank <= n_links + _spare_slots(descent, n_links)
    return (
        union_by_name([graph.withColumn("known", F.lit(True)), proposed])
        .repartition("node")
        .groupBy("node", "neighbour")
        .agg(F.max("cosine").alias("cosine"), (F.count("known") == 0).alias("is_fresh"))
        .withColumns({"fits": within_capacity, "has_links": n_links > 0})
        .filter("fits")
        .drop("fits")
    )


def _spare_slots(descent: NNDescentConfig, links: Column) -> Column:
    return F.greatest(descent.neighbours - links, F.lit(descent.neighbours // 2))


def _neighbourhoods(
    graph: DataFrame, links: DataFrame, before: DataFrame | None
) -> DataFrame:
    """Group each node with its neighbours and reverse neighbours into a cell for the local join.

    Near-duplicates have mostly the same neighbours, so they share one cell, keyed by the smallest
    node within two links. A member ``is_new`` unless it was in the same cell in the previous
    iteration (``before``).
    """
    cell_ids = links.groupBy("node").agg(
        F.min(F.least("node", "neighbour")).alias("home")
    )
    cell_ids = (
        links.join(cell_ids.hint("merge"), "node")
        .groupBy("neighbour")
        .agg(F.min("home"))
        .toDF("pivot", "home")
    )
    stack_expr = (
        "stack(3, node, node, node, neighbour, neighbour, node) AS (pivot, node)"
    )
    members = [
        graph.selectExpr(stack_expr)
        .join(cell_ids.hint("merge"), "pivot", "left")
        .selectExpr("coalesce(home, pivot) AS cell", "node", "true AS now")
    ]
    if before is not None:
        members.append(before.selectExpr("cell", "node", "false AS now"))
    return (
        union_by_name(members)
        .groupBy("cell", "node")
        .agg(F.bool_or("now").alias("now"), F.bool_and("now").alias("is_new"))
        .filter("now")
        .drop("now")
    )


def _propose_neighbours(descent: NNDescentConfig, tile: Tile) -> dict[str, np.ndarray]:
    """Return each tile member's links and nearest neighbours, or a connectivity edge if dense."""
    ids = tile.rows["node"].to_numpy()
    current_cutoffs = tile.rows["to_beat"].to_numpy()
    is_new = tile.rows["is_new"].to_numpy(zero_copy_only=False)
    unit_vectors = _normalize_rows(tile.rows["vector"])
    cosines = np.full((len(ids), len(ids)), -np.inf)
    is_new_pair = is_new[tile.left, None] | is_new[tile.right]
    np.copyto(
        cosines[tile.left, tile.right],
        unit_vectors[tile.left] @ unit_vectors[tile.right].T,
        where=is_new_pair,
    )
    cosines = np.maximum(cosines, cosines.T)
    np.fill_diagonal(cosines, -np.inf)

    kth = -min(descent.neighbours, len(ids))
    cutoffs = np.maximum(np.partition(cosines, kth, axis=1)[:, kth], current_cutoffs)
    is_link = cosines >= descent.threshold
    meets_cutoff = cosines >= cutoffs[:, None]
    was_dense = tile.rows["is_crowded"].to_numpy(zero_copy_only=False)
    is_dense = is_link.sum(axis=1) > np.where(was_dense, 0, descent.crowd_links)
    rows, columns = np.nonzero((is_link | meets_cutoff) & ~is_dense[:, None])
    dense_rows = np.flatnonzero(is_dense)
    roots = (
        find_component_roots(*np.nonzero(np.triu(is_link)), len(ids))[dense_rows]
        if len(dense_rows)
        else dense_rows
    )
    return {
        "node": ids[np.append(rows, dense_rows)],
        "neighbour": ids[np.append(columns, roots)],
        "cosine": np.append(
            cosines[rows, columns], np.full(len(dense_rows), _CONNECTIVITY_SENTINEL)
        ),
    }


@releases_scratch
def _linked_nodes(
    nodes: DataFrame, links: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return nodes that have links or exact duplicates, with their fingerprint and ``component``.

    The ``links`` column counts the vectors of linked nodes. ``n_links`` also includes the node's
    own exact duplicates.
    """
    components = connected_components(links.selectExpr("node AS a", "neighbour AS b"))
    parts = [nodes.drop("kind", "vector"), components]
    connectivity_edges = links.filter(F.col("cosine") == _CONNECTIVITY_SENTINEL)
    if not connectivity_edges.isEmpty():
        dense_ids = materialize_sized(connectivity_edges.select("node").distinct())
        dense_nodes = lookup_join(components, dense_ids, ["node"], "left_semi")
        parts.append(_count_dense_node_links(nodes, dense_nodes, descent))
        # A link with one dense endpoint is counted in both directions from the other's list.
        sparse_links = lookup_join(links, dense_ids, ["node"], "left_anti").select(
            "node", "neighbour"
        )
        reverse_links = lookup_join(
            sparse_links.toDF("neighbour", "node"), dense_ids, ["node"], "left_semi"
        )
        links = sparse_links.unionByName(reverse_links)
    duplicate_counts = measure_size(
        nodes.filter("copies > 1").selectExpr("node AS neighbour", "copies AS links")
    )
    parts.append(
        lookup_join(links, duplicate_counts, ["neighbour"], "left").fillna({"links": 1})
    )
    return materialize(
        union_by_name(parts)
        .groupBy("node")
        .agg(
            F.max("fingerprint").alias("fingerprint"),
            sum_or_zero("links").alias("links"),
            (F.max("copies") - 1 + sum_or_zero("links")).alias("n_links"),
            F.coalesce(F.max("component"), "node").alias("component"),
        )
        .filter("n_links > 0")
    )


def _count_dense_node_links(
    nodes: DataFrame, dense_nodes: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Count links between dense nodes, weighted by ``copies``, with one row per node and tile."""

    def count_tile_links(tile: Tile) -> dict[str, np.ndarray]:
        unit_vectors = _normalize_rows(tile.rows["vector"])
        copies = tile.rows["copies"].to_numpy()
        is_link = (
            unit_vectors[tile.left] @ unit_vectors[tile.right].T >= descent.threshold
        )
        is_link = np.triu(is_link, 1) if tile.is_diagonal else is_link
        link_counts = np.zeros(len(copies), np.int64)
        link_counts[tile.left] += is_link @ copies[tile.right]
        link_counts[tile.right] += copies[tile.left] @ is_link
        return {"node": tile.rows["node"].to_numpy(), "links": link_counts}

    cells = materialize(dense_nodes.selectExpr("node", "component AS cell"))
    blocks = materialize_sized(with_block_counts(cells, F.lit(1 / descent.block_rows)))
    members = lookup_join(
        nodes.select("node", "vector", "copies"), blocks, ["node"], "inner"
    )
    return compare_in_tiles(members, count_tile_links, "node bigint, links bigint")


def _sample_ground_truth(
    nodes: DataFrame, total: int, descent: NNDescentConfig, seed: int
) -> tuple[DataFrame, bool]:
    """Sample probes until ``audit_evidence`` is met or no nodes remain.

    Return their exact link counts and whether every node was probed.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(max(total, 1)))
    probes_per_scan = math.ceil(total / _required_scan_count(nodes))
    parts = []
    n_sampled = 0
    n_eligible = 0
    target_size = descent.audit_size
    while True:
        stop = min(target_size, n_sampled + probes_per_scan)
        probes = (
            nodes.filter(bucket.between(n_sampled, stop - 1))
            .drop("fingerprint")
            .toArrow()
        )
        parts.append(materialize(_count_links(nodes, probes, descent)))
        n_sampled = stop
        n_eligible = n_eligible + parts[-1].filter(~_in_large_group(descent)).count()
        if n_sampled >= total or n_eligible >= descent.audit_evidence:
            return union_by_name(parts), n_sampled >= total
        # Extrapolate from the observed rate and oversample by 20%, so one more round likely suffices.
        target_size = math.ceil(
            1.2 * n_sampled * descent.audit_evidence / max(n_eligible, 1)
        )


def _required_scan_count(probes: DataFrame) -> int:
    total_elements = probes.select(F.array_size("vector").alias("size")).agg(
        sum_or_zero("size")
    )
    return total_elements.first()[0] // _PROBE_COMPONENTS + 1


def _count_links(
    nodes: DataFrame, probes: pa.Table, descent: NNDescentConfig
) -> DataFrame:
    """Count the linked nodes (``degree``) and vectors (``near``) of each probe that has links."""

    def count_partition(batches: Batches) -> Batches:
        ids = np.sort(probes["node"].to_numpy())
        counts = np.zeros((2, len(probes)), np.int64)
        for links in _find_probe_links(probes, batches, descent):
            rows = ids.searchsorted(links["node"])
            np.add.at(counts[0], rows, 1)
            np.add.at(counts[1], rows, links["copies"])
        result = pa.record_batch({"node": ids, "degree": counts[0], "near": counts[1]})
        yield result.filter(counts[0] > 0)

    partials = map_batches(
        nodes.drop("fingerprint"),
        count_partition,
        "node bigint, degree bigint, near bigint",
    )
    return partials.groupBy("node").agg(
        F.sum("degree").alias("degree"), F.sum("near").alias("near")
    )


def _find_probe_links(
    probes: pa.Table, batches: Batches, descent: NNDescentConfig
) -> Iterator[dict[str, np.ndarray]]:
    """Yield all links from ``probes`` to nodes in ``batches``, with each neighbour's ``copies``."""
    probes_by_kind = _group_vectors_by_kind(probes)
    block_size = descent.block_rows
    for batch in batches:
        for kind, (node_ids, node_vectors, copies) in _group_vectors_by_kind(
            batch, "copies"
        ).items():
            probe_ids, probe_vectors = probes_by_kind.get(kind, ((), ()))
            for offset in range(0, len(probe_ids), block_size):
                cosines = probe_vectors[offset : offset + block_size] @ node_vectors.T
                rows, columns = np.nonzero(cosines >= descent.threshold)
                not_self = probe_ids[offset + rows] != node_ids[columns]
                rows, columns = rows[not_self], columns[not_self]
                yield {
                    "node": probe_ids[offset + rows],
                    "neighbour": node_ids[columns],
                    "cosine": cosines[rows, columns],
                    "copies": copies[columns],
                }


def _in_large_group(descent: NNDescentConfig) -> Column:
    return F.col("degree") > descent.neighbours


def _with_found_links(ground_truth: DataFrame, linked: DataFrame) -> DataFrame:
    sums = (sum_or_zero(name).alias(name) for name in ("degree", "near", "links"))
    combined = union_by_name([ground_truth, linked.select("node", "links")])
    return combined.groupBy("node").agg(*sums).filter("near > 0")


def _estimate_recall(audited: DataFrame, descent: NNDescentConfig) -> float | None:
    """Return the lower of the mean recalls inside and outside large groups; None if no probes."""
    recalls = audited.groupBy(_in_large_group(descent)).agg(
        F.expr("avg(links / near) AS recall")
    )
    return recalls.agg(F.min("recall")).first()[0]


def _find_missed_links(
    nodes: DataFrame, audited: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return all links, in both directions, of probes with incomplete recall.

    For dense probes, return connectivity edges for both endpoints instead.
    """

    def propose_edges(probes: pa.Table, batches: Batches) -> Batches:
        dense_ids = probes["node"].to_numpy()[
            probes["degree"].to_numpy() > descent.crowd_links
        ]
        for links in _find_probe_links(probes, batches, descent):
            endpoints = np.stack([links["node"], links["neighbour"]])
            is_dense = np.isin(links["node"], dense_ids)
            endpoint_ids, inverse = np.unique(
                endpoints[:, is_dense].ravel(), return_inverse=True
            )
            roots = endpoint_ids[
                find_component_roots(*inverse.reshape(2, -1), len(endpoint_ids))
            ]
            (src, dst), cosines = endpoints[:, ~is_dense], links["cosine"][~is_dense]
            yield pa.record_batch(
                {
                    "node": np.concatenate([src, dst, endpoint_ids]),
                    "neighbour": np.concatenate([dst, src, roots]),
                    "cosine": np.concatenate(
                        [
                            cosines,
                            cosines,
                            np.full(len(endpoint_ids), _CONNECTIVITY_SENTINEL),
                        ]
                    ),
                }
            )

    incomplete = materialize_sized(
        audited.filter("links < near").select("node", "degree")
    )
    vectors = nodes.drop("fingerprint")
    incomplete = materialize(lookup_join(vectors, incomplete, ["node"], "inner"))
    n_scans = _required_scan_count(incomplete)
    parts = []
    for scan in range(n_scans):
        probes = incomplete.filter(
            F.pmod(F.xxhash64("node"), F.lit(n_scans)) == scan
        ).toArrow()
        parts.append(
            materialize(
                map_batches(vectors, partial(propose_edges, probes), _EDGE_SCHEMA)
            )
        )
    return union_by_name(parts)


def _group_vectors_by_kind(
    rows: pa.Table | pa.RecordBatch, *columns: str
) -> dict[str, tuple[np.ndarray, ...]]:
    """Map each ``kind`` to its node ids, unit vectors and any additional ``columns``."""
    rows, groups = pa.table(rows).sort_by("kind"), {}
    for entry in pc.value_counts(rows["kind"]).to_pylist():
        group, rows = rows[: entry["counts"]], rows[entry["counts"] :]
        ids, *extras = (group[name].to_numpy() for name in ("node", *columns))
        groups[entry["values"]] = (
            ids,
            _normalize_rows(group["vector"].combine_chunks()),
            *extras,
        )
    return groups


def _hyperplane_hashes(unit_vectors: np.ndarray, forest: range) -> np.ndarray:
    """Pack the signs of the hyperplane projections into one integer hash per vector and tree."""
    sign_bits = (
        unit_vectors @ _hyperplanes(tree, unit_vectors.shape[1]) > 0 for tree in forest
    )
    return np.column_stack([bits @ (1 << np.arange(_TREE_DEPTH)) for bits in sign_bits])


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into matrix rows, rescaling first to avoid overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


@lru_cache(maxsize=64)
def _hyperplanes(tree: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(tree).standard_normal((dimensions, _TREE_DEPTH))
