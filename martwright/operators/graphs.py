"""Iterative graph algorithms. Each iteration is materialized to truncate the plan and lineage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.aggregates import union_by_name
from martwright.operators.joins import (
    Sized,
    lookup_join,
    materialize_sized,
    measure_size,
)
from martwright.sources.scratch import materialize, releases_scratch

# Reusing node ranks for a few passes collapses star subgraphs; reseeding them shortens long paths.
_PASSES_PER_RANKING = 3

# Breadth-first search (BFS) compacts its layers into one table whenever it has this many.
_MAX_OPEN_LAYERS = 32

# BFS prunes the links of visited nodes after this many hops, and each time the hop count doubles.
_FIRST_PRUNING = 4


def filter_shared_links(links: DataFrame, column: str) -> DataFrame:
    """Keep the ``links`` whose ``column`` value occurs more than once; the others connect nothing.

    ``links`` is read twice.
    """
    shared_keys = materialize_sized(
        links.groupBy(column).count().filter("count > 1").select(column)
    )
    return lookup_join(links, shared_keys, [column], "left_semi").select(*links.columns)


def star_edges(members: DataFrame) -> DataFrame:
    """Build edges (a, b) that connect the nodes of each ``group``, from (node, group) rows.

    Each node is linked to its group's minimum node, so a group of n needs n - 1 edges instead of
    all pairs. ``members`` is read twice.
    """
    bounds = members.groupBy("group").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    centres = materialize_sized(bounds.filter("a < last").select("group", "a"))
    return lookup_join(members, centres, ["group"], "inner").selectExpr(
        "a", "node AS b"
    )


@releases_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and its ``size`` for each node that ``edges`` (a, b) link to another.

    A component's ID is its minimum node. This uses randomised contraction (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020): each pass merges every node into a
    nearby low-ranked node, so the graph shrinks geometrically and the number of passes is
    logarithmic regardless of the graph's diameter.
    """
    remaining = _deduplicate_edges(edges)
    leader_maps: list[Sized] = []
    while not remaining.is_empty or not leader_maps:
        leaders = _elect_leaders(
            remaining.rows, ranking=len(leader_maps) // _PASSES_PER_RANKING
        )
        leader_maps.append(leaders)
        remaining = _deduplicate_edges(
            _replace_with_leaders(
                _replace_with_leaders(remaining.rows, "a", leaders), "b", leaders
            )
        )

    roots = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        roots = materialize_sized(
            _replace_with_leaders(leader_map.rows, "leader", roots)
        )
    components = roots.rows.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(
        roots.rows, materialize_sized(components), ["leader"], "left"
    ).drop("leader")


@releases_scratch
def nearest_origins(origins: DataFrame, chain: Sequence[DataFrame]) -> DataFrame:
    """Run a multi-source BFS from ``origins`` and return node, hops and origin per reachable node.

    ``chain`` holds two-column tables that map a node to attributes that nodes can share, such as
    (node, address) and (address, phone). One hop traverses them forward and back, so node-to-node
    edges are never materialized. Ties between nearest origins resolve to the minimum origin.
    """
    tables = [materialize_sized(links.toDF("node", "next")) for links in chain]
    frontier = materialize_sized(
        origins.toDF("node").distinct().selectExpr("*", "node AS origin")
    )
    origin_bytes = frontier.rows.selectExpr(
        "max(octet_length(string(origin)))"
    ).first()[0]
    recent, layers, hops = [], [], 0
    while True:
        layers.append(frontier.rows.withColumn("hops", F.lit(hops)))
        if frontier.is_empty:
            return union_by_name(layers)
        if len(layers) == _MAX_OPEN_LAYERS:
            layers = [materialize(union_by_name(layers))]
        if hops >= _FIRST_PRUNING and hops.bit_count() == 1:
            visited = measure_size(
                union_by_name(layers).filter(F.col("hops") < hops).select("node")
            )
            remaining_links = lookup_join(
                tables[0].rows, visited, ["node"], "left_anti"
            )
            tables[0] = materialize_sized(remaining_links)
        # The graph is undirected, so a hop can only revisit nodes in the last two layers.
        recent = [*recent[-1:], frontier.rows.selectExpr("node", "true AS seen")]
        reached = union_by_name(
            [_expand_frontier(frontier, tables, origin_bytes or 0), *recent]
        )
        unvisited = _min_origin_per_node(reached, F.count("seen").alias("seen")).filter(
            "seen = 0"
        )
        frontier = materialize_sized(unvisited.drop("seen"))
        hops = hops + 1


def _expand_frontier(
    frontier: Sized, tables: Sequence[Sized], origin_bytes: int
) -> DataFrame:
    """Traverse ``tables`` forward and back, returning the nodes reached and their origins.

    Each step's output is bounded by its table's row count. If that bound is within the broadcast
    limit, the output does not need to be materialized and measured.
    """
    backward = [
        links.reduced_to(links.rows.toDF("next", "node")) for links in reversed(tables)
    ]
    *steps, last_step = [*tables, *backward]
    for links in steps:
        frontier = links.widened_to(
            _min_origin_per_node(_traverse_edges(frontier, links.rows)), origin_bytes
        )
        if not frontier.can_be_broadcast:
            frontier = materialize_sized(frontier.rows)
    return _traverse_edges(frontier, last_step.rows)


def _deduplicate_edges(edges: DataFrame) -> Sized:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_sized(canonical_edges.distinct())


def _elect_leaders(edges: DataFrame, ranking: int) -> Sized:
    """Map each node to a leader, using ``ranking`` as the hash seed for node ranks.

    A node's parent is the lowest-ranked of itself and its neighbours; its leader is its parent's
    parent.
    """
    ranked = [
        F.expr(f"struct(xxhash64({ranking}, {col}) AS rank, {col} AS node)")
        for col in "ab"
    ]
    parents = materialize_sized(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("leader"))
    )
    return materialize_sized(_replace_with_leaders(parents.rows, "leader", parents))


def _replace_with_leaders(rows: DataFrame, column: str, leaders: Sized) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    renamed = leaders.rows.selectExpr(f"node AS {column}", "leader AS _next")
    joined = lookup_join(rows, leaders.reduced_to(renamed), [column], "left")
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def _traverse_edges(frontier: Sized, edges: DataFrame) -> DataFrame:
    return lookup_join(edges, frontier, ["node"], "inner").selectExpr(
        "next AS node", "origin"
    )


def _min_origin_per_node(reached: DataFrame, *extra_aggs: Column) -> DataFrame:
    return reached.groupBy("node").agg(F.min("origin").alias("origin"), *extra_aggs)
