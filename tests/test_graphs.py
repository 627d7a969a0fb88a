"""Tests comparing graph operators and distinct counts across joins with brute-force Python."""

import random
from collections import defaultdict

import pytest

from martwright.operators import graphs
from martwright.operators.graphs import (
    connected_components,
    nearest_origins,
    star_edges,
)
from martwright.operators.reach import count_reached
from tests.support import assert_rows, make_df


def distances_from(start, neighbours):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            frontier.append(neighbour)
    return distances


def random_pairs(seed, count, left_bound, right_bound):
    rng = random.Random(seed)
    return sorted(
        {(rng.randrange(left_bound), rng.randrange(right_bound)) for _ in range(count)}
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(random_pairs(1, 260, 400, 400), id="random"),
        pytest.param([(n, n + 1) for n in range(300)], id="long chain"),
        pytest.param([(1, 1), (2, 3), (3, 2), (2, 3)], id="loops and repeats"),
    ],
)
def test_connected_components_match_brute_force(spark, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    distances = {node: distances_from(node, neighbours) for node in neighbours}
    expected = [
        (node, min(reachable), len(reachable)) for node, reachable in distances.items()
    ]
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert_rows(components_df, expected, "node", "component", "size")


def test_star_edge_count_is_bounded_by_group_size(spark):
    members_df = spark.range(1000).selectExpr("id AS node", "0 AS group")
    assert star_edges(members_df).count() <= 1000


@pytest.mark.parametrize("through_second_table", [False, True])
def test_nearest_origins_match_brute_force(spark, monkeypatch, through_second_table):
    monkeypatch.setattr(graphs, "_MAX_OPEN_LAYERS", 3)
    origins = [3, 17, 40, 41, 100]
    path_links = [(node, node + step) for node in range(100, 105) for step in (0, 1)]
    links = random_pairs(2, 95, 60, 60) + path_links
    bridge_rows = random_pairs(3, 70, 60, 70) + [(key, key) for key in range(100, 106)]
    chain = [make_df(spark, "node bigint, thing bigint", links)]
    if through_second_table:
        chain.append(make_df(spark, "thing bigint, shared bigint", bridge_rows))
        links = [
            (node, shared)
            for node, key in links
            for via, shared in bridge_rows
            if via == key
        ]
    neighbours = defaultdict(set)
    for node, key in links:
        neighbours[node].update(
            other_node for other_node, other_key in links if other_key == key
        )
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, hops in distances_from(origin, neighbours).items():
            candidates_by_node[node].append((hops, origin))
    expected = [
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    ]
    assert max(hops for _, hops, _ in expected) >= 3

    result_df = nearest_origins(
        make_df(spark, "node bigint", [(node,) for node in origins]), chain
    )
    assert_rows(result_df, expected, "node", "hops", "origin")


@pytest.mark.parametrize("crowded_vias", [[], [0, 1, 2]])
def test_count_reached_counts_distinct_items(spark, crowded_vias):
    skewed_rows = [
        (group, via) for via in crowded_vias for group in range(via * 10, via * 10 + 45)
    ]
    groups = random_pairs(4, 90, 80, 25) * 2 + skewed_rows
    items = [
        (via, f"x{item}", f"y{item % 4}") for via, item in random_pairs(5, 90, 20, 15)
    ] * 2
    items_by_group = defaultdict(list)
    for group, via in groups:
        items_by_group[group] += [
            values for item_via, *values in items if item_via == via
        ]
    expected = []
    for group, rows in items_by_group.items():
        if rows:
            xs, ys = map(set, zip(*rows))
            expected.append((group, len(xs), len(ys), min(xs), min(ys)))

    counts_df = count_reached(
        make_df(spark, "group bigint, via bigint", groups),
        make_df(spark, "via bigint, x string, y string", items),
    )
    assert_rows(counts_df, expected)


@pytest.mark.parametrize("vias", [1, 2])
def test_count_reached_avoids_join_explosion_on_hot_keys(spark, vias):
    join_key_expr = f"id % {vias} AS via"
    groups_df = spark.range(vias * 200_000).selectExpr(
        f"id div {vias} AS group", join_key_expr
    )
    items_df = spark.range(200_000).selectExpr(join_key_expr, "string(id) AS item")
    assert_rows(
        count_reached(groups_df, items_df).select("item").distinct(), [(200_000,)]
    )
