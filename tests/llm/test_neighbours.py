"""Tests for NN-descent against a brute-force all-pairs reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import neighbours
from martwright.llm.neighbours import NNDescentConfig, near_duplicate_vectors
from martwright.sources.scratch import materialize
from tests.llm.support import min_reachable_nodes, with_clashing_columns
from tests.support import assert_rows

COLUMNS = "vec_id", "n_links", "component_id", "kept"


def embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )


def brute_force_components(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_match = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    adjacency = {
        n: set(np.flatnonzero(row).tolist()) - {n} for n, row in enumerate(is_match)
    }
    component_ids = min_reachable_nodes(adjacency)
    return [
        (n, len(adjacency[n]), component_ids[n], component_ids[n] == n)
        for n in adjacency
    ]


def as_rows(vectors, labels):
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


def test_neighbour_lists_grow_for_clusters_exceeding_leaf_size(
    spark, without_broadcasts
):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((500, 24))
    angles = np.arange(30)[:, None] * 0.08
    vectors = np.concatenate(
        [
            base_vectors,
            base_vectors[:60] + 0.08 * rng.standard_normal((60, 24)),
            base_vectors[0] + 0.09 * rng.standard_normal((300, 24)),
            np.tile(base_vectors[2], (40, 1)),
            np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
        ]
    )
    labels = np.where(np.arange(len(vectors)) < 900, np.arange(len(vectors)) % 2, 0)
    config = NNDescentConfig(leaf_size=16, block_rows=40)
    result = near_duplicate_vectors(embeddings(spark, as_rows(vectors, labels)), config)
    assert_rows(result, brute_force_components(vectors, labels), *COLUMNS)


def test_counts_dense_cluster_edges_without_materializing_them(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(24)
    dense_cluster = centre + 0.03 * rng.standard_normal((900, 24))
    nearby_cluster = (
        centre + 0.14 * rng.standard_normal(24) + 0.01 * rng.standard_normal((300, 24))
    )
    border_points = centre + 0.22 * rng.standard_normal((80, 24))
    vectors = np.concatenate(
        [
            border_points,
            dense_cluster,
            dense_cluster[:50],
            nearby_cluster,
            -dense_cluster[:200],
        ]
    )
    labels = np.zeros(len(vectors), int)
    row_counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(neighbours, "materialize", spy_materialize)
    config = NNDescentConfig(leaf_size=16, block_rows=200, crowd_links=16)
    result = near_duplicate_vectors(embeddings(spark, as_rows(vectors, labels)), config)
    expected = brute_force_components(vectors, labels)
    assert_rows(result, expected, *COLUMNS)
    assert result.first().audited_recall == 1
    assert max(row_counts) < sum(n_links for _, n_links, *_ in expected) / 10


def test_skips_isolated_nodes_after_first_iteration(spark, monkeypatch):
    angles = np.arange(120)[:, None] * 0.021
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    vectors = np.concatenate(
        [chain, np.random.default_rng(4).standard_normal((400, 24))]
    )
    labels = np.zeros(len(vectors), int)
    node_counts = []
    original_neighbourhoods = neighbours._neighbourhoods

    def spy_neighbourhoods(graph, *args):
        node_counts.append(graph.select("node").distinct().count())
        return original_neighbourhoods(graph, *args)

    monkeypatch.setattr(neighbours, "_neighbourhoods", spy_neighbourhoods)
    df = embeddings(spark, as_rows(vectors, labels))
    result = near_duplicate_vectors(df, NNDescentConfig(leaf_size=8))
    assert_rows(result, brute_force_components(vectors, labels), *COLUMNS)
    assert node_counts[0] == len(vectors)
    assert set(node_counts[1:]) == {len(chain)}


def test_audit_adds_trees_to_improve_recall(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((300, 64))
    vectors = np.concatenate(
        [base_vectors, base_vectors + 0.12 * rng.standard_normal((300, 64))]
    )
    df = embeddings(spark, as_rows(vectors, np.zeros(600, int)))

    def measure_recall(max_audits):
        config = NNDescentConfig(
            neighbours=2, leaf_size=8, seed_recall=0.1, max_audits=max_audits
        )
        result = near_duplicate_vectors(df, config, label_column=None)
        return result.agg(F.avg("n_links"), F.max("audited_recall")).first()

    (recall_one_audit, estimated_recall), (recall_two_audits, _) = measure_recall(
        1
    ), measure_recall(2)
    assert abs(recall_one_audit - estimated_recall) < 0.05
    assert recall_one_audit < recall_two_audits


def clustered_with_pairs(size, n_pairs, seed):
    """Generate ``size`` unit vectors with pairwise cosine similarity near 0.9.

    Append a near-duplicate, at similarity 0.981, for each of the first ``n_pairs`` vectors.
    """
    rng = np.random.default_rng(seed)
    vectors = 24 * np.eye(64)[0] + rng.standard_normal((size, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal((n_pairs, 64))
    orthogonal -= vectors[:n_pairs] * (orthogonal * vectors[:n_pairs]).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.concatenate(
        [vectors, 0.981 * vectors[:n_pairs] + np.sqrt(1 - 0.981**2) * orthogonal]
    )


def test_initial_forest_is_sized_for_clustered_vectors(spark):
    vectors = clustered_with_pairs(6000, 400, seed=5)
    df = embeddings(spark, as_rows(vectors, np.zeros(len(vectors), int)))
    assert (
        near_duplicate_vectors(df, NNDescentConfig(max_audits=1))
        .filter("NOT kept")
        .count()
        >= 390
    )


@pytest.mark.parametrize("group_size", [0, 500])
def test_finds_rare_pairs_missed_by_trees(spark, monkeypatch, group_size):
    monkeypatch.setattr(neighbours, "_PROBE_COMPONENTS", 1 << 16)
    dense_cluster = np.eye(64)[1] + 0.003 * np.random.default_rng(6).standard_normal(
        (group_size, 64)
    )
    vectors = np.concatenate([clustered_with_pairs(2000, 6, seed=7), dense_cluster])
    labels = np.zeros(len(vectors), int)
    config = NNDescentConfig(leaf_size=8, seed_recall=0.1, audit_size=32)
    result = near_duplicate_vectors(embeddings(spark, as_rows(vectors, labels)), config)
    assert_rows(result, brute_force_components(vectors, labels), *COLUMNS)
    assert result.first().audited_recall == 1


def test_exhaustive_probe_recovers_dense_clusters_and_border_points(spark, monkeypatch):
    original_leaf_neighbours = neighbours._leaf_neighbours
    monkeypatch.setattr(
        neighbours,
        "_leaf_neighbours",
        lambda *args: original_leaf_neighbours(*args).limit(0),
    )
    rng = np.random.default_rng(8)
    noise_scale = np.repeat([0.03, 0.2, 9], 80)[:, None]
    vectors = rng.standard_normal(24) + noise_scale * rng.standard_normal((240, 24))
    vectors = np.concatenate([vectors, vectors[60:100]])
    labels = np.arange(len(vectors)) % 2
    config = NNDescentConfig(block_rows=30, crowd_links=16)
    result = near_duplicate_vectors(embeddings(spark, as_rows(vectors, labels)), config)
    assert_rows(result, brute_force_components(vectors, labels), *COLUMNS)


def test_recall_is_null_without_edges(spark):
    result = near_duplicate_vectors(
        embeddings(spark, as_rows(np.eye(3), np.zeros(3, int)))
    )
    assert_rows(result, [(0, None)] * 3, "n_links", "audited_recall")


def test_invalid_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e200, 2e200], 1),
        (3, [1.0, 2.0], 1),
    ]
    rows += [(4, [1.0, 2.0], 2), (5, [1.0, 2.0], None), (6, [1.0, 2.0], None)]
    rows += [(7, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    df = with_clashing_columns(
        embeddings(spark, rows), "node", "kind", "vector", "kept"
    )
    singletons = [(n, 0, n, True) for n in [4, 5, 6, 7, *range(10, 22)]]
    expected = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    assert_rows(near_duplicate_vectors(df), expected, *COLUMNS)


def test_empty_input(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).isEmpty()
