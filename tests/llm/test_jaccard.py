"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.jaccard import jaccard_join
from martwright.llm.jobs import similar_documents
from martwright.llm.minhash import MinHashConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    min_reachable_nodes,
    numbered,
    random_text,
    sample_rows,
    with_clashing_columns,
    random_words,
)
from tests.support import assert_rows


def brute_force_clusters(texts):
    """Return the expected (doc_id, n_links, class_id, kept) rows by comparing all pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().encode().split()
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    adjacency = {doc_id: set() for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (overlap := len(shingles[a] & shingles[b])) and 5 * overlap >= 4 * len(
            shingles[a] | shingles[b]
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    cluster_ids = min_reachable_nodes(adjacency)
    return [
        (n, len(adjacency[n]), cluster_ids[n], cluster_ids[n] == n) for n in shingles
    ]


def make_near_duplicates(count, length, max_edits, seed):
    """Yield copies of a random text, each with up to ``max_edits`` words replaced."""
    rng = random.Random(seed)
    base_words = random_words(length, seed)
    for i in range(count):
        words = list(base_words)
        for position in rng.sample(range(length), rng.randint(0, max_edits)):
            words[position] = f"edit{i}"
        yield " ".join(words)


def test_matches_brute_force_on_dense_clusters_chains_and_edge_cases(
    spark, without_broadcasts
):
    chain_words = random_words(400, "chain")
    passage = random_text(60, "passage")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *make_near_duplicates(150, 90, 3, "crowd"),
        *make_near_duplicates(4, 30_000, 900, "long"),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{passage} {random_text(n % 25, n)}" for n in range(80)),
        *["again " * n for n in range(1, 9)],
        "a b c d e f g h",
        "A  B c d\ne f g h i",
    ]
    random.Random(1).shuffle(texts)
    result = jaccard_join(
        make_documents(spark, texts), block_rows=16, block_bytes=100_000
    )
    assert_rows(
        result,
        brute_force_clusters(dict(enumerate(texts))),
        "doc_id",
        "n_links",
        "class_id",
        "kept",
    )


def test_matches_brute_force_on_sample_documents(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents", "sf0.01")}
    result = similar_documents(spark, sample)
    assert_rows(
        result, brute_force_clusters(texts), "doc_id", "n_links", "class_id", "kept"
    )


def test_deduplicates_ids_and_drops_null_ids(spark):
    text = random_text(80, 1)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (3, text),
    ]
    docs = with_clashing_columns(
        numbered(spark, rows), "node", "cell", "kept", "fingerprint"
    )
    result = collect_by_key(jaccard_join(docs), "doc_id")
    actual = {
        n: (row["n_links"], row["class_id"], row["copy_of"])
        for n, row in result.items()
    }
    assert actual == {1: (2, 1, 1), 2: (2, 1, 2), 3: (2, 1, 1)}


def test_empty_input(spark):
    assert jaccard_join(make_documents(spark, [])).isEmpty()


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config, texts = MinHashConfig(), []
    for seed in range(300):
        words = random_words(140, seed)
        texts += [" ".join(part) for part in (words[:104], words[:84], words[60:])]
    signatures = config.signatures(config.shingle_sets(pa.array(texts)))
    anchors = np.arange(0, len(texts), 3)
    assert (
        len(config.plausible(signatures, np.column_stack([anchors, anchors + 1])))
        == 300
    )
    assert (
        len(config.plausible(signatures, np.column_stack([anchors, anchors + 2]))) == 0
    )


def test_min_match_counts_agree_with_posterior_probability():
    config = MinHashConfig(tolerance=0.01)
    grid = np.linspace(0, 1, 200_001)
    for hash_slice, min_matches in config.steps:
        densities = [
            grid**m * (1 - grid) ** (hash_slice.stop - m)
            for m in (min_matches - 1, min_matches)
        ]
        prob_below_min, prob_at_min = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert prob_below_min < 0.01 <= prob_at_min


def test_rejects_too_many_bands():
    with pytest.raises(ValueError, match="63 bands"):
        MinHashConfig(bands=64)
