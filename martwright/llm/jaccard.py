"""Self-join of documents on the Jaccard similarity of their word shingles.

Candidates are pruned by Bayesian inference on their MinHash values and the rest are verified
exactly (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity
search", 2012). Document pairs are never materialized as rows:

1. Documents with identical shingles are deduplicated into one *node*, keyed by their minimum id.
2. Nodes that share an LSH band bucket are candidates. Buckets around the same node are merged into
   one *cell*, so that a text is shuffled about once rather than once per band.
3. Each cell is compared in tiles, which return link counts and a spanning forest of the links.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.minhash import MinHashConfig
from martwright.llm.tasks import (
    sizes_to_offsets,
    map_texts,
    make_struct_array,
    text_slices,
)
from martwright.llm.tiles import (
    Tile,
    compare_in_tiles,
    find_component_roots,
    with_block_counts,
)
from martwright.operators.aggregates import union_by_name, sum_or_zero
from martwright.operators.graphs import connected_components
from martwright.operators.joins import lookup_join, materialize_sized, salted_join
from martwright.sources.scratch import materialize, releases_scratch


@releases_scratch
def jaccard_join(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 768,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Link documents whose similarity meets the threshold. Return one row per integer id:

    - ``n_links``: the number of other documents directly linked to it, including exact duplicates;
    - ``class_id``: the minimum id in its connected component, including its own;
    - ``copy_of``: the minimum id with identical shingles, including its own;
    - ``kept``: whether it is its component's representative, i.e. its id equals ``class_id``;
    - ``n_rows``: the number of input rows with this id.

    A null or blank text has no links. Rows with a null id are dropped, and rows that share an id
    are deduplicated, keeping the text with the lowest hash. Other columns are ignored. The block
    sizes bound task memory and do not affect the result.
    """
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("node"),
        F.xxhash64(text_column).alias("version"),
        F.col(text_column).alias("text"),
    ).filter("node IS NOT NULL")
    sketches = materialize(_compute_sketches(texts, similarity))
    nodes = materialize(
        sketches.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.expr("min(struct(node, version, bytes, buckets)) AS first"),
            F.count("*").alias("n"),
        )
        .selectExpr("fingerprint", "first.*", "n AS copies")
    )
    block_fraction = F.greatest(F.lit(1 / block_rows), F.col("bytes") / block_bytes)
    members = with_block_counts(materialize(_cell_members(nodes)), block_fraction).drop(
        "bytes"
    )
    candidates = lookup_join(
        texts, materialize_sized(members), ["node", "version"], "inner"
    )
    schema = "node bigint, links bigint, root bigint"
    links = materialize(
        compare_in_tiles(candidates, partial(_find_tile_links, similarity), schema)
    )
    return _propagate_to_documents(sketches, nodes, links).withColumnRenamed(
        "node", id_column
    )


def _compute_sketches(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Compute each id's LSH buckets and 128-bit shingle fingerprint (null without shingles)."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.shingle_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        buckets = similarity.buckets(similarity.signatures(shingle_sets))
        return make_struct_array(
            fingerprint=pa.array(digests, pa.binary()), buckets=pa.array(list(buckets))
        )

    sketch = map_texts(
        F.col("text"), sketch_batch, "fingerprint binary, buckets array<bigint>"
    )
    record = F.struct(
        "version", F.octet_length("text").alias("bytes"), sketch.alias("sketch")
    )
    return (
        texts.select("node", record.alias("record"))
        .groupBy("node")
        .agg(F.min("record").alias("record"), F.count("*").alias("n_rows"))
        .select("node", "n_rows", "record.version", "record.bytes", "record.sketch.*")
    )


def _cell_members(nodes: DataFrame) -> DataFrame:
    """Assign nodes to cells. ``bands`` is a bitmask of the node's buckets in that cell."""
    node_buckets = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    bucket_leaders = materialize(buckets.filter("n > 1").drop("n"))
    node_leaders = materialize(
        salted_join(node_buckets, bucket_leaders, ["bucket"], "inner")
        .groupBy("node", "leader")
        .agg(F.expr("bit_or(shiftleft(1L, band)) AS bands"))
    )
    leader_cells = (
        node_leaders.groupBy("node").agg(F.min("leader")).toDF("leader", "cell")
    )
    return (
        salted_join(node_leaders, leader_cells, ["leader"], "left")
        .groupBy("cell", "node")
        .agg(F.bit_or("bands").alias("bands"))
        .join(nodes.select("node", "version", "bytes", "copies").hint("merge"), "node")
    )


def _find_tile_links(similarity: MinHashConfig, tile: Tile) -> dict[str, np.ndarray]:
    """Return each linked node's linked document count and component root (min id) in a tile."""
    # Duplicate rows of a document are adjacent.
    ids = tile.rows["node"].to_numpy()
    is_first = np.append(True, ids[1:] != ids[:-1])
    texts = tile.rows["text"]
    copy_counts = tile.rows["copies"].to_numpy()
    shingle_sets = [
        s for batch in text_slices(texts) for s in similarity.shingle_sets(texts[batch])
    ]
    signatures = similarity.signatures(shingle_sets)

    pairs = _find_candidate_pairs(tile, similarity.buckets(signatures))
    pairs = similarity.plausible(signatures, pairs[is_first[pairs].all(axis=1)])
    a, b = pairs[_exact_jaccard(shingle_sets, pairs) >= similarity.threshold].T

    n_links = np.bincount(a, copy_counts[b], len(ids)) + np.bincount(
        b, copy_counts[a], len(ids)
    )
    linked = np.flatnonzero(n_links)
    roots = find_component_roots(a, b, len(ids))[linked]
    return {
        "node": ids[linked],
        "links": n_links[linked].astype(np.int64),
        "root": ids[roots],
    }


def _find_candidate_pairs(tile: Tile, buckets: np.ndarray) -> np.ndarray:
    """Return row pairs whose first shared bucket is in this cell, to avoid double counting."""
    left = buckets[tile.left]
    right = buckets[tile.right]
    band_masks = tile.rows["bands"].to_numpy()[tile.left, None]
    in_cell, seen = np.zeros((2, len(left), len(right)), bool)
    for band in range(buckets.shape[1]):
        same_bucket = left[:, band, None] == right[:, band]
        in_cell |= (same_bucket > seen) & (band_masks & (1 << band) > 0)
        seen |= same_bucket
        if seen.all():
            break
    return np.argwhere(np.triu(in_cell, 1) if tile.is_diagonal else in_cell) + (
        0,
        tile.right.start,
    )


def _exact_jaccard(shingle_sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity. ``pairs`` must be sorted by left index."""
    similarities = np.zeros(len(pairs))
    if not len(pairs):
        return similarities
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    in_left = np.zeros(len(encoded.dictionary), bool)
    left_indices, starts = np.unique(pairs[:, 0], return_index=True)
    for left, start, stop in zip(left_indices, starts, [*starts[1:], len(pairs)]):
        right_indices = pairs[start:stop, 1]
        in_left[codes[left]] = True
        matches = in_left.take(
            np.concatenate([codes[right] for right in right_indices.tolist()])
        )
        in_left[codes[left]] = False
        n_shared = np.add.reduceat(
            matches, sizes_to_offsets(sizes[right_indices])[:-1], dtype=np.int64
        )
        similarities[start:stop] = n_shared / (
            sizes[left] + sizes[right_indices] - n_shared
        )
    return similarities


def _propagate_to_documents(
    sketches: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Join each node's link count and component back to the documents it represents."""
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    node_results = (
        union_by_name(
            [nodes.select("node", "fingerprint", "copies"), links, components]
        )
        .groupBy(F.col("node").alias("copy_of"))
        .agg(
            F.max("fingerprint").alias("fingerprint"),
            (F.max("copies") - 1 + sum_or_zero("links")).alias("n_links"),
            F.max("component").alias("component"),
        )
        .filter("n_links > 0")
    )
    docs = sketches.select("node", "n_rows", "fingerprint")
    return lookup_join(
        docs, materialize_sized(node_results), ["fingerprint"], "left"
    ).selectExpr(
        "node",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, copy_of, node) AS class_id",
        "coalesce(copy_of, node) AS copy_of",
        "coalesce(component, copy_of, node) = node AS kept",
        "n_rows",
    )
