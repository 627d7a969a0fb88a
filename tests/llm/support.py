"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import sample_source

# Inputs that tokenizers and word splitters often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "!!! ... ???",
    "One",
    "  two  spaces,and.marks \r\n it's 3.14, e.g. ",
    "Zürich ́x    İstanbul ΟΔΟΣ 日本語の文 \U0001f9ec\x00\x1c \x1f",
    "<s> </s><unk> <|endoftext|> a.<|startoftext|>,b ▁▁a",
]


def random_words(count, seed, syllables="ba de ki lo mu ra se ti vo zu an el is or ut"):
    """Generate ``count`` random three-syllable words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables.split(), k=3)) for _ in range(count)]


def random_text(count, seed, **options):
    """Generate a string of ``count`` random words."""
    return " ".join(random_words(count, seed, **options))


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return numbered(spark, list(enumerate(texts)))


def numbered(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)


def with_clashing_columns(df, *names):
    """Add columns whose names collide with those an operator creates."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def collect_by_key(df, key):
    """Collect rows as dicts indexed by the ``key`` column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def sample_rows(table, scale="sf0.001"):
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{sample_source(scale)}/{table}.parquet").to_pylist()


def min_reachable_nodes(adjacency):
    """Map each node of a graph, given as adjacency sets, to its smallest reachable node."""
    min_reachable = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in min_reachable:
                min_reachable[node] = root
                stack.extend(adjacency[node])
    return min_reachable
