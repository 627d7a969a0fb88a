"""Test phrase and proximity search against a brute-force reference implementation."""

import random
import re

import duckdb
import pyarrow as pa

from martwright.llm.decontamination import measure_contamination
from martwright.llm.jobs import benchmark_overlap
from martwright.llm.phrase_index import build_index, find_phrases
from martwright.plain_sql import load_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    numbered,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, to_multiset, make_df


def make_benchmark(spark, texts):
    return make_df(spark, "item_id bigint, text string", list(enumerate(texts)))


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def is_subsequence(phrase, words):
    remaining = iter(words)
    return all(word in remaining for word in phrase)


def brute_force_contamination(text, items, window, slop):
    words = split(text)
    hit_positions = set()
    exact_ids = set()
    near_ids = set()
    for item_id, item in enumerate(map(split, items)):
        for offset in range(max(len(item) - window + 1, 1) if item else 0):
            phrase = item[offset : offset + window]
            for start in (
                position for position, word in enumerate(words) if word == phrase[0]
            ):
                if words[start : start + len(phrase)] == phrase:
                    hit_positions.update(range(start, start + len(phrase)))
                    exact_ids.add(item_id)
                elif is_subsequence(phrase, words[start : start + len(phrase) + slop]):
                    near_ids.add(item_id)
    return [
        len(words),
        len(hit_positions),
        sorted(exact_ids),
        sorted(near_ids - exact_ids),
        bool(hit_positions),
    ]


def test_dense_matches_across_segments_and_blocks(spark):
    rng = random.Random(1)

    def generate_text(max_words):
        return " ".join(
            rng.choices(["a", "B", "c,", "É", "é", "7"], k=rng.randint(0, max_words))
        )

    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 3000,
        random_text(20_000, 1),
        *(generate_text(40) for _ in range(150)),
    ]
    items = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        random_text(30, 1),
        *(generate_text(9) for _ in range(25)),
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts), "segment", "term", "n_hit"
    )
    index = build_index(docs, segment_bytes=2000)
    actual = collect_by_key(
        measure_contamination(index, make_benchmark(spark, items), window=4), "doc_id"
    )
    for doc_id, doc_text in enumerate(texts):
        assert list(actual[doc_id].values()) == [
            doc_id,
            *brute_force_contamination(doc_text, items, 4, 2),
        ]
    blockwise_matches = find_phrases(
        index, make_benchmark(spark, items), 4, 2, block_bytes=1000
    )
    assert to_multiset(blockwise_matches) == to_multiset(
        find_phrases(index, make_benchmark(spark, items), 4, 2)
    )


def test_spans_do_not_cross_document_boundaries(spark, target):
    texts = [
        "x Red, green; BLUE y",
        "red green",
        "blue red then green blue",
        "blue green red",
    ]
    build_index(make_documents(spark, texts).coalesce(1), target)
    items = make_df(
        spark, "item_id string, text string", [("colours", "red green blue")] * 2
    )
    actual = find_phrases(spark.read.parquet(target), items, slop=1)
    expected = [(0, "colours", 1, 4, True), (2, "colours", 1, 5, False)]
    assert_rows(actual, expected, "doc_id", "item_id", "start", "end", "exact")


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    index = build_index(
        numbered(spark, [(1, "a b"), (1, "a b"), (None, "b"), (None, None)])
    )
    expected = [(1, 2, 1), (1, 2, 1), (None, 1, 1), (None, 0, 0)]
    actual = measure_contamination(index, make_benchmark(spark, ["b"]))
    assert_rows(actual, expected, "doc_id", "n_words", "n_hit")
    assert_rows(
        measure_contamination(index, make_benchmark(spark, [])),
        [(False,)] * 4,
        "contaminated",
    )


def test_handles_empty_corpus_and_null_text(spark):
    items = make_benchmark(spark, ["a"])
    assert measure_contamination(
        build_index(make_documents(spark, [])), items
    ).isEmpty()
    assert_rows(
        measure_contamination(build_index(make_documents(spark, [None])), items),
        [(0,)],
        "n_words",
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = pa.table(conn.sql(load_sql("benchmark_overlap")))
    assert any(expected["contaminated"].to_pylist())
    assert to_multiset(
        benchmark_overlap(spark, sample), *expected.column_names
    ) == to_multiset(expected)
