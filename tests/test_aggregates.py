"""Tests for aggregations that replace joins and window functions."""

import pytest

from martwright.operators.aggregates import (
    count_not_in,
    count_unmatched,
    max_per_key,
    deduplicate_and_select,
)
from martwright.operators.refresh import last_stage_per_key, diff_rows
from tests.support import assert_rows, final_plan, make_df


@pytest.fixture
def keys(spark):
    return lambda *values: make_df(spark, "k string", [(value,) for value in values])


@pytest.mark.parametrize(
    ("excluded", "kept"),
    [
        (["a", "a", "z"], [("b", 2)]),
        (["a", None], []),
        ([], [("a", 1), ("b", 2), (None, 1)]),
    ],
)
def test_count_not_in_matches_sql_semantics_without_broadcast(keys, excluded, kept):
    result = count_not_in(keys("a", "b", "b", None), "k", keys(*excluded))
    assert_rows(result, kept)
    assert "Broadcast" not in final_plan(result)


def test_unmatched_keys_are_counted_without_a_join(keys):
    result = count_unmatched(keys("a", "b", "b"), "k", keys("a", "a", "c", None))
    assert_rows(result, [("b", 2)])
    assert "Join" not in final_plan(result)


def test_max_per_key_breaks_ties_in_column_order_with_nulls_lowest(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "m"),
        ("a", None, "zz"),
        (None, None, None),
    ]
    df = make_df(spark, "k string, first int, second string", rows)
    expected = [("a", 2, "m"), (None, None, None)]
    assert_rows(max_per_key(df, ["k"], ["first", "second"]), expected)


def test_deduplication_distinguishes_rows_with_same_concatenated_text(spark):
    texts = [
        ("ab", None),
        (None, "ab"),
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("", ""),
        (None, None),
    ]
    df = make_df(spark, "k int, x string, y string", [(1, *pair) for pair in texts * 2])
    assert_rows(deduplicate_and_select(df, "k"), [(1,)] * len(texts))


def test_aggregates_only_last_stage_per_key(spark):
    stage_rows = [
        [("a", 1), ("a", 1), ("b", 1), ("c", 1)],
        [("b", 5), (None, 1)],
        [("c", 2), ("d", 1)],
    ]
    stages = [make_df(spark, "k string, n int", rows) for rows in stage_rows]
    expected = [("a", 1, 2), ("b", 2, 5), ("c", 3, 2), ("d", 3, 1)]
    assert_rows(last_stage_per_key(stages, "k", "n"), expected)


def test_diff_rows_ignores_duplicates_and_is_null_safe(keys):
    changes = diff_rows(
        keys("same", "same", None, "gone"), keys("same", None, "new", "new")
    )
    assert_rows(changes, [("delete", "gone"), ("insert", "new")])
