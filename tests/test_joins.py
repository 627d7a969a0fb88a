"""Tests for size-aware broadcast joins and salted joins."""

import pytest
from pyspark.sql import functions as F

from martwright.operators.joins import (
    BROADCAST_SETTING,
    lookup_join,
    measure_size,
    salted_join,
)
from tests.support import to_multiset, final_plan, largest_task_share, settings


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a ninth a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 9 != 1 THEN id % 1000 END"
    return spark.range(0, 18_000, 1, 16).selectExpr(f"{key_expr} AS k", "id")


@pytest.fixture
def side(spark):
    """Return two rows per key for most keys in `hot`, including null, typed as int, not bigint."""
    return spark.range(1600).selectExpr("nullif(int(id / 2), 5) AS k", "id AS partner")


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(hot, side, how):
    assert to_multiset(salted_join(hot, side, ["k"], how)) == to_multiset(
        hot.join(side, "k", how)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_reduces_skew_on_either_side(hot, side):
    assert largest_task_share(hot.join(side, "k")) > 0.4
    assert largest_task_share(salted_join(hot, side, ["k"], "inner")) < 0.3
    assert largest_task_share(salted_join(side, hot, ["k"], "inner")) < 0.3


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_reduces_skew_from_duplicate_rows(hot, side):
    assert largest_task_share(salted_join(hot.select("k"), side, ["k"], "inner")) < 0.3


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_on_both_sides_produces_each_pair_once(spark):
    left_df = spark.range(700).selectExpr("0 AS k", "id AS a")
    right_df = spark.range(600).selectExpr("0 AS k", "id AS b")
    df = salted_join(left_df, right_df, ["k"], "inner")
    assert tuple(df.agg(F.count("*"), F.count_distinct("a", "b")).first()) == (
        420_000,
        420_000,
    )


def test_null_keys_are_not_salted_in_an_inner_join(spark):
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, NULL, id) AS k")
    joined_df = salted_join(df, df.selectExpr("k", "k AS same"), ["k"], "inner")
    assert joined_df.count() == 6000
    assert "salt" not in final_plan(joined_df)


def test_salted_join_rejects_full_outer_join(hot, side):
    with pytest.raises(ValueError, match="full"):
        salted_join(hot, side, ["k"], "full")


def test_lookup_join_broadcasts_small_side_without_shuffle(hot, side):
    plan = final_plan(lookup_join(hot, measure_size(side), ["k"], "left"))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_few_wide_rows_over_size_threshold_are_not_broadcast(spark, hot):
    wide_df = spark.range(1, 4).selectExpr("id AS k", "repeat('x', 1000000) AS text")
    with settings(spark, {BROADCAST_SETTING: "1000000"}):
        joined_df = lookup_join(hot, measure_size(wide_df), ["k"], "left_semi")
        assert "Broadcast" not in final_plan(joined_df)
