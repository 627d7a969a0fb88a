"""Tests that row numbers and running totals match window functions without a single-task bottleneck."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators.sequences import add_row_numbers, repeat_rows, running_totals
from tests.support import (
    assert_rows,
    to_multiset,
    final_plan,
    make_df,
    largest_task_share,
)

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def rows(spark):
    """Return skewed data (half the rows share a key) with null keys and duplicate and null values."""
    return spark.range(0, 6000, 1, 12).selectExpr(
        "id",
        "IF(id % 2 = 0, 40, nullif(id % 97, 1)) AS g",
        "nullif(pmod(hash(id), 50), 7) - 10 AS v",
    )


def test_row_numbers_follow_sort_order(rows):
    order_by = [F.desc_nulls_last("v"), "id"]
    expected = rows.withColumn("n", F.row_number().over(Window.orderBy(*order_by)))
    assert to_multiset(add_row_numbers(rows, order_by, "n")) == to_multiset(expected)


def test_row_numbers_restart_per_group(rows):
    df = rows.withColumn("stage", F.col("id") % 3)
    window = Window.partitionBy("stage").orderBy("id")
    expected = df.withColumn("n", F.row_number().over(window))
    assert to_multiset(
        add_row_numbers(df, ["id"], "n", restart_on="stage")
    ) == to_multiset(expected)


def test_duplicate_rows_get_consecutive_numbers_across_tasks(rows):
    numbered = add_row_numbers(rows.selectExpr("least(id, 0) AS same"), ["same"], "n")
    assert_rows(numbered, [(n,) for n in range(1, 6001)], "n")
    assert largest_task_share(numbered) < 0.3


@pytest.mark.parametrize("group_by", [[], ["g"]])
def test_running_totals_match_window_functions(rows, group_by):
    window = Window.partitionBy(*group_by).orderBy("id")
    expected = rows.select(
        "*",
        F.row_number().over(window),
        F.sum(F.zeroifnull("v")).over(window),
        F.max("v").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    actual = running_totals(
        rows,
        ["id"],
        {"n": F.lit(1), "total": F.col("v")},
        group_by,
        {"peak": F.col("v")},
    )
    assert to_multiset(actual) == to_multiset(expected)
    assert largest_task_share(actual) < 0.45


def test_large_repeat_count_is_distributed_across_tasks(spark):
    repeated = repeat_rows(
        make_df(spark, "k string, n bigint", [("a", 1), ("b", 3_000_001)]), "n"
    )
    assert_rows(repeated.groupBy("k").count(), [("a", 1), ("b", 3_000_001)])
    assert largest_task_share(repeated) < 0.3


def test_small_repeat_count_avoids_shuffle(spark):
    repeated = repeat_rows(
        make_df(spark, "k string, n bigint", [("a", 1), ("b", 2)]), "n"
    )
    assert_rows(repeated, [("a", 1, 1), ("b", 2, 1), ("b", 2, 2)])
    assert "Exchange" not in final_plan(repeated)
