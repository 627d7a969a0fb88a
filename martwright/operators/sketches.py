"""Approximate aggregates using fixed-size sketches, which need one scan and shuffle no raw rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# The frequent-items sketch tracks this many values per potentially frequent value, which keeps its
# count error below a tenth of the frequency threshold.
_TRACKED_ITEMS_FACTOR = 40


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the frequent values of ``column`` with ``approx_rows`` and ``total_rows``.

    Includes every value that accounts for at least ``min_share`` of the non-null rows, and none
    that accounts for less than half that share.
    """
    cutoff = 0.75 * min_share
    k = math.ceil(1 / cutoff)
    max_tracked = k * _TRACKED_ITEMS_FACTOR
    summary = df.filter(F.isnotnull(column)).agg(
        F.call_function(
            "approx_top_k", F.col(column), F.lit(k), F.lit(max_tracked)
        ).alias("top"),
        F.count("*").alias("total_rows"),
    )
    return (
        summary.select(F.inline("top"), "total_rows")
        .toDF(column, "approx_rows", "total_rows")
        .filter(F.col("approx_rows") >= cutoff * F.col("total_rows"))
    )
