"""Incremental refresh by key: rebuild the rows of selected keys and carry the rest forward."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.aggregates import union_by_name
from martwright.operators.joins import Sized, lookup_join


def last_stage_per_key(stages: Sequence[DataFrame], key: str, weight: str) -> DataFrame:
    """Merge the key lists of consecutive refresh stages so that they can run in a single pass.

    Each stage overwrites the output of earlier stages for its keys, so only a key's last stage
    matters. Returns each non-null ``key`` with that 1-based ``stage`` and its total ``weight`` in
    that stage.
    """
    cols = [f"_weight_{stage}" for stage in range(1, len(stages) + 1)]
    entries = union_by_name(
        keys.select(key, weight).toDF(key, name) for keys, name in zip(stages, cols)
    )
    totals = (
        entries.dropna(subset=key).groupBy(key).agg(*(F.sum(c).alias(c) for c in cols))
    )
    stage_exprs = [
        F.when(F.isnotnull(name), stage) for stage, name in enumerate(cols, 1)
    ]
    return totals.select(
        key,
        F.coalesce(*reversed(stage_exprs)).alias("stage"),
        F.coalesce(*reversed(cols)).alias(weight),
    )


def filter_by_keys(df: DataFrame, keys: Sized, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys``. Duplicate keys do not duplicate rows."""
    return lookup_join(df, keys, [key], "left_semi")


def carry_forward(previous: DataFrame, keys: Sized, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or not in ``keys``."""
    return lookup_join(previous, keys, [key], "left_anti")


def merge_refreshed_rows(
    previous: DataFrame,
    refreshed: DataFrame,
    keys: Sized,
    key: str,
    overlapping: bool = False,
) -> DataFrame:
    """Replace the rows for ``keys`` with ``refreshed`` and deduplicate the rows carried forward.

    By default, ``refreshed`` must be distinct and contain only rows for ``keys``. Set
    ``overlapping`` if it can contain other keys; the combined result is then deduplicated.
    """
    unchanged = carry_forward(previous, keys, key)
    if overlapping:
        return unchanged.unionByName(refreshed).distinct()
    return unchanged.distinct().unionByName(refreshed)


def row_presence(old: DataFrame, new: DataFrame) -> DataFrame:
    """Flag each distinct row of either table with ``in_old`` and ``in_new`` (null-safe)."""
    df = union_by_name(
        [old.withColumn("_new", F.lit(False)), new.withColumn("_new", F.lit(True))]
    )
    return df.groupBy(*old.columns).agg(
        (~F.bool_and("_new")).alias("in_old"), F.bool_or("_new").alias("in_new")
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct 'insert' and 'delete' change records that turn ``old`` into ``new``."""
    change_type = (
        F.when(F.col("in_new"), "insert").otherwise("delete").alias("change_type")
    )
    return (
        row_presence(old, new)
        .filter("in_old != in_new")
        .select(change_type, *old.columns)
    )
