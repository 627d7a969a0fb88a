"""Exact distinct counts across a many-to-many join, avoiding row explosion on hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.aggregates import union_by_name
from martwright.operators.joins import (
    Sized,
    lookup_join,
    materialize_sized,
    salted_join,
)
from martwright.sources.scratch import materialize, releases_scratch

# A join key with more rows than this is a hot key. This caps the fan-out of all other keys.
_MAX_ROWS_PER_KEY = 32


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that are frequent enough to cause row explosion in a join."""
    return (
        df.groupBy(key).count().filter(F.col("count") > _MAX_ROWS_PER_KEY).select(key)
    )


@releases_scratch
def count_reached(groups: DataFrame, items: DataFrame) -> DataFrame:
    """Join ``groups`` (group, via) to ``items`` (via and string columns) and aggregate by group.

    Returns the distinct count of each string column under that column's name, and its minimum as
    ``least_<name>``. The inputs must not contain nulls.
    """
    columns = items.drop("via").columns
    if find_hot_keys(groups, "via").isEmpty():
        joined = salted_join(groups, items, ["via"], "inner")
        return joined.groupBy("group").agg(
            *(F.count_distinct(name).alias(name) for name in columns),
            *(F.min(name).alias(f"least_{name}") for name in columns),
        )
    partial_counts = _partial_counts(
        materialize(groups.distinct()),
        materialize(items.unpivot("via", columns, "kind", "item").distinct()),
    )
    kind = F.col("kind")
    return partial_counts.groupBy("group").agg(
        *(F.sum(F.when(kind == name, F.col("count"))).alias(name) for name in columns),
        *(
            F.min(F.when(kind == name, F.col("least"))).alias(f"least_{name}")
            for name in columns
        ),
    )


def _partial_counts(groups: DataFrame, items: DataFrame) -> DataFrame:
    """Count disjoint item sets per group and kind; their sum is the exact distinct count.

    A join key (``via``) with many groups and many items would produce their Cartesian product.
    Instead, groups with the same hot keys share a signature (``crowd``) whose items are counted
    once: the precomputed count of its largest key, plus any further items from its other hot keys.
    Each group then joins only on its remaining keys.
    """
    hot_keys = materialize_sized(find_hot_keys(groups, "via"))
    hot_items = lookup_join(items, hot_keys, ["via"], "left_semi")
    key_counts = materialize_sized(_count_items(hot_items, "via"))
    signatures = _hot_key_signatures(groups, key_counts)

    def get_extra_items(keys: DataFrame) -> DataFrame:
        pairs = materialize(
            salted_join(keys, items, ["via"], "inner").drop("via").distinct()
        )
        counted = hot_items.withColumnRenamed("via", "largest")
        return salted_join(
            pairs, counted, ["largest", "kind", "item"], "left_anti"
        ).drop("largest")

    min_groups = signatures.rows.groupBy("crowd", "largest").agg(
        F.min("group").alias("group")
    )
    hot_links = lookup_join(groups, hot_keys, ["via"], "left_semi")
    signature_keys = lookup_join(
        hot_links, signatures.reduced_to(min_groups), ["group"], "inner"
    )
    shared = materialize(
        get_extra_items(signature_keys.filter("via != largest").drop("group"))
    )
    base_counts = lookup_join(
        min_groups.selectExpr("crowd", "largest AS via"), key_counts, ["via"], "inner"
    )
    per_signature = materialize_sized(
        union_by_name([base_counts.drop("via"), _count_items(shared, "crowd")])
    )
    hot_counts = lookup_join(
        signatures.rows.drop("largest"), per_signature, ["crowd"], "inner"
    ).drop("crowd")

    remaining_links = lookup_join(groups, hot_keys, ["via"], "left_anti")
    group_items = get_extra_items(
        lookup_join(remaining_links, signatures, ["group"], "left")
    )
    uncounted_items = salted_join(
        group_items, shared, ["crowd", "kind", "item"], "left_anti"
    )
    return union_by_name([hot_counts, _count_items(uncounted_items, "group")])


def _hot_key_signatures(groups: DataFrame, key_counts: Sized) -> Sized:
    """Return each group's ``largest`` hot key and a 120-bit hash of its hot keys as ``crowd``."""
    sizes = key_counts.reduced_to(
        key_counts.rows.groupBy("via").agg(F.max("count").alias("count"))
    )
    hash_exprs = (
        F.expr(
            f"bit_xor(bigint(conv(substr(sha2(string(via), 256), {start}, 15), 16, 10)))"
        )
        for start in (1, 16)
    )
    return materialize_sized(
        lookup_join(groups, sizes, ["via"], "inner")
        .groupBy("group")
        .agg(
            F.max(F.struct("count", "via"))["via"].alias("largest"),
            F.concat_ws(":", *hash_exprs).alias("crowd"),
        )
    )


def _count_items(df: DataFrame, group_col: str) -> DataFrame:
    grouped = df.groupBy(group_col, "kind")
    return grouped.agg(F.count("*").alias("count"), F.min("item").alias("least"))
