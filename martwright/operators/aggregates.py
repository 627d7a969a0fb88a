"""Aggregations that use partial (map-side) aggregation before the shuffle."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Aggregating the union replaces a chain of outer joins, with one shuffle and no fan-out.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def max_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum ``order_by`` tuple for each key. Nulls sort lowest in every column.

    This uses an aggregate instead of a ranking window, so a hot key shuffles one row per task, the
    result is deterministic under ties, and it also works on streaming DataFrames.
    """
    max_struct = F.max(F.struct(*order_by)).alias("_greatest")
    return rows.groupBy(*key).agg(max_struct).select(*key, "_greatest.*")


def count_unmatched(rows: DataFrame, key: str, other_df: DataFrame) -> DataFrame:
    """Return the row ``count`` of each ``key`` in ``rows`` but not in ``other_df`` (null-safe).

    Counting and then anti-joining would not protect against skew, because the optimizer pushes the
    anti join below the aggregation.
    """
    flagged_keys = rows.select(key, F.lit(True).alias("_own"))
    grouped = union_by_name([flagged_keys, other_df.select(key)]).groupBy(key)
    counts = grouped.agg(F.count("_own").alias("count"), F.count("*").alias("_both"))
    return counts.filter("count = _both").drop("_both")


def count_not_in(rows: DataFrame, key: str, excluded: DataFrame) -> DataFrame:
    """Count ``rows`` for each ``key`` that satisfies SQL's ``NOT IN (SELECT key FROM excluded)``.

    A null among the excluded keys rejects every row, and a null key passes only if ``excluded`` is
    empty. Spark's native NOT IN broadcasts the subquery regardless of size; this avoids broadcasts.
    """
    excluded_count, null_count = excluded.agg(
        F.count("*"), F.count_if(F.isnull(key))
    ).first()
    unmatched = count_unmatched(rows, key, excluded)
    if null_count:
        log.warning(
            "%d excluded rows have no %s, so no row passes NOT IN", null_count, key
        )
        return unmatched.filter(F.lit(False))
    return unmatched.filter(F.isnotnull(key)) if excluded_count else unmatched


def fingerprint_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a 128-bit hash of the entire row.

    Use this to compare or deduplicate wide rows without shuffling them. The hash is two xxhash64
    values with different seeds: accidental collisions are very unlikely, but it is not
    cryptographically secure.
    """
    fields = ", ".join(f"`{name}` IS NULL, `{name}`" for name in rows.columns)
    hash_exprs = [f"xxhash64({seed}, {fields}) AS _hash{seed}" for seed in (1, 2)]
    return rows.selectExpr(*columns, *hash_exprs)


def deduplicate_and_select(rows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate ``rows`` by full-row hash, then select ``columns``."""
    return fingerprint_rows(rows, *columns).distinct().select(*columns)


def conditional_sums(
    pivot_col: str, amount_col: str, values: Iterable[str]
) -> dict[str, Column]:
    """Build a sum of ``amount_col`` for each pivot value, treating non-matching rows as 0.

    ``GroupedData.pivot`` would return null for a missing value and aggregate twice.
    """
    return {
        value: F.sum(F.when(F.col(pivot_col) == value, F.col(amount_col)).otherwise(0))
        for value in values
    }


def aggregate_to_rows(
    rows: DataFrame, specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Aggregate ``rows`` in a single scan and return one row per spec.

    Each spec maps output column names to literals or aggregate expressions.
    """
    structs = [
        F.struct(*(expr.alias(name) for name, expr in spec.items())) for spec in specs
    ]
    return rows.agg(F.array(*structs).alias("_lines")).select(F.inline("_lines"))


def sum_or_zero(column: Column | str) -> Column:
    """Build an aggregate that sums the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
