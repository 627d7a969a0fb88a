"""Skew-resistant joins.

When both sides can be pre-aggregated to one row per key, the models do that and use a regular join.
These functions handle the remaining joins, where every row of a table must be preserved.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.scratch import materialize

# Broadcast threshold for a measured join side, in bytes. Spark's own threshold is set much lower
# because it relies on size estimates from compressed files.
BROADCAST_SETTING = "spark.martwright.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

# Conservative per-row and per-field overhead in a broadcast table, excluding variable-width data.
_ROW_BYTES = 32
_FIELD_BYTES = 16
_VARIABLE_WIDTH_TYPES = (
    "string",
    "varchar",
    "char",
    "binary",
    "struct",
    "array",
    "map",
)

# Number of hash slots per shuffle partition used for skew detection.
_SLOTS_PER_PARTITION = 8

# Several salts can hash to the same task, so each covers only a fraction of a task's target size.
_SALTS_PER_TASK = 4

# Minimum row count that justifies a separate task.
_MIN_ROWS_PER_TASK = 500


@dataclass(frozen=True)
class Sized:
    """A DataFrame with a measured upper bound on its size, used to decide whether to broadcast."""

    rows: DataFrame
    max_bytes: int

    @property
    def is_empty(self) -> bool:
        """Whether the measurement found no rows."""
        return self.max_bytes == 0

    @property
    def can_be_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast limit."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        return self.max_bytes <= int(limit)

    def reduced_to(self, df: DataFrame) -> "Sized":
        """Reuse this size bound for ``df``, which must not have more or wider rows."""
        return Sized(df, self.max_bytes)

    def widened_to(self, df: DataFrame, extra_bytes: int) -> "Sized":
        """Derive a size bound for ``df``, allowing ``extra_bytes`` per row but no extra rows."""
        max_rows = self.max_bytes // (_ROW_BYTES + _FIELD_BYTES)
        return Sized(df, self.max_bytes + max_rows * extra_bytes)


def measure_size(df: DataFrame) -> Sized:
    """Measure the in-memory size of a DataFrame that is cheap to re-read, such as a code list.

    File size is not a reliable proxy: Parquet can compress repeated strings a thousandfold.
    """
    size_exprs = [f"{_ROW_BYTES + _FIELD_BYTES * len(df.columns)}L"] + [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    return Sized(df, df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0)


def materialize_sized(df: DataFrame) -> Sized:
    """Materialize ``df`` to a scratch table and measure its size."""
    return measure_size(materialize(df))


def lookup_join(df: DataFrame, lookup: Sized, on: Sequence[str], how: str) -> DataFrame:
    """Join a large table to a key list or code list: inner, left, left_semi or left_anti.

    Broadcasts ``lookup`` if it is within the broadcast limit, to avoid shuffling the large table.
    Otherwise falls back to ``salted_join``.
    """
    if lookup.can_be_broadcast:
        return df.join(F.broadcast(lookup.rows), list(on), how)
    return salted_join(df, lookup.rows, on, how)


def lookup_join_with_counts(
    df: DataFrame, keys: Sized, on: Sequence[str], how: str
) -> DataFrame:
    """Join a narrow ``df`` to distinct ``keys``, adding a ``count`` of input rows per output row.

    If the keys cannot be broadcast, identical rows are pre-aggregated to avoid skew in the join.
    """
    if keys.can_be_broadcast:
        return lookup_join(df, keys, on, how).withColumn(
            "count", F.lit(1).cast("bigint")
        )
    return df.groupBy(*df.columns).count().join(keys.rows.hint("merge"), list(on), how)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its share of rows.

    Rows on the skewed side are distributed across salts, and matching rows on the other side are
    replicated for each salt. Skew is detected on the left, and also on the right for inner joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of kind {how!r}")
    # Null keys never match, so drop them before salting unless the join must preserve their rows.
    has_key = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in on))
    right = right.filter(has_key)
    if how in ("inner", "left_semi"):
        left = left.filter(has_key)
    left_skew = _find_skewed_slots(left, on)
    right_skew = _find_skewed_slots(right, on) if how == "inner" else {}
    salt_cols = []
    if left_skew:
        left, right = _add_salt(left, right, on, left_skew, "_left_salt")
        salt_cols.append("_left_salt")
    if right_skew:
        right, left = _add_salt(right, left, on, right_skew, "_right_salt")
        salt_cols.append("_right_salt")
    # Force a sort-merge join: Spark might otherwise broadcast a large side that is small on disk.
    return left.join(right.hint("merge"), [*on, *salt_cols], how).drop(*salt_cols)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _hash_slot(df: DataFrame, on: Sequence[str]) -> Column:
    """Return the join key's hash slot. Keys are cast to string so int and bigint hash the same."""
    num_slots = _SLOTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return F.pmod(
        F.xxhash64(*(F.col(name).cast("string") for name in on)), F.lit(num_slots)
    )


def _find_skewed_slots(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return the number of salts for each skewed slot. Collects only slot counts, never keys."""
    counts = dict(df.groupBy(_hash_slot(df, on)).count().collect())
    task_size = max(
        sum(counts.values()) / shuffle_partitions(df.sparkSession), _MIN_ROWS_PER_TASK
    )
    slot_tasks = {
        slot: count / task_size for slot, count in counts.items() if count > task_size
    }
    return {
        slot: math.ceil(_SALTS_PER_TASK * tasks) for slot, tasks in slot_tasks.items()
    }


def _add_salt(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    slot_salts: Mapping[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides, salting the skewed ``df`` and replicating ``other`` to match.

    A row's salt depends only on its values and input partition, not on randomness or row order, so
    task retries are deterministic and duplicate rows still spread across salts.
    """
    entries = ", ".join(f"{slot}L, {count}L" for slot, count in slot_salts.items())
    n_salts = F.coalesce(
        F.try_element_at(F.expr(f"map({entries})"), _hash_slot(df, on)), F.lit(1)
    )
    salt = F.pmod(F.hash(*df.columns).cast("bigint") + F.spark_partition_id(), n_salts)
    return (
        df.withColumn(salt_col, salt),
        other.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )
