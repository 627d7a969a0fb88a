"""Row numbers and running totals that scale to tables and groups of any size.

A plain window would move a whole group, or the whole table, to one task. Instead, rows are split
into range partitions of roughly equal size. Each partition is processed independently and then
offset by the totals of the preceding partitions. The partitions are materialized first, so both
steps see the same boundaries even if an executor is lost in between.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import shuffle_partitions
from martwright.sources.scratch import materialize

Order = Sequence[Column | str]

# Maximum number of copies of a row generated per batch.
_COPIES_PER_BATCH = 100_000

# Up to this many copies per row do not cause task skew.
_SMALL_COPY_COUNT = 16


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, restart_on: str | None = None
) -> DataFrame:
    """Add a gapless, 1-based row number as ``output_col``, ordered by ``order_by``.

    Tied rows get consecutive numbers. Numbering restarts for each value of ``restart_on``, which
    must be a non-null column with low, fixed cardinality, such as a stage number.
    """
    group_cols = [restart_on] if restart_on else []
    sort_cols = [*group_cols, *order_by]
    partitioned = materialize(
        _range_partition(df, sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_position", F.monotonically_increasing_id())
    )
    # One row per partition and group, so both the window and the broadcast are bounded.
    sizes = partitioned.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    last_number = F.sum("_rows").over(Window.partitionBy(*group_cols).orderBy("_slice"))
    offsets = sizes.select(
        *group_cols, "_slice", (last_number - F.col("_last")).alias("_shift")
    )
    return partitioned.join(F.broadcast(offsets), [*group_cols, "_slice"]).select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def running_totals(
    df: DataFrame,
    order_by: Order,
    sums: Mapping[str, Column],
    group_by: Sequence[str] = (),
    greatest_before: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over ``order_by``, which must define a total order within each group.

    Each entry in ``sums`` is a cumulative sum including the current row, treating null as 0. Each
    entry in ``greatest_before`` is the maximum over the preceding rows, or null for the first row.
    """
    maxima = greatest_before or {}
    partitioned = materialize(_range_partition(df, [*group_by, *order_by]))
    partitioned = partitioned.withColumns({**sums, **maxima})

    totals = partitioned.groupBy("_slice", *group_by).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    prior_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only one group can span each partition boundary, so at most one row per partition remains.
    offsets = totals.select(
        F.struct("_slice", *group_by).alias("_part"),
        F.count("*").over(prior_partitions).alias("_earlier"),
        *(
            F.sum(name).over(prior_partitions).alias(f"_carried_{name}")
            for name in sums
        ),
        *(
            F.max(name).over(prior_partitions).alias(f"_carried_{name}")
            for name in maxima
        ),
    ).filter("_earlier > 0")

    local_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    cumulative_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    )
    local_totals = repartitioned.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in sums}
        | {name: F.max(name).over(preceding_window) for name in maxima}
    ).withColumn("_part", F.struct("_slice", *group_by))
    return local_totals.join(F.broadcast(offsets), "_part", "left").select(
        *df.columns,
        *(
            (F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}")).alias(name)
            for name in sums
        ),
        *(F.greatest(name, f"_carried_{name}").alias(name) for name in maxima),
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), adding a 1-based ``copy`` index.

    Copies are generated in batches, so a row with a very high count is spread across tasks. The
    shuffle is skipped when nearly all counts are small; checking this costs an extra scan of
    ``count_col``.
    """
    excess = df.agg(
        F.sum(F.greatest(F.col(count_col) - _SMALL_COPY_COUNT, F.lit(0)))
    ).first()[0]
    if (excess or 0) <= _COPIES_PER_BATCH:
        return df.withColumn("copy", F.explode(F.sequence(F.lit(1), count_col)))
    batch_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(_COPIES_PER_BATCH))
    batches = df.withColumn("_origin", F.spark_partition_id())
    batches = batches.withColumn("_start", F.explode(batch_starts))
    batch_end = F.least(F.col(count_col), F.col("_start") + (_COPIES_PER_BATCH - 1))
    return (
        batches.repartition(shuffle_partitions(df.sparkSession), *batches.columns)
        .withColumn("copy", F.explode(F.sequence("_start", batch_end)))
        .drop("_origin", "_start")
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition ``df``, breaking ties by input partition ID to spread out duplicate rows."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .withColumn("_slice", F.spark_partition_id())
        .drop("_origin")
    )
