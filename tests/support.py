"""Test helpers for writing small source tables and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from martwright.sources.schemas import SNAPSHOT_COLUMNS, TABLE_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(38,6)": pa.decimal128(38, 6),
}


def sample_source(scale_factor):
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def write_table(path, table_name, rows):
    """Write a source table to one Parquet file. Rows are tuples or dicts, which may omit columns."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(TABLE_COLUMNS[table_name], rows), path)


def write_source(source_dir, rows_by_table):
    """Write every source table to ``source_dir``. Tables not in ``rows_by_table`` are empty."""
    for table_name in TABLE_COLUMNS:
        write_table(
            source_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(source_dir)


def make_df(spark, schema, rows):
    """A DataFrame of tuples, under a schema such as 'k string, v bigint'."""
    columns = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(_arrow_table(columns, rows))


def run_duckdb_query(source, sql):
    """Run DuckDB SQL against the source tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_COLUMNS:
            connection.read_parquet(f"{source}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def to_multiset(data, *columns):
    """Convert a DataFrame or Arrow table to a multiset of tuples, rounding floats to nine decimals."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in zip(*values)
    )


def assert_rows(df, expected, *columns):
    """Assert that ``df`` has exactly the ``expected`` tuples in ``columns``, in any order."""
    assert to_multiset(df, *columns) == Counter(expected)


def assert_matches_sql(df, source, sql):
    """Assert that ``df`` matches the column names, types and rows of ``sql`` run on ``source``."""
    actual = df.toArrow()
    expected = run_duckdb_query(source, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def largest_task_share(df):
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_counts = to_multiset(df.select(F.spark_partition_id()))
    return max(partition_counts.values()) / partition_counts.total()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _arrow_table(columns, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(_arrow_fields(columns)))


def _arrow_fields(columns):
    return [
        (
            name,
            _ARROW_TYPES.get(data_type)
            or pa.struct(_arrow_fields(SNAPSHOT_COLUMNS[name])),
        )
        for name, data_type in columns.items()
    ]
