"""Read source tables and register views over them.

A *source* is a directory containing one ``<table>.parquet`` per table, on any file system that
Spark reads, or ``catalog:<database>`` for tables in the session catalog. It may also be a mapping
from each table name to a Parquet path, ``catalog:<database>.<table>`` or a DataFrame.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.catalog import parse_database_name
from martwright.sources.files import join_path
from martwright.sources.schemas import DECLARED_COLUMNS, to_ddl

Source = str | Mapping[str, str | DataFrame]


class MissingColumnsError(ValueError):
    """Raised when a source table is missing columns that a model requires."""


def read_table(
    spark: SparkSession, source: Source, table: str, columns: tuple[str, ...] = ()
) -> DataFrame:
    """Read ``columns`` from a source table, defaulting to all declared columns.

    Files are read with the declared schema, which avoids a schema inference job per read but would
    fill a missing column with nulls. The columns are therefore validated on a session's first read.
    """
    location = _resolve_table_location(source, table)
    if isinstance(location, str) and not parse_database_name(location):
        _require_columns_once(spark, location, table, columns)
        df = spark.read.schema(to_ddl(DECLARED_COLUMNS[table])).parquet(location)
    else:
        df = read_as_stored(spark, source, table)
    return df.selectExpr(*(columns or DECLARED_COLUMNS[table]))


def read_as_stored(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a source table with its stored schema, including undeclared columns."""
    location = _resolve_table_location(source, table)
    if not isinstance(location, str):
        return location
    return (
        spark.table(name)
        if (name := parse_database_name(location))
        else spark.read.parquet(location)
    )


def sql_table_reference(source: Source, table: str) -> str:
    """Return a session-independent SQL reference to a stored source table."""
    location = _resolve_table_location(source, table)
    return parse_database_name(location) or f"parquet.`{location}`"


def require_columns(
    spark: SparkSession, source: Source, table: str, columns: Sequence[str] = ()
) -> None:
    """Raise unless the stored table has ``columns``, defaulting to all declared columns.

    Specify nested fields as ``struct.field``.
    """
    stored_columns = set()
    for column in read_as_stored(spark, source, table).schema:
        stored_columns.add(column.name.lower())
        fields = getattr(column.dataType, "names", ())
        stored_columns.update(f"{column.name}.{field}".lower() for field in fields)
    missing = [
        name
        for name in columns or DECLARED_COLUMNS[table]
        if name not in stored_columns
    ]
    if missing:
        raise MissingColumnsError(f"source table {table} lacks {', '.join(missing)}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view. No data is written."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@lru_cache
def _require_columns_once(
    spark: SparkSession, path: str, table: str, columns: tuple[str, ...]
) -> None:
    require_columns(spark, {table: path}, table, columns)


def _resolve_table_location(source: Source, table: str) -> str | DataFrame:
    if isinstance(source, str):
        return (
            f"{source}.{table}"
            if parse_database_name(source)
            else join_path(source, f"{table}.parquet")
        )
    if table not in source:
        raise ValueError(f"the source does not name the table {table}")
    return source[table]
