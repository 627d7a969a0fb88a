"""Register tables and views in the session catalog so that other tools can query them by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CATALOG_PREFIX = "catalog:"


def parse_database_name(location: str | None) -> str | None:
    """Return the database name from ``catalog:<name>``, or None for a directory path."""
    return (
        location.removeprefix(CATALOG_PREFIX)
        if (location or "").startswith(CATALOG_PREFIX)
        else None
    )


def resolve_target_folder(spark: SparkSession, target: str) -> str:
    """Return the storage directory for ``target``. A database target must already exist."""
    database = parse_database_name(target)
    return spark.catalog.getDatabase(database).locationUri if database else target


def create_database(spark: SparkSession, name: str, path: str | None = None) -> str:
    """Create a database if it does not exist and return its ``catalog:<name>`` target.

    The location defaults to the warehouse directory.
    """
    location_clause = f" LOCATION {_quote_sql_string(path)}" if path else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{location_clause}")
    return CATALOG_PREFIX + name


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a permanent view, and return it."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    description: str | None,
) -> None:
    """Register ``name`` as an external table over the Parquet files in ``path``.

    An existing table has its location updated atomically and keeps its descriptions. It is dropped
    and recreated only if the schema has changed. A managed table is never replaced.
    """
    if spark.catalog.tableExists(name):
        existing = spark.catalog.getTable(name)
        if existing.tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(path)}")
            return
        description = description or existing.description
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, "parquet", schema, description)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
