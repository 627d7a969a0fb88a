"""Column descriptions stored as schema metadata, column catalogs and column profiling."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.aggregates import aggregate_to_rows, union_by_name
from martwright.operators.sketches import distinct_sketch


def apply_column_metadata(
    df: DataFrame, descriptions: Mapping[str, str], pii_columns: Collection[str] = ()
) -> DataFrame:
    """Select the columns in ``descriptions``, attaching a description and PII flag as metadata.

    Spark persists the metadata in the Parquet files and shows the descriptions as column comments.
    """
    return df.select(
        *(
            F.col(name).alias(
                name, metadata={"comment": description, "pii": name in pii_columns}
            )
            for name, description in descriptions.items()
        )
    )


def column_catalog(model: str, df: DataFrame) -> DataFrame:
    """Return each column's description, PII flag and completeness, without exposing any values."""
    row_exprs = [
        {
            "model": F.lit(model),
            "column_name": F.lit(column.name),
            "column_position": F.lit(position),
            "description": F.lit(column.metadata.get("comment", "")),
            "is_pii": F.lit(column.metadata.get("pii", False)),
            **_completeness_aggregates(column.name),
        }
        for position, column in enumerate(df.schema, 1)
    ]
    return aggregate_to_rows(df, row_exprs)


def database_column_catalog(
    spark: SparkSession, database: str, models: Collection[str]
) -> DataFrame:
    """Return one row per column of ``models`` with its catalog metadata and completeness."""
    catalog_dfs = []
    for model in models:
        table_name = f"{database}.{model}"
        table, df = spark.catalog.getTable(table_name), spark.table(table_name)
        row_exprs = [
            {
                "model": F.lit(model),
                "kind": F.lit("view" if table.tableType == "VIEW" else "table"),
                "model_description": F.lit(table.description or None).cast("string"),
                "column_name": F.lit(column.name),
                "column_position": F.lit(position),
                "data_type": F.lit(column.dataType.simpleString()),
                "column_description": F.lit(column.metadata.get("comment")).cast(
                    "string"
                ),
                **_completeness_aggregates(column.name),
            }
            for position, column in enumerate(df.schema, 1)
        ]
        catalog_dfs.append(aggregate_to_rows(df, row_exprs))
    return union_by_name(catalog_dfs)


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's completeness and approximate distinct count in a single scan."""
    row_exprs = [
        {
            "column_name": F.lit(name.lower()),
            **_completeness_aggregates(name),
            "approx_distinct": F.hll_sketch_estimate(distinct_sketch(name)),
        }
        for name in df.columns
    ]
    return aggregate_to_rows(df, row_exprs)


def _completeness_aggregates(column_name: str) -> dict[str, Column]:
    return {"row_count": F.count("*"), "null_rows": F.count_if(F.isnull(column_name))}
