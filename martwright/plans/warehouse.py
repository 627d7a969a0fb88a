"""Build all ten warehouse models in one run: three views, two marts and five snapshots."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.loans.models import SNAPSHOTS
from martwright.loans.snapshots import RefreshRun, SnapshotSpec
from martwright.loans.sources import DEFAULT_RUN_TIME
from martwright.operators.aggregates import union_by_name
from martwright.plans.builds import Model, build_models
from martwright.plans.shop import mart_models
from martwright.quality.columns import database_column_catalog
from martwright.shop.staging import STAGING_VIEWS, publish_staged
from martwright.sources.catalog import create_database
from martwright.sources.scratch import scratch_database
from martwright.sources.tables import require_columns


def warehouse_models(
    spark: SparkSession, source: str, target: str | None, run_time: datetime
) -> list[Model]:
    """Return the ten models. Each first validates that its source tables have the required columns."""
    run = RefreshRun(spark, source, target, run_time)

    def build_staging_view(view: str) -> DataFrame:
        raw_table, _ = STAGING_VIEWS[view]
        require_columns(spark, source, raw_table)
        return publish_staged(spark, source, run.target, view)

    def refresh_snapshot(snapshot: SnapshotSpec) -> DataFrame:
        run.require_sources(snapshot)
        return run.refresh(snapshot).read()

    return [
        *(
            Model(view, "view", partial(build_staging_view, view))
            for view in STAGING_VIEWS
        ),
        *mart_models(spark, run.target),
        *(
            Model(snapshot.name, "table", partial(refresh_snapshot, snapshot))
            for snapshot in SNAPSHOTS
        ),
    ]


def run_all_models(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build all models with the same run time, and return their row and distinct key counts.

    If a model fails, all models that do not depend on it are published before errors are raised.
    """
    models = warehouse_models(spark, source, target, run_time)
    result = build_models(spark, models)
    result.raise_failures()
    return union_by_name(
        _summarize_model(model, result.published[model.name]) for model in models
    )


def publish_to_catalog(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    runs: int = 2,
) -> DataFrame:
    """Publish the warehouse to a catalog database and return its column catalog.

    The second run starts from the snapshots published by the first, verifying that nightly runs
    will work in that database. If ``database`` is omitted, one is created in the scratch directory.
    """
    database = database or scratch_database(spark)
    target = create_database(spark, database)
    for _ in range(runs):
        result = build_models(spark, warehouse_models(spark, source, target, run_time))
        result.raise_failures()
    return database_column_catalog(spark, database, result.published)


def _summarize_model(model: Model, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(model.name).alias("model"),
        F.lit(model.kind).alias("kind"),
        F.count("*").alias("row_count"),
        F.count_distinct(df.columns[0]).alias("key_count"),
    )
