"""Spark session setup for CLI jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The library works with any session; these settings only reduce its runtime cost.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Backfills, streams and graph iterations reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides``."""
    config = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
