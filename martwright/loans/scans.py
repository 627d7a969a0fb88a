"""Document scan snapshot: every submission of a required document, with verification results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.loans.snapshots import RefreshRun, SnapshotSpec
from martwright.loans.sources import DEFAULT_RUN_TIME, PROPOSAL_COLUMNS
from martwright.operators.aggregates import fingerprint_rows, union_by_name
from martwright.operators.joins import materialize_sized
from martwright.operators.refresh import carry_forward, row_presence, filter_by_keys
from martwright.sources.schemas import TABLE_COLUMNS


def scan_rows(scans: DataFrame) -> DataFrame:
    """Convert source scans to the snapshot schema by stripping type prefixes from column names."""
    renamed_columns = [
        f"{column} AS {column.partition('_')[2]}"
        for column in TABLE_COLUMNS["document_scans"]
        if column != PROPOSAL_COLUMNS["document_scans"]
    ]
    return scans.selectExpr("propno", *renamed_columns)


SCANS = SnapshotSpec(
    name="scan",
    source_table="document_scans",
    build=lambda scans, _sources, _run_time: scan_rows(scans),
    flow="standard",
)


def document_scan_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild scans for listed proposals and prospects, carry the rest forward and publish."""
    return RefreshRun(spark, source, target, run_time).refresh(SCANS).read()


def scan_snapshot_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge refreshed rows into the stored snapshot and report the action taken per proposal.

    Row counts come from the table versions before and after the merge.
    """
    run = RefreshRun(spark, source, target, run_time)
    keys = run.keys(SCANS)
    propnos = keys.rows.select("propno")
    before = filter_by_keys(run.adopt(SCANS).read_around(propnos), keys, "propno")
    after = filter_by_keys(run.refresh(SCANS).read_around(propnos), keys, "propno")

    datasets = {"refreshed": propnos, "rows_before": before, "rows_after": after}
    counts = (
        union_by_name(
            df.selectExpr("propno", f"true AS {name}") for name, df in datasets.items()
        )
        .groupBy("propno")
        .agg(*(F.count(name).alias(name) for name in datasets))
    )
    had_rows = F.col("rows_before") > 0
    has_rows = F.col("rows_after") > 0
    action = (
        F.when(had_rows & has_rows, "replace")
        .when(had_rows, "delete")
        .when(has_rows, "insert")
        .otherwise("none")
    )
    return counts.select("propno", action.alias("action"), "rows_before", "rows_after")


def stale_scan_proposals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Find proposals that a refresh would carry forward even though their source rows changed."""
    return _find_drifted_proposals(RefreshRun(spark, source, target, run_time))


def stale_scan_repair(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Refresh the snapshot, also rebuilding stale proposals to reconcile them with the source."""
    run = RefreshRun(spark, source, target, run_time)
    refresh_keys = (
        run.keys(SCANS)
        .rows.select("propno")
        .union(_find_drifted_proposals(run).select("propno"))
    )
    return run.refresh(SCANS, materialize_sized(refresh_keys)).read()


def _find_drifted_proposals(run: RefreshRun) -> DataFrame:
    snapshot_fingerprints, source_fingerprints = (
        carry_forward(fingerprint_rows(df, "propno"), run.keys(SCANS), "propno")
        for df in (
            run.current(SCANS),
            scan_rows(run.sources.transactions(SCANS.source_table)),
        )
    )
    return (
        row_presence(old=snapshot_fingerprints, new=source_fingerprints)
        .filter("propno IS NOT NULL")
        .groupBy("propno")
        .agg(
            F.count_if(~F.col("in_old")).alias("missing_rows"),
            F.count_if(~F.col("in_new")).alias("outdated_rows"),
            (~F.bool_or("in_new")).alias("purged"),
            F.bool_or("in_old").alias("carried"),
        )
        .filter("carried AND missing_rows + outdated_rows > 0")
        .drop("carried")
    )
