"""Resumable nightly refresh of all five snapshots.

Each attempt is recorded in the target before it starts, and each snapshot commits its run metadata
atomically with its data. A resumed run therefore needs only the target to determine the original
run time and which snapshots are complete.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import as_utc
from martwright.loans.audits import carry_forward_counts, vanishing_proposals
from martwright.loans.models import SNAPSHOTS
from martwright.loans.snapshots import RefreshRun, SnapshotSpec
from martwright.loans.sources import LoanSources
from martwright.operators.aggregates import union_by_name, sum_or_zero
from martwright.plans.builds import run_concurrently
from martwright.sources.catalog import resolve_target_folder
from martwright.sources.files import Journal, join_path
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import materialize
from martwright.sources.tables import Source

log = logging.getLogger(__name__)

# Called with a snapshot's name and its written but unpublished rows. Raises to abort the run.
SnapshotAudit = Callable[[str, DataFrame], None]


def import_prior_snapshots(spark: SparkSession, source: Source, target: str) -> None:
    """Publish the source's prior snapshots unchanged, skipping any already in the target."""
    sources = LoanSources(spark, source)
    for snapshot in SNAPSHOTS:
        table = PublishedTable(spark, target, snapshot.name)
        if not table.version():
            table.publish(sources.prior_snapshot(snapshot.name))


def start_refresh(
    spark: SparkSession,
    source: Source,
    target: str,
    run_time: datetime,
    audit: SnapshotAudit | None = None,
) -> None:
    """Start a new run that refreshes and publishes the snapshots sequentially."""
    run = RefreshRun(spark, source, target, run_time)
    _refresh_unfinished(run, _record_first_attempt(run), audit)


def resume_refresh(
    spark: SparkSession, source: Source, target: str, audit: SnapshotAudit | None = None
) -> None:
    """Resume the last run with its original run time, skipping snapshots it already published."""
    journal = _attempt_journal(spark, target)
    entry_number = journal.last_number()
    if not entry_number:
        raise FileNotFoundError(f"no refresh has been started in {target}")
    last_attempt = journal.read(entry_number)
    attempt = {**last_attempt, "attempt": last_attempt["attempt"] + 1}
    journal.write(entry_number + 1, attempt)
    run = RefreshRun(spark, source, target, datetime.fromisoformat(attempt["run_time"]))
    _refresh_unfinished(run, attempt, audit)


def run_nightly_refresh(
    spark: SparkSession, source: Source, target: str, run_time: datetime
) -> DataFrame:
    """Audit the currently published snapshots, warn about data loss, then refresh all five.

    Listed proposals that the refresh will drop are published first, as ``erased_proposals``. The
    returned report, also published as ``night_report``, counts each snapshot's prior rows,
    carried-forward rows, dropped proposals and rows, and published rows.

    Audits and refreshes share the same key lists. Snapshots are refreshed concurrently; if one
    fails, the others are still published, and ``resume_refresh`` can complete the run.
    """
    metadata = {"run_time": as_utc(run_time).isoformat()}
    run = RefreshRun(spark, source, target, run_time)
    run_concurrently(spark, [partial(run.keys, snapshot) for snapshot in SNAPSHOTS])
    erased_table = PublishedTable(spark, target, "erased_proposals")
    audits = [
        lambda: materialize(
            carry_forward_counts(spark, source, target, run_time, run=run)
        ),
        lambda: erased_table.publish(
            vanishing_proposals(spark, source, target, run=run), metadata
        ),
    ]
    counts_df, erased_df = run_concurrently(spark, audits)
    if not erased_df.isEmpty():
        log.warning(
            "this refresh erases listed proposals; they are named in %s",
            erased_table.path,
        )
    attempt = _record_first_attempt(run)
    run_concurrently(
        spark,
        [partial(_refresh_snapshot, run, snapshot, attempt) for snapshot in SNAPSHOTS],
    )
    report_df = (
        union_by_name([counts_df, erased_df, snapshot_status(spark, target)])
        .groupBy("snapshot_name")
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("prior_rows", "carried_rows")),
            F.count("lost_rows").alias("lost_proposals"),
            sum_or_zero("lost_rows").alias("lost_rows"),
            sum_or_zero("row_count").alias("published_rows"),
        )
    )
    return PublishedTable(spark, target, "night_report").publish(report_df, metadata)


def count_rows_by_proposal(spark: SparkSession, target: str) -> DataFrame:
    """Count rows per propno in each published snapshot, treating null as its own group."""
    snapshots_df = union_by_name(
        PublishedTable(spark, target, s.name)
        .read()
        .select(F.lit(s.name).alias("name"), "propno")
        for s in SNAPSHOTS
    )
    return (
        snapshots_df.groupBy("name", "propno")
        .count()
        .toDF("snapshot_name", "propno", "row_count")
    )


def snapshot_status(spark: SparkSession, target: str) -> DataFrame:
    """Return each snapshot's current version, row count, run time and the attempt that published it."""
    status_dfs = []
    for snapshot in SNAPSHOTS:
        table = PublishedTable(spark, target, snapshot.name)
        version, metadata = table.version(), table.notes()
        snapshot_df = table.read(version) if version else spark.range(0)
        status_dfs.append(
            snapshot_df.agg(
                F.lit(snapshot.name).alias("snapshot_name"),
                F.lit(version).alias("version"),
                F.count("*").alias("row_count"),
                F.lit(metadata.get("run_time")).cast("timestamp_ntz").alias("run_time"),
                F.lit(metadata.get("attempt")).cast("int").alias("attempt"),
            )
        )
    return union_by_name(status_dfs)


def _attempt_journal(spark: SparkSession, target: str) -> Journal:
    return Journal(
        spark.sparkContext,
        join_path(resolve_target_folder(spark, target), "refresh_attempts"),
    )


def _record_first_attempt(run: RefreshRun) -> dict:
    """Record the first attempt of ``run`` in the target's journal and return the entry."""
    journal = _attempt_journal(run.sources.spark, run.target)
    entry_number = journal.last_number() + 1
    journal.write(
        entry_number,
        {"run": entry_number, "attempt": 1, "run_time": run.run_time.isoformat()},
    )
    return journal.read(entry_number)


def _refresh_unfinished(
    run: RefreshRun, attempt: dict, audit: SnapshotAudit | None
) -> None:
    for snapshot in SNAPSHOTS:
        if run.table(snapshot).notes().get("run") != attempt["run"]:
            _refresh_snapshot(run, snapshot, attempt, audit)


def _refresh_snapshot(
    run: RefreshRun,
    snapshot: SnapshotSpec,
    attempt: dict,
    audit: SnapshotAudit | None = None,
) -> None:
    run.require_sources(snapshot)
    run.refresh(snapshot, notes=attempt, audit=audit and partial(audit, snapshot.name))
