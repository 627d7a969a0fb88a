"""Backfill missed refreshes, publishing one version per missed run."""

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import as_utc
from martwright.loans.deferrals import DEFERRALS
from martwright.loans.snapshots import RefreshRun, SnapshotSpec
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import target_or_scratch

log = logging.getLogger(__name__)

FIRST_HALF_OF_2024 = tuple(datetime(2024, month, 15, 10) for month in range(1, 7))


def backfill(
    spark: SparkSession,
    source: str,
    target: str,
    snapshot: SnapshotSpec,
    run_times: Iterable[datetime],
) -> DataFrame:
    """Refresh ``snapshot`` once per run time, each run building on the last published version.

    Only run times already recorded in a table version are skipped, so an interrupted backfill
    resumes where it stopped. A missed run is backfilled even if later runs are already published,
    because no other run covers that month's prospects.
    """
    table = PublishedTable(spark, target, snapshot.name)
    published = {
        table.notes(version).get("run_time")
        for version in range(1, table.version() + 1)
    }
    for run_time in sorted(set(map(as_utc, run_times))):
        if run_time.isoformat() in published:
            log.info("the %s run of %s is published already", snapshot.name, run_time)
        else:
            RefreshRun(spark, source, target, run_time).refresh(snapshot)
    return table.read()


def deferral_monthly_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_times: Iterable[datetime] = FIRST_HALF_OF_2024,
) -> DataFrame:
    """Backfill the monthly deferral refreshes, each with its own month's prospects."""
    return backfill(
        spark, source, target_or_scratch(spark, target), DEFERRALS, run_times
    )
