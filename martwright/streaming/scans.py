"""Streaming jobs that update document scan tables without waiting for the nightly run."""

from pyspark.sql import DataFrame, SparkSession

from martwright.loans.document_reports import REQUIREMENT, latest_submissions
from martwright.loans.scans import SCANS
from martwright.loans.snapshots import RefreshRun
from martwright.loans.sources import DEFAULT_RUN_TIME, PROPOSAL_COLUMNS
from martwright.operators.joins import materialize_sized
from martwright.sources.published import PublishedTable
from martwright.streaming.deliveries import (
    MicroBatch,
    Deliveries,
    process_available_batches,
    upsert_groups,
)

# Key lists up to this size are also pushed down as a filter so the source scan can skip row groups.
_MAX_PUSHED_KEY_BYTES = 16 << 10


def refresh_listed_scans(
    spark: SparkSession, source: str, feeds: Deliveries, target: str
) -> DataFrame:
    """Refresh proposals in the scan snapshot as they arrive on the ``list`` feed."""
    run = RefreshRun(spark, source, target, DEFAULT_RUN_TIME)
    table = run.adopt(SCANS)

    def process_batch(batch: MicroBatch) -> None:
        keys = materialize_sized(batch.rows.distinct())
        if batch.is_new_to(table) and not keys.is_empty:
            updates = run.fresh(SCANS, keys)
            if keys.max_bytes <= _MAX_PUSHED_KEY_BYTES:
                updates = updates.filter(
                    updates.propno.isin([key.propno for key in keys.rows.collect()])
                )
            table.replace_keys(keys, updates, batch.notes)

    list_feed = feeds.read(spark, "proposal_feeds").filter(
        "feed = 'list' AND propno IS NOT NULL"
    )
    process_available_batches(
        list_feed.select("propno"), "listed_scans", table, process_batch
    )
    return table.read()


def maintain_document_state(
    spark: SparkSession, scans: Deliveries, target: str
) -> DataFrame:
    """Upsert each requirement's latest submission into ``document_state``, in any arrival order."""
    stream = scans.read(spark, "document_scans")
    latest = latest_submissions(
        stream.withColumnRenamed(PROPOSAL_COLUMNS["document_scans"], "propno")
    )
    table = PublishedTable(spark, target, "document_state")
    return upsert_groups(latest, "document_state", table, REQUIREMENT)
