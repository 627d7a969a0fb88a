"""Document remarks snapshot: notes on submissions, cast and truncated to the output schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import truncate_to_width
from martwright.loans.snapshots import RefreshRun, SnapshotSpec, get_affected_keys
from martwright.loans.sources import DEFAULT_RUN_TIME, LoanSources
from martwright.operators.aggregates import aggregate_to_rows, sum_or_zero
from martwright.operators.refresh import carry_forward, diff_rows, filter_by_keys
from martwright.sources.published import PublishedTable

PROPNO_WIDTH = 80

# Maps the remaining source text columns to (output name, maximum width in code points).
TEXT_COLUMNS = {
    "sz_reasoncode": ("reasoncode", 80),
    "sz_doc_remarks": ("doc_remarks", 8000),
    "sz_rcudec": ("decision", 2),
    "sz_userid": ("userid", 60),
    "sz_activity_code": ("activity_code", 80),
    "sz_reason_type": ("reason_type", 80),
}


def remark_rows(remarks: DataFrame) -> DataFrame:
    """Convert source remarks to the snapshot schema."""
    return remarks.select(
        truncate_to_width("propno", PROPNO_WIDTH).alias("propno"),
        F.col("i_notification_id").cast("decimal(38,6)").alias("notifaction_id"),
        *(
            truncate_to_width(column, width).alias(name)
            for column, (name, width) in TEXT_COLUMNS.items()
        ),
        F.col("i_srno").cast("decimal(38,6)").alias("srno"),
    )


REMARKS = SnapshotSpec(
    name="remark",
    source_table="document_remarks",
    build=lambda remarks, _sources, _run_time: remark_rows(remarks),
    key_width=PROPNO_WIDTH,
)


def document_remarks_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild remarks for listed proposals, carry the rest forward and publish."""
    return RefreshRun(spark, source, target, run_time).refresh(REMARKS).read()


def remarks_refresh_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ``remark_changes``: the rows that the next refresh inserts and deletes.

    Downstream consumers can apply these changes instead of doing a full reload. Only refreshed
    proposals can change, so the rest of the snapshot is not compared.
    """
    run = RefreshRun(spark, source, target, DEFAULT_RUN_TIME)
    keys = run.keys(REMARKS)
    old = filter_by_keys(
        run.current(REMARKS), get_affected_keys(REMARKS, keys), "propno"
    )
    new = carry_forward(old, keys, "propno").unionByName(run.fresh(REMARKS, keys))
    return PublishedTable(spark, run.target, "remark_changes").publish(
        diff_rows(old, new)
    )


def remark_truncation_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report how much data each remark text column loses when truncated to its output width."""
    widths = {"sz_application_no": PROPNO_WIDTH}
    widths.update((column, width) for column, (_, width) in TEXT_COLUMNS.items())
    remarks = LoanSources(spark, source).table("document_remarks")
    lengths = remarks.select(*(F.length(column).alias(column) for column in widths))
    column_metrics = []
    for column, width in widths.items():
        excess_length = F.when(F.col(column) > width, F.col(column) - width)
        column_metrics.append(
            {
                "column_name": F.lit(column),
                "width": F.lit(width),
                "filled_rows": F.count(column),
                "cut_rows": F.count(excess_length),
                "lost_characters": sum_or_zero(excess_length),
                "max_length": F.max(column),
            }
        )
    return aggregate_to_rows(lengths, column_metrics)
