"""Reports on document submissions: outstanding requirements and verification results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.loans.scans import scan_rows
from martwright.loans.sources import LoanSources
from martwright.operators.aggregates import (
    max_per_key,
    deduplicate_and_select,
    union_by_name,
)
from martwright.operators.joins import lookup_join, materialize_sized
from martwright.operators.sequences import running_totals
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import releases_scratch

DOCUMENT_STATUSES = ("RECEIVED", "PENDING", "DEFERRED", "WAIVED", "REJECTED")
CHECK_RESULTS = ("POSITIVE", "NEGATIVE", "REFER")

# Composite key of a proposal's required document, which can have multiple submissions.
REQUIREMENT = ["propno", "doc_req_srno"]


def latest_submissions(scans: DataFrame) -> DataFrame:
    """Return the latest submission date, ID and status per requirement (batch or streaming)."""
    valid_scans = scan_rows(scans).filter(
        "propno IS NOT NULL AND doc_req_srno IS NOT NULL"
    )
    return max_per_key(
        valid_scans, REQUIREMENT, ["doc_date", "notification_id", "doc_status"]
    )


@releases_scratch
def document_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ``document_status_history``, an SCD Type 2 status history per required document.

    Consecutive submissions with the same status form one period, valid until the next one starts.
    The last period is open-ended and marked current. Timestamp ties are broken by the highest
    submission ID, then the highest status. Statuses are compared with null-safe equality, and rows
    without a date are ignored.
    """
    scans = scan_rows(LoanSources(spark, source).transactions("document_scans"))
    event_key = [*REQUIREMENT, "doc_date"]
    valid_scans = scans.dropna(subset=event_key)
    statuses = max_per_key(valid_scans, event_key, ["notification_id", "doc_status"])

    lag_columns = {"before": F.struct("doc_date", "doc_status")}
    with_previous = running_totals(
        statuses, ["doc_date"], {}, REQUIREMENT, greatest_before=lag_columns
    )
    changes = with_previous.filter(
        "before IS NULL OR before.doc_status IS DISTINCT FROM doc_status"
    )
    # Emulate lead(): in descending date order, the next period is the earliest preceding row.
    lead_columns = {
        "next": F.expr(
            "struct(TIMESTAMP_NTZ'1970-01-01' - doc_date AS earliness, doc_date)"
        )
    }
    periods = running_totals(
        changes.select(*event_key, "doc_status"),
        [F.desc("doc_date")],
        {},
        REQUIREMENT,
        lead_columns,
    )
    return PublishedTable(spark, target, "document_status_history").publish(
        periods.selectExpr(
            *REQUIREMENT,
            "doc_status",
            "doc_date AS valid_from",
            "next.doc_date AS valid_to",
            "next IS NULL AS is_current",
        )
    )


def document_checklist(spark: SparkSession, source: str) -> DataFrame:
    """Count each proposal's required documents by their latest submission status."""
    scans = LoanSources(spark, source).transactions("document_scans")
    status = F.col("doc_status")
    status_counts = {
        value.lower(): F.count_if(status == value) for value in DOCUMENT_STATUSES
    }
    total_count = F.count("*")
    return (
        latest_submissions(scans)
        .groupBy("propno")
        .agg(
            total_count.alias("requirements"),
            *(count.alias(name) for name, count in status_counts.items()),
            (total_count - sum(status_counts.values())).alias("other_status"),
            (total_count == status_counts["received"] + status_counts["waived"]).alias(
                "is_complete"
            ),
        )
    )


def scan_latest_remark(spark: SparkSession, source: str) -> DataFrame:
    """Return the remark count and latest remark per submission with a negative verification."""
    sources = LoanSources(spark, source)
    submission_key = ["propno", "i_notification_id"]
    negative_keys = materialize_sized(
        sources.transactions("document_scans")
        .filter("sz_verfiy_results = 'NEGATIVE' OR sz_pst_verfiy_results = 'NEGATIVE'")
        .select(*submission_key)
        .dropna()
        .distinct()
    )
    # Remark text is large, so filter to the relevant submissions before aggregating.
    all_remarks = sources.transactions("document_remarks")
    remarks = lookup_join(all_remarks, negative_keys, submission_key, "left_semi")
    remark = F.expr(
        "struct(i_srno AS srno, sz_rcudec AS decision, sz_doc_remarks AS doc_remarks)"
    )
    return (
        union_by_name(
            [
                negative_keys.rows,
                remarks.distinct().select(*submission_key, remark.alias("remark")),
            ]
        )
        .groupBy(*submission_key)
        .agg(F.count("remark").alias("remarks"), F.max("remark").alias("last"))
        .selectExpr(
            "propno", "i_notification_id AS notification_id", "remarks", "last.*"
        )
    )


def verification_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Report how often positive results are overturned post-sanction, by document and stage."""
    initial_result = F.col("verfiy_results")
    post_result = F.col("pst_verfiy_results")
    rechecked_count = F.count_if(
        (initial_result == "POSITIVE") & post_result.isin(*CHECK_RESULTS)
    )
    overturned_count = F.count_if(
        (initial_result == "POSITIVE") & (post_result == "NEGATIVE")
    )
    scans = scan_rows(LoanSources(spark, source).transactions("document_scans"))
    columns = ["doc_code", "current_stage_code", "verfiy_results", "pst_verfiy_results"]
    return (
        deduplicate_and_select(scans, *columns)
        .groupBy("doc_code", F.col("current_stage_code").alias("stage_code"))
        .agg(
            F.count("*").alias("submissions"),
            F.count_if(initial_result.isin(*CHECK_RESULTS)).alias("checked"),
            F.count_if(initial_result == "NEGATIVE").alias("negative"),
            rechecked_count.alias("rechecked"),
            overturned_count.alias("overturned"),
            F.try_divide(overturned_count, rechecked_count).alias("overturn_rate"),
        )
    )
