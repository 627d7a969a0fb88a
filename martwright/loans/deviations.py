"""Deviation snapshot: credit policy exceptions enriched with reasons and approvers."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.functions.text import (
    decode,
    integer_or_null,
    integer_parse_error,
    or_empty,
)
from martwright.loans.masters import (
    best_match,
    get_code_list,
    description_of_type,
    every_match,
    join_master_lookup,
)
from martwright.loans.prospects import LIST_STAGE
from martwright.loans.snapshots import RefreshRun, SnapshotSpec
from martwright.loans.sources import DEFAULT_RUN_TIME, LoanSources
from martwright.operators.joins import lookup_join
from martwright.operators.refresh import filter_by_keys
from martwright.sources.published import PublishedTable

# Output labels for the decision flag, and the user recorded on loaded rows.
DECISIONS = {"Y": "Authorized", "N": "Unauthorized/Rejected"}
LOADED_BY = "ADMIN"

_OUTPUT_COLUMN_NAMES = {
    "i_deviation_srno": "activity_id",
    "sz_user_deviation_code": "deviation_code",
    "sz_reason_code": "reason_code",
    "c_mitigant_met_status": "mitigant_status",
    "sz_remarks_auth": "app_remarks",
}


class InvalidSeverityError(ValueError):
    """Raised when a strict refresh finds a severity that cannot be parsed as an integer."""


def approver() -> Column:
    """Return the approver's user ID, falling back to the user who raised the deviation."""
    return F.coalesce("sz_approval_userid", "sz_userid")


def has_unreadable_severity() -> Column:
    """Return whether the severity is present but is not a valid 32-bit integer."""
    return integer_parse_error("sz_severity").isNotNull()


def deviation_rows(
    deviations: DataFrame,
    sources: LoanSources,
    run_time: datetime,
    match: Callable[..., DataFrame] = every_match,
) -> DataFrame:
    """Transform deviations, tagged with their refresh ``stage``, into snapshot rows.

    For prospects, the flag holds the decision, and the approver's ID and designation are null.
    ``match`` builds the lookup tables and controls whether duplicate codes cause join fan-out.
    """
    is_listed = F.col("stage") == LIST_STAGE
    severity = integer_or_null("sz_severity")
    decision = F.col("c_user_specified_yn")
    df = deviations.withColumnsRenamed(_OUTPUT_COLUMN_NAMES).withColumns(
        {
            "slno": severity,
            "deviation_level": severity,
            "deviation_flag": F.when(is_listed, F.col("c_status")).otherwise(decision),
            "deviation_status": decode(decision, DECISIONS),
            "approval_userid": F.when(is_listed, approver()),
            "update_by": F.lit(LOADED_BY),
            "updated_on": timestamp_literal(run_time),
        }
    )
    description = F.col("description")
    reason_columns = {
        "reason": description_of_type("DEV_REJ_REASON"),
        "appr_reason": description_of_type("DEV_APP_REASON"),
    }
    masters = sources.masters
    for list_name, join_key, values in (
        ("deviation", "deviation_code", {"deviation": description}),
        ("user", "sz_approval_userid", {"apporved_by": description}),
        ("employee", "approval_userid", {"designation": description}),
        ("reason", "reason_code", reason_columns),
    ):
        df = join_master_lookup(
            df,
            masters,
            match(get_code_list(masters.rows, list_name), join_key, **values),
            join_key,
        )
    return df.withColumn(
        "approval_designation", F.when(is_listed, or_empty("designation"))
    )


DEVIATIONS = SnapshotSpec(
    name="deviation",
    source_table="deviations",
    build=deviation_rows,
    flow="standard",
    lookup_tables=("masters",),
    counted={"unreadable_severities": has_unreadable_severity},
)
DEDUPLICATED_DEVIATIONS = replace(
    DEVIATIONS, build=partial(deviation_rows, match=best_match)
)


def deviation_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    multiply: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Rebuild deviations for listed proposals and prospects, carry the rest forward and publish.

    Invalid severities are published as null. Their count is logged and stored in the version
    metadata as ``unreadable_severities``. If ``strict`` is true, they fail the refresh instead.
    If ``multiply`` is false, lookups are deduplicated as in ``deviation_full_rebuild``.
    """
    run = RefreshRun(spark, source, target, run_time)
    if strict:
        invalid_rows = run.sources.transactions("deviations").filter(
            has_unreadable_severity()
        )
        first_invalid = filter_by_keys(
            invalid_rows, run.keys(DEVIATIONS), "propno"
        ).first()
        if first_invalid:
            raise InvalidSeverityError(
                f"{first_invalid.propno} has severity {first_invalid.sz_severity!r}"
            )
    return run.refresh(DEVIATIONS if multiply else DEDUPLICATED_DEVIATIONS).read()


def deviation_full_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild and publish the full snapshot, with approval and rejection reasons on one row."""
    return RefreshRun(spark, source, target, run_time).rebuild(DEDUPLICATED_DEVIATIONS)


def deviation_severity_quarantine(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Validate severities and publish ``deviations_accepted`` and ``deviations_quarantine``.

    Return the quarantined rows and their parse errors, flagging any that block a strict refresh.
    """
    run = RefreshRun(spark, source, target, run_time)
    validated = run.sources.table("deviations").withColumn(
        "problem", integer_parse_error("sz_severity")
    )
    accepted = validated.filter("problem IS NULL").drop("problem")
    PublishedTable(spark, run.target, "deviations_accepted").publish(accepted)
    quarantined = PublishedTable(spark, run.target, "deviations_quarantine").publish(
        validated.filter("problem IS NOT NULL")
    )
    report = quarantined.selectExpr(
        "sz_application_no AS propno",
        "i_deviation_srno AS activity_id",
        "sz_severity AS severity",
        "problem",
    )
    return lookup_join(report, run.keys(DEVIATIONS), ["propno"], "left").select(
        *report.columns, F.isnotnull("stage").alias("blocks_refresh")
    )
