"""Deferral snapshot: amounts withheld from a payout, with the hold reason and pending document."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.loans.masters import (
    best_match,
    get_code_list,
    description_of_type,
    every_match,
    join_master_lookup,
)
from martwright.loans.snapshots import RefreshRun, SnapshotSpec
from martwright.loans.sources import DEFAULT_RUN_TIME, LoanSources

# Code list filter values that identify hold reasons and pending documents.
HOLD_REASON_TYPE = "HP"
HOLD_DOCUMENT_SYSTEM = "001"
HOLD_DOCUMENT_CONDITION = "HOLDPAYMENTDOCUMENT"

_OUTPUT_COLUMN_NAMES = {
    "isrno": "sl_no",
    "iholdpercent": "hold_percent",
    "fholdamount": "hold_amount",
    "creleasedyn": "hold_release_status",
    "dtreleased": "hold_released_date",
}


def deferral_rows(
    holds: DataFrame, sources: LoanSources, run_time: datetime
) -> DataFrame:
    """Build deferral rows, preserving two legacy quirks of the nightly refresh.

    A reason code that also exists under another type fans out to a second row with a null reason.
    Documents are not joined on their code: a hold whose document code equals its proposal number
    matches the entire condition list, and any other hold matches nothing.
    """
    masters = sources.masters
    reasons = every_match(
        get_code_list(masters.rows, "reason"),
        "szreasoncode",
        hold_reason=description_of_type(HOLD_REASON_TYPE),
    )
    documents = get_code_list(masters.rows, "condition").select(
        F.col("master").alias("whole_list"), _document_name().alias("document_name")
    )
    join_key = F.when(F.col("szdoccode") == F.col("propno"), "condition")
    holds = join_master_lookup(
        holds.withColumn("whole_list", join_key), masters, reasons, "szreasoncode"
    )
    return _to_output_schema(
        join_master_lookup(holds, masters, documents.distinct(), "whole_list"), run_time
    )


def single_deferral_rows(
    holds: DataFrame, sources: LoanSources, run_time: datetime
) -> DataFrame:
    """Build one row per hold, looking up its reason by type and its document by code."""
    masters = sources.masters
    conditions = get_code_list(masters.rows, "condition")
    documents = best_match(conditions, "szdoccode", document_name=_document_name())
    holds = join_master_lookup(
        holds, masters, hold_reasons(masters.rows), "szreasoncode"
    )
    return _to_output_schema(
        join_master_lookup(holds, masters, documents, "szdoccode"), run_time
    )


DEFERRALS = SnapshotSpec(
    name="deferral",
    source_table="hold_payments",
    build=deferral_rows,
    flow="standard",
    lookup_tables=("masters",),
)
DEDUPLICATED_DEFERRALS = replace(DEFERRALS, build=single_deferral_rows)


def deferral_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    multiply: bool = True,
) -> DataFrame:
    """Rebuild holds for listed proposals and prospects, carry the rest forward, and publish.

    If ``multiply`` is False, rebuilt rows use the deduplicated lookups of
    ``deferral_full_rebuild``.
    """
    snapshot = DEFERRALS if multiply else DEDUPLICATED_DEFERRALS
    return RefreshRun(spark, source, target, run_time).refresh(snapshot).read()


def deferral_full_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild and publish the snapshot for all proposals, using code lookups with no fan-out."""
    return RefreshRun(spark, source, target, run_time).rebuild(DEDUPLICATED_DEFERRALS)


def hold_reasons(masters: DataFrame) -> DataFrame:
    """Return a lookup table with one ``hold_reason`` per ``szreasoncode``."""
    reasons = get_code_list(masters, "reason")
    return best_match(
        reasons, "szreasoncode", hold_reason=description_of_type(HOLD_REASON_TYPE)
    )


def _document_name() -> Column:
    is_hold_system = F.col("system_name") == HOLD_DOCUMENT_SYSTEM
    return F.when(is_hold_system, description_of_type(HOLD_DOCUMENT_CONDITION))


def _to_output_schema(holds: DataFrame, run_time: datetime) -> DataFrame:
    return holds.withColumnsRenamed(_OUTPUT_COLUMN_NAMES).withColumn(
        "update_on", timestamp_literal(run_time)
    )
