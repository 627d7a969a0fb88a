"""Pre-refresh audits that report what a refresh would replace, delete, duplicate or fail on."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.loans.deviations import approver
from martwright.loans.document_reports import DOCUMENT_STATUSES
from martwright.loans.masters import get_code_list
from martwright.loans.models import SNAPSHOTS
from martwright.loans.prospects import FLOWS, LIST_STAGE
from martwright.loans.snapshots import RefreshRun, SnapshotSpec
from martwright.loans.sources import DEFAULT_RUN_TIME, PROPOSAL_COLUMNS, LoanSources
from martwright.operators.aggregates import (
    aggregate_to_rows,
    union_by_name,
    sum_or_zero,
)
from martwright.operators.joins import lookup_join_with_counts
from martwright.operators.sketches import frequent_values
from martwright.quality.columns import column_profile
from martwright.quality.data_tests import DataTest, DataTestRun, run_tests
from martwright.sources.tables import Source

# A proposal with this fraction of a source's rows is a hot key that dominates its snapshot refresh.
HOT_KEY_SHARE = 0.01

# Per transaction table: the unique key within a proposal, a code column, and that column's
# accepted values.
_SOURCE_RULES = {
    "document_remarks": (
        "i_notification_id, i_srno",
        "sz_rcudec",
        ("OK", "NG", "RF", "FR"),
    ),
    "document_scans": ("i_notification_id", "sz_doc_status", DOCUMENT_STATUSES),
    "hold_payments": ("isrno", "creleasedyn", ("Y", "N")),
    "deviations": ("i_deviation_srno", "c_user_specified_yn", ("Y", "N")),
    "bureau_references": (
        "sz_ref_type, i_srl_no",
        "sz_ref_type",
        ("PERSONAL", "FAMILY", "TRADE", "OFFICE"),
    ),
}

SOURCE_TESTS = [
    test
    for table, (key, code_column, accepted_values) in _SOURCE_RULES.items()
    for test in (
        DataTest(table, f"propno, {key}", "unique"),
        DataTest(table, "propno", "not_null"),
        DataTest(table, code_column, "accepted_values", {"values": accepted_values}),
        DataTest(
            table, "propno", "relationships", {"to": "enquiries", "field": "propno"}
        ),
    )
]


def run_source_tests(spark: SparkSession, source: str) -> DataTestRun:
    """Run all four data test types on each of the five transaction tables."""
    sources = LoanSources(spark, source)
    models = {table: sources.transactions(table) for table in _SOURCE_RULES}
    models["enquiries"] = sources.feed(*(enquiries for enquiries, _ in FLOWS.values()))
    return run_tests(spark, SOURCE_TESTS, models)


def loan_source_test_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the failure count for each transaction table and data test type."""
    report = run_source_tests(spark, source).report
    return report.selectExpr("model AS source_table", "test", "failures", "passed")


def carry_forward_counts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    run: RefreshRun | None = None,
) -> DataFrame:
    """Dry-run a refresh, counting rows replaced by each stage or carried forward, per snapshot.

    Like the refresh, this reads a snapshot from ``target`` once it has been published there. Pass a
    ``run`` created with the same arguments to reuse its key lists.
    """
    run = run or RefreshRun(spark, source, target, run_time)
    flow_dfs = []
    for flow in (None, *FLOWS):
        snapshot_keys = union_by_name(
            _tag_proposals_with_snapshot(run.current(s), s)
            for s in SNAPSHOTS
            if s.flow == flow
        )
        flow_dfs.append(
            lookup_join_with_counts(
                snapshot_keys, run.keys_of_flow(flow), ["propno"], "left"
            )
        )
    grouped = union_by_name(flow_dfs).groupBy(
        "snapshot", "stage", F.isnull("propno").alias("null_key")
    )

    stage, report_rows = F.col("stage"), []
    for index, snapshot in enumerate(SNAPSHOTS):
        row_count = F.when(F.col("snapshot") == index, F.col("rows"))
        report_rows.append(
            {
                "snapshot_name": F.lit(snapshot.name),
                "prior_rows": sum_or_zero(row_count),
                "prospect_rows": sum_or_zero(F.when(stage > LIST_STAGE, row_count)),
                "listed_rows": sum_or_zero(F.when(stage == LIST_STAGE, row_count)),
                "carried_rows": sum_or_zero(F.when(stage.isNull(), row_count)),
                "null_key_rows": sum_or_zero(F.when(F.col("null_key"), row_count)),
            }
        )
    return aggregate_to_rows(grouped.agg(F.sum("count").alias("rows")), report_rows)


def vanishing_proposals(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    run: RefreshRun | None = None,
) -> DataFrame:
    """Find listed proposals that a refresh would delete because the snapshot's source lacks them.

    Like the refresh, this reads a snapshot from ``target`` once it has been published there. Pass a
    ``run`` created with the same arguments to reuse its key list.
    """
    run = run or RefreshRun(spark, source, target, DEFAULT_RUN_TIME)
    snapshot_keys = union_by_name(
        _tag_proposals_with_snapshot(run.current(s), s) for s in SNAPSHOTS
    )
    source_keys = union_by_name(
        _tag_proposals_with_snapshot(run.sources.transactions(s.source_table), s)
        for s in SNAPSHOTS
    )
    all_keys = union_by_name(
        [snapshot_keys, source_keys.withColumn("in_source", F.lit(True))]
    )
    snapshot_name = F.lit([snapshot.name for snapshot in SNAPSHOTS])[F.col("snapshot")]
    return (
        lookup_join_with_counts(all_keys, run.keys_of_flow(None), ["propno"], "inner")
        .groupBy("snapshot", "propno")
        .agg(F.sum("count").alias("lost_rows"), F.count("in_source").alias("saved_by"))
        .filter("saved_by = 0")
        .select(snapshot_name.alias("snapshot_name"), "propno", "lost_rows")
    )


def lookup_match_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that are unmatched or fan out in each lookup join used by the refreshes.

    The joins are not executed: their cardinality is derived from per-key row counts on each side.
    """
    sources = LoanSources(spark, source)
    masters = sources.table("masters")
    code = F.col("code")
    address = F.col("i_address_sr_no")
    source_key_dfs = [
        _lookup_keys(sources.table("hold_payments"), hold_reason=F.col("szreasoncode")),
        _lookup_keys(
            sources.table("deviations"),
            deviation_reason=F.col("sz_reason_code"),
            deviation_code=F.col("sz_user_deviation_code"),
            approver_name=F.col("sz_approval_userid"),
            approver_designation=approver(),
        ),
        _lookup_keys(sources.table("bureau_references"), reference_address=address),
    ]
    lookups = {
        "hold_reason": (get_code_list(masters, "reason"), code),
        "deviation_reason": (get_code_list(masters, "reason"), code),
        "deviation_code": (get_code_list(masters, "deviation"), code),
        "approver_name": (get_code_list(masters, "user"), code),
        "approver_designation": (get_code_list(masters, "employee"), code),
        "reference_address": (sources.table("address_details"), address),
    }
    lookup_key_df = union_by_name(
        _lookup_keys(df, **{name: key}) for name, (df, key) in lookups.items()
    )
    key_counts = (
        union_by_name(
            [
                union_by_name(source_key_dfs).withColumn("asks", F.lit(True)),
                lookup_key_df,
                _lookup_names(spark, lookups),
            ]
        )
        .groupBy("lookup_name", "key")
        .agg(
            F.count("asks").alias("asked"),
            F.count_if(F.isnull("asks") & F.isnotnull("key")).alias("matches"),
        )
    )
    row_count = F.col("asked")
    matches = F.col("matches")
    return key_counts.groupBy("lookup_name").agg(
        sum_or_zero(row_count).alias("source_rows"),
        sum_or_zero(F.when(F.isnull("key"), row_count)).alias("null_key_rows"),
        sum_or_zero(F.when(F.isnotnull("key") & (matches == 0), row_count)).alias(
            "unmatched_rows"
        ),
        sum_or_zero(F.when(matches > 1, row_count)).alias("multiplied_rows"),
        sum_or_zero(row_count * F.greatest(matches, F.lit(1))).alias("joined_rows"),
    )


def approx_heavy_proposals(spark: SparkSession, source: str) -> DataFrame:
    """Return proposals with at least 1% of a transaction table's rows, with estimated counts."""
    sources = LoanSources(spark, source)
    return union_by_name(
        frequent_values(sources.transactions(table), "propno", HOT_KEY_SHARE).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table in PROPOSAL_COLUMNS
    )


def approx_scan_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile null and approximate distinct counts in document scans, to choose keys and tests."""
    return column_profile(LoanSources(spark, source).table("document_scans"))


def _tag_proposals_with_snapshot(rows: DataFrame, snapshot: SnapshotSpec) -> DataFrame:
    """Select each row's ``propno``, tagged with the index of ``snapshot`` in ``SNAPSHOTS``."""
    return rows.select(F.lit(SNAPSHOTS.index(snapshot)).alias("snapshot"), "propno")


def _lookup_keys(rows: DataFrame, **join_keys: Column) -> DataFrame:
    """Unpivot the join keys into (``lookup_name``, ``key``) rows, casting each key to string."""
    stack_args = [
        expr
        for name, key in join_keys.items()
        for expr in (F.lit(name), key.cast("string"))
    ]
    return rows.select(
        F.stack(F.lit(len(join_keys)), *stack_args).alias("lookup_name", "key")
    )


def _lookup_names(spark: SparkSession, lookups: Iterable[str]) -> DataFrame:
    """Return one row per lookup, so lookups with no data still appear in the report."""
    return spark.range(1).select(F.explode(F.lit(list(lookups))).alias("lookup_name"))
