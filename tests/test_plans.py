"""Tests for multi-model pipelines: failure handling, restarts and backfills."""

from datetime import datetime
from graphlib import CycleError
from threading import Barrier

import pyarrow.parquet as pq
import pytest

from martwright.loans import prospects
from martwright.loans.scans import document_scan_refresh
from martwright.loans.snapshots import RefreshRun
from martwright.plain_sql import load_sql
from martwright.plans.backfill import FIRST_HALF_OF_2024, deferral_monthly_backfill
from martwright.plans.builds import Model, build_models
from martwright.plans.nightly import (
    import_prior_snapshots,
    resume_refresh,
    run_nightly_refresh,
    snapshot_status,
    start_refresh,
)
from martwright.plans.warehouse import run_all_models
from martwright.sources.published import PublishedTable
from martwright.sources.tables import MissingColumnsError
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, assert_rows, to_multiset

UNINTERRUPTED_REFRESH_JOBS = {
    "remark": "document_remarks_refresh",
    "scan": "document_scan_refresh",
    "deferral": "deferral_refresh",
    "deviation": "deviation_refresh",
    "referee": "customer_reference_refresh",
}


@pytest.mark.parametrize("threads", [1, 4])
def test_failure_skips_only_downstream_models(spark, threads):
    models = [
        Model("sum", "table", lambda a, b: a + b, ("one", "two")),
        Model("further", "table", lambda x: x, ("after_broken",)),
        Model("after_broken", "table", lambda a, b: a + b, ("one", "broken")),
        Model("two", "view", lambda a: 2 * a, ("one",)),
        Model("broken", "view", lambda: 1 / 0),
        Model("one", "seed", lambda: 1),
    ]
    build = build_models(spark, models, threads)
    assert build.published == {"one": 1, "two": 2, "sum": 3}
    assert (set(build.failed), build.skipped) == (
        {"broken"},
        {"after_broken", "further"},
    )


def test_rejects_cyclic_model_dependencies(spark):
    with pytest.raises(CycleError):
        build_models(
            spark, [Model("a", "view", id, ("b",)), Model("b", "view", id, ("a",))]
        )


def test_missing_source_column_fails_only_dependent_models(spark, make_source, target):
    source = make_source(**generate_edge_case_tables(seed=1))
    run_all_models(spark, source, target)
    customers = to_multiset(PublishedTable(spark, target, "customers").read())
    for table, column in (
        ("raw_customers", "last_name"),
        ("address_details", "sz_city"),
    ):
        path = f"{source}/{table}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(column), path)

    with pytest.raises(ExceptionGroup, match=r"skipped: \['customers'\]") as exc_info:
        run_all_models(spark, source, target)

    assert [type(error) for error in exc_info.value.exceptions] == [
        MissingColumnsError
    ] * 2
    for name in ("customers", "orders", *UNINTERRUPTED_REFRESH_JOBS):
        is_unchanged = name in ("customers", "referee")
        assert PublishedTable(spark, target, name).version() == (
            1 if is_unchanged else 2
        )
    assert to_multiset(PublishedTable(spark, target, "customers").read()) == customers


def test_resumed_refresh_matches_uninterrupted_run(spark, awkward, target):
    def interrupt_at_deferral(name, _written_df):
        if name == "deferral":
            raise InterruptedError

    import_prior_snapshots(spark, awkward, target)
    deferrals = PublishedTable(spark, target, "deferral")
    before = to_multiset(deferrals.read())
    with pytest.raises(InterruptedError):
        start_refresh(
            spark, awkward, target, datetime(2024, 6, 15, 10), interrupt_at_deferral
        )
    assert to_multiset(deferrals.read()) == before

    for _ in range(2):
        resume_refresh(spark.newSession(), awkward, target)
    expected = [
        (name, 2, 1 if name in ("remark", "scan") else 2)
        for name in UNINTERRUPTED_REFRESH_JOBS
    ]
    assert_rows(
        snapshot_status(spark, target), expected, "snapshot_name", "version", "attempt"
    )
    for name, query_name in UNINTERRUPTED_REFRESH_JOBS.items():
        snapshot_df = PublishedTable(spark, target, name).read()
        assert_matches_sql(snapshot_df, awkward, load_sql(query_name))


def test_resume_fails_without_previous_run(spark, awkward, target):
    with pytest.raises(FileNotFoundError):
        resume_refresh(spark, awkward, target)


def test_backfill_resumes_after_last_published_run(spark, awkward, target):
    deferral_monthly_backfill(spark, awkward, target, FIRST_HALF_OF_2024[:2])
    backfilled_df = deferral_monthly_backfill(spark, awkward, target)
    assert PublishedTable(spark, target, "deferral").version() == 6
    assert_matches_sql(backfilled_df, awkward, load_sql("deferral_monthly_backfill"))


def test_backfill_processes_missed_run_out_of_order(spark, make_source, target):
    march = FIRST_HALF_OF_2024[2]
    june = FIRST_HALF_OF_2024[5]
    source = make_source(
        proposal_feeds=[("enquiry", "P", march)], hold_payments=[("P", 1)]
    )
    assert deferral_monthly_backfill(spark, source, target, [june]).isEmpty()
    assert_rows(
        deferral_monthly_backfill(spark, source, target, [march, june]),
        [("P",)],
        "propno",
    )
    assert PublishedTable(spark, target, "deferral").version() == 2


def test_nightly_refresh_warns_about_deleted_proposals(
    spark, make_source, target, caplog
):
    feed_rows = [("list", "P"), ("list", "Q")]
    source_v1 = make_source(
        proposal_feeds=feed_rows, document_scans=[("P", 1), ("P", 2), ("Q", 3)]
    )
    source_v2 = make_source(proposal_feeds=feed_rows[:1])
    document_scan_refresh(spark, source_v1, target)
    report_df = run_nightly_refresh(spark, source_v2, target, datetime(2024, 7, 2))
    other_rows = [
        (name, 0, 0, 0, 0, 0) for name in UNINTERRUPTED_REFRESH_JOBS if name != "scan"
    ]
    assert_rows(report_df, [("scan", 3, 1, 1, 2, 1), *other_rows])
    assert_rows(
        PublishedTable(spark, target, "erased_proposals").read(), [("scan", "P", 2)]
    )
    assert "erases listed proposals" in caplog.text


def test_nightly_refresh_reuses_prospects_and_runs_in_parallel(
    spark, awkward, target, monkeypatch
):
    calls = []
    start_barrier = Barrier(len(UNINTERRUPTED_REFRESH_JOBS), timeout=120)
    count_not_in = prospects.count_not_in
    refresh = RefreshRun.refresh

    def refresh_with_deferral_failure(run, snapshot, **options):
        start_barrier.wait()
        if snapshot.name == "deferral":
            raise InterruptedError
        return refresh(run, snapshot, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            prospects, "count_not_in", lambda *a: calls.append(a) or count_not_in(*a)
        )
        patch.setattr(RefreshRun, "refresh", refresh_with_deferral_failure)
        run_nightly_refresh(spark, awkward, target, datetime(2024, 6, 15, 10))
    assert len(calls) == len(prospects.FLOWS)

    resume_refresh(spark, awkward, target)
    expected = [
        (name, 1, 2 if name == "deferral" else 1) for name in UNINTERRUPTED_REFRESH_JOBS
    ]
    assert_rows(
        snapshot_status(spark, target), expected, "snapshot_name", "version", "attempt"
    )
    for name, query_name in UNINTERRUPTED_REFRESH_JOBS.items():
        snapshot_df = PublishedTable(spark, target, name).read()
        assert_matches_sql(snapshot_df, awkward, load_sql(query_name))
