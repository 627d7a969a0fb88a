"""Tests for snapshot refresh rules on small datasets. All people and places are fictional."""

import re
from datetime import datetime

import pytest

from martwright.loans.deferrals import deferral_full_rebuild, deferral_refresh
from martwright.loans.deviations import (
    InvalidSeverityError,
    deviation_refresh,
    deviation_severity_quarantine,
)
from martwright.loans.models import SNAPSHOTS
from martwright.loans.referees import customer_reference_refresh, referee_full_rebuild
from martwright.loans.remarks import document_remarks_refresh, remarks_refresh_changes
from martwright.loans.scans import (
    document_scan_refresh,
    scan_snapshot_upsert,
    stale_scan_proposals,
    stale_scan_repair,
)
from martwright.loans.snapshots import RefreshRun
from martwright.loans.sources import DEFAULT_RUN_TIME, PROPOSAL_COLUMNS, LoanSources
from martwright.plain_sql import load_sql
from martwright.sources.published import BUCKET_SETTING, PublishedTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    to_multiset,
    final_plan,
    settings,
)

EARLIER = datetime(2024, 1, 1)
END_OF_JUNE = datetime(2024, 6, 30, 23, 59, 59)


def list_feed_rows(*propnos):
    return [("list", propno) for propno in propnos]


def prior_snapshot_row(snapshot_name, propno, **fields):
    return {"snapshot_name": snapshot_name, "propno": propno, snapshot_name: fields}


def test_refresh_rebuilds_selected_proposals_and_carries_forward_others(
    spark, make_source
):
    proposals = [
        "listed",
        "emptied",
        "prospect",
        "sourced",
        "last month",
        "other",
        None,
    ]
    source = make_source(
        proposal_feeds=[
            *list_feed_rows("listed", "listed", "emptied", "OTHER", None),
            ("enquiry", "prospect", END_OF_JUNE),
            ("enquiry", "sourced", END_OF_JUNE),
            ("enquiry", "last month", datetime(2024, 5, 31, 23, 59, 59)),
            ("details", "sourced", None, "DIYA"),
            ("details", "prospect", None, "BRANCH"),
        ],
        hold_payments=[(propno, 2) for propno in proposals if propno != "emptied"] * 2,
        prior_snapshots=[
            prior_snapshot_row("deferral", p, sl_no=1, update_on=EARLIER)
            for p in proposals
        ]
        * 2,
    )
    expected = [(propno, 2, DEFAULT_RUN_TIME) for propno in ("listed", "prospect")]
    expected += [
        (propno, 1, EARLIER) for propno in ("sourced", "last month", "other", None)
    ]
    assert_rows(
        deferral_refresh(spark, source), expected, "propno", "sl_no", "update_on"
    )


def test_sourced_row_with_null_propno_excludes_all_prospects(spark, make_source):
    feeds = [
        *list_feed_rows("a"),
        ("enquiry", "b", END_OF_JUNE),
        ("details", None, None, "DIYA"),
    ]
    source = make_source(proposal_feeds=feeds, document_scans=[("a", 1), ("b", 2)])
    assert_rows(document_scan_refresh(spark, source), [("a",)], "propno")


def test_next_run_starts_from_the_published_snapshot(spark, make_source, target):
    first_source = make_source(
        proposal_feeds=list_feed_rows(*"abc"), document_scans=[(p, 1) for p in "abc"]
    )
    second_source = make_source(
        proposal_feeds=list_feed_rows(*"bcd"),
        document_scans=[(p, 2) for p in "abd"],
        prior_snapshots=[prior_snapshot_row("scan", "no longer read")],
    )
    document_scan_refresh(spark, first_source, target)
    snapshot = document_scan_refresh(spark, second_source, target)
    assert_rows(snapshot, [("a", 1), ("b", 2), ("d", 2)], "propno", "notification_id")


def test_read_is_a_plain_scan_after_many_refreshes(
    spark, awkward, target, without_broadcasts
):
    with settings(spark, {BUCKET_SETTING: "20000"}):
        for _ in range(3):
            snapshot = document_scan_refresh(spark, awkward, target)
    assert not re.search("Join|Exchange|Filter ", final_plan(snapshot))
    assert_matches_sql(snapshot, awkward, load_sql("document_scan_refresh"))


def test_full_rebuild_deduplicates_referees(spark, make_source, target):
    with_address = ("P", "TRADE", 1, "Ivo", None, "Tav", None, 1)
    without_address = ("P", None, 2, "No", None, "Home")
    source = make_source(
        bureau_references=[
            with_address,
            with_address,
            without_address,
            (None, "TRADE", 1),
        ],
        address_details=[
            (1, "Z Road"),
            (1, "A Road", "Flat 2"),
            (1, "B Road", "Flat 2"),
        ],
    )
    rebuilt_df = referee_full_rebuild(spark, source, target)
    expected = [(1, "Ivo  Tav", "B Road"), (2, "No  Home", None)]
    assert_rows(rebuilt_df, expected, "slno", "ref_name", "address1")
    assert (
        PublishedTable(spark, target, "referee").notes()["rows_without_proposal"] == 1
    )


@pytest.mark.parametrize("snapshot", SNAPSHOTS, ids=lambda snapshot: snapshot.name)
def test_refresh_is_idempotent(spark, awkward, target, snapshot):
    run = RefreshRun(spark, awkward, target, DEFAULT_RUN_TIME)
    first_result = to_multiset(run.refresh(snapshot).read())
    assert to_multiset(run.refresh(snapshot).read()) == first_result


def test_overlong_propno_appends_rows_under_truncated_key(spark, make_source, target):
    truncated, overlong = "L" * 80, "L" * 81
    source = make_source(
        proposal_feeds=list_feed_rows(overlong),
        document_remarks=[(overlong, 1), (overlong, 2)],
        prior_snapshots=[
            prior_snapshot_row("remark", truncated, notifaction_id=notification_id)
            for notification_id in (2, 3)
        ],
    )
    changes = remarks_refresh_changes(spark, source, target)
    assert_rows(
        changes, [("insert", truncated, 1)], "change_type", "propno", "notifaction_id"
    )
    for _ in range(2):
        snapshot = document_remarks_refresh(spark, source, target)
        assert_rows(
            snapshot,
            [(truncated, 1), (truncated, 2), (truncated, 3)],
            "propno",
            "notifaction_id",
        )
    assert remarks_refresh_changes(spark, source, target).isEmpty()


def test_deferral_joins_fan_out_in_refresh_but_not_in_full_rebuild(spark, make_source):
    source = make_source(
        proposal_feeds=list_feed_rows("P"),
        hold_payments=[("P", 1, "D1", "R"), ("P", 2, "P", None)],
        masters=[
            ("reason", "R", "held", "HP"),
            ("reason", "R", "elsewhere", "DOC"),
            ("condition", "D1", "deed", "HOLDPAYMENTDOCUMENT", "001"),
            ("condition", "D2", "photo", "HOLDPAYMENTDOCUMENT", "002"),
        ],
    )
    columns = ("sl_no", "hold_reason", "document_name")
    expected_refresh = [
        (1, "held", None),
        (1, None, None),
        (2, None, "deed"),
        (2, None, None),
    ]
    assert_rows(deferral_refresh(spark, source), expected_refresh, *columns)
    expected_rebuild = [(1, "held", "deed"), (2, None, None)]
    assert_rows(deferral_full_rebuild(spark, source), expected_rebuild, *columns)


@pytest.fixture
def deviation_source(make_source):
    approval_fields = {"c_status": "A", "c_user_specified_yn": "Y", "sz_userid": "8"}
    return make_source(
        proposal_feeds=[
            *list_feed_rows("listed", "both"),
            ("enquiry", "both", END_OF_JUNE),
        ],
        deviations=[
            {"sz_application_no": propno, "sz_severity": severity, **approval_fields}
            for propno, severity in (("listed", " +3"), ("both", "HIGH"), ("other", ""))
        ],
        masters=[{"master": "employee", "emp_no": 7.5, "description": "Manager"}],
    )


def test_prospect_stage_takes_precedence_and_invalid_severities_are_counted(
    spark, deviation_source, target
):
    assert_rows(
        deviation_refresh(spark, deviation_source, target),
        [("listed", 3, "A", "8", "Manager"), ("both", None, "Y", None, None)],
        *(
            "propno",
            "slno",
            "deviation_flag",
            "approval_userid",
            "approval_designation",
        ),
    )
    assert (
        PublishedTable(spark, target, "deviation").notes()["unreadable_severities"] == 1
    )


def test_strict_refresh_fails_on_invalid_severity_without_publishing(
    spark, deviation_source, target
):
    with pytest.raises(InvalidSeverityError, match="HIGH"):
        deviation_refresh(spark, deviation_source, target, strict=True)
    assert PublishedTable(spark, target, "deviation").version() == 0


def test_every_deviation_is_either_accepted_or_quarantined(spark, awkward, target):
    deviation_severity_quarantine(spark, awkward, target)
    accepted = PublishedTable(spark, target, "deviations_accepted").read()
    quarantined = (
        PublishedTable(spark, target, "deviations_quarantine").read().drop("problem")
    )
    assert to_multiset(accepted) + to_multiset(quarantined) == to_multiset(
        LoanSources(spark, awkward).table("deviations")
    )


def test_referee_joins_fan_out_and_row_numbers_restart_per_stage(spark, make_source):
    town = {"master": "town", "taluk_code": "T", "code": "W"}
    source = make_source(
        proposal_feeds=[
            *list_feed_rows("P", "P", "Q"),
            ("bureau_enquiry", "Q", END_OF_JUNE),
        ],
        bureau_references=[
            ("P", "TRADE", 1, "Ivo", None, "Tav", None, 1),
            ("P", "TRADE", 1, "Without", None, "Address", None, 404),
            ("P", None, 2, "Without", None, "Type", None, 1),
            ("Q", "TRADE", 1, "Ren", "B", "Sol", None, 2),
        ],
        address_details=[
            {"i_address_sr_no": 1, "sz_talukcode": "T", "sz_towncode": "W"},
            (2,),
        ],
        masters=[
            {**town, "state_code": state, "description": f"{state} town"}
            for state in "XY"
        ],
    )
    # Two list entries, two referees with the same join key and two towns fan out to eight rows.
    expected = [
        ("P", n, "Ivo  Tav", "X town" if n <= 4 else "Y town") for n in range(1, 9)
    ]
    expected.append(("Q", 1, "Ren B Sol", ""))
    snapshot = customer_reference_refresh(spark, source)
    assert_rows(snapshot, expected, "propno", "slno", "ref_name", "town")


@pytest.mark.parametrize(
    ("refresh", "rebuild"),
    [
        (deferral_refresh, "deferral_full_rebuild"),
        (deviation_refresh, "deviation_full_rebuild"),
        (customer_reference_refresh, "referee_full_rebuild"),
    ],
)
def test_refreshing_all_proposals_without_fanout_matches_full_rebuild(
    spark, make_source, refresh, rebuild
):
    tables = generate_edge_case_tables(seed=2)
    proposals = [
        row[column]
        for table, column in PROPOSAL_COLUMNS.items()
        for row in tables[table]
    ]
    source = make_source(
        **{
            **tables,
            "proposal_feeds": list_feed_rows(*proposals),
            "prior_snapshots": [],
        }
    )
    assert_matches_sql(
        refresh(spark, source, multiply=False), source, load_sql(rebuild)
    )


def test_upsert_matches_refresh(spark, awkward, target):
    for _ in range(2):
        scan_snapshot_upsert(spark, awkward, target)
        snapshot = PublishedTable(spark, target, "scan").read()
        assert_matches_sql(snapshot, awkward, load_sql("document_scan_refresh"))


def test_repair_leaves_no_stale_proposals(spark, awkward, target):
    assert not stale_scan_proposals(spark, awkward, target).isEmpty()
    stale_scan_repair(spark, awkward, target)
    assert stale_scan_proposals(spark, awkward, target).isEmpty()
