"""Report and audit tests with hand-computed results, covering nulls, ties and duplicates."""

from datetime import date, datetime

import pytest

from martwright.jobs import JOBS
from tests.support import assert_rows, to_multiset

MAY = datetime(2024, 5, 31, 23)
JUNE = datetime(2024, 6, 1)
LATE_JUNE = datetime(2024, 6, 21)
MAY_1, JUNE_1 = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture
def run(spark, make_source):
    return lambda job, **tables: JOBS[job](spark, make_source(**tables))


def location_row(master, state, name, changed_at=None, **extra_fields):
    fields = {
        "state_code": state,
        "code": "C",
        "description": name,
        "changed_at": changed_at,
    }
    return {"master": master, **fields, **extra_fields}


def scan_row(
    propno,
    submission_id=None,
    requirement_id=None,
    status=None,
    at=None,
    **extra_fields,
):
    key = {"sz_application_no": propno, "i_notification_id": submission_id}
    return (
        key
        | {"i_doc_req_srno": requirement_id, "sz_doc_status": status, "dt_doc_date": at}
        | extra_fields
    )


def hold_row(propno, reason, amount, released):
    return propno, 1, None, reason, None, amount, released


def prior_snapshot_rows(snapshot_name, *propnos):
    return [{"snapshot_name": snapshot_name, "propno": propno} for propno in propnos]


def test_latest_place_names(run):
    masters = [
        *(
            location_row("city", "S", *version)
            for version in (("Z dated", JUNE), ("Undated", None))
        ),
        *(
            location_row("city", None, *version)
            for version in (("A", JUNE), ("B", JUNE), ("Z", MAY))
        ),
        *(
            location_row("taluk", "S", *version)
            for version in ((None, JUNE), ("Old", MAY))
        ),
        location_row("reason", "S", "no place"),
    ]
    expected = [("city", "S", "Undated", None), ("city", None, "B", JUNE)]
    expected.append(("taluk", "S", None, JUNE))
    columns = "master", "state_code", "description", "changed_at"
    assert_rows(run("latest_place_names", masters=masters), expected, *columns)


def test_address_place_lookup(run):
    codes = {
        "sz_city": "C",
        "sz_talukcode": "T",
        "sz_towncode": "C",
        "sz_postal_code": "1234567",
    }
    actual = run(
        "address_place_lookup",
        address_details=[
            {**codes, "i_address_sr_no": 1, "sz_state": s} for s in ("S", "S", None)
        ],
        masters=[
            location_row("city", "S", "Port"),
            *(location_row("town", s, s, taluk_code="T") for s in "SU"),
        ],
    )
    matched_row = (1, "S", "Port", "", "S", "123456", 2)
    null_state_row = (1, None, "", "", "", "123456", 2)
    assert_rows(actual, [matched_row, matched_row, null_state_row])


def test_prospects_by_channel(run):
    feeds = [("enquiry", propno, JUNE) for propno in ("a", "a", "b", None)]
    feeds += [
        ("enquiry", "c", None),
        ("details", "a", None, "DIYA"),
        ("details", None, None, "X"),
    ]
    expected = [("DIYA", 4, 1, False), ("X", 4, 0, True), ("KIOSK", 4, 4, False)]
    columns = "channel", "enquiries", "prospects", "blocked"
    assert_rows(run("prospects_by_channel", proposal_feeds=feeds), expected, *columns)


def test_carry_forward_counts(run):
    prior_propnos = "both", "both", "listed", "other", None
    counts = run(
        "carry_forward_counts",
        proposal_feeds=[
            ("list", "both"),
            ("list", "listed"),
            ("list",),
            ("enquiry", "both", JUNE),
        ],
        prior_snapshots=prior_snapshot_rows("scan", *prior_propnos)
        + prior_snapshot_rows("referee", *prior_propnos),
    )
    zero_counts = [
        (name, 0, 0, 0, 0, 0) for name in ("remark", "deferral", "deviation")
    ]
    assert_rows(
        counts, [("scan", 5, 2, 1, 2, 1), ("referee", 5, 0, 3, 2, 1), *zero_counts]
    )


def test_vanishing_proposals(run):
    actual = run(
        "vanishing_proposals",
        proposal_feeds=[("list", propno) for propno in ("gone", "gone", "kept", None)],
        document_scans=[scan_row("kept"), scan_row("GONE")],
        prior_snapshots=prior_snapshot_rows("scan", "gone", "gone", "kept", "x", None)
        + prior_snapshot_rows("remark", "kept"),
    )
    assert_rows(actual, [("scan", "gone", 2), ("remark", "kept", 1)])


def test_lookup_match_audit(run):
    audit = run(
        "lookup_match_audit",
        hold_payments=[
            hold_row("P", code, 1, "N")
            for code in ("twice", "twice", "once", "no", None)
        ],
        masters=[("reason", code) for code in ("twice", "twice", "once", None)],
    )
    assert_rows(audit.filter("source_rows > 0"), [("hold_reason", 5, 1, 1, 2, 7)])
    assert audit.count() == 6


def test_loan_source_test_report(run):
    flags = ("P", "y"), ("P", "y"), ("Q", None), (None, "N")
    holds = [hold_row(propno, None, 1, flag) for propno, flag in flags]
    report = run(
        "loan_source_test_report",
        hold_payments=holds,
        proposal_feeds=[("enquiry", "Q")],
    )
    expected = [
        ("unique", 1),
        ("not_null", 1),
        ("accepted_values", 1),
        ("relationships", 2),
    ]
    assert_rows(report.filter("NOT passed"), expected, "test", "failures")


def test_remark_truncation_audit(run):
    remarks = [
        {"sz_rcudec": text} for text in ("OK", "𠮷é", "FRAUD", "FRAUD", "", None)
    ]
    audit = run("remark_truncation_audit", document_remarks=remarks)
    assert_rows(audit.filter("max_length IS NOT NULL"), [("sz_rcudec", 2, 5, 2, 6, 5)])


def test_proposal_summary(run):
    summary = run(
        "proposal_summary",
        document_scans=[
            scan_row("P", at=scanned_at) for scanned_at in (MAY, MAY, JUNE, None)
        ]
        + [scan_row(None)],
        hold_payments=[
            hold_row("P", None, *state) for state in ((5, None), (5, None), (7, "Y"))
        ],
        deviations=[("p", 1, None, None, "N"), ("p", 2)],
        proposal_feeds=[("list", "P"), ("list", "P"), ("list", "unknown")],
    )
    expected = [("P", 3, 0, 2, 0, 0, MAY, JUNE, 5, 0, True)]
    assert_rows(summary, [*expected, ("p", 0, 0, 0, 2, 0, None, None, 0, 1, False)])


SUBMISSIONS = [
    scan_row("P", 9, 1, "REJECTED", None),
    scan_row("P", 1, 1, "RECEIVED", MAY),
    scan_row("P", 2, 2, "PENDING", MAY),
    scan_row("P", 2, 2, "WAIVED", MAY),
    scan_row("P", 3, None, "PENDING", MAY),
    scan_row("Q", 4, 1, None, MAY),
    scan_row("Q", 5, 1, "PENDING", JUNE),
    scan_row("Q", None, 1, "WAIVED", JUNE),
    scan_row("Q", 6, 1, "PENDING", datetime(2024, 6, 2)),
    *[scan_row("Q", 7, 1, None, LATE_JUNE)] * 2,
]


def test_document_checklist(run):
    expected = [("P", 2, 1, 0, 0, 1, 0, 0, True), ("Q", 1, 0, 0, 0, 0, 0, 1, False)]
    assert_rows(run("document_checklist", document_scans=SUBMISSIONS), expected)


def test_document_status_history(run, without_broadcasts):
    expected = [
        ("P", 1, "RECEIVED", MAY, None, True),
        ("P", 2, "WAIVED", MAY, None, True),
        ("Q", 1, None, MAY, JUNE, False),
        ("Q", 1, "PENDING", JUNE, LATE_JUNE, False),
        ("Q", 1, None, LATE_JUNE, None, True),
    ]
    assert_rows(run("document_status_history", document_scans=SUBMISSIONS), expected)


def test_scan_latest_remark(run):
    remarks = [
        (None, "RF", "z"),
        (2, "NG", "b"),
        (2, "NG", "b"),
        (2, "NG", "a"),
        (2, None, "c"),
    ]
    actual = run(
        "scan_latest_remark",
        document_scans=[
            *[scan_row("P", 1, sz_verfiy_results="NEGATIVE")] * 2,
            scan_row("P", 2, sz_pst_verfiy_results="NEGATIVE"),
            scan_row("P", 3, sz_verfiy_results="negative"),
            scan_row("P", None, sz_verfiy_results="NEGATIVE"),
        ],
        document_remarks=[
            ("P", 1, srno, None, text, decision) for srno, decision, text in remarks
        ],
    )
    assert_rows(actual, [("P", 1, 4, 2, "NG", "b"), ("P", 2, 0, None, None, None)])


def test_verification_outcomes(run):
    results = [
        ("POSITIVE", post_result)
        for post_result in ("NEGATIVE", "NEGATIVE", "REFER", None)
    ]
    results += [("NEGATIVE", "NEGATIVE"), ("odd", None)]
    scans = [
        scan_row("P", sz_verfiy_results=initial, sz_pst_verfiy_results=post)
        for initial, post in results
    ]
    actual = run(
        "verification_outcomes", document_scans=[*scans, scan_row("P", sz_doc_code="D")]
    )
    assert_rows(
        actual, [(None, None, 5, 4, 1, 2, 1, 0.5), ("D", None, 1, 0, 0, 0, 0, None)]
    )


def test_open_holds_by_reason(run):
    holds = [
        ("P", "R", 5, "N"),
        ("P", "R", 5, "N"),
        (None, "R", -2, None),
        ("Q", "R", 9, "Y"),
    ]
    actual = run(
        "open_holds_by_reason",
        hold_payments=[hold_row(*row) for row in (*holds, ("P", None, None, "y"))],
        masters=[
            ("reason", "R", *entry)
            for entry in (("a", "HP"), ("b", "HP"), ("z", "DOC"))
        ],
    )
    assert_rows(actual, [("R", "b", 3, 2, 1, 3, 9), (None, None, 1, 1, 1, 0, 0)])


def test_deviation_approver_summary(run):
    decisions = [
        ("P", " +2", "Y"),
        ("P", " +2", "Y"),
        (None, "HIGH", "Y"),
        ("P", "5", "N"),
    ]
    decisions += [("Q", "4", "N")]
    rows = [
        (p, 1, severity, None, flag, *[None] * 4, "8", "9")
        for p, severity, flag in decisions
    ]
    actual = run(
        "deviation_approver_summary",
        deviations=[*rows, {"sz_userid": "08"}],
        masters=[{"master": "employee", "emp_no": 7.5, "description": "Manager"}],
    )
    assert_rows(
        actual,
        [("8", "Manager", 4, 2, 2, 2, 0.5, 2), ("08", "", 1, 0, 0, 0, None, None)],
    )


def test_enquiry_conversion_by_month(run):
    enquiries = [
        ("a", MAY),
        ("a", JUNE),
        ("b", LATE_JUNE),
        ("c", JUNE),
        ("d", None),
        (None, JUNE),
    ]
    conversion_rows = [("details", "a"), ("details", "a"), ("bureau_enquiry", "c")]
    actual = run(
        "enquiry_conversion_by_month",
        proposal_feeds=[*(("enquiry", *row) for row in enquiries), *conversion_rows],
        document_scans=[
            scan_row("a", at=JUNE),
            scan_row("a", at=LATE_JUNE),
            scan_row("b", at=JUNE),
            scan_row("c"),
        ],
    )
    assert_rows(actual, [(MAY_1, 1, 0, 1, 1, 1.0), (JUNE_1, 2, 1, 0, 1, -20.0)])


SHOP = {
    "raw_customers": [(1,), (2,)],
    "raw_orders": [
        (10, 1, MAY.date(), "returned"),
        (11, 2, MAY_1, "completed"),
        (12, 1, JUNE_1, "placed"),
        (13, None, None, "Returned"),
        (14, 404, JUNE_1, None),
    ],
    "raw_payments": [
        *[(1, 10, "coupon", 150)] * 2,
        (2, 10, "credit_card", 100),
        (3, 11, "cash", 50),
        (4, 13, "coupon", None),
        (5, 14, "gift_card", -25),
        (6, 404, None, 100),
        (7, None, "coupon", 200),
    ],
}


def test_payment_reconciliation(run):
    expected = [
        ("counted", True, 3, 0, 4),
        ("counted", False, 1, 0, 0.5),
        ("no_customer", True, 1, 1, 0),
        ("unknown_customer", True, 1, 0, -0.25),
        ("unknown_order", False, 1, 0, 1),
        ("no_order", True, 1, 0, 2),
    ]
    assert_rows(run("payment_reconciliation", **SHOP), expected)


def test_monthly_revenue_by_method(run):
    may = (MAY_1, 2, 0, 1, 3, 0, 0, 4.5, 0.5, 4.5)
    june = (JUNE_1, 2, 1, 0, 0, 0, -0.25, -0.25, 0, 4.25)
    assert_rows(run("monthly_revenue_by_method", **SHOP), [may, june])


def test_returns_by_payment_mix(run):
    expected = [("credit_card+coupon", 1, 1, 1, 1.0, 4), ("none", 4, 1, 0, 0.0, 0)]
    assert_rows(run("returns_by_payment_mix", **SHOP), expected)


def test_customer_cohort_retention(run):
    expected = [(MAY_1, 0, 2, 2, 1.0, 4.5), (MAY_1, 1, 2, 1, 0.5, 0)]
    assert_rows(run("customer_cohort_retention", **SHOP), expected)


def test_fanout_forecast_matches_published_row_counts(spark, awkward):
    forecast = JOBS["referee_fanout_forecast"](spark, awkward, LATE_JUNE)
    snapshot = JOBS["customer_reference_refresh"](spark, awkward, run_time=LATE_JUNE)
    refreshed_counts = to_multiset(
        snapshot.filter(f"update_on = '{LATE_JUNE}'").groupBy("propno").count()
    )
    assert refreshed_counts and refreshed_counts == to_multiset(
        forecast.filter("published_rows > 0"), "propno", "published_rows"
    )
