"""Tests that streaming jobs match batch results regardless of file arrival order or restarts."""

import random
import shutil
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from martwright.plain_sql import expand_sql, load_sql
from martwright.sources.files import Journal
from martwright.sources.published import PublishedTable
from martwright.streaming.customers import maintain_customers_mart
from martwright.streaming.deliveries import Deliveries
from martwright.streaming.enquiries import (
    maintain_daily_enquiries,
    maintain_monthly_prospects,
)
from martwright.streaming.payments import maintain_order_payments, take_in_payments
from martwright.streaming.scans import maintain_document_state, refresh_listed_scans
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, assert_rows, settings, write_table

TABLES = generate_edge_case_tables(seed=11)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def source(make_source):
    return make_source(**TABLES)


@pytest.fixture
def deliver(tmp_path):
    """Write one file per batch to a table's landing folder. Defaults to all rows in random order."""

    def write_batches(table, *batches):
        folder = tmp_path / "deliveries" / table
        if not batches:
            rows = random.Random(0).sample(TABLES[table], len(TABLES[table]))
            batches = rows[::3], rows[1::3], rows[2::3]
        for rows in batches:
            write_table(folder / f"{len(list(folder.glob('*')))}.parquet", table, rows)
        return Deliveries(str(folder), files_per_batch=1)

    return write_batches


@pytest.fixture
def with_stops(monkeypatch):
    """Run a job to completion, failing and restarting it after each commit of its second batch."""
    original_write = Journal.write

    def commit_then_fail(journal, version, record):
        original_write(journal, version, record)
        if any(
            name.endswith("_batch") and batch_id == 1
            for name, batch_id in record["notes"].items()
        ):
            raise InterruptedError("stopped by the test")

    def run_with_restarts(job, tables_changed):
        for _ in range(tables_changed):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job()
        return job()

    monkeypatch.setattr(Journal, "write", commit_then_fail)
    return run_with_restarts


def test_payment_ingestion(spark, source, deliver, with_stops, target):
    payments = deliver("raw_payments")
    validated_df = with_stops(
        lambda: take_in_payments(spark, payments, target), tables_changed=2
    )
    distinct_sql = expand_sql("SELECT DISTINCT * FROM (${stage_payments})")
    assert_matches_sql(validated_df.drop("verdict"), source, distinct_sql)


def test_verdict_reports_first_failed_validation_rule(spark, deliver, target):
    rows = [
        (None, None, "x", None),
        (1, None, "x", None),
        (2, 1, "x", None),
        (3, 1, "Coupon", 5),
    ]
    take_in_payments(
        spark, deliver("raw_payments", [*rows, (4, 1, None, 5)], rows), target
    )
    quarantined = [
        (None, "null_id"),
        (1, "null_order"),
        (2, "null_amount"),
        (3, "bad_method"),
    ]
    tables = {"payments_quarantine": quarantined, "payments_staged": [(4, "accepted")]}
    for name, expected in tables.items():
        assert_rows(
            PublishedTable(spark, target, name).read(),
            expected,
            "payment_id",
            "verdict",
        )


def test_order_payments(spark, source, deliver, with_stops, target):
    payments = deliver("raw_payments")
    totals = with_stops(
        lambda: maintain_order_payments(spark, payments, target), tables_changed=1
    )
    assert_matches_sql(totals, source, load_sql("payments_by_order"))


def test_customers_mart(spark, source, deliver, with_stops, target):
    streams = deliver("raw_orders"), deliver("raw_payments")
    mart = with_stops(
        lambda: maintain_customers_mart(spark, source, *streams, target), 1
    )
    assert_matches_sql(mart, source, load_sql("customers_mart"))


def test_payment_joins_late_arriving_order_across_runs(
    spark, make_source, deliver, target
):
    source = make_source(raw_customers=[(1,)])
    payments = deliver("raw_payments", [(1, 10, "coupon", 300)])
    metric_columns = ("number_of_orders", "customer_lifetime_value")
    for new_orders, expected in (([], (None, None)), ([(10, 1)], (1, 3))):
        orders = deliver("raw_orders", new_orders)
        mart = maintain_customers_mart(spark, source, orders, payments, target)
        assert_rows(mart, [expected], *metric_columns)


def test_listed_scan_refresh(spark, make_source, deliver, with_stops, target):
    list_feed = [row for row in TABLES["proposal_feeds"] if row["feed"] == "list"]
    source = make_source(**{**TABLES, "proposal_feeds": list_feed})
    feeds = deliver("proposal_feeds")
    snapshot = with_stops(lambda: refresh_listed_scans(spark, source, feeds, target), 1)
    assert_matches_sql(snapshot, source, load_sql("document_scan_refresh"))


def test_document_state(spark, source, deliver, with_stops, target):
    scans = deliver("document_scans")
    state = with_stops(
        lambda: maintain_document_state(spark, scans, target), tables_changed=1
    )
    assert_matches_sql(state, source, load_sql("latest_submissions"))


def test_daily_enquiries_count_late_rows_by_event_date(
    spark, deliver, with_stops, target
):
    older_ts = datetime(2020, 1, 1, 23, 59)
    newer_ts = datetime(2024, 6, 1)
    feeds = deliver(
        "proposal_feeds",
        [
            ("enquiry", "a", newer_ts),
            ("enquiry", "a", older_ts),
            ("list", "a", older_ts),
        ],
        [
            ("enquiry", "a", older_ts),
            ("enquiry", "A", older_ts),
            ("enquiry", "b", None),
        ],
        [("enquiry", "A", older_ts), ("bureau_enquiry", None, older_ts)],
    )
    assert_rows(
        with_stops(
            lambda: maintain_daily_enquiries(spark, feeds, target), tables_changed=1
        ),
        [
            ("enquiry", older_ts.date(), 4, 2),
            ("enquiry", newer_ts.date(), 1, 1),
            ("bureau_enquiry", older_ts.date(), 1, 0),
        ],
    )


def test_sourced_prospect_is_excluded_regardless_of_arrival_order(
    spark, deliver, with_stops, target
):
    may = datetime(2024, 5, 2)
    june = datetime(2024, 6, 2)
    late_june = datetime(2024, 6, 20)
    feeds = deliver(
        "proposal_feeds",
        [
            ("details", "before", None, "DIYA"),
            ("enquiry", "after", may),
            ("enquiry", "kept", late_june),
        ],
        [
            ("enquiry", "before", june),
            ("enquiry", "after", june),
            ("enquiry", "kept", may),
        ],
        [
            ("details", "after", None, "DIYA"),
            ("details", "kept", None, "diya"),
            ("enquiry", "kept", june),
        ],
    )
    prospects = with_stops(lambda: maintain_monthly_prospects(spark, feeds, target), 1)
    assert_rows(
        prospects,
        [(date(2024, 5, 1), "kept", may), (date(2024, 6, 1), "kept", late_june)],
    )

    for next_batch in ([("details", None, None, "DIYA")], [("enquiry", "new", june)]):
        assert maintain_monthly_prospects(
            spark, deliver("proposal_feeds", next_batch), target
        ).isEmpty()


def test_stream_without_input_files_publishes_an_empty_table(spark, tmp_path, target):
    (tmp_path / "nothing").mkdir()
    totals = maintain_order_payments(
        spark, Deliveries(str(tmp_path / "nothing")), target
    )
    assert totals.isEmpty()
    assert totals.columns[:2] == ["order_id", "payments"]


def test_table_restored_without_checkpoint_rejects_new_batches(
    spark, deliver, target, tmp_path
):
    maintain_order_payments(
        spark, deliver("raw_payments", [(1, 10, "coupon", 1)]), target
    )
    restored_target = str(tmp_path / "restored")
    shutil.copytree(target, restored_target, ignore=shutil.ignore_patterns("streams"))
    payments = deliver("raw_payments", [(2, 11, "coupon", 1)])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="another checkpoint"):
            maintain_order_payments(spark, payments, restored_target)
    assert_rows(
        maintain_order_payments(spark, payments, target), [(10,), (11,)], "order_id"
    )
