"""Tests for the shop views, marts, merges and build, on a dataset small enough to check by hand."""

import csv
from datetime import date
from decimal import Decimal

import pytest

from martwright.plain_sql import load_sql
from martwright.plans.shop import build_shop
from martwright.shop.marts import (
    build_customers,
    build_orders,
    customers_mart,
    orders_mart,
)
from martwright.shop.merges import (
    merge_late_payments,
    merge_new_orders,
    store_customers,
    store_orders,
)
from martwright.shop.quality import mart_column_catalog
from martwright.shop.seeds import SHOP_SEEDS
from martwright.shop.staging import (
    STAGING_VIEWS,
    read_staged,
    stage_payments,
    staged_payments,
)
from martwright.sources.published import PublishedTable
from martwright.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, to_multiset

JANUARY, JUNE = date(2024, 1, 5), date(2024, 6, 5)

# All customer records are synthetic test data.
SHOP = {
    "raw_customers": [(1, "Zuvi", "Q."), (2, "Orlo", None), (3, "", "X.")],
    "raw_orders": [
        (10, 1, JANUARY, "completed"),
        (11, 1, JUNE, "placed"),
        (12, 2, JUNE, "lost"),
        (13, 9, None, None),
    ],
    "raw_payments": [
        (1, 10, "coupon", 150),
        (1, 10, "coupon", 150),
        (2, 10, "cash", -5),
        (3, 12, "coupon", None),
        (4, 13, "gift_card", 100),
        (5, 99, "coupon", 700),
    ],
}


@pytest.fixture
def shop(make_source):
    return make_source(**SHOP)


def test_customers_mart(spark, shop):
    assert_rows(
        customers_mart(spark, shop),
        [
            (1, "Zuvi", "Q.", JANUARY, JUNE, 2, Decimal("2.95")),
            (2, "Orlo", None, JUNE, JUNE, 1, None),
            (3, "", "X.", None, None, None, None),
        ],
    )


def test_orders_mart_has_one_column_per_requested_payment_method(spark, shop):
    mart = orders_mart(spark, shop, methods=["coupon", "cash"])
    assert mart.columns[4:] == ["coupon_amount", "cash_amount", "amount"]
    expected = [
        (10, 3, Decimal("-0.05"), Decimal("2.95")),
        (11, None, None, None),
        (12, None, 0, None),
        (13, 0, 0, 1),
    ]
    assert_rows(mart, expected, "order_id", *mart.columns[4:])


def test_staging_view_reads_raw_table_directly(spark, shop):
    stage_payments(spark, shop)
    (file,) = spark.sql("SELECT * FROM stg_payments").inputFiles()
    assert file.endswith(f"{shop}/raw_payments.parquet")


def test_drop_cents_truncates_like_integer_division(spark, shop):
    staged = staged_payments(read_table(spark, shop, "raw_payments"), drop_cents=True)
    assert_rows(staged, [(1,), (1,), (0,), (None,), (1,), (7,)], "amount")


def test_column_metadata_is_persisted_in_parquet(spark, shop):
    schema = spark.read.parquet(*customers_mart(spark, shop).inputFiles()).schema
    assert all(column.metadata["comment"] for column in schema)
    pii_columns = [column.name for column in schema if column.metadata["pii"]]
    assert pii_columns == ["first_name", "last_name"]


def test_catalog_documents_the_published_marts(spark, shop, target):
    catalog = mart_column_catalog(spark, shop, target).collect()
    for model in ("customers", "orders"):
        mart = PublishedTable(spark, target, model).read().toArrow()
        entries = [row for row in catalog if row.model == model]
        positions = sorted((row.column_position, row.column_name) for row in entries)
        assert positions == list(enumerate(mart.column_names, 1))
        for row in entries:
            assert (row.row_count, row.null_rows) == (
                len(mart),
                mart[row.column_name].null_count,
            )
    assert {row.column_name for row in catalog if row.is_pii} == {
        "first_name",
        "last_name",
    }
    assert all(row.description.endswith(".") for row in catalog)
    assert "Zuvi" not in str(catalog)


def test_order_merge_matches_full_build_and_is_idempotent(spark, awkward, target):
    customers, orders, payments = (
        read_staged(spark, awkward, view) for view in STAGING_VIEWS
    )
    table = PublishedTable(spark, target, "customers")
    store_customers(
        table, build_customers(customers, orders.filter("order_id >= 6"), payments)
    )
    new_orders = orders.filter("order_id < 6")
    affected_customer_ids = {row.customer_id for row in new_orders.collect()}
    for _ in range(2):
        merge_new_orders(table, new_orders, customers, orders, payments)
        assert_matches_sql(
            table.read().drop("refreshed"), awkward, load_sql("customers_mart")
        )
        assert all(
            row.refreshed == (row.customer_id in affected_customer_ids)
            for row in table.read().collect()
        )


def test_payment_merge_preserves_previous_amount_on_rerun(spark, shop, target):
    orders, payments = (
        read_staged(spark, shop, view) for view in ("stg_orders", "stg_payments")
    )
    table = PublishedTable(spark, target, "orders")
    store_orders(table, build_orders(orders, payments.filter("payment_id IN (1, 4)")))
    for _ in range(2):
        merge_late_payments(
            table, payments.filter("payment_id NOT IN (1, 4)"), payments
        )
        merged = table.read()
        assert_matches_sql(
            merged.select(merged.columns[:9]), shop, load_sql("orders_mart")
        )
        expected_audit = [
            (10, True, 3),
            (11, False, None),
            (12, True, None),
            (13, False, 1),
        ]
        assert_rows(merged, expected_audit, "order_id", "refreshed", "previous_amount")


def test_merge_into_mart_without_audit_columns_preserves_payment_methods(
    spark, make_source, shop, target
):
    orders_mart(
        spark, make_source(raw_orders=SHOP["raw_orders"]), target, methods=["cash"]
    )
    table = PublishedTable(spark, target, "orders")
    payments = read_staged(spark, shop, "stg_payments")
    merge_late_payments(table, payments, payments)
    assert to_multiset(table.read()) == to_multiset(
        orders_mart(spark, shop, methods=["cash"])
    )


def test_build_from_seeds_reports_failed_tests_and_retains_tables(
    spark, tmp_path, target
):
    for seed in SHOP_SEEDS:
        with open(
            tmp_path / f"{seed.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator=seed.line_end)
            writer.writerows([seed.columns, *SHOP[seed.name]])
    report = build_shop(spark, str(tmp_path), target)
    assert_rows(
        report,
        [
            ("raw_customers", "seed", 3, None, 0, 0),
            ("raw_orders", "seed", 4, None, 0, 0),
            ("raw_payments", "seed", 6, None, 0, 0),
            ("stg_customers", "view", 3, None, 2, 0),
            ("stg_orders", "view", 4, None, 3, 1),
            ("stg_payments", "view", 6, Decimal("10.95"), 3, 2),
            ("customers", "table", 3, Decimal("2.95"), 2, 0),
            ("orders", "table", 4, Decimal("3.95"), 10, 7),
        ],
    )
    assert to_multiset(build_shop(spark, str(tmp_path), target)) == to_multiset(report)
    assert PublishedTable(spark, target, "orders").version() == 2
