"""Data tests for the shop models, reports of failing rows, and the mart column catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.aggregates import union_by_name
from martwright.quality.columns import column_catalog
from martwright.quality.data_tests import (
    DataTest,
    DataTestRun,
    run_tests,
    parse_test_declarations,
    find_violations,
)
from martwright.shop.marts import (
    MART_DESCRIPTIONS,
    amount_column,
    build_customers,
    build_orders,
    customers_mart,
    orders_mart,
)
from martwright.shop.staging import STAGING_VIEWS, read_staged
from martwright.shop.vocabulary import ORDER_STATUSES, PAYMENT_METHODS
from martwright.sources.catalog import parse_database_name
from martwright.sources.published import PublishedTable

log = logging.getLogger(__name__)

_PRIMARY_KEY_TESTS = ["unique", "not_null"]
_STATUS_TESTS = [{"accepted_values": {"values": ORDER_STATUSES}}]
_PAYMENT_METHOD_TESTS = [{"accepted_values": {"values": PAYMENT_METHODS}}]
_CUSTOMER_FK_TESTS = [
    "not_null",
    {"relationships": {"to": "customers", "field": "customer_id"}},
]

SHOP_TESTS = parse_test_declarations(
    {
        "stg_customers": {"customer_id": _PRIMARY_KEY_TESTS},
        "stg_orders": {"order_id": _PRIMARY_KEY_TESTS, "status": _STATUS_TESTS},
        "stg_payments": {
            "payment_id": _PRIMARY_KEY_TESTS,
            "payment_method": _PAYMENT_METHOD_TESTS,
        },
        "customers": {"customer_id": _PRIMARY_KEY_TESTS},
        "orders": {
            "order_id": _PRIMARY_KEY_TESTS,
            "customer_id": _CUSTOMER_FK_TESTS,
            "status": _STATUS_TESTS,
            "amount": ["not_null"],
            **{amount_column(method): ["not_null"] for method in PAYMENT_METHODS},
        },
    }
)

# Excluded from the suite because the marts ignore orphaned payments; reported for troubleshooting.
PAYMENT_HAS_ORDER = DataTest(
    "stg_payments",
    "order_id",
    "relationships",
    {"to": "stg_orders", "field": "order_id"},
)

_ROW_IDS = {"orders": "order_id", "stg_payments": "payment_id"}


def shop_models(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Build the three staging views and both marts from ``source``, keyed by model name."""
    views = {view: read_staged(spark, source, view) for view in STAGING_VIEWS}
    customers, orders, payments = views.values()
    return {
        **views,
        "customers": build_customers(customers, orders, payments),
        "orders": build_orders(orders, payments),
    }


def run_shop_tests(spark: SparkSession, source: str) -> DataTestRun:
    """Run the twenty declared tests and return the report with an overall pass/fail status."""
    return run_tests(spark, SHOP_TESTS, shop_models(spark, source))


def run_stored_tests(
    spark: SparkSession, target: str, source: str | None = None
) -> DataTestRun:
    """Run the twenty declared tests against the marts in ``target`` without rebuilding them.

    A database target also contains the staging views. A directory target does not, so they are
    read from ``source``. A missing or unreadable relation raises an error.
    """
    if database := parse_database_name(target):
        models = {
            m: spark.table(f"{database}.{m}")
            for m in (*STAGING_VIEWS, *MART_DESCRIPTIONS)
        }
    elif source:
        models = {view: read_staged(spark, source, view) for view in STAGING_VIEWS}
        models |= {
            mart: PublishedTable(spark, target, mart).read()
            for mart in MART_DESCRIPTIONS
        }
    else:
        raise ValueError("a folder keeps no views, so the source must be named too")
    return run_tests(spark, SHOP_TESTS, models)


def data_test_report(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per declared staging or mart test, with its failure count."""
    test_run = run_shop_tests(spark, source)
    log.info("the shop's data tests %s", "passed" if test_run.passed else "failed")
    return test_run.report


def unique_test_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return the duplicate key values in each model."""
    return _collect_violations(shop_models(spark, source), "unique", "key_value")


def accepted_values_test_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return statuses and payment methods outside the accepted values, with their row counts."""
    return _collect_violations(
        shop_models(spark, source), "accepted_values", "bad_value"
    )


def not_null_test_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per null in a tested payment or order column, e.g. for unpaid orders."""
    models = shop_models(spark, source)
    failure_dfs = []
    for model in _ROW_IDS:
        tested_cols = [
            test.column for test in _tests_of_kind("not_null") if test.model == model
        ]
        null_cols = F.array(*(F.when(F.isnull(name), name) for name in tested_cols))
        failure_dfs.append(
            models[model].select(
                F.lit(model).alias("model"),
                F.explode(null_cols).alias("column_name"),
                "order_id",
                "amount",
            )
        )
    return union_by_name(failure_dfs).filter("column_name IS NOT NULL")


def relationship_test_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return orphaned rows: orders with an unknown customer and payments with an unknown order."""
    models = shop_models(spark, source)
    return union_by_name(
        find_violations(test, models).select(
            *test.labels(),
            F.col(_ROW_IDS[test.model]).alias("row_id"),
            F.col(test.column).alias("missing_key"),
        )
        for test in [*_tests_of_kind("relationships"), PAYMENT_HAS_ORDER]
    )


def mart_column_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ``column_catalog`` with each mart column's description, PII flag and completeness.

    Uses the marts already published in ``target`` and builds any that are missing.
    """
    catalog_dfs = []
    for model, build_mart in (("customers", customers_mart), ("orders", orders_mart)):
        table = PublishedTable(spark, target, model)
        mart_df = table.read() if table.version() else build_mart(spark, source, target)
        catalog_dfs.append(column_catalog(model, mart_df))
    return PublishedTable(spark, target, "column_catalog").publish(
        union_by_name(catalog_dfs)
    )


def _tests_of_kind(kind: str) -> list[DataTest]:
    return [test for test in SHOP_TESTS if test.kind == kind]


def _collect_violations(
    models: dict[str, DataFrame], kind: str, alias: str
) -> DataFrame:
    return union_by_name(
        find_violations(test, models).select(
            *test.labels(), F.col(test.column).alias(alias), "n_records"
        )
        for test in _tests_of_kind(kind)
    )
