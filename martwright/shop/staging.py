"""Staging views that rename raw columns and convert units. No rows are filtered or cleaned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import (
    MONEY,
    cents_to_dollars_sql,
    cents_to_whole_dollars,
)
from martwright.sources.catalog import create_view, parse_database_name
from martwright.sources.tables import sql_table_reference, publish_view, read_table

# Columns are defined as SQL expressions so that permanent catalog views can reuse them.
_COLUMNS = {
    "stg_customers": ("id AS customer_id", "first_name", "last_name"),
    "stg_orders": ("id AS order_id", "user_id AS customer_id", "order_date", "status"),
    "stg_payments": (
        "id AS payment_id",
        "order_id",
        "payment_method",
        f"{cents_to_dollars_sql('amount')} AS amount",
    ),
}


def staged_customers(raw_customers: DataFrame) -> DataFrame:
    """Select customer_id, first_name and last_name."""
    return raw_customers.selectExpr(*_COLUMNS["stg_customers"])


def staged_orders(raw_orders: DataFrame) -> DataFrame:
    """Select order_id, customer_id, order_date and status."""
    return raw_orders.selectExpr(*_COLUMNS["stg_orders"])


def staged_payments(raw_payments: DataFrame, drop_cents: bool = False) -> DataFrame:
    """Select payment_id, order_id, payment_method and the amount in dollars.

    ``drop_cents`` truncates to whole dollars, for comparison with marts from a warehouse that
    uses integer division.
    """
    *other_cols, amount = map(F.expr, _COLUMNS["stg_payments"])
    if drop_cents:
        amount = cents_to_whole_dollars(F.col("amount")).cast(MONEY).alias("amount")
    return raw_payments.select(*other_cols, amount)


# Maps each view name to its raw table and transform function.
STAGING_VIEWS = {
    "stg_customers": ("raw_customers", staged_customers),
    "stg_orders": ("raw_orders", staged_orders),
    "stg_payments": ("raw_payments", staged_payments),
}


def read_staged(spark: SparkSession, source: str, view_name: str) -> DataFrame:
    """Build a staging view from its raw table in ``source`` without publishing it."""
    raw_table, transform = STAGING_VIEWS[view_name]
    return transform(read_table(spark, source, raw_table))


def publish_staged(
    spark: SparkSession, source: str, target: str, view_name: str
) -> DataFrame:
    """Publish a staging view: permanent if the target is a database, otherwise temporary."""
    if database := parse_database_name(target):
        raw_table, _ = STAGING_VIEWS[view_name]
        query = f"SELECT {', '.join(_COLUMNS[view_name])} FROM {sql_table_reference(source, raw_table)}"
        return create_view(spark, f"{database}.{view_name}", query)
    return publish_view(read_staged(spark, source, view_name), view_name)


def stage_customers(spark: SparkSession, source: str) -> DataFrame:
    """Publish the raw customers as the view ``stg_customers``."""
    return publish_view(read_staged(spark, source, "stg_customers"), "stg_customers")


def stage_orders(spark: SparkSession, source: str) -> DataFrame:
    """Publish the raw orders as the view ``stg_orders``."""
    return publish_view(read_staged(spark, source, "stg_orders"), "stg_orders")


def stage_payments(spark: SparkSession, source: str) -> DataFrame:
    """Publish the raw payments as the view ``stg_payments``, converting cents to exact dollars."""
    return publish_view(read_staged(spark, source, "stg_payments"), "stg_payments")
