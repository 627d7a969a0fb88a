"""The customers and orders marts.

Payments are aggregated by order, and orders by customer, before they are joined. Every join is
therefore one-to-one, which avoids skew from a guest account or an order with many payments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import cents_to_dollars, dollars_to_cents, total
from martwright.operators.aggregates import conditional_sums
from martwright.quality.columns import apply_column_metadata
from martwright.shop.staging import (
    read_staged,
    stage_customers,
    stage_orders,
    stage_payments,
)
from martwright.shop.vocabulary import PAYMENT_METHODS, STATUS_DESCRIPTIONS
from martwright.sources.published import PublishedTable

MART_DESCRIPTIONS = {
    "customers": "One row for each customer, with the dates, number and value of their orders.",
    "orders": "One row for each order, with what was paid on it by each method and in all.",
}

CUSTOMER_COLUMNS = {
    "customer_id": "Identifies the customer; the table has one row for each.",
    "first_name": "Given name, as the customer entered it. Personal data.",
    "last_name": "Family name or its initial. Personal data.",
    "first_order": "Day (UTC) of the earliest dated order; missing without one.",
    "most_recent_order": "Day (UTC) of the latest dated order; missing without one.",
    "number_of_orders": "How many orders the customer has, in any status; missing if none.",
    "customer_lifetime_value": "Dollars (AUD) paid over all orders, less refunds; missing if none.",
}
PERSONAL_COLUMNS = ("first_name", "last_name")


def amount_column(method: str) -> str:
    """Return the name of a payment method's amount column in the orders mart."""
    return f"{method}_amount"


def order_columns(methods: Sequence[str] = PAYMENT_METHODS) -> dict[str, str]:
    """Return the orders mart's column names and descriptions in schema order."""
    statuses = ", ".join(
        f"{status} ({description})"
        for status, description in STATUS_DESCRIPTIONS.items()
    )
    return {
        "order_id": "Identifies the order; the table has one row for each.",
        "customer_id": "The customer who ordered, as identified in the customers table.",
        "order_date": "Day (UTC) on which the order came in.",
        "status": f"Where the order stands: {statuses}.",
        **{
            amount_column(
                method
            ): f"Dollars (AUD) paid by {method}; missing for an unpaid order."
            for method in methods
        },
        "amount": "Dollars (AUD) paid by any method, listed or not; missing for an unpaid order.",
    }


def get_payment_methods(mart_df: DataFrame) -> list[str]:
    """Infer the payment methods from an orders mart's column names."""
    amount_columns = mart_df.columns[
        mart_df.columns.index("status") + 1 : mart_df.columns.index("amount")
    ]
    return [name.removesuffix(amount_column("")) for name in amount_columns]


def payments_by_order(
    payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Aggregate staged payments by order_id: payment count, amount per method and total amount."""
    cents_by_method = conditional_sums("payment_method", "cents", methods)
    return (
        payments.filter("order_id IS NOT NULL")
        .withColumn("cents", dollars_to_cents(F.col("amount")))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payments"),
            *(
                cents_to_dollars(cents).alias(amount_column(method))
                for method, cents in cents_by_method.items()
            ),
            cents_to_dollars(F.sum("cents")).alias("amount"),
        )
    )


def orders_by_customer(orders: DataFrame) -> DataFrame:
    """Aggregate orders and their amounts by customer_id into the customers mart's four metrics."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"),
        total(F.col("amount")).alias("customer_lifetime_value"),
    )


def build_orders(
    orders: DataFrame, payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Build the orders mart from staged orders and payments, with one amount column per method."""
    order_totals_df = orders.join(
        payments_by_order(payments, methods), "order_id", "left"
    )
    return apply_column_metadata(order_totals_df, order_columns(methods))


def build_customers(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the customers mart from the staged tables. Customers without orders have null metrics."""
    order_totals_df = orders.join(
        payments_by_order(payments, methods=()), "order_id", "left"
    )
    mart_df = customers.join(orders_by_customer(order_totals_df), "customer_id", "left")
    return apply_column_metadata(mart_df, CUSTOMER_COLUMNS, PERSONAL_COLUMNS)


def read_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the orders mart as a lazy query over ``source``, so Spark computes only what is used."""
    return build_orders(
        read_staged(spark, source, "stg_orders"),
        read_staged(spark, source, "stg_payments"),
    )


def read_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the customers mart as a lazy query over ``source``, so Spark computes only what is used."""
    return build_customers(
        read_staged(spark, source, "stg_customers"),
        read_staged(spark, source, "stg_orders"),
        read_staged(spark, source, "stg_payments"),
    )


def publish_mart(df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Overwrite the mart ``name``. Catalog targets also store the table and column descriptions."""
    table = PublishedTable(df.sparkSession, target, name)
    return table.publish(df, description=MART_DESCRIPTIONS[name])


def orders_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    methods: Sequence[str] = PAYMENT_METHODS,
) -> DataFrame:
    """Publish the ``orders`` table: every order with its amount per payment method and its total."""
    mart_df = build_orders(
        stage_orders(spark, source), stage_payments(spark, source), methods
    )
    return publish_mart(mart_df, target, "orders")


def customers_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the ``customers`` table: first and latest order, order count and lifetime value."""
    mart_df = build_customers(
        stage_customers(spark, source),
        stage_orders(spark, source),
        stage_payments(spark, source),
    )
    return publish_mart(mart_df, target, "customers")
