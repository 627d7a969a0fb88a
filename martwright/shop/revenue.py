"""Shop revenue reports: payment reconciliation, revenue by payment method and returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.functions.money import (
    MONEY,
    cents_to_dollars,
    dollars_to_cents,
    sum_money_or_zero,
    cents_to_whole_dollars,
)
from martwright.operators.aggregates import sum_or_zero
from martwright.shop.marts import amount_column, read_orders
from martwright.shop.vocabulary import PAYMENT_METHODS, RETURN_STATUSES
from martwright.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of an approximate quantile is at most the month's order count / this value.
_QUANTILE_ACCURACY = 2000


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Total all payments by outcome: 'counted' in both marts, or the reason for exclusion."""
    is_known_method = F.coalesce(
        F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False)
    )
    order_totals = (
        read_table(spark, source, "raw_payments")
        .groupBy("order_id", is_known_method.alias("known_method"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.isnull("amount")).alias("null_amounts"),
            F.sum("amount").alias("cents"),
        )
    )
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in ("payments", "null_amounts", "cents")
    ]

    orders = read_table(spark, source, "raw_orders")
    exclusion_reason = (
        F.when(F.isnull("order_id"), "no_order")
        .when(F.isnull("id"), "unknown_order")
        .when(F.isnull("user_id"), "no_customer")
    )
    customer_totals = (
        order_totals.join(orders, F.col("order_id") == F.col("id"), "left")
        .groupBy("user_id", "known_method", exclusion_reason.alias("lost"))
        .agg(*sum_exprs)
    )

    customers = read_table(spark, source, "raw_customers")
    outcome = F.coalesce(
        "lost", F.when(F.isnull("id"), "unknown_customer").otherwise("counted")
    )
    return (
        customer_totals.join(customers, F.col("user_id") == F.col("id"), "left")
        .groupBy(outcome.alias("outcome"), "known_method")
        .agg(*sum_exprs)
        .withColumn("dollars", cents_to_dollars(F.col("cents")))
        .drop("cents")
    )


def whole_dollar_loss(spark: SparkSession, source: str) -> DataFrame:
    """Return the amount lost per payment method if staging converts cents by integer division."""
    cents = F.col("amount")
    return (
        read_table(spark, source, "raw_payments")
        .filter(cents.isNotNull())
        .groupBy("payment_method")
        .agg(
            F.count("*").alias("payments"),
            F.count_if(cents % 100 != 0).alias("affected_payments"),
            cents_to_dollars(F.sum(cents)).alias("exact_dollars"),
            F.sum(cents_to_whole_dollars(cents)).alias("whole_dollars"),
        )
        .withColumn(
            "lost_dollars",
            (F.col("exact_dollars") - F.col("whole_dollars")).cast(MONEY),
        )
    )


def monthly_revenue_by_method(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue by order month and payment method, with a running total across months."""
    method_cols = [amount_column(method) for method in PAYMENT_METHODS]
    monthly_df = (
        read_orders(spark, source)
        .filter("order_date IS NOT NULL")
        .groupBy(month_start(F.col("order_date")).alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.isnull("amount")).alias("unpaid_orders"),
            *(sum_money_or_zero(name).alias(name) for name in [*method_cols, "amount"]),
        )
    )
    # An unpartitioned window is safe here: there is one row per month regardless of order volume.
    running_total = F.sum("amount").over(Window.orderBy("month_start"))
    other_amount = F.col("amount") - sum(map(F.col, method_cols))
    return monthly_df.withColumns(
        {
            "other_amount": other_amount.cast(MONEY),
            "running_amount": running_total.cast(MONEY),
        }
    )


def returns_by_payment_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the return rate and returned amount for each combination of payment methods."""
    methods_used = [
        F.when(F.col(amount_column(method)) > 0, method) for method in PAYMENT_METHODS
    ]
    payment_mix = F.coalesce(
        F.nullif(F.concat_ws("+", *methods_used), F.lit("")), F.lit("none")
    )
    is_returned = F.col("status").isin(*RETURN_STATUSES)
    is_delivered = is_returned | (F.col("status") == "completed")
    return (
        read_orders(spark, source)
        .groupBy(payment_mix.alias("payment_mix"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_delivered).alias("delivered"),
            F.count_if(is_returned).alias("returned_orders"),
            F.try_divide(F.count_if(is_returned), F.count_if(is_delivered)).alias(
                "return_rate"
            ),
            sum_money_or_zero(F.when(is_returned, F.col("amount"))).alias(
                "returned_amount"
            ),
        )
    )


def approx_order_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate median and upper percentiles of order amounts per month.

    Each estimate is an actual order amount. The sketch uses integer cents to avoid precision loss.
    """
    cents = dollars_to_cents(F.col("amount"))
    estimates = F.percentile_approx(cents, list(QUANTILES.values()), _QUANTILE_ACCURACY)
    monthly_df = (
        read_orders(spark, source)
        .filter("order_date IS NOT NULL AND amount IS NOT NULL")
        .groupBy(month_start(F.col("order_date")).alias("month_start"))
        .agg(F.count("*").alias("order_count"), estimates.alias("cents"))
    )
    quantiles = [
        cents_to_dollars(F.col("cents")[i]).alias(name)
        for i, name in enumerate(QUANTILES)
    ]
    return monthly_df.select("month_start", "order_count", *quantiles)
