"""Predict order returns from payment features and each customer's return history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import decode
from martwright.learning.fitting import bin_value, score_probability
from martwright.operators.joins import lookup_join, materialize_sized
from martwright.shop.marts import amount_column, read_orders
from martwright.shop.vocabulary import PAYMENT_METHODS, RETURN_STATUSES
from martwright.sources.scratch import materialize

# Smoothing strength: at this many orders, the customer and global return rates have equal weight.
_PRIOR_ORDERS = 20


def order_return_model(
    spark: SparkSession, source: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the return probability of orders on or after ``cutoff``, training on earlier ones.

    Features use only pre-cutoff outcomes, so a scored order's status cannot leak into predictions.
    """
    amount = F.col("amount").cast("double")
    payment_features = {
        "unpaid": F.coalesce(amount <= 0, F.lit(True)),
        "log_amount": bin_value(F.log1p(F.greatest(amount, F.lit(0))), 0.1),
        **{
            method: F.zeroifnull(amount_column(method)) > 0
            for method in PAYMENT_METHODS
        },
    }
    label = decode(
        F.col("status"), {"completed": 0, **dict.fromkeys(RETURN_STATUSES, 1)}
    )
    orders = materialize(
        read_orders(spark, source)
        .filter("order_date IS NOT NULL")
        .withColumns(
            {
                **payment_features,
                "label": label,
                "scored": F.col("order_date") >= cutoff,
            }
        )
        .filter("scored OR label IS NOT NULL")
        .select("order_id", "customer_id", "label", "scored", *payment_features)
    )
    orders = _with_customer_return_ratio(orders)
    features = [*payment_features, "customer_record"]
    scored = score_probability(
        orders.filter("NOT scored"), orders.filter("scored"), features
    )
    return scored.select("order_id", "label", "probability")


def _with_customer_return_ratio(orders: DataFrame) -> DataFrame:
    """Add the log ratio of the customer's smoothed historical return rate to the global rate."""
    train_df = orders.filter("NOT scored")
    global_rate = train_df.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    customer_stats = train_df.groupBy("customer_id").agg(
        F.count("*").alias("past_orders"), F.sum("label").alias("past_returns")
    )
    # Leave-one-out: exclude each training order's own label to avoid target leakage.
    is_train = F.when(~F.col("scored"), 1).otherwise(0)
    other_orders = F.zeroifnull(F.col("past_orders") - is_train)
    other_returns = F.zeroifnull(
        F.col("past_returns") - is_train * F.zeroifnull("label")
    )
    smoothed_rate = (other_returns + _PRIOR_ORDERS * global_rate) / (
        other_orders + _PRIOR_ORDERS
    )
    return lookup_join(
        orders, materialize_sized(customer_stats), ["customer_id"], "left"
    ).withColumn("customer_record", bin_value(F.log(smoothed_rate / global_rate), 0.1))
