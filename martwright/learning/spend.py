"""Forecast each customer's next-quarter spend with a model trained on the previous quarter.

The forecast is the expected order count times the customer's smoothed average order amount. Only
the count is modelled, so that a few outlier payments cannot skew the model for all customers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import sum_money_or_zero
from martwright.learning.fitting import bin_value, score_count
from martwright.shop.marts import read_orders
from martwright.shop.staging import read_staged
from martwright.sources.scratch import materialize

_QUARTER_MONTHS = 3
_QUARTER_DAYS = 91

# Smoothing prior: at this many orders, a customer's mean and the global mean have equal weight.
_PRIOR_ORDERS = 3


def customer_spend_forecast(
    spark: SparkSession, source: str, quarter_start: date = date(2024, 4, 1)
) -> DataFrame:
    """Return the quarter's predicted and actual spend for each customer with prior orders.

    The model is trained on order history as of the previous quarter's start, labelled with that
    quarter's order count, and scores the history as of ``quarter_start``. Later orders never leak
    into the model.
    """
    cutoff = F.lit(quarter_start)
    train_cutoff = F.add_months(cutoff, -_QUARTER_MONTHS)
    order_date = F.col("order_date")
    amount = F.col("amount")
    customers = materialize(
        read_orders(spark, source)
        .filter(order_date < F.add_months(cutoff, _QUARTER_MONTHS))
        .groupBy("customer_id")
        .agg(
            _order_history_before(train_cutoff).alias("earlier"),
            _order_history_before(cutoff).alias("now"),
            F.greatest(F.sum(F.when(order_date < cutoff, amount)), F.lit(0)).alias(
                "paid"
            ),
            sum_money_or_zero(F.when(order_date >= cutoff, amount)).alias(
                "actual_spend"
            ),
        )
        .filter("now.orders > 0")
        .join(
            read_staged(spark, source, "stg_customers").select("customer_id"),
            "customer_id",
        )
    )
    # Down-weight frequent customers, whose order counts have higher variance.
    train_df = customers.filter("earlier.orders > 0").selectExpr(
        "earlier.*",
        "now.orders - earlier.orders AS label",
        "1 / (1 + earlier.orders) AS weight",
    )
    scoring_df = customers.select("customer_id", "actual_spend", "paid", "now.*")
    forecast = score_count(train_df, scoring_df, customers.select("now.*").columns)

    global_mean = float(scoring_df.agg(F.sum("paid") / F.sum("orders")).first()[0] or 0)
    avg_amount = (F.col("paid") + _PRIOR_ORDERS * global_mean) / (
        F.col("orders") + _PRIOR_ORDERS
    )
    predicted_spend = (F.col("expected") * avg_amount).alias("predicted_spend")
    return forecast.select("customer_id", "actual_spend", predicted_spend)


def _order_history_before(cutoff: Column) -> Column:
    """Aggregate a customer's orders before ``cutoff`` into frequency and recency features."""
    age_days = F.when(F.col("order_date") < cutoff, F.datediff(cutoff, "order_date"))
    return F.struct(
        F.count(age_days).alias("orders"),
        F.count_if(age_days <= _QUARTER_DAYS).alias("orders_last_quarter"),
        F.count_if(age_days <= 4 * _QUARTER_DAYS).alias("orders_last_year"),
        bin_value(F.exp(-F.min(age_days) / _QUARTER_DAYS), 0.05).alias("recency"),
        bin_value(F.exp(-F.max(age_days) / _QUARTER_DAYS), 0.05).alias("novelty"),
    )
