"""Customer reports: lifetime value, order history and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.functions.money import MONEY, sum_money_or_zero
from martwright.operators.sequences import running_totals
from martwright.operators.sketches import distinct_sketch
from martwright.shop.marts import read_customers, read_orders
from martwright.shop.staging import read_staged
from martwright.sources.scratch import materialize


def customer_value_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all paying customers by lifetime value, with decile and cumulative value."""
    lifetime_value = F.col("customer_lifetime_value")
    paying_customers_df = materialize(
        read_customers(spark, source)
        .filter(lifetime_value.isNotNull())
        .select("customer_id", lifetime_value)
    )
    ranked_df = running_totals(
        paying_customers_df,
        order_by=[lifetime_value.desc(), "customer_id"],
        sums={"value_rank": F.lit(1), "cumulative_value": lifetime_value},
    )
    decile = 1 + F.call_function(
        "div", 10 * (F.col("value_rank") - 1), F.lit(paying_customers_df.count())
    )
    return ranked_df.select(
        "customer_id",
        lifetime_value,
        "value_rank",
        decile.cast("int").alias("decile"),
        F.col("cumulative_value").cast(MONEY),
    )


def customer_order_history(spark: SparkSession, source: str) -> DataFrame:
    """Number each customer's orders, with days since the previous order and cumulative value.

    Skewed accounts with many orders, such as the guest account, are distributed across tasks.
    """
    orders_df = (
        read_orders(spark, source)
        .filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .select("order_id", "customer_id", "order_date", "amount")
    )
    history_df = running_totals(
        orders_df,
        group_by=["customer_id"],
        order_by=["order_date", "order_id"],
        sums={"order_number": F.lit(1), "value_to_date": F.col("amount")},
        greatest_before={"previous_date": F.col("order_date")},
    )
    return history_df.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_number",
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        F.col("value_to_date").cast(MONEY),
    )


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first-order month.

    Orders are pre-aggregated by customer and month, so window size is bounded by the month count.
    """
    monthly_activity_df = (
        read_orders(spark, source)
        .filter("order_date IS NOT NULL")
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .join(read_staged(spark, source, "stg_customers"), "customer_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    cohort_metrics_df = monthly_activity_df.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_customers"),
        sum_money_or_zero("amount").alias("revenue"),
    )
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return order counts and approximate distinct customer counts per day, month and year.

    Orders are scanned once to build daily HLL sketches, which are merged for months and years.
    """
    daily_df = (
        read_staged(spark, source, "stg_orders")
        .filter("order_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("orders"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )
    period_starts = F.create_map(
        *(F.lit("day"), F.col("order_date")),
        *(F.lit("month"), F.trunc("order_date", "month")),
        *(F.lit("year"), F.trunc("order_date", "year")),
    )
    return (
        daily_df.select(
            F.explode(period_starts).alias("grain", "period_start"),
            "orders",
            "customers",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )
