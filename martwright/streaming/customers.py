"""Incrementally update the customers mart from the order and payment streams.

A payment may arrive long before its order, so the state store keeps one row per order_id with the
total paid and, once the order arrives, its customer. A stream-stream join would instead retain
every payment indefinitely and send all payments for an order to a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import total
from martwright.operators.aggregates import union_by_name
from martwright.operators.joins import Sized, lookup_join, materialize_sized
from martwright.shop.marts import build_customers, orders_by_customer
from martwright.shop.staging import read_staged, staged_orders, staged_payments
from martwright.sources.published import PublishedTable
from martwright.streaming.deliveries import (
    MicroBatch,
    Deliveries,
    process_available_batches,
    empty_like,
)


def maintain_customers_mart(
    spark: SparkSession,
    source: str,
    orders: Deliveries,
    payments: Deliveries,
    target: str,
) -> DataFrame:
    """Update ``customers_live`` to match the customers mart over all files received so far.

    The set of customers is read from ``source`` once, when the table is first published.
    """
    order_stream = staged_orders(orders.read(spark, "raw_orders"))
    payment_stream = staged_payments(payments.read(spark, "raw_payments"))
    events = union_by_name(
        [
            order_stream.filter("customer_id IS NOT NULL").drop("status"),
            payment_stream.filter("order_id IS NOT NULL").select("order_id", "amount"),
        ]
    )
    order_state = events.groupBy("order_id").agg(
        F.max("customer_id").alias("owner"), total(F.col("amount")).alias("paid_so_far")
    )
    mart = PublishedTable(spark, target, "customers_live")

    def process_batch(batch: MicroBatch) -> None:
        deltas = materialize_sized(_deltas_by_customer(batch.rows))
        if batch.is_new_to(mart) and not deltas.is_empty:
            keys = deltas.reduced_to(deltas.rows.select("customer_id"))
            mart.replace_keys(
                keys, _apply_deltas(mart.read_around(keys.rows), deltas), batch.notes
            )

    if not mart.version():
        customers = read_staged(spark, source, "stg_customers")
        mart.publish(
            build_customers(
                customers, empty_like(order_stream), empty_like(payment_stream)
            )
        )
    process_available_batches(
        union_by_name([events, order_state]), "customers_live", mart, process_batch
    )
    return mart.read()


def _deltas_by_customer(batch_df: DataFrame) -> DataFrame:
    """Compute per-customer deltas from a batch's events and the state of their orders.

    A new order is counted once and contributes all of its payments to date. A previously seen
    order contributes only its new payments.
    """
    is_new = F.count("customer_id") > 0
    orders = batch_df.groupBy(F.col("order_id").alias("touched")).agg(
        F.max("owner").alias("customer_id"),
        F.when(is_new, F.max("order_id")).alias("order_id"),
        F.max("order_date").alias("order_date"),
        F.when(is_new, F.max("paid_so_far"))
        .otherwise(total(F.col("amount")))
        .alias("amount"),
    )
    deltas = orders_by_customer(orders.filter("customer_id IS NOT NULL"))
    return deltas.toDF("customer_id", "first", "last", "orders", "paid")


def _apply_deltas(mart: DataFrame, deltas: Sized) -> DataFrame:
    lifetime_value = F.col("customer_lifetime_value")
    paid = F.col("paid")
    return lookup_join(mart, deltas, ["customer_id"], "inner").withColumns(
        {
            "first_order": F.least("first_order", "first"),
            "most_recent_order": F.greatest("most_recent_order", "last"),
            "number_of_orders": F.zeroifnull("number_of_orders") + F.col("orders"),
            "customer_lifetime_value": F.coalesce(
                lifetime_value + paid, lifetime_value, paid
            ),
        }
    )
