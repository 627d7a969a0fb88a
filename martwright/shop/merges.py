"""Incrementally update a published mart by rebuilding only the rows affected by a batch.

Each affected row is rebuilt from all of its orders and payments, existing and new, so merges are
idempotent. The history is scanned for the affected keys, but only matching rows are aggregated,
joined and written. Any published mart can be a merge target; marts stored through this module also
track which rows have been refreshed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import Sized, materialize_sized
from martwright.operators.refresh import filter_by_keys
from martwright.shop.marts import build_customers, build_orders, get_payment_methods
from martwright.sources.published import PublishedTable


def store_customers(table: PublishedTable, mart_df: DataFrame) -> None:
    """Publish a customers mart as a merge target. ``refreshed`` flags the rows rebuilt by merges."""
    table.publish(mart_df.withColumn("refreshed", F.lit(False)))


def store_orders(table: PublishedTable, mart_df: DataFrame) -> None:
    """Publish an orders mart as a merge target, tracking ``refreshed`` and the pre-merge amount."""
    table.publish(
        mart_df.withColumns(
            {"refreshed": F.lit(False), "previous_amount": F.col("amount")}
        )
    )


def merge_new_orders(
    table: PublishedTable,
    batch_df: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
) -> None:
    """Rebuild and upsert the customers who have an order in ``batch_df``.

    ``customers``, ``orders`` and ``payments`` are the staged tables and must include the batch.
    """
    affected_keys = _distinct_keys(batch_df, "customer_id")
    customer_orders = materialize_sized(
        filter_by_keys(orders.drop("status"), affected_keys, "customer_id")
    )
    updates_df = build_customers(
        filter_by_keys(customers, affected_keys, "customer_id"),
        customer_orders.rows,
        filter_by_keys(payments, customer_orders, "order_id"),
    )
    table.upsert(updates_df.withColumn("refreshed", F.lit(True)), ["customer_id"])


def merge_late_payments(
    table: PublishedTable, batch_df: DataFrame, payments: DataFrame
) -> None:
    """Rebuild and upsert existing orders with a payment in ``batch_df``, ignoring unknown orders.

    ``payments`` is the staged payments table and must include the batch.
    """
    affected_keys = _distinct_keys(batch_df, "order_id")
    existing_df = filter_by_keys(table.read(), affected_keys, "order_id")
    updates_df = build_orders(
        existing_df.select("order_id", "customer_id", "order_date", "status"),
        filter_by_keys(payments, affected_keys, "order_id"),
        get_payment_methods(existing_df),
    )
    if "refreshed" in existing_df.columns:
        updates_df = _flag_changed_rows(existing_df, updates_df)
    table.upsert(updates_df, ["order_id"])


def _flag_changed_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    row_struct = F.struct(*updates_df.columns)
    before_df = existing_df.select("order_id", "refreshed", row_struct.alias("before"))
    # Skip rows that an earlier merge already set to these values, to preserve their previous_amount.
    is_already_merged = F.col("refreshed") & (F.col("before") == row_struct)
    changed_df = updates_df.join(before_df, "order_id").filter(~is_already_merged)
    tracking_columns = {
        "refreshed": F.lit(True),
        "previous_amount": F.col("before.amount"),
    }
    return changed_df.withColumns(tracking_columns)


def _distinct_keys(batch_df: DataFrame, key: str) -> Sized:
    return materialize_sized(batch_df.select(key).dropna().distinct())
