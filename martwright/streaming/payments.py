"""Streaming jobs that stage or quarantine shop payments and aggregate them per order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.shop.marts import payments_by_order
from martwright.shop.staging import staged_payments
from martwright.shop.vocabulary import PAYMENT_METHODS
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import materialize
from martwright.streaming.deliveries import (
    MicroBatch,
    Deliveries,
    process_available_batches,
    create_table_if_missing,
    deduplicate_stream,
    upsert_groups,
)


def take_in_payments(
    spark: SparkSession, payments: Deliveries, target: str
) -> DataFrame:
    """Append valid new payments to ``payments_staged`` and invalid ones to ``payments_quarantine``.

    The ``verdict`` column holds the validation result. Exact duplicates of earlier rows are treated
    as redeliveries and dropped, however late they arrive. Returns the union of both tables.
    """
    validation_result = (
        F.when(F.isnull("payment_id"), "null_id")
        .when(F.isnull("order_id"), "null_order")
        .when(F.isnull("amount"), "null_amount")
        .when(~F.col("payment_method").isin(*PAYMENT_METHODS), "bad_method")
        .otherwise("accepted")
    )
    deduplicated = deduplicate_stream(payments.read(spark, "raw_payments"))
    validated = staged_payments(deduplicated).withColumn("verdict", validation_result)
    staged = PublishedTable(spark, target, "payments_staged")
    quarantine = PublishedTable(spark, target, "payments_quarantine")

    def process_batch(batch: MicroBatch) -> None:
        batch_df = materialize(batch.rows)
        is_valid = F.col("verdict") == "accepted"
        for table, condition in ((staged, is_valid), (quarantine, ~is_valid)):
            if batch.is_new_to(table):
                table.append(batch_df.filter(condition), batch.notes)

    create_table_if_missing(staged, validated)
    create_table_if_missing(quarantine, validated)
    process_available_batches(validated, "payment_intake", staged, process_batch)
    return staged.read().unionByName(quarantine.read())


def maintain_order_payments(
    spark: SparkSession, payments: Deliveries, target: str
) -> DataFrame:
    """Update ``order_payments`` with each order's payment count and totals per payment method."""
    totals = payments_by_order(staged_payments(payments.read(spark, "raw_payments")))
    table = PublishedTable(spark, target, "order_payments")
    return upsert_groups(totals, "order_payments", table, ["order_id"])
