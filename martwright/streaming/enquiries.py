"""Streaming jobs for daily enquiry counts and monthly prospect lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.loans.prospects import FLOWS, OWN_CHANNEL
from martwright.operators.aggregates import union_by_name, sum_or_zero
from martwright.operators.joins import materialize_sized
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import materialize
from martwright.streaming.deliveries import (
    MicroBatch,
    Deliveries,
    process_available_batches,
    create_table_if_missing,
    deduplicate_stream,
    empty_like,
)


def maintain_daily_enquiries(
    spark: SparkSession, feeds: Deliveries, target: str
) -> DataFrame:
    """Update ``daily_enquiries`` with enquiry and distinct proposal counts per feed and day."""
    completed = (
        feeds.read(spark, "proposal_feeds")
        .filter(
            F.col("feed").isin([enquiry_feed for enquiry_feed, _ in FLOWS.values()])
        )
        .filter("enquiry_completed_date IS NOT NULL")
        .selectExpr(
            "feed", "CAST(enquiry_completed_date AS date) AS completed_on", "propno"
        )
    )
    new_proposals = deduplicate_stream(completed.filter("propno IS NOT NULL"))
    one = F.lit(1).cast("bigint")
    deltas = union_by_name(
        [
            completed.withColumn("enquiries", one),
            new_proposals.withColumn("proposals", one),
        ]
    ).drop("propno")
    table = PublishedTable(spark, target, "daily_enquiries")

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        sums = [sum_or_zero(name).alias(name) for name in ("enquiries", "proposals")]
        return df.groupBy("feed", "completed_on").agg(*sums)

    def process_batch(batch: MicroBatch) -> None:
        daily_deltas = materialize(aggregate_by_day(batch.rows))
        # The table has only one row per feed and day, so overwrite it in full.
        if batch.is_new_to(table):
            table.publish(
                aggregate_by_day(table.read().unionByName(daily_deltas)), batch.notes
            )

    create_table_if_missing(table, deltas)
    process_available_batches(deltas, "daily_enquiries", table, process_batch)
    return table.read()


def maintain_monthly_prospects(
    spark: SparkSession, feeds: Deliveries, target: str
) -> DataFrame:
    """Update ``monthly_prospects``, removing prospects once ``OWN_CHANNEL`` has sourced them.

    As in the nightly job, a sourced row with a null proposal number permanently empties the list.
    """
    proposal_state = _aggregate_proposal_state(feeds.read(spark, "proposal_feeds"))
    template_df = proposal_state.select("month_start", "propno", "last_completed")
    table = PublishedTable(spark, target, "monthly_prospects")

    def process_batch(batch: MicroBatch) -> None:
        updates = materialize(batch.rows)
        if not batch.is_new_to(table) or table.notes().get("blocked"):
            return
        if not updates.filter("propno IS NULL").isEmpty():
            table.publish(empty_like(template_df), {**batch.notes, "blocked": True})
            return
        sourced = updates.filter("sourced")
        delete_keys = sourced.select(F.explode("months").alias("month_start"), "propno")
        prospects = updates.filter("month_start IS NOT NULL").join(
            sourced, "propno", "left_anti"
        )
        keys = materialize_sized(
            delete_keys.union(prospects.select(*delete_keys.columns))
        )
        table.replace_keys(keys, prospects, batch.notes)

    create_table_if_missing(table, template_df)
    process_available_batches(proposal_state, "monthly_prospects", table, process_batch)
    return table.read()


def _aggregate_proposal_state(feeds: DataFrame) -> DataFrame:
    """Aggregate streaming state per proposal so that batches need not read the stored list.

    Each proposal has one row per month with its ``last_completed``, plus a summary row with a null
    month that records whether it is ``sourced`` and in which ``months`` it has enquiries.
    """
    completed_date = F.col("enquiry_completed_date")
    enquiries = feeds.filter("feed = 'enquiry' AND propno IS NOT NULL").filter(
        completed_date.isNotNull()
    )
    enquiries = enquiries.select(
        "propno", completed_date, month_start(completed_date).alias("month")
    )
    rollup_month = F.explode(F.array("month", F.lit(None)))
    sourced = feeds.filter(
        (F.col("feed") == "details") & (F.col("source_from") == OWN_CHANNEL)
    )
    return (
        union_by_name(
            [
                enquiries.withColumn("month_start", rollup_month),
                sourced.select("propno"),
            ]
        )
        .groupBy("propno", "month_start")
        .agg(
            F.max(completed_date).alias("last_completed"),
            F.bool_or(completed_date.isNull()).alias("sourced"),
            F.collect_set("month").alias("months"),
        )
    )
