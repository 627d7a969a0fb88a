"""Refresh key selection: listed proposals, followed by the current month's prospects.

A prospect is an enquiry that was completed in the run's calendar month and that the lender's own
channel has not sourced yet. The warehouse uses NOT IN semantics, so a single sourced row with a
null proposal number excludes all prospects. ``prospects_by_channel`` flags the affected channels.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import is_in_run_month, month_start
from martwright.loans.sources import DEFAULT_RUN_TIME, LoanSources
from martwright.operators.aggregates import count_not_in, union_by_name, sum_or_zero
from martwright.operators.refresh import last_stage_per_key

OWN_CHANNEL = "DIYA"

# Included in the channel report even if it has not sourced any customers yet.
NEW_CHANNEL = "KIOSK"

# Maps each flow to its (enquiry feed, sourced customer feed).
FLOWS = {
    "standard": ("enquiry", "details"),
    "bureau": ("bureau_enquiry", "bureau_details"),
}

# Listed proposals are refreshed in stage 1 and prospects in stage 2.
LIST_STAGE = 1


def prospects(sources: LoanSources, flow: str, run_time: datetime) -> DataFrame:
    """Return the ``propno`` and count of qualifying ``enquiries`` for each prospect in a flow."""
    enquiries, details = map(sources.feed, FLOWS[flow])
    month_enquiries = enquiries.filter(
        is_in_run_month(F.col("enquiry_completed_date"), run_time)
    )
    sourced = details.filter(F.col("source_from") == OWN_CHANNEL)
    return count_not_in(month_enquiries, "propno", sourced).withColumnRenamed(
        "count", "enquiries"
    )


def get_refresh_keys(
    sources: LoanSources, flow: str | None, run_time: datetime
) -> DataFrame:
    """Return each ``propno`` to refresh, its last ``stage`` and its ``entries`` in that stage.

    If ``flow`` is None, only the list stage is included.
    """
    stages = [sources.feed("list").withColumn("entries", F.lit(1))]
    if flow:
        stages.append(
            prospects(sources, flow, run_time).withColumnRenamed("enquiries", "entries")
        )
    return last_stage_per_key(stages, "propno", "entries")


def current_month_prospects(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the run month's enquiries not yet sourced by ``OWN_CHANNEL``, for both flows."""
    sources = LoanSources(spark, source)
    return union_by_name(
        prospects(sources, flow, run_time).select(F.lit(flow).alias("flow"), "*")
        for flow in FLOWS
    )


def prospects_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """Count prospects by channel and month, treating each channel in turn as ``OWN_CHANNEL``.

    ``blocked`` flags channels where a sourced row with a null ``propno`` excludes all prospects.
    """
    sources = LoanSources(spark, source)
    enquiries = (
        sources.feed("enquiry")
        .filter("enquiry_completed_date IS NOT NULL")
        .select(
            "propno", month_start(F.col("enquiry_completed_date")).alias("month_start")
        )
    )
    sourced = sources.feed("details").filter("source_from IS NOT NULL")
    sourced = sourced.selectExpr("source_from AS channel", "propno")

    new_channel = spark.range(1).select(F.lit(NEW_CHANNEL).alias("channel"))
    channels = (
        union_by_name([sourced.withColumn("blocks", F.isnull("propno")), new_channel])
        .groupBy("channel")
        .agg(
            (F.count_if("blocks") > 0).alias("blocked"),
            F.count("blocks").alias("sourced"),
        )
    )
    monthly_counts = enquiries.groupBy("month_start").agg(
        F.count("*").alias("enquiries"), F.count("propno").alias("numbered")
    )
    # The array stays small (one element per month). Explode it to a row per channel and month.
    months_array = monthly_counts.agg(
        F.collect_list(F.struct(*monthly_counts.columns))
    ).scalar()
    channel_months = channels.withColumn("months", months_array).select(
        *channels.columns, F.inline("months")
    )

    sourced_counts = (
        enquiries.groupBy("propno", "month_start")
        .count()
        .join(sourced.distinct(), "propno")
        .groupBy("channel", "month_start")
        .agg(sum_or_zero("count").alias("taken"))
    )
    prospect_count = (
        F.when(F.col("blocked"), 0)
        .when(F.col("sourced") == 0, F.col("enquiries"))
        .otherwise(F.col("numbered") - F.zeroifnull("taken"))
    )
    return channel_months.join(
        sourced_counts, ["channel", "month_start"], "left"
    ).select(
        "channel",
        "month_start",
        F.last_day("month_start").alias("month_end"),
        "enquiries",
        prospect_count.alias("prospects"),
        "blocked",
    )
