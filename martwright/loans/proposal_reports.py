"""Reports on loan proposals: an overview, the enquiry funnel, open holds and approvers.

The transaction tables contain duplicates from redelivered rows, so the reports deduplicate them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.functions.money import WIDE_MONEY, sum_money_or_zero
from martwright.functions.text import integer_or_null, or_empty
from martwright.loans.deferrals import hold_reasons
from martwright.loans.deviations import approver
from martwright.loans.masters import best_match, get_code_list
from martwright.loans.sources import LoanSources
from martwright.operators.aggregates import deduplicate_and_select, union_by_name

# Only this flag determines whether a hold is released; the release date is ignored.
_IS_OPEN_HOLD = "creleasedyn IS DISTINCT FROM 'Y'"


def proposal_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize scans, remarks, holds, deviations and referees in one row per proposal."""
    sources = LoanSources(spark, source)
    fact_specs = {
        "scans": ("document_scans", "dt_doc_date"),
        "remarks": ("document_remarks",),
        "holds": ("hold_payments", "creleasedyn", "fholdamount"),
        "deviations": ("deviations", "c_user_specified_yn"),
        "referees": ("bureau_references",),
    }
    facts = [
        deduplicate_and_select(
            sources.transactions(table), "propno", *columns
        ).withColumn(name, F.lit(True))
        for name, (table, *columns) in fact_specs.items()
    ]
    listed_proposals = sources.feed("list").selectExpr("propno", "true AS listed")
    open_amount = F.when(F.expr(_IS_OPEN_HOLD), F.col("fholdamount"))
    return (
        union_by_name([*facts, listed_proposals])
        .filter("propno IS NOT NULL")
        .groupBy("propno")
        .agg(
            *(F.count(name).alias(name) for name in fact_specs),
            F.min("dt_doc_date").alias("first_document"),
            F.max("dt_doc_date").alias("last_document"),
            sum_money_or_zero(open_amount, WIDE_MONEY).alias("open_hold_amount"),
            F.count_if(F.col("c_user_specified_yn") == "N").alias(
                "rejected_deviations"
            ),
            (F.count("listed") > 0).alias("listed"),
        )
        .filter(F.greatest(*fact_specs) > 0)
    )


def enquiry_conversion_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Track monthly enquiry cohorts through bureau check, sourcing and first document."""
    sources = LoanSources(spark, source)
    feed = F.col("feed")
    feeds = sources.feed("enquiry", "bureau_enquiry", "details")
    scans = sources.transactions("document_scans").select("propno", "dt_doc_date")
    proposals = (
        union_by_name([feeds, scans])
        .filter("propno IS NOT NULL")
        .groupBy("propno")
        .agg(
            F.min(F.when(feed == "enquiry", F.col("enquiry_completed_date"))).alias(
                "start"
            ),
            F.bool_or(feed == "bureau_enquiry").alias("bureau_checked"),
            F.bool_or(feed == "details").alias("sourced"),
            F.min("dt_doc_date").alias("first_document"),
        )
    )
    days_to_document = F.datediff(
        F.col("first_document").cast("date"), F.col("start").cast("date")
    )
    return (
        proposals.filter("start IS NOT NULL")
        .groupBy(month_start(F.col("start")).alias("month_start"))
        .agg(
            F.count("*").alias("proposals"),
            F.count_if("bureau_checked").alias("bureau_checked"),
            F.count_if("sourced").alias("sourced"),
            F.count("first_document").alias("documented"),
            F.avg(days_to_document).alias("mean_days_to_document"),
        )
    )


def open_holds_by_reason(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate open and released payout amounts by hold reason."""
    sources = LoanSources(spark, source)
    is_open = F.expr(_IS_OPEN_HOLD)
    amount = F.col("fholdamount")
    metrics = {
        "holds": F.count("*"),
        "open_holds": F.count_if(is_open),
        "open_proposals": F.count_distinct(F.when(is_open, F.col("propno"))),
        "open_amount": sum_money_or_zero(F.when(is_open, amount), WIDE_MONEY),
        "released_amount": sum_money_or_zero(F.when(~is_open, amount), WIDE_MONEY),
    }
    return (
        sources.transactions("hold_payments")
        .distinct()
        .groupBy("szreasoncode")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(hold_reasons(sources.table("masters")), "szreasoncode", "left")
        .selectExpr("szreasoncode AS reason_code", "hold_reason", *metrics)
    )


def deviation_approver_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return authorized and rejected counts and the highest authorized severity per approver."""
    sources = LoanSources(spark, source)
    decision = F.col("c_user_specified_yn")
    authorized_count = F.count_if(decision == "Y")
    rejected_count = F.count_if(decision == "N")
    metrics = {
        "deviations": F.count("*"),
        "proposals": F.count_distinct("propno"),
        "authorized": authorized_count,
        "rejected": rejected_count,
        "authorized_share": F.try_divide(
            authorized_count, authorized_count + rejected_count
        ),
        "top_authorized_level": F.max(
            F.when(decision == "Y", integer_or_null("sz_severity"))
        ),
    }
    employees = get_code_list(sources.table("masters"), "employee")
    designations = best_match(
        employees, "approval_userid", designation=F.col("description")
    )
    deviations = sources.transactions("deviations").withColumn(
        "approval_userid", approver()
    )
    columns = ["approval_userid", "propno", "c_user_specified_yn", "sz_severity"]
    return (
        deduplicate_and_select(deviations, *columns)
        .groupBy("approval_userid")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(designations, "approval_userid", "left")
        .select(
            "approval_userid", or_empty("designation").alias("designation"), *metrics
        )
    )
