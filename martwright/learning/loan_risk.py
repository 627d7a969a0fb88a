"""Loan triage models that predict deviation approvals and document verification failures.

Both deduplicate their input and use only features available before the decision.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.functions.text import decode, integer_or_null
from martwright.learning.fitting import score_probability
from martwright.loans.scans import scan_rows
from martwright.loans.sources import LoanSources
from martwright.operators.aggregates import deduplicate_and_select

# Labelled deviations whose proposal number ends in one of these digits form the holdout set.
HOLDOUT_SUFFIXES = ("0", "5")


def deviation_approval_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict each deviation's approval probability with a model fitted on the 'train' subset.

    The 'test' subset is labelled but held out, and the 'open' subset is awaiting a decision.
    """
    subset = (
        F.when(F.isnull("label"), "open")
        .when(F.right("propno", F.lit(1)).isin(*HOLDOUT_SUFFIXES), "test")
        .otherwise("train")
    )
    deviations = (
        LoanSources(spark, source)
        .transactions("deviations")
        .withColumnRenamed("i_deviation_srno", "activity_id")
        .withColumn("label", decode(F.col("c_user_specified_yn"), {"Y": 1, "N": 0}))
        .withColumns(
            {
                "subset": subset,
                "severity": integer_or_null("sz_severity").cast("string"),
            }
        )
    )
    features = ["sz_user_deviation_code", "severity", "c_mitigant_met_status"]
    df = deduplicate_and_select(
        deviations, "propno", "activity_id", "subset", "label", *features
    )
    return score_probability(df.filter("subset = 'train'"), df, features).drop(
        *features
    )


def document_verification_model(
    spark: SparkSession, source: str, cutoff: datetime = datetime(2024, 5, 1)
) -> DataFrame:
    """Predict the verification failure probability of submissions on or after ``cutoff``.

    The model is trained on earlier submissions.
    """
    label = decode(F.col("verfiy_results"), {"NEGATIVE": 1, "POSITIVE": 0})
    scans = scan_rows(LoanSources(spark, source).transactions("document_scans"))
    features = ["doc_code", "current_stage_code", "scan_yn"]
    columns = ["propno", "notification_id", "label", "doc_date", *features]
    df = deduplicate_and_select(scans.withColumn("label", label), *columns)
    before_cutoff = F.col("doc_date") < timestamp_literal(cutoff)
    train_df = df.filter(before_cutoff & F.isnotnull("label"))
    return score_probability(train_df, df.filter(~before_cutoff), features).drop(
        "doc_date", *features
    )
