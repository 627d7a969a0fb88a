"""Tests for ML model holdout accuracy, data leakage and scoring coverage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from martwright.learning.loan_risk import (
    deviation_approval_model,
    document_verification_model,
)
from martwright.learning.returns import order_return_model
from martwright.learning.segments import customer_segments
from martwright.learning.spend import customer_spend_forecast
from martwright.plain_sql import load_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, to_multiset, sample_source

# Reference query for each model's output, excluding the last column, which holds the prediction.
SCORED_ROWS = {
    order_return_model: "orders_to_score",
    deviation_approval_model: "deviations_to_score",
    document_verification_model: "submissions_to_score",
    customer_spend_forecast: "actual_spend",
    customer_segments: "customers_to_segment",
}


@pytest.fixture
def large():
    return sample_source("sf0.1")


def area_under_curve(scores, is_positive):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    rank_sum = scores.rank()[is_positive].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize("model", SCORED_ROWS, ids=lambda model: model.__name__)
def test_every_edge_case_row_gets_a_finite_score(spark, awkward, model):
    scored_df = model(spark, awkward)
    *input_cols, output_col = scored_df.columns
    assert_matches_sql(
        scored_df.select(*input_cols), awkward, load_sql(SCORED_ROWS[model])
    )
    max_score = {
        "probability": 1,
        "segment": 4,
        "predicted_spend": np.finfo(float).max,
    }[output_col]
    assert scored_df.toPandas()[output_col].between(0, max_score).all()


@pytest.mark.parametrize(
    ("model", "held_out", "least_area"),
    [
        (order_return_model, "label IS NOT NULL", 0.63),
        (deviation_approval_model, "subset = 'test'", 0.70),
        (document_verification_model, "label IS NOT NULL", 0.66),
    ],
)
@pytest.mark.parametrize("tables", ["sample", "large"])
def test_classifier_auc_and_calibration(
    spark, request, tables, model, held_out, least_area
):
    pdf = model(spark, request.getfixturevalue(tables)).where(held_out).toPandas()
    assert area_under_curve(pdf.probability, pdf.label == 1) >= least_area
    assert pdf.probability.mean() == pytest.approx(pdf.label.mean(), abs=0.05)


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_forecast_auc_and_total_spend(spark, request, tables):
    pdf = customer_spend_forecast(spark, request.getfixturevalue(tables)).toPandas()
    assert area_under_curve(pdf.predicted_spend, pdf.actual_spend > 0) >= 0.68
    assert 0.6 <= pdf.predicted_spend.sum() / float(pdf.actual_spend.sum()) <= 1.6


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, scale):
    pdf = customer_segments(spark, sample_source(scale)).toPandas()
    features = np.log1p(pdf[["number_of_orders", "lifetime_value"]].astype(float))
    features["recency"] = pdf.recency_days
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.35 * (features**2).sum().sum()


def test_scored_order_status_does_not_leak_into_predictions(
    spark, awkward, make_source
):
    tables = generate_edge_case_tables(seed=7)
    for order in tables["raw_orders"]:
        if order["order_date"] and order["order_date"] >= date(2024, 1, 1):
            order["status"] = "returned"
    before, after = (
        order_return_model(spark, s) for s in (awkward, make_source(**tables))
    )
    assert to_multiset(after, "order_id", "probability") == to_multiset(
        before, "order_id", "probability"
    )


def test_future_and_undated_orders_do_not_leak_into_forecast(
    spark, awkward, make_source
):
    tables = generate_edge_case_tables(seed=7)
    tables["raw_orders"] = [
        order
        for order in tables["raw_orders"]
        if (order["order_date"] or date.max) < date(2024, 4, 1)
    ]
    before, after = (
        customer_spend_forecast(spark, s) for s in (awkward, make_source(**tables))
    )
    assert to_multiset(after.drop("actual_spend")) == to_multiset(
        before.drop("actual_spend")
    )


def test_single_class_training_data_yields_nonzero_probability(spark, make_source):
    orders = [(1, 1, date(2023, 1, 1), "completed"), (2, None, date(2024, 1, 1), None)]
    (row,) = order_return_model(spark, make_source(raw_orders=orders)).collect()
    assert 0 < row.probability < 0.5


@pytest.mark.parametrize("seed", [101, 106, 113])
def test_forecast_is_robust_to_payment_outliers(spark, make_source, seed):
    tables = generate_edge_case_tables(seed)
    rng = random.Random(seed)
    for order in tables["raw_orders"]:
        days_back = rng.randrange(rng.choice([200, 300, 700]))
        order["order_date"] = date(2024, 6, 30) - timedelta(days=days_back)
    total_paid = (
        sum(abs(payment["amount"] or 0) for payment in tables["raw_payments"]) / 100
    )
    forecast = customer_spend_forecast(spark, make_source(**tables)).toPandas()
    assert forecast.predicted_spend.between(0, total_paid).all()


def test_customers_with_identical_features_share_one_segment(spark, make_source):
    orders = [(n, n, date(2024, 1, 1)) for n in (1, 2)]
    source = make_source(raw_customers=[(1,), (2,)], raw_orders=orders)
    assert [row.segment for row in customer_segments(spark, source).collect()] == [0, 0]
