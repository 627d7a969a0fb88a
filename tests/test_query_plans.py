"""Tests that physical plans avoid unnecessary scans and shuffles."""

import re

import pytest

from martwright.loans.audits import carry_forward_counts, vanishing_proposals
from martwright.loans.deviations import DEVIATIONS
from martwright.loans.proposal_reports import enquiry_conversion_by_month
from martwright.loans.prospects import current_month_prospects
from martwright.loans.referees import REFEREES, customer_reference_refresh
from martwright.loans.snapshots import RefreshRun
from martwright.loans.sources import DEFAULT_RUN_TIME, LoanSources
from martwright.operators.joins import BROADCAST_SETTING
from martwright.plain_sql import load_sql
from martwright.quality import data_tests
from martwright.shop.marts import read_customers, read_orders
from martwright.shop.quality import run_shop_tests
from tests.support import assert_matches_sql, final_plan, settings


def shuffle_keys(df):
    """Return the hash partitioning columns of each shuffle in the final plan."""
    shuffles = re.findall(r"Exchange hashpartitioning.*", final_plan(df))
    return [re.findall(r"(\w+)#", shuffle) for shuffle in shuffles]


def full_plan(spark, df):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        return final_plan(df)


def test_orders_mart_shuffles_each_input_once(spark, sample, without_broadcasts):
    assert shuffle_keys(read_orders(spark, sample)) == [["order_id"], ["order_id"]]


def test_customers_mart_prunes_unused_columns(spark, sample):
    plan = full_plan(spark, read_customers(spark, sample))
    assert "ReadSchema: struct<order_id:bigint,amount:int>" in plan
    assert "status" not in plan


def test_selecting_order_column_skips_payments_scan(spark, sample):
    assert "raw_payments" not in full_plan(
        spark, read_orders(spark, sample).select("status")
    )


def test_month_and_channel_filters_are_pushed_down_to_feed_scan(spark, sample):
    plan = full_plan(spark, current_month_prospects(spark, sample))
    assert "GreaterThanOrEqual(enquiry_completed_date,2024-06-01" in plan
    assert "EqualTo(source_from,DIYA)" in plan


def test_prior_snapshot_pushes_down_filter_and_prunes_columns(spark, sample):
    plan = full_plan(spark, LoanSources(spark, sample).prior_snapshot("deferral"))
    assert "EqualTo(snapshot_name,deferral)" in plan
    assert "doc_remarks" not in plan


def test_refresh_stages_share_one_scan_and_one_shuffle(spark, sample):
    run = RefreshRun(spark, sample, None, DEFAULT_RUN_TIME)
    fresh_df = run.fresh(DEVIATIONS, run.keys(DEVIATIONS))
    assert full_plan(spark, fresh_df).count("deviations.parquet") == 1
    assert sum("propno" in keys for keys in shuffle_keys(fresh_df)) == 1


def test_funnel_aggregates_inputs_without_join(spark, sample):
    assert "Join" not in final_plan(enquiry_conversion_by_month(spark, sample))


def test_data_tests_share_scans_per_model(spark, sample, monkeypatch):
    monkeypatch.setattr(data_tests, "materialize", lambda df: df)
    assert final_plan(run_shop_tests(spark, sample).report).count("FileScan") <= 8


def test_referee_rows_are_exploded_after_sort(spark, sample):
    run = RefreshRun(spark, sample, None, DEFAULT_RUN_TIME)
    plan = final_plan(run.fresh(REFEREES, run.keys(REFEREES)))
    assert plan.rindex("Generate") < plan.index("Sort")


def test_dry_run_does_not_shuffle_by_proposal(spark, awkward):
    assert not any(
        "propno" in keys for keys in shuffle_keys(carry_forward_counts(spark, awkward))
    )


@pytest.mark.parametrize("audit", [carry_forward_counts, vanishing_proposals])
def test_audits_match_sql_without_broadcasts(spark, awkward, without_broadcasts, audit):
    assert_matches_sql(audit(spark, awkward), awkward, load_sql(audit.__name__))


def test_referee_refresh_matches_sql_when_only_address_keys_can_be_broadcast(
    spark, make_source
):
    source = make_source(
        proposal_feeds=[("list", "P")],
        bureau_references=[
            ("P", "TRADE", n, "Ivo", None, "Tav", None, n % 7) for n in range(20)
        ],
        address_details=[(address_id,) for address_id in (None, 1, 1, 2, 6, 99)],
    )
    with settings(spark, {BROADCAST_SETTING: "2000"}):
        refreshed_df = customer_reference_refresh(spark, source)
    assert_matches_sql(refreshed_df, source, load_sql("customer_reference_refresh"))
