"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from martwright.loans.audits import approx_heavy_proposals, approx_scan_column_profile
from martwright.loans.sources import PROPOSAL_COLUMNS
from martwright.operators.sketches import frequent_values
from martwright.plain_sql import load_sql
from martwright.shop.customers import approx_active_customers
from martwright.shop.revenue import QUANTILES, approx_order_amount_quantiles
from tests.support import to_multiset, run_duckdb_query, sample_source


@pytest.fixture(params=["large sample", "awkward"])
def source(request, awkward):
    return awkward if request.param == "awkward" else sample_source("sf0.1")


def close_to(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_active_customers(spark, source):
    exact = run_duckdb_query(source, load_sql("exact_active_customers"))
    estimates = {
        row[:3]: row[3] for row in to_multiset(approx_active_customers(spark, source))
    }
    assert estimates == {row[:3]: close_to(row[3]) for row in to_multiset(exact)}


def test_order_amount_quantiles(spark, source):
    exact = run_duckdb_query(source, load_sql("monthly_order_amounts")).to_pylist()
    amounts_by_month = {row["month_start"]: row["amounts"] for row in exact}
    estimates = approx_order_amount_quantiles(spark, source).collect()
    assert sorted(row.month_start for row in estimates) == sorted(amounts_by_month)
    for row in estimates:
        amounts = amounts_by_month[row.month_start]
        assert row.order_count == len(amounts)
        tolerance = 0.005 * len(amounts) + 1
        for name, quantile in QUANTILES.items():
            lo_rank = bisect_left(amounts, row[name]) + 1
            hi_rank = bisect_right(amounts, row[name])
            assert lo_rank <= hi_rank
            assert lo_rank - tolerance <= quantile * len(amounts) <= hi_rank + tolerance


def test_heavy_proposals(spark, source):
    heavy_hitters = approx_heavy_proposals(spark, source).collect()
    for table, column in PROPOSAL_COLUMNS.items():
        exact = to_multiset(
            pq.read_table(f"{source}/{table}.parquet", columns=[column]).drop_null()
        )
        total = exact.total()
        estimates = {
            (row.propno,): row for row in heavy_hitters if row.source_table == table
        }
        assert {
            key for key, count in exact.items() if count >= 0.01 * total
        } <= estimates.keys()
        for key, row in estimates.items():
            assert row.total_rows == total
            assert exact[key] >= 0.005 * total
            assert abs(row.approx_rows - exact[key]) <= 0.005 * total


def test_finds_value_at_frequency_threshold_among_rare_values(spark):
    value_expr = "IF(id % 100 = 0, 'at share', IF(id % 210 = 1, 'rare', string(id)))"
    df = spark.range(0, 500_000, 1, 16).selectExpr(f"{value_expr} AS v")
    assert [row.v for row in frequent_values(df, "v", 0.01).collect()] == ["at share"]


def test_scan_column_profile(spark, source):
    profile = {
        row[0]: row[1:]
        for row in to_multiset(approx_scan_column_profile(spark, source))
    }
    scans = pq.read_table(f"{source}/document_scans.parquet")
    assert profile == {
        name: (
            len(values),
            values.null_count,
            close_to(len(values.drop_null().unique())),
        )
        for name, values in zip(scans.column_names, scans.columns)
    }
