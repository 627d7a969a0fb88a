"""Tests for publishing the warehouse to a catalog database and for per-table source mappings."""

from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from martwright.cli import main
from martwright.loans.referees import customer_reference_refresh
from martwright.loans.sources import LoanSources
from martwright.plain_sql import load_sql
from martwright.plans.warehouse import publish_to_catalog
from martwright.shop.marts import customers_mart, orders_mart
from martwright.shop.quality import run_stored_tests
from martwright.sources.published import PublishedTable
from martwright.sources.schemas import DECLARED_COLUMNS, STACKED_PARTS, to_ddl
from martwright.sources.scratch import scratch_database
from martwright.sources.tables import MissingColumnsError
from tests.support import (
    assert_matches_sql,
    assert_rows,
    to_multiset,
    final_plan,
    make_df,
    run_duckdb_query,
)


@pytest.fixture
def database(spark):
    return scratch_database(spark)


def test_published_models_have_descriptions_and_are_visible_to_new_sessions(
    spark, awkward, database
):
    listing = publish_to_catalog(spark, awkward, database).toArrow()
    expected = to_multiset(
        run_duckdb_query(awkward, load_sql("run_all_models")),
        "model",
        "kind",
        "row_count",
    )
    assert len(listing) == 102 and set(
        to_multiset(listing, "model", "kind", "row_count")
    ) == set(expected)
    marts = [
        row for row in listing.to_pylist() if row["model"] in ("customers", "orders")
    ]
    assert all(row["model_description"] and row["column_description"] for row in marts)
    query_names = {
        "stg_payments": "stage_payments",
        "referee": "customer_reference_refresh",
    }
    for model, query_name in query_names.items():
        df = spark.newSession().sql(f"SELECT * FROM {database}.{model}")
        assert_matches_sql(df, awkward, load_sql(query_name))


def test_catalog_table_reflects_upserts_and_survives_failed_write(spark, database):
    table = PublishedTable(spark, f"catalog:{database}", "numbers")
    table_name = f"{database}.numbers"
    table.publish(spark.range(2), description="Some numbers.")
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(2).selectExpr("if(id < 1, id, raise_error('x')) AS id")
        )
    table.upsert(spark.range(1, 3), ["id"])
    assert_rows(spark.table(table_name), [(0,), (1,), (2,)])
    table.publish(spark.range(1).selectExpr("'other' AS kind"))
    assert_rows(spark.table(table_name), [("other",)])
    assert spark.catalog.getTable(table_name).description == "Some numbers."


def test_publish_does_not_overwrite_managed_table(spark, database):
    spark.range(1).write.saveAsTable(f"{database}.theirs")
    with pytest.raises(ValueError, match="not an external table"):
        PublishedTable(spark, f"catalog:{database}", "theirs").publish(spark.range(5))
    assert_rows(spark.table(f"{database}.theirs"), [(0,)])


def test_data_tests_run_on_stored_marts_without_rebuilding(
    spark, make_source, target, database
):
    source = make_source(raw_customers=[(1,)])
    command = ["test", "shop", "--source", source, "--target", target]
    with pytest.raises(AnalysisException):
        run_stored_tests(spark, f"catalog:{database}")
    assert main(command) == 2
    orders_mart(spark, source, target)
    customers = customers_mart(spark, source, target)
    assert main(command) == 0
    stored_df = PublishedTable(spark, target, "customers").append(customers)
    assert main(command) == 1

    # The file is deliberately corrupted for the test.
    Path(stored_df.inputFiles()[0].removeprefix("file://")).write_bytes(
        b"no Parquet file"
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        run_stored_tests(spark, target, source)


@pytest.fixture
def separate(spark):
    """Return a factory for per-table sources with no stacked tables. All personal data is synthetic."""

    def build_source(**rows_by_table):
        table_names = DECLARED_COLUMNS.keys() - {*STACKED_PARTS, "prior_snapshots"}
        return {
            n: make_df(spark, to_ddl(DECLARED_COLUMNS[n]), rows_by_table.get(n, []))
            for n in table_names
        }

    return build_source


def test_prospects_use_applicant_references_when_available(spark, separate):
    reference_keys = [
        ("listed", "TRADE", 1),
        ("prospect", "TRADE", 1),
        ("prospect", "FAMILY", 1),
    ]
    source = separate(
        feed_list=[("listed",)],
        feed_bureau_enquiry=[("prospect", datetime(2024, 6, 1))],
        snapshot_referee=[("prospect", "OLD"), ("carried", "OLD")],
        bureau_references=[
            (*key, "Ivo", None, "Tav", None, 1) for key in reference_keys
        ],
        applicant_references=[
            reference_keys[2],
            reference_keys[2],
            ("other", "TRADE", 1),
        ],
        address_details=[{"i_address_sr_no": 1, "sz_state": "S", "sz_city": "C"}],
        master_city=[("S", "C", "Port")],
        master_taluk=[("S", "C", "no city")],
    )
    non_prospect_rows = [("listed", "TRADE", "Port"), ("carried", "OLD", None)]
    for ref_types in (["FAMILY", "FAMILY"], ["FAMILY", "TRADE"]):
        expected = non_prospect_rows + [
            ("prospect", ref_type, "Port") for ref_type in ref_types
        ]
        snapshot = customer_reference_refresh(spark, source)
        assert_rows(snapshot, expected, "propno", "ref_type", "city")
        source.pop("applicant_references", None)


def test_separate_tables_are_validated_and_read_independently(
    spark, separate, database, tmp_path
):
    source = separate(feed_list=[("P",)])
    source["feed_list"].write.saveAsTable(f"{database}.due")
    source["feed_details"].write.parquet(str(tmp_path / "sourced"))
    source |= {
        "feed_list": f"catalog:{database}.due",
        "feed_details": str(tmp_path / "sourced"),
    }
    feed_df = LoanSources(spark, source).feed("list")
    assert_rows(feed_df, [("P",)], "propno")
    assert final_plan(feed_df).count("FileScan") == 1

    source["master_town"] = source["master_city"]
    with pytest.raises(MissingColumnsError, match="master_town lacks taluk_code"):
        LoanSources(spark, source).require("masters")
