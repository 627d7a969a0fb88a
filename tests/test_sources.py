"""Tests for seed files, source tables and the scratch directory."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from martwright.shop.seeds import CUSTOMERS_SEED, ORDERS_SEED, PAYMENTS_SEED
from martwright.shop.staging import stage_orders
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import materialize, releases_scratch, scratch_folder
from martwright.sources.seeds import load_seed, read_seed
from martwright.sources.tables import MissingColumnsError, read_table, require_columns
from tests.support import assert_rows, to_multiset

ORDERS_HEADER = "id,user_id,order_date,status\r\n"


@pytest.fixture
def seed_file(tmp_path):
    def write_seed(text):
        (tmp_path / "seed.csv").write_bytes(text.encode())
        return str(tmp_path / "seed.csv")

    return write_seed


def test_load_preserves_special_characters_in_names(spark, tmp_path, target):
    names = ["a,b", 'say "hi"', "back\\", '\\"', "two\nlines", "cr\r\nlf"]
    names += [" pad ", "𠮷é", "NULL", "#x"]
    rows = [(customer_id, name, name) for customer_id, name in enumerate(names)]
    (tmp_path / "in").mkdir()
    for file_index, file_rows in enumerate([rows[:4], rows[4:], [(98, "", None)], []]):
        with open(
            tmp_path / "in" / f"{file_index}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, lineterminator="\n").writerows(
                [CUSTOMERS_SEED.columns, *file_rows]
            )
    loaded = load_seed(spark, CUSTOMERS_SEED, str(tmp_path / "in"), target)
    assert_rows(loaded, [*rows, (98, None, None)])


def test_load_strips_carriage_return_from_last_column(spark, seed_file, target):
    path = seed_file(f"{ORDERS_HEADER}1,2,2024-02-29,shipped \r\n2,,,\r\n")
    expected = [(1, 2, date(2024, 2, 29), "shipped "), (2, None, None, None)]
    assert_rows(load_seed(spark, ORDERS_SEED, path, target), expected)


@pytest.mark.parametrize("multiline", [True, False])
def test_read_seed_handles_mixed_line_endings(spark, tmp_path, multiline):
    for file_index, (eol, alt_eol) in enumerate(
        [("\n", "\r\n"), ("\r\n", "\r\n"), ("\n", "\n")]
    ):
        csv_text = f'id,first_name,last_name{eol}1,a,b{alt_eol}2,a,{alt_eol}3,a,"b,"{alt_eol}4,a,b{eol}'
        (tmp_path / f"{file_index}.csv").write_bytes(csv_text.encode())
    df = read_seed(spark, replace(CUSTOMERS_SEED, multiline=multiline), str(tmp_path))
    assert_rows(df, [(1, "a", "b"), (2, "a", None), (3, "a", "b,"), (4, "a", "b")] * 3)


def test_reload_overwrites_table_and_preserves_duplicates(spark, seed_file, target):
    path = seed_file(
        "id,order_id,payment_method,amount\n1,1,coupon,-5\n1,1,coupon,-5\n,,,\n"
    )
    load_seed(spark, PAYMENTS_SEED, path, target)
    expected = [(1, 1, "coupon", -5), (1, 1, "coupon", -5), (None, None, None, None)]
    assert_rows(load_seed(spark, PAYMENTS_SEED, path, target), expected)


# These files are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    "text",
    [
        f"{ORDERS_HEADER}x,2,2024-01-01,placed\r\n",
        f"{ORDERS_HEADER}1,2,2024-02-30,placed\r\n",
        f"{ORDERS_HEADER}1,2,2024-01,placed\r\n",
        f"{ORDERS_HEADER}1,2,2024-01-01\r\n",
        f"{ORDERS_HEADER}1,2,2024-01-01,placed,extra\r\n",
        f"{ORDERS_HEADER}1,2,2024-01-01,placed\n2,2,2024-01-01,placed\r\n",
        "user_id,id,order_date,status\r\n1,2,2024-01-01,placed\r\n",
    ],
)
def test_malformed_file_fails_load_and_leaves_table_unchanged(
    spark, seed_file, target, text
):
    load_seed(spark, ORDERS_SEED, seed_file(f"{ORDERS_HEADER}7,,,\r\n"), target)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        load_seed(spark, ORDERS_SEED, seed_file(text), target)
    assert_rows(PublishedTable(spark, target, "raw_orders").read(), [(7,)], "id")


def test_source_can_be_a_catalog_database(spark, awkward):
    spark.sql("CREATE DATABASE landing")
    read_table(spark, awkward, "raw_orders").write.saveAsTable("landing.raw_orders")
    require_columns(spark, "catalog:landing", "raw_orders")
    assert to_multiset(stage_orders(spark, "catalog:landing")) == to_multiset(
        stage_orders(spark, awkward)
    )


def test_error_lists_missing_columns_and_nested_fields(spark, awkward):
    require_columns(spark, awkward, "prior_snapshots", ["propno", "scan.doc_code"])
    with pytest.raises(MissingColumnsError, match="lacks colour, scan.size"):
        require_columns(
            spark, awkward, "prior_snapshots", ["colour", "propno", "scan.size"]
        )


def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "raw_customers.parquet"))
    with pytest.raises(MissingColumnsError, match="first_name"):
        read_table(spark, str(tmp_path), "raw_customers")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_job_cleans_up_only_its_own_unused_tables(spark):
    materialized_dfs = [materialize(spark.range(3))]

    @releases_scratch
    def job():
        for _ in range(2):
            materialized_dfs.append(materialize(materialized_dfs[-1]))
        return materialized_dfs[-1]

    assert job().count() == 3
    files = [
        Path(df.inputFiles()[0].removeprefix("file://")) for df in materialized_dfs
    ]
    assert [file.exists() for file in files] == [True, False, True]


def test_checkpoint_dir_is_required_outside_local_mode(spark, monkeypatch):
    unconfigured_spark = SimpleNamespace(conf={}, sparkContext=spark.sparkContext)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch_folder(unconfigured_spark, "x") != scratch_folder(
        unconfigured_spark, "x"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(unconfigured_spark, "x")
