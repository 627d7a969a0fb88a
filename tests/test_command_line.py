"""End-to-end CLI tests covering arguments, published tables, console output and exit codes."""

import json

import pytest

from martwright.cli import main
from martwright.jobs import JOBS
from martwright.sources.published import PublishedTable
from tests.support import assert_rows, write_table

pytestmark = pytest.mark.usefixtures("spark")


def test_job_receives_run_time_and_target(spark, awkward, target):
    path_args = ["--source", awkward, "--target", target]
    assert (
        main(
            [
                "job",
                "deferral_refresh",
                *path_args,
                "--run-time",
                "2024-03-01T02:00+05:30",
            ]
        )
        == 0
    )
    assert (
        PublishedTable(spark, target, "deferral").notes()["run_time"]
        == "2024-02-29T20:30:00"
    )


def test_show_prints_report_published_under_job_name(awkward, target, capsys):
    main(
        [
            "job",
            "whole_dollar_loss",
            "--source",
            awkward,
            "--target",
            target,
            "--rows",
            "0",
        ]
    )
    assert "gift_card" not in capsys.readouterr().out
    main(["show", "whole_dollar_loss", "--target", target])
    assert "gift_card" in capsys.readouterr().out


def test_exit_code_reflects_data_test_results(awkward, empty):
    assert main(["test", "shop", "--source", empty]) == 0
    assert main(["test", "shop", "--source", awkward]) == 1


def test_command_error_returns_distinct_exit_code(awkward, target, caplog):
    assert main(["show", "nothing", "--target", target]) == 2
    assert main(["job", "orders_mart", "--source", awkward, "--target", ""]) == 2
    assert "target folder must not be empty" in caplog.text


def test_merge_updates_published_mart(spark, make_source, target):
    initial_source = make_source(raw_customers=[(1,), (2,)])
    updated_source = make_source(raw_customers=[(1,), (2,)], raw_orders=[(10, 2)])
    main(["job", "customers_mart", "--source", initial_source, "--target", target])
    delivery_args = ["--delivery", f"{updated_source}/raw_orders.parquet"]
    assert (
        main(
            [
                "merge",
                "customers",
                *delivery_args,
                "--source",
                updated_source,
                "--target",
                target,
            ]
        )
        == 0
    )
    mart = PublishedTable(spark, target, "customers").read()
    assert_rows(mart, [(1, None), (2, 1)], "customer_id", "number_of_orders")


def test_check_runs_custom_data_tests_on_published_tables(awkward, target, tmp_path):
    main(["job", "orders_mart", "--source", awkward, "--target", target])
    config_path = tmp_path / "tests.json"
    for column, exit_code in (("order_id", 0), ("customer_id", 1)):
        config_path.write_text(json.dumps({"orders": {column: ["unique", "not_null"]}}))
        assert main(["check", str(config_path), "--target", target]) == exit_code


def test_stream_discovers_input_files_by_table_name(spark, empty, target, tmp_path):
    write_table(
        tmp_path / "in/raw_payments/1.parquet", "raw_payments", [(1, 5, "coupon", 1)]
    )
    path_args = [
        "--source",
        empty,
        "--target",
        target,
        "--deliveries",
        str(tmp_path / "in"),
    ]
    assert main(["stream", "order_payments", *path_args]) == 0
    assert PublishedTable(spark, target, "order_payments").read().first().order_id == 5


def test_backfill_publishes_a_version_per_run_time(spark, awkward, target):
    main(
        [
            "backfill",
            "scan",
            "2024-02-15",
            "2024-01-15",
            "--source",
            awkward,
            "--target",
            target,
        ]
    )
    table = PublishedTable(spark, target, "scan")
    assert (table.version(), table.notes()["run_time"]) == (2, "2024-02-15T00:00:00")


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.splitlines())
