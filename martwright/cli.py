"""Build, refresh, test and inspect the warehouse from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import JOBS
from martwright.loans.audits import run_source_tests
from martwright.loans.models import SNAPSHOTS
from martwright.plans.backfill import backfill
from martwright.plans.nightly import (
    resume_refresh,
    run_nightly_refresh,
    snapshot_status,
    start_refresh,
)
from martwright.plans.shop import build_shop
from martwright.plans.warehouse import publish_to_catalog
from martwright.quality.data_tests import (
    DataTestRun,
    run_tests,
    parse_test_declarations,
)
from martwright.session import build_session
from martwright.shop.merges import merge_late_payments, merge_new_orders
from martwright.shop.quality import run_shop_tests, run_stored_tests
from martwright.shop.staging import STAGING_VIEWS, read_staged, staged_orders
from martwright.sources.files import join_path
from martwright.sources.published import PublishedTable
from martwright.sources.tables import Source
from martwright.streaming.customers import maintain_customers_mart
from martwright.streaming.deliveries import Deliveries
from martwright.streaming.enquiries import (
    maintain_daily_enquiries,
    maintain_monthly_prospects,
)
from martwright.streaming.payments import maintain_order_payments, take_in_payments
from martwright.streaming.scans import maintain_document_state, refresh_listed_scans

log = logging.getLogger(__name__)

_SNAPSHOTS = {snapshot.name: snapshot for snapshot in SNAPSHOTS}
_SUITES = {"shop": run_shop_tests, "loans": run_source_tests}
_STREAMS = {
    "payment_intake": take_in_payments,
    "order_payments": maintain_order_payments,
    "customers_mart": maintain_customers_mart,
    "listed_scans": refresh_listed_scans,
    "document_state": maintain_document_state,
    "daily_enquiries": maintain_daily_enquiries,
    "monthly_prospects": maintain_monthly_prospects,
}

# The streaming jobs' parameters, and the table whose deliveries each stands for.
_STREAM_SOURCE_TABLES = {
    "orders": "raw_orders",
    "payments": "raw_payments",
    "feeds": "proposal_feeds",
    "scans": "document_scans",
}


def _source(text: str) -> Source:
    """A source as it is given, or for a JSON file, the place of each table that it names."""
    return (
        json.loads(Path(text).read_text(encoding="utf-8"))
        if text.endswith(".json")
        else text
    )


_OPTIONS = {
    "source": {
        "required": True,
        "type": _source,
        "help": "folder of <table>.parquet, catalog:<database>, or JSON file of table: place",
    },
    "target": {
        "required": True,
        "help": "folder of the published tables, or catalog:<database>",
    },
    "run-time": {"type": datetime.fromisoformat, "help": "in UTC; default: now"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show its result.

    The exit code is 1 if ``test`` or ``check`` finds failures, and 2 if the command itself fails.
    """
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"martwright {args.command}"
    )
    try:
        result = args.run(spark, args)
        rows = result.report if isinstance(result, DataTestRun) else result
        rows.show(args.rows, truncate=60)
    except Exception:
        log.exception("%s failed", args.command)
        return 2
    return int(isinstance(result, DataTestRun) and not result.passed)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a batch job. One that publishes nothing has its result published under its name."""
    job = JOBS[args.name]
    result = _call_with_supported_args(
        job, spark, source=args.source, target=args.target, run_time=args.run_time
    )
    if "target" in inspect.signature(job).parameters:
        return result
    return PublishedTable(spark, args.target, args.name).publish(result)


def _shop(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the shop's CSV files, build its views and marts, and test them."""
    return build_shop(spark, args.seeds, args.target, multiline=not args.splittable)


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish all ten models in a database of the catalog, and list its columns."""
    return publish_to_catalog(spark, args.source, args.database, args.run_time, runs=1)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update the customers mart for new orders, or the orders mart for late payments."""
    table = PublishedTable(spark, args.target, args.mart)
    customers, orders, payments = (
        read_staged(spark, args.source, view) for view in STAGING_VIEWS
    )
    delivery = spark.read.parquet(args.delivery)
    if args.mart == "customers":
        merge_new_orders(table, staged_orders(delivery), customers, orders, payments)
    else:
        merge_late_payments(table, delivery, payments)
    return table.read()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the five loan snapshots."""
    start_refresh(spark, args.source, args.target, args.run_time)
    return snapshot_status(spark, args.target)


def _night(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit the published loan snapshots, warn of losses, then refresh all five."""
    return run_nightly_refresh(spark, args.source, args.target, args.run_time)


def _restart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Finish a refresh that stopped halfway."""
    resume_refresh(spark, args.source, args.target)
    return snapshot_status(spark, args.target)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Catch up missed refreshes of one snapshot."""
    backfill(spark, args.source, args.target, _SNAPSHOTS[args.snapshot], args.run_times)
    return snapshot_status(spark, args.target)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the deliveries that have arrived since the stream last ran."""
    deliveries = {
        parameter: Deliveries(join_path(args.deliveries, table), args.files_per_batch)
        for parameter, table in _STREAM_SOURCE_TABLES.items()
    }
    return _call_with_supported_args(
        _STREAMS[args.name], spark, source=args.source, target=args.target, **deliveries
    )


def _test(spark: SparkSession, args: argparse.Namespace) -> DataTestRun:
    """Run the data tests of the shop or the loan sources; with a target, on the stored marts."""
    if args.suite == "shop" and args.target:
        return run_stored_tests(spark, args.target, args.source)
    if args.target or not args.source:
        raise ValueError("name a source, or for the shop a target")
    return _SUITES[args.suite](spark, args.source)


def _check(spark: SparkSession, args: argparse.Namespace) -> DataTestRun:
    """Run the data tests of a JSON file on published tables."""
    tests = parse_test_declarations(
        json.loads(args.declaration.read_text(encoding="utf-8"))
    )
    names = {
        name
        for test in tests
        for name in (test.model, test.arguments.get("to"))
        if name
    }
    tables = [PublishedTable(spark, args.target, name) for name in names]
    models = {table.name: table.read() for table in tables if table.version()}
    return run_tests(spark, tests, models)


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a published table."""
    return PublishedTable(spark, args.target, args.table).read(args.version)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite a merged table as one folder, and log the folders that are no longer needed."""
    table = PublishedTable(spark, args.target, args.table)
    rows = table.compact()
    for folder in table.superseded_folders(args.keep_versions):
        log.info("superseded: %s", folder)
    return rows


def _call_with_supported_args(
    job: Callable[..., DataFrame], spark: SparkSession, **offered: object
) -> DataFrame:
    """Call ``job`` with those of the ``offered`` arguments that it takes."""
    taken = inspect.signature(job).parameters
    return job(
        spark, **{name: value for name, value in offered.items() if name in taken}
    )


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"),
            help=_docstring_summary(run),
            description=_docstring_summary(run),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in options:
            sub.add_argument(f"--{option}", **_OPTIONS[option])
        sub.add_argument(
            "--rows", type=int, default=25, help="how many result rows to show"
        )
        sub.set_defaults(run=run, run_time=datetime.now(UTC))
        return sub

    job = command(_job, "source", "target", "run-time")
    job.add_argument("name", choices=JOBS, metavar="name", help="one of the jobs below")
    job.epilog = "\n".join(
        f"{name}\n    {_docstring_summary(function)}" for name, function in JOBS.items()
    )
    shop = command(_shop, "target")
    shop.add_argument("--seeds", required=True, help="folder of <table>.csv")
    shop.add_argument(
        "--splittable", action="store_true", help="no field holds a line break"
    )
    command(_catalog, "source", "run-time").add_argument("database")
    merge = command(_merge, "source", "target")
    merge.add_argument("mart", choices=["customers", "orders"])
    merge.add_argument(
        "--delivery", required=True, help="the rows that are new in the source"
    )
    command(_refresh, "source", "target", "run-time")
    command(_night, "source", "target", "run-time")
    command(_restart, "source", "target")
    catch_up = command(_backfill, "source", "target")
    catch_up.add_argument("snapshot", choices=_SNAPSHOTS)
    catch_up.add_argument("run_times", nargs="+", type=datetime.fromisoformat)
    stream = command(_stream, "source", "target")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--deliveries", required=True, help="folder of <table>/<file>.parquet"
    )
    stream.add_argument("--files-per-batch", type=int)
    test = command(_test)
    test.add_argument("suite", choices=_SUITES)
    for option in ("source", "target"):
        test.add_argument(f"--{option}", **{**_OPTIONS[option], "required": False})
    command(_check, "target").add_argument("declaration", type=Path)
    show = command(_show, "target")
    show.add_argument("table")
    show.add_argument("--version", type=int, help="default: the current one")
    compact = command(_compact, "target")
    compact.add_argument("table")
    compact.add_argument("--keep-versions", type=int, default=7)
    return parser
