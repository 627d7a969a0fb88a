"""Readers for the lender's sources that split stacked tables and standardize the proposal key."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.aggregates import union_by_name
from martwright.operators.joins import Sized, measure_size
from martwright.sources.schemas import (
    SNAPSHOT_COLUMNS,
    STACKED_PARTS,
    TABLE_COLUMNS,
    part_table_name,
)
from martwright.sources.tables import Source, read_table, require_columns

# Jobs never read the system clock. This default applies when the caller passes no run time.
DEFAULT_RUN_TIME = datetime(2024, 6, 15, 10)

# Maps each transaction table to its proposal number column.
PROPOSAL_COLUMNS = {
    "document_remarks": "sz_application_no",
    "document_scans": "sz_application_no",
    "hold_payments": "szloanapplnno",
    "deviations": "sz_application_no",
    "bureau_references": "sz_application_no",
}


def snapshot_columns(name: str) -> list[str]:
    """Return the published columns of a snapshot, in order."""
    return ["propno", *SNAPSHOT_COLUMNS[name]]


class LoanSources:
    """Reads the loan tables of ``source``.

    Feeds, masters and snapshots may each be stored as one stacked (unioned) table or as separate
    part tables.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source

    def table(self, name: str) -> DataFrame:
        """Read a table's declared columns, unioning its parts if they are stored separately.

        A filter on the first (discriminator) column then prunes the other parts from the plan.
        """
        if not self._keeps_apart(name):
            return read_table(self.spark, self.source, name)
        part_col, *columns = TABLE_COLUMNS[name]
        parts = (
            self._part(name, p).withColumn(part_col, F.lit(p))
            for p in STACKED_PARTS[name]
        )
        return union_by_name(parts).select(part_col, *columns)

    def transactions(self, name: str) -> DataFrame:
        """Read a transaction table, renaming its proposal number column to ``propno``."""
        return self.table(name).withColumnRenamed(PROPOSAL_COLUMNS[name], "propno")

    def feed(self, *names: str) -> DataFrame:
        """Return the rows of the named proposal feeds."""
        return self.table("proposal_feeds").filter(F.col("feed").isin(*names))

    def prior_snapshot(self, name: str) -> DataFrame:
        """Read the snapshot written by earlier loads, the baseline for the first refresh."""
        if self._keeps_apart("prior_snapshots"):
            return self._part("prior_snapshots", name)
        snapshots = read_table(
            self.spark, self.source, "prior_snapshots", _prior_columns(name)
        )
        return snapshots.filter(F.col("snapshot_name") == name).drop("snapshot_name")

    def applicant_references(self) -> DataFrame | None:
        """Read applicant-provided references, or return None if that table is not configured."""
        if isinstance(self.source, str) or "applicant_references" not in self.source:
            return None
        self.require("applicant_references")
        return self.table("applicant_references")

    def require(self, name: str) -> None:
        """Raise if the table, or any of its parts, is missing a declared column."""
        parts = STACKED_PARTS[name] if self._keeps_apart(name) else ()
        for table in [part_table_name(name, part) for part in parts] or [name]:
            require_columns(self.spark, self.source, table)

    def require_prior_snapshot(self, name: str) -> None:
        """Raise if the prior snapshot is missing a required column."""
        if self._keeps_apart("prior_snapshots"):
            require_columns(
                self.spark, self.source, part_table_name("prior_snapshots", name)
            )
        else:
            require_columns(
                self.spark, self.source, "prior_snapshots", _prior_columns(name)
            )

    @cached_property
    def masters(self) -> Sized:
        """All code lists, measured once so that lookup joins can decide whether to broadcast."""
        return measure_size(self.table("masters"))

    def _keeps_apart(self, name: str) -> bool:
        is_stacked = name in STACKED_PARTS or name == "prior_snapshots"
        return (
            is_stacked and not isinstance(self.source, str) and name not in self.source
        )

    def _part(self, table_name: str, part: str) -> DataFrame:
        return read_table(self.spark, self.source, part_table_name(table_name, part))


def _prior_columns(name: str) -> tuple[str, ...]:
    return (
        "snapshot_name",
        "propno",
        *(f"{name}.{field}" for field in SNAPSHOT_COLUMNS[name]),
    )
