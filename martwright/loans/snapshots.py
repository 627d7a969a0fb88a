"""Incremental refresh logic shared by all five snapshots.

A run rebuilds the rows of the refreshed proposals from the source and carries all other rows
forward; a refreshed proposal with no source rows is deleted. The first run starts from the source's
prior snapshot and writes the full, deduplicated table. Later runs start from the last published
version: they carry rows forward without comparing or shuffling them, and rewrite only the buckets
that contain refreshed proposals.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import as_utc
from martwright.functions.text import truncate_to_width
from martwright.loans.prospects import FLOWS, LIST_STAGE, get_refresh_keys
from martwright.loans.sources import LoanSources, snapshot_columns
from martwright.operators.joins import Sized, lookup_join, materialize_sized
from martwright.operators.refresh import merge_refreshed_rows, filter_by_keys
from martwright.sources.published import Audit, Notes, PublishedTable
from martwright.sources.scratch import target_or_scratch
from martwright.sources.tables import Source

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotSpec:
    """Refresh configuration for one snapshot."""

    name: str
    source_table: str
    # Transforms the refreshed proposals' source rows, with stage and entries, into snapshot rows.
    build: Callable[[DataFrame, LoanSources, datetime], DataFrame]
    # The flow whose prospects are refreshed after the listed proposals, if there is a second stage.
    flow: str | None = None
    # Lookup tables that ``build`` reads.
    lookup_tables: tuple[str, ...] = ()
    # Whether ``build`` assigns row numbers, which makes deduplication unnecessary.
    numbered: bool = False
    # The width to which ``build`` truncates the proposal number, if any.
    key_width: int | None = None
    # Named predicates on source rows; each run records how many refreshed rows match each one.
    counted: Mapping[str, Callable[[], Column]] = field(default_factory=dict)


class RefreshRun:
    """Refreshes snapshots in ``target`` using a single run time and shared, cached key lists."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: str | None,
        run_time: datetime,
    ):
        self.sources = LoanSources(spark, source)
        self.target = target_or_scratch(spark, target)
        self.run_time = as_utc(run_time)
        self._keys: dict[str | None, Sized] = {}
        self._key_locks = {flow: Lock() for flow in (None, *FLOWS)}

    def keys(self, snapshot: SnapshotSpec) -> Sized:
        """Return the proposal keys that this run refreshes in ``snapshot``."""
        return self.keys_of_flow(snapshot.flow)

    def keys_of_flow(self, flow: str | None) -> Sized:
        """Return the listed proposals, plus the prospects of ``flow`` unless it is None."""
        with self._key_locks[flow]:
            if flow not in self._keys:
                keys = get_refresh_keys(self.sources, flow, self.run_time)
                self._keys[flow] = materialize_sized(keys)
            return self._keys[flow]

    def table(self, snapshot: SnapshotSpec) -> PublishedTable:
        """Return the target table for ``snapshot``."""
        return PublishedTable(self.sources.spark, self.target, snapshot.name)

    def require_sources(self, snapshot: SnapshotSpec) -> None:
        """Raise if the source is missing any column required to refresh ``snapshot``."""
        for table in (snapshot.source_table, "proposal_feeds", *snapshot.lookup_tables):
            self.sources.require(table)
        if not self.table(snapshot).version():
            self.sources.require_prior_snapshot(snapshot.name)

    def current(self, snapshot: SnapshotSpec) -> DataFrame:
        """Read the latest published version, falling back to the source's prior snapshot."""
        table = self.table(snapshot)
        return (
            table.read()
            if table.version()
            else self.sources.prior_snapshot(snapshot.name)
        )

    def due(self, snapshot: SnapshotSpec, keys: Sized) -> DataFrame:
        """Return the source rows for the distinct ``keys``, with the key list's other columns."""
        return lookup_join(self._source_rows(snapshot), keys, ["propno"], "inner")

    def fresh(self, snapshot: SnapshotSpec, keys: Sized) -> DataFrame:
        """Rebuild the snapshot's distinct rows for ``keys`` from the source."""
        return _to_published_rows(snapshot, self._built(snapshot, keys))

    def adopt(self, snapshot: SnapshotSpec) -> PublishedTable:
        """Return the table ready for merges, first publishing a deduplicated version if needed."""
        table = self.table(snapshot)
        if not table.notes().get("distinct"):
            table.publish(self.current(snapshot).distinct(), {"distinct": True})
        return table

    def rebuild(self, snapshot: SnapshotSpec) -> DataFrame:
        """Publish a full refresh, treating every proposal as listed and ignoring prior snapshots.

        Source rows with a null proposal number are dropped, and their count is recorded as
        ``rows_without_proposal``.
        """
        stage_columns = {"stage": F.lit(LIST_STAGE), "entries": F.lit(1)}
        df = (
            self._source_rows(snapshot)
            .filter("propno IS NOT NULL")
            .withColumns(stage_columns)
        )
        snapshot_df = snapshot.build(df, self.sources, self.run_time)
        null_key_count = self._source_rows(snapshot).filter("propno IS NULL").count()
        notes = {**self._notes(), "rows_without_proposal": null_key_count}
        log.info("rebuilding snapshot %s: %s", snapshot.name, notes)
        return self.table(snapshot).publish(
            _to_published_rows(snapshot, snapshot_df), notes
        )

    def refresh(
        self,
        snapshot: SnapshotSpec,
        keys: Sized | None = None,
        notes: Notes | None = None,
        audit: Audit | None = None,
    ) -> PublishedTable:
        """Refresh ``keys`` (default: this run's proposals) and publish a new snapshot version."""
        keys = keys or self.keys(snapshot)
        table = self.table(snapshot)
        if snapshot.key_width:
            # Deduplication is deferred to the merge, as these rows may duplicate existing ones.
            new_df = self._built(snapshot, keys).selectExpr(
                *snapshot_columns(snapshot.name)
            )
        else:
            new_df = self.fresh(snapshot, keys)
        notes = {**self._notes(), **self._counts(snapshot, keys), **(notes or {})}
        if table.notes().get("distinct"):
            affected = get_affected_keys(snapshot, keys)
            if snapshot.key_width:
                existing_df = filter_by_keys(
                    table.read_around(affected.rows), affected, "propno"
                )
                new_df = merge_refreshed_rows(
                    existing_df, new_df, keys, "propno", overlapping=True
                )
            table.replace_keys(affected, new_df, notes, audit)
        else:
            old_df = self.current(snapshot)
            merged = merge_refreshed_rows(
                old_df, new_df, keys, "propno", bool(snapshot.key_width)
            )
            table.publish(merged, notes, audit)
        log.info("refreshed snapshot %s: %s", snapshot.name, notes)
        return table

    def _built(self, snapshot: SnapshotSpec, keys: Sized) -> DataFrame:
        return snapshot.build(self.due(snapshot, keys), self.sources, self.run_time)

    def _source_rows(self, snapshot: SnapshotSpec) -> DataFrame:
        return self.sources.transactions(snapshot.source_table)

    def _notes(self) -> Notes:
        return {"distinct": True, "run_time": self.run_time.isoformat()}

    def _counts(self, snapshot: SnapshotSpec, keys: Sized) -> dict[str, int]:
        return {
            name: filter_by_keys(
                self._source_rows(snapshot).filter(cond()), keys, "propno"
            ).count()
            for name, cond in snapshot.counted.items()
        }


def get_affected_keys(snapshot: SnapshotSpec, keys: Sized) -> Sized:
    """Return the published proposal numbers whose rows a refresh of ``keys`` can change.

    If the snapshot truncates proposal numbers, the truncated keys are included too, because rebuilt
    rows are merged with the rows already stored under them.
    """
    if not snapshot.key_width:
        return keys.reduced_to(keys.rows.select("propno"))
    variants = F.array_distinct(
        F.array("propno", truncate_to_width("propno", snapshot.key_width))
    )
    return Sized(
        keys.rows.select(F.explode(variants).alias("propno")), 2 * keys.max_bytes
    )


def _to_published_rows(snapshot: SnapshotSpec, df: DataFrame) -> DataFrame:
    projected = df.selectExpr(*snapshot_columns(snapshot.name))
    return projected if snapshot.numbered else projected.distinct()
