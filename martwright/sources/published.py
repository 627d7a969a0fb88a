"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Spark cannot overwrite a directory it is reading from, and an interrupted overwrite loses the table.
Every write therefore goes to a new directory. Only after it completes is a small journal record
committed, listing the directories that make up the new version::

    <table>/data/<random name>/          Parquet files, never modified or deleted
    <table>/versions/000000000003.json   schema, folders and notes of version 3

Merges are copy-on-write: a version's directories contain only its live rows, so a read is a plain
scan. Large merged tables are bucketed by key, and a merge rewrites only the affected buckets. In a
``catalog:<database>`` target, each version is a single directory that the catalog table points to.
A table supports one writer at a time and any number of readers.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.operators.joins import Sized, lookup_join, measure_size
from martwright.sources.catalog import (
    parse_database_name,
    resolve_target_folder,
    register_external_table,
)
from martwright.sources.files import Journal, join_path, folder_bytes, subfolders
from martwright.sources.scratch import materialize, releases_scratch, target_or_scratch

Notes = Mapping[str, object]

# Write-audit-publish hook: receives a written but uncommitted version, and raises to block it.
Audit = Callable[[DataFrame], None]

# Target bucket size in bytes. A table is rebucketed once its buckets average over twice this size.
BUCKET_SETTING = "spark.martwright.bucketBytes"
_DEFAULT_BUCKET_BYTES = 128 << 20

# Compaction threshold for the number of appended directories, or of files per bucket.
MAX_PARTS = 12

# Files of this average size already scan efficiently, so compacting them is not worth a shuffle.
_LARGE_FILE_BYTES = 1 << 20

_BUCKET = "_bucket"


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    key: list[str]
    folders: list[str]
    notes: dict
    buckets: int = 1
    size: int = 0

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets))


class PublishedTable:
    """A versioned table in a directory or ``catalog:<database>`` target.

    If ``target`` is None, the table is stored in a scratch directory.
    """

    def __init__(self, spark: SparkSession, target: str | None, name: str):
        self.spark = spark
        self.name = name
        self.path = join_path(
            resolve_target_folder(spark, target_or_scratch(spark, target)), name
        )
        self._database = parse_database_name(target)
        self._journal = Journal(spark.sparkContext, join_path(self.path, "versions"))

    def version(self) -> int:
        """Return the current version number, or 0 if the table has never been published."""
        return self._journal.last_number()

    def notes(self, version: int | None = None) -> Notes:
        """Return the metadata that jobs committed with a version, such as their run time."""
        number = version or self.version()
        return self._journal.read(number)["notes"] if number else {}

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version``, which defaults to the current version."""
        manifest = self._load(version)
        return self._scan(manifest, manifest.folders)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read the buckets containing ``keys``, or the whole table if not bucketed by that key."""
        current = self._load()
        return self._scan(current, self._folders_of(current, keys))

    def publish(
        self,
        rows: DataFrame,
        notes: Notes | None = None,
        audit: Audit | None = None,
        description: str | None = None,
    ) -> DataFrame:
        """Overwrite the table and its notes, and return the published rows."""
        number = self.version() + 1
        schema = rows.schema.toNullable().jsonValue()
        version = _Version(number, schema, [], self._write(rows), dict(notes or {}))
        return self._commit(version, audit, description)

    def append(self, rows: DataFrame, notes: Notes | None = None) -> DataFrame:
        """Append ``rows``, aligned to the table schema by column name, and return the table."""
        version = replace(self._next(notes), key=[], buckets=1)
        retained_dirs = [] if self._database else version.folders
        if len(retained_dirs) >= MAX_PARTS:
            # Skip compacting directories larger than all later ones combined, to limit rewrites.
            sizes = [self._bytes([d]) for d in retained_dirs]
            retained_dirs = [
                d
                for i, d in enumerate(retained_dirs[:-2])
                if sizes[i] > sum(sizes[i + 1 :])
            ]
        rewrite_df = self._scan(
            version, [d for d in version.folders if d not in retained_dirs]
        )
        new_dirs = self._write(rewrite_df.union(_align_to_schema(rows, rewrite_df)))
        return self._commit(replace(version, folders=[*retained_dirs, *new_dirs]))

    @releases_scratch
    def upsert(
        self, rows: DataFrame, key: Sequence[str], notes: Notes | None = None
    ) -> DataFrame:
        """Upsert ``rows``, replacing existing rows with the same key, and return the table."""
        updates_df = materialize(rows)
        return self.replace_keys(
            measure_size(updates_df.select(*key)), updates_df, notes
        )

    def replace_keys(
        self,
        keys: Sized,
        rows: DataFrame,
        notes: Notes | None = None,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Atomically delete the rows matching ``keys`` and insert ``rows``, then return the table.

        Null keys delete nothing. ``rows`` are aligned to the table schema by column name.
        """
        version = self._next(notes)
        key = keys.rows.columns
        if version.key and version.key != key:
            raise ValueError(
                f"table {self.name} is merged by {version.key}, not by {key}"
            )
        table_bytes = (
            version.size if version.buckets > 1 else self._bytes(version.folders)
        )
        ideal_buckets = table_bytes / int(
            self.spark.conf.get(BUCKET_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        needs_rebucket = ideal_buckets > 2 * version.buckets and not self._database
        affected_dirs = (
            version.folders if needs_rebucket else self._folders_of(version, keys.rows)
        )
        num_buckets = math.ceil(ideal_buckets) if needs_rebucket else version.buckets
        version = replace(version, key=key, buckets=num_buckets)

        existing_df = self._scan(version, affected_dirs)
        merge_dfs = _align_to_schema(
            lookup_join(existing_df, keys, key, "left_anti"), existing_df
        ), _align_to_schema(rows, existing_df)
        num_files = len(existing_df.inputFiles())
        affected_bytes = self._bytes(affected_dirs)
        max_files = MAX_PARTS * len(affected_dirs) * max(ideal_buckets / num_buckets, 1)
        needs_compaction = num_files > max(
            max_files, affected_bytes / _LARGE_FILE_BYTES
        )
        new_dirs = self._write(
            _partition_for_write(
                version, *merge_dfs, deal_all=needs_rebucket or needs_compaction
            )
        )
        if num_buckets > 1:
            version = replace(
                version, size=table_bytes - affected_bytes + self._bytes(new_dirs)
            )
        retained_dirs = sorted(set(version.folders).difference(affected_dirs))
        return self._commit(
            replace(version, folders=[*retained_dirs, *new_dirs]), audit
        )

    def compact(self) -> DataFrame:
        """Rewrite the table as a single directory of evenly sized files."""
        return self.publish(self.read().hint("rebalance"), self.notes())

    def superseded_folders(self, versions_to_keep: int) -> list[str]:
        """List directories used only by expired versions, for a storage retention job to delete."""
        dirs_by_version = [
            self._journal.read(number)["folders"]
            for number in range(1, self.version() + 1)
        ]
        expired_dirs = (
            set()
            .union(*dirs_by_version)
            .difference(*dirs_by_version[-max(versions_to_keep, 1) :])
        )
        return [self._data_path(d) for d in sorted(expired_dirs)]

    def _folders_of(self, version: _Version, keys: DataFrame) -> list[str]:
        if version.buckets == 1 or version.key != keys.columns:
            return version.folders
        typed_keys = _align_to_schema(
            keys, self._scan(version, []).select(*version.key)
        )
        bucket_dirs = {
            f"{_BUCKET}={n}"
            for (n,) in typed_keys.select(version.bucket()).distinct().collect()
        }
        return [d for d in version.folders if d.partition("/")[2] in bucket_dirs]

    def _commit(
        self,
        version: _Version,
        audit: Audit | None = None,
        description: str | None = None,
    ) -> DataFrame:
        rows = self._scan(version, version.folders)
        if audit:
            audit(rows)
        if self._database:
            [path] = map(self._data_path, version.folders)
            name = f"{self._database}.{self.name}"
            register_external_table(self.spark, name, path, rows.schema, description)
        self._journal.write(version.number, asdict(version))
        return rows

    def _next(self, notes: Notes | None) -> _Version:
        current = self._load()
        return replace(
            current, number=current.number + 1, notes={**current.notes, **(notes or {})}
        )

    def _load(self, number: int | None = None) -> _Version:
        current = self.version()
        if not current:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        if number is not None and not 1 <= number <= current:
            raise FileNotFoundError(
                f"table {self.name} has versions 1 to {current}, not {number}"
            )
        version = _Version(**self._journal.read(number or current))
        if version.key and version.buckets == 1 and len(version.folders) > 1:
            raise ValueError(
                f"table {self.name} has merges that release 0.1 must compact first"
            )
        return version

    def _write(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` to a new directory, partitioned by the bucket column if present."""
        dir_name = uuid4().hex
        path = self._data_path(dir_name)
        if _BUCKET not in rows.columns:
            rows.write.parquet(path)
            return [dir_name]
        rows.write.partitionBy(_BUCKET).parquet(path)
        return [
            join_path(dir_name, name)
            for name in subfolders(self.spark.sparkContext, path)
        ]

    def _scan(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*map(self._data_path, folders))

    def _bytes(self, folders: Sequence[str]) -> int:
        return sum(
            folder_bytes(self.spark.sparkContext, self._data_path(f)) for f in folders
        )

    def _data_path(self, dir_name: str) -> str:
        return join_path(self.path, "data", dir_name)


def _align_to_schema(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    return rows.select(*reference_df.columns).to(reference_df.schema)


def _partition_for_write(
    version: _Version, existing: DataFrame, new: DataFrame, deal_all: bool
) -> DataFrame:
    """Union the existing and new rows and partition them for writing.

    Existing rows are already grouped by bucket, so they are shuffled only if ``deal_all`` is set.
    """
    partition_cols = [_BUCKET] if version.buckets > 1 else []
    if partition_cols:
        existing, new = (
            rows.withColumn(_BUCKET, version.bucket()) for rows in (existing, new)
        )
    if deal_all:
        return existing.union(new).hint("rebalance", *partition_cols)
    return existing.union(
        new.hint("rebalance", *partition_cols) if partition_cols else new
    )
