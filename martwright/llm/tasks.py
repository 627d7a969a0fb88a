"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import martwright
from martwright.llm.worker_memory import release_memory
from martwright.sources.files import join_path, write_new_file
from martwright.sources.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays take about 50x the text size, so this limits a task to a few dozen megabytes.
SLICE_BYTES = 1 << 19

# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
ROW_BYTES = 64

# Each batch is held in the Python worker, with several more copies in JVM off-heap memory, which is
# not returned to the OS when freed. Spark's default is 64 MiB. This smaller limit applies unless
# the session sets its own.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2_000_000


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition."""

    def apply(batches: Batches) -> Batches:
        release_memory()
        yield from function(batches)
        release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, key: str, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``function`` to each group. The caller must bound group sizes."""

    def apply(group: pa.Table) -> pa.Table:
        result = function(group)
        release_memory()
        return result

    _prepare_session(df.sparkSession)
    return df.groupBy(key).applyInArrow(apply, schema)


def map_column(
    column: Column, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``function`` to batches of ``column`` as an Arrow UDF returning ``return_type``."""

    def apply(values: pa.Array) -> pa.Array:
        result = function(values)
        release_memory()
        return result

    _prepare_session(SparkSession.active())
    return F.arrow_udf(apply, return_type)(column)


def map_texts(
    text: Column, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Like ``map_column``, but pass small slices of whole texts, with nulls as empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[s].fill_null("")) for s in text_slices(texts)]
        )

    return map_column(text, apply_to_slices, return_type)


def split_text_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches to fit ``max_bytes`` of ``text``, replacing null texts with empty strings."""
    for batch in batches:
        text_idx = batch.schema.get_field_index("text")
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows].set_column(
                text_idx, "text", batch["text"][rows].fill_null("")
            )


def coalesce_text_batches(batches: Batches, max_bytes: int) -> Batches:
    """Like ``split_text_batches``, but also merge consecutive batches up to ``max_bytes``."""
    pending, pending_bytes = [], 0
    for batch in split_text_batches(batches, max_bytes):
        batch_bytes = (
            pc.sum(pc.binary_length(batch["text"])).as_py() + len(batch) * ROW_BYTES
        )
        if pending and pending_bytes + batch_bytes > max_bytes:
            merged = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield merged
        pending.append(batch)
        pending_bytes += batch_bytes
    if pending:
        yield pa.concat_batches(pending)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of ``texts`` of at most ``max_bytes``. An oversized text gets its own slice."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, max_bytes
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``.

    An item larger than ``limit`` gets its own slice.
    """
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between ``offsets``, which must cover ``values``. Empty segments give 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def to_byte_buffer(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    _, offset_buffer, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def from_byte_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array over ``data`` without copying it. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def with_fields(df: DataFrame, struct_column: Column, *names: str) -> DataFrame:
    """Add the named struct fields as top-level columns, replacing any with the same names."""
    return df.withColumns({name: struct_column[name] for name in names})


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    _ship_library(spark.sparkContext)


@cache
def _ship_library(context: SparkContext) -> None:
    """Distribute this package as a zip so executors can import it without having it installed."""
    package_dir = Path(martwright.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = join_path(
        scratch_folder(SparkSession.active(), "code"), "martwright_tasks.zip"
    )
    write_new_file(context, path, buffer.getvalue())
    context.addPyFile(path)
