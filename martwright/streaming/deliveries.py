"""Stream incoming files into published tables with exactly-once semantics.

Spark's checkpoint tracks the files in each micro-batch and replays the last batch after a restart.
Each table commits its last batch ID atomically with the data and skips replays of that batch. It
also records the checkpoint ID and rejects batches from a different checkpoint. No job sets a
watermark, so late data is never dropped.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.files import join_path, read_json
from martwright.sources.published import Notes, PublishedTable
from martwright.sources.schemas import TABLE_COLUMNS, to_ddl

# Without a watermark, state grows with the number of keys, so keep it on disk rather than the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CheckpointMismatchError(RuntimeError):
    """A table was fed under another checkpoint, so nothing says which deliveries it holds."""


@dataclass(frozen=True)
class Deliveries:
    """A landing directory for the incoming Parquet files of one source table."""

    folder: str
    # Maximum files per micro-batch; defaults to all available files.
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the directory as a stream, using the declared schema of ``table``."""
        reader = spark.readStream.schema(to_ddl(TABLE_COLUMNS[table]))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of the streaming job named ``job``."""

    job: str
    checkpoint_id: str
    number: int
    rows: DataFrame

    @property
    def notes(self) -> Notes:
        """The commit metadata that marks this batch as applied to a table."""
        return {
            f"{self.job}_batch": self.number,
            f"{self.job}_checkpoint": self.checkpoint_id,
        }

    def is_new_to(self, table: PublishedTable) -> bool:
        """Return True if this batch has not yet been committed to ``table``."""
        metadata = table.notes()
        if (
            metadata.get(f"{self.job}_checkpoint", self.checkpoint_id)
            != self.checkpoint_id
        ):
            raise CheckpointMismatchError(
                f"table {table.name} was fed under another checkpoint of {self.job}: restore that"
                " one in place of the new one, or stream all deliveries into a new target"
            )
        return metadata.get(f"{self.job}_batch", -1) < self.number


def process_available_batches(
    stream: DataFrame,
    job: str,
    table: PublishedTable,
    process_batch: Callable[[MicroBatch], None],
) -> None:
    """Call ``process_batch`` for each micro-batch available since the last run, then return.

    A streaming aggregation emits only the updated groups. ``process_batch`` must consume them even
    on replay, because that is what commits Spark's state. The checkpoint is stored under the
    directory of ``table``.
    """
    sc = stream.sparkSession.sparkContext
    checkpoint_path = join_path(table.path, "streams", job)

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            MicroBatch(
                job,
                read_json(sc, join_path(checkpoint_path, "metadata"))["id"],
                batch_id,
                batch_df,
            )
        )

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(dispatch_batch)
        .trigger(availableNow=True)
    )
    with _state_defaults(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_groups(
    agg_df: DataFrame, job: str, table: PublishedTable, key_columns: list[str]
) -> DataFrame:
    """Upsert the streaming aggregate ``agg_df`` into ``table`` and return the updated table."""

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            table.upsert(batch.rows, key_columns, batch.notes)
        else:
            batch.rows.write.format("noop").mode("append").save()

    create_table_if_missing(table, agg_df)
    process_available_batches(agg_df, job, table, process_batch)
    return table.read()


def create_table_if_missing(table: PublishedTable, template_df: DataFrame) -> None:
    """Publish an empty ``table`` with the schema of ``template_df`` if it does not exist."""
    if not table.version():
        table.publish(empty_like(template_df))


def empty_like(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of ``stream``."""
    columns = [f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in stream.dtypes]
    return stream.sparkSession.range(0).selectExpr(*columns)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. A row is new if the first and last batch containing it are the same.
    Batches are identified by the start timestamp that Spark records, which is stable on replay.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
