"""Tests that Python workers receive small batches and release memory between stages."""

import weakref

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm import worker_memory
from martwright.llm.phrase_index import build_index, indexed_documents
from martwright.llm.tasks import BATCH_BYTES_CONFIG_KEY, map_batches, map_column
from tests.support import assert_rows, settings


@pytest.fixture
def texts(spark):
    """Return a single-partition DataFrame with 12 MB of text."""
    return spark.range(0, 1200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )


def get_batch_sizes(df):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    return [row.rows for row in map_batches(df, count_rows, "rows bigint").collect()]


def test_workers_receive_long_texts_in_small_batches(texts):
    batch_sizes = get_batch_sizes(texts)
    assert sum(batch_sizes) == 1200 and max(batch_sizes) <= 250
    batch_size_col = map_column(
        F.col("text"), lambda batch: pa.repeat(len(batch), len(batch)), "bigint"
    )
    assert (
        texts.select(batch_size_col.alias("rows")).agg(F.max("rows")).first()[0] <= 250
    )


def test_respects_session_batch_size(spark, texts):
    with settings(spark, {BATCH_BYTES_CONFIG_KEY: str(64 << 20)}):
        assert get_batch_sizes(texts) == [1200]


@pytest.mark.parametrize("batch_bytes", [1000, 64 << 20])
def test_index_segment_size_is_independent_of_batch_size(spark, texts, batch_bytes):
    with settings(spark, {BATCH_BYTES_CONFIG_KEY: str(batch_bytes)}):
        index = build_index(texts.filter("doc_id < 25"), segment_bytes=105_000)
    assert_rows(
        indexed_documents(index).groupBy("segment").count(), [(0, 10), (1, 10), (2, 5)]
    )


def test_cached_value_is_evicted_when_stage_changes(monkeypatch):
    cached_fn = worker_memory.cached_for_stage(lambda name: {name})
    monkeypatch.setattr(worker_memory, "_stage", lambda: 1)
    value_ref = weakref.ref(cached_fn("a"))
    worker_memory.release_memory()
    assert cached_fn("a") is value_ref()
    monkeypatch.setattr(worker_memory, "_stage", lambda: 2)
    worker_memory.release_memory()
    assert value_ref() is None
    assert (cached_fn("a"), cached_fn("b")) == ({"a"}, {"b"})
