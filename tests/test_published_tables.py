"""Tests that published table writes are atomic and merges rewrite only the affected buckets."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from martwright.operators.joins import measure_size
from martwright.sources import published
from martwright.sources.files import ConcurrentWriteError
from martwright.sources.published import BUCKET_SETTING, PublishedTable
from tests.support import assert_rows, make_df, settings

INITIAL_ROWS = [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)]


@pytest.fixture
def pairs(spark):
    return lambda rows: make_df(spark, "k string, v bigint", rows)


@pytest.fixture
def keys(spark):
    return lambda *values: measure_size(
        make_df(spark, "k string", [(value,) for value in values])
    )


@pytest.fixture
def table(spark, target, pairs):
    table = PublishedTable(spark, target, "pairs")
    table.publish(pairs(INITIAL_ROWS), {"load": 1})
    return table


def test_unpublished_table_cannot_be_read(spark, target):
    table = PublishedTable(spark, target, "none")
    assert (table.version(), table.notes()) == (0, {})
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_can_be_replaced_by_a_query_over_itself(table):
    original_df = table.read()
    table.publish(table.read().filter("v > 3"))
    assert_rows(table.read(), INITIAL_ROWS[3:])
    assert_rows(original_df, INITIAL_ROWS)
    assert_rows(table.read(1), INITIAL_ROWS)


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "IF(id < 7, id, raise_error('x')) AS v"
    )
    with pytest.raises(PySparkException):
        table.publish(failing_df)
    assert table.version() == 1
    assert_rows(table.read(), INITIAL_ROWS)


def test_audit_receives_staged_version_and_can_abort_commit(table, keys, pairs):
    def fail_audit(staged_df):
        assert_rows(staged_df, [("a", 9), *INITIAL_ROWS[2:]])
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.replace_keys(keys("a"), pairs([("a", 9)]), audit=fail_audit)
    assert_rows(table.read(), INITIAL_ROWS)


def test_concurrent_write_fails_for_later_commit(table, pairs):
    with pytest.raises(ConcurrentWriteError):
        table.publish(
            pairs([("slow", 1)]), audit=lambda _: table.publish(pairs([("fast", 1)]))
        )
    assert_rows(table.read(), [("fast", 1)])


def test_merge_inserts_replaces_and_deletes_by_key(table, keys, pairs):
    table.replace_keys(
        keys("a", "b", "d", "e", None), pairs([("a", 7), ("d", 8)]), {"merge": 1}
    )
    assert_rows(table.read(), [("a", 7), ("c", 4), ("d", 8), (None, 5)])
    assert table.notes() == {"load": 1, "merge": 1}


def folders(df):
    return {Path(file).parent for file in df.inputFiles()}


def test_single_key_merge_reads_and_writes_one_bucket(spark, target):
    table = PublishedTable(spark, target, "pairs")
    updates_df = make_df(spark, "k int, v int", [(7, 0)])
    table.publish(spark.range(5000).selectExpr("id AS k", "id AS v"))
    with settings(spark, {BUCKET_SETTING: "8000"}):
        old_dirs = folders(table.upsert(updates_df.selectExpr("1 AS v", "k"), ["k"]))
        assert len(folders(table.read_around(updates_df.select("k")))) == 1
        merged_df = table.upsert(updates_df, ["k"])
    assert (
        len(old_dirs) == len(folders(merged_df)) > 4
        and len(folders(merged_df) - old_dirs) == 1
    )
    assert_rows(merged_df, [(k, 0 if k == 7 else k) for k in range(5000)])


def test_appended_folders_are_compacted(table, pairs, monkeypatch):
    monkeypatch.setattr(published, "MAX_PARTS", 3)
    for n in range(5):
        assert len(folders(table.append(pairs([("x", n)])))) <= 3
    assert_rows(table.read(), [*INITIAL_ROWS, *(("x", n) for n in range(5))])


def test_append_preserves_duplicate_rows(table, pairs):
    table.append(pairs(INITIAL_ROWS[:1]))
    assert_rows(table.read(), INITIAL_ROWS + INITIAL_ROWS[:1])


def test_upsert_rejects_changed_merge_key(table, pairs):
    table.upsert(pairs([("b", 0)]), ["k"])
    with pytest.raises(ValueError, match="merged by"):
        table.upsert(pairs([("b", 0)]), ["v"])


@pytest.mark.parametrize("stored_rows", [10, 20_000])
def test_repeated_merges_do_not_lose_rows(
    spark, target, monkeypatch, keys, pairs, stored_rows
):
    monkeypatch.setattr(published, "MAX_PARTS", 1)
    rng = random.Random(stored_rows)
    expected = {f"k{n}": n for n in range(stored_rows)}
    table = PublishedTable(spark, target, "pairs")
    table.publish(pairs(list(expected.items())))
    for step in range(7):
        deleted, *upserted = (f"k{n}" for n in rng.sample(range(12), 3))
        with settings(spark, {BUCKET_SETTING: str(60_000 // (1 + step))}):
            table.replace_keys(
                keys(deleted, *upserted), pairs([(key, -step) for key in upserted])
            )
        expected.pop(deleted, None)
        expected.update(dict.fromkeys(upserted, -step))
    assert_rows(table.read(), expected.items())
    assert (len(folders(table.read())) > 6) == (stored_rows > 10)


def test_superseded_folders_are_listed_but_not_deleted(table, pairs):
    table.upsert(pairs([("b", 0)]), ["k"])
    assert len(table.superseded_folders(versions_to_keep=1)) == 1
    assert_rows(table.compact(), [*INITIAL_ROWS[:2], ("b", 0), *INITIAL_ROWS[3:]])
    assert table.notes() == {"load": 1}
    superseded = table.superseded_folders(versions_to_keep=1)
    assert len(superseded) == 2
    assert all(Path(folder).is_dir() for folder in superseded)
    assert table.superseded_folders(versions_to_keep=3) == []


@pytest.mark.parametrize(
    ("large_file_bytes", "united"), [(100, False), (1 << 20, True)]
)
def test_merge_compacts_only_small_files(
    spark, target, monkeypatch, pairs, large_file_bytes, united
):
    monkeypatch.setattr(published, "_LARGE_FILE_BYTES", large_file_bytes)
    table = PublishedTable(spark, target, "pairs")
    table.publish(spark.range(0, 160, 1, 16).selectExpr("string(id) AS k", "id AS v"))
    merged_df = table.upsert(pairs([("0", 0)]), ["k"])
    assert (len(merged_df.inputFiles()) == 1) == united
    assert_rows(merged_df, [(str(n), n) for n in range(160)])
