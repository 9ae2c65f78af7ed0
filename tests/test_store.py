"""Tests for ResultStore: replacement by key, atomic multi-table commits and read isolation."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pipmill.sinks.store import ResultStore
from tests.support.compare import assert_rows_equal


@pytest.fixture
def rows(spark):
    return lambda *data: spark.createDataFrame(
        data, "sweep string, period int, x int"
    ).coalesce(1)


@pytest.fixture
def store(spark, tmp_path, rows):
    store = ResultStore(spark, str(tmp_path / "out put"), ["sweep", "period"])
    initial_df = rows(("a", 1, 10), ("a", 1, 11), ("a", 2, 20), ("b", 1, 30))
    store.overwrite(
        {
            "detail": initial_df,
            "summary": rows(("a", 0, 41), ("b", 0, 30)).drop("period"),
        }
    )
    return store


def test_replace_updates_only_matching_keys_in_each_table(spark, store, rows):
    updates_df = rows(("a", 1, 12))
    store.replace(
        updates_df, {"detail": updates_df, "summary": rows(("a", 0, 32)).drop("period")}
    )
    reopened = ResultStore.open(spark, store.root)
    assert_rows_equal(
        reopened.read("detail"), [("a", 1, 12), ("a", 2, 20), ("b", 1, 30)]
    )
    assert_rows_equal(reopened.read("summary"), [("a", 32), ("b", 30)])


def test_key_can_be_deleted_and_reinserted(store, rows):
    store.replace(rows(("b", 1, 0)), {"detail": rows()})
    assert store.read("detail").filter("sweep = 'b'").isEmpty()
    store.upsert("detail", rows(("b", 1, 31)))
    assert_rows_equal(store.read("detail").filter("sweep = 'b'"), [("b", 1, 31)])


def test_commit_affects_only_written_or_cleared_tables(store, rows):
    updates_df = rows(("a", 1, 12))
    store.replace(updates_df, {"detail": updates_df})
    assert_rows_equal(store.read("summary"), [("a", 41), ("b", 30)])
    store.replace(updates_df, {"detail": updates_df}, clears=["summary"])
    assert_rows_equal(store.read("summary"), [("b", 30)])


def test_write_ahead_is_visible_only_after_commit(store, rows):
    staged_df = store.write_ahead("detail", rows(("b", 1, 31)))
    assert_rows_equal(store.read("detail").filter("sweep = 'b'"), [("b", 1, 30)])
    store.replace(staged_df, {"summary": staged_df.drop("period")})
    assert_rows_equal(store.read("detail").filter("sweep = 'b'"), [("b", 1, 31)])
    assert_rows_equal(store.read("summary"), [("a", 41), ("b", 31)])


def test_failed_write_exposes_no_partial_results(store, rows):
    original_rows = store.read("detail").collect()
    updates_df = rows(("a", 1, 12))
    failing_df = updates_df.withColumn(
        "x", F.raise_error("lost on purpose").cast("int")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost on purpose"):
        store.replace(updates_df, {"detail": updates_df, "summary": failing_df})
    assert_rows_equal(store.read("detail"), original_rows)


def test_compaction_preserves_data_and_reader_snapshots(store, rows):
    snapshot_df = store.read("detail")
    store.upsert("detail", rows(("a", 1, 12)))
    store.compact(max_batches=2)
    assert len(store.live_batches()) == 2
    store.compact()
    assert len(store.live_batches()) == 1
    assert_rows_equal(store.read("detail"), [("a", 1, 12), ("a", 2, 20), ("b", 1, 30)])
    assert snapshot_df.count() == 4


def test_compaction_merges_small_batches_without_rewriting_large_batch(
    spark, store, rows
):
    bulk_df = spark.range(30_000).selectExpr(
        "'c' sweep", "int(id) period", "hash(id) x"
    )
    store.overwrite(
        {
            "detail": store.read("detail").union(bulk_df),
            "summary": store.read("summary"),
        }
    )
    [large_batch] = store.live_batches()
    store.upsert("detail", rows(("a", 1, 12), ("a", 3, 5)))
    store.replace(rows(("b", 1, 0)), {}, clears=["summary"])
    store.compact(max_batches=2)
    store.replace(rows(("a", 2, 0), ("a", 3, 0)), {"detail": rows(("a", 3, 6))})
    store.compact(max_batches=2)

    reopened = ResultStore.open(spark, store.root)
    assert (
        len(reopened.live_batches()) == 2 and reopened.live_batches()[0] == large_batch
    )
    assert reopened.table_names() == ["detail", "summary"]
    assert_rows_equal(
        reopened.read("detail").exceptAll(bulk_df),
        [("a", 1, 12), ("a", 3, 6), ("b", 1, 30)],
    )
    assert reopened.read("detail").count() == 30_003
    assert_rows_equal(reopened.read("summary"), [("a", 41)])


def test_schema_evolution_allows_new_columns(store, rows):
    store.upsert("detail", rows(("a", 1, 12)).withColumn("y", F.lit(5)))
    assert_rows_equal(
        store.read("detail").select("x", "y"), [(12, 5), (20, None), (30, None)]
    )


def test_csv_round_trips_nulls_timestamps_and_special_characters(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'say "x", twice',
        "two\nlines",
        "back\\slash",
        "1:月",
    ]
    data = [
        (n, text, datetime(2021, 3, 14, 2, 30, 0, 5), 0.1 + n)
        for n, text in enumerate(texts)
    ]
    data.append((9, None, None, None))
    store = ResultStore(spark, str(tmp_path), ["n"], "csv")
    store.upsert(
        "t", spark.createDataFrame(data, "n int, s string, t timestamp_ntz, x double")
    )
    assert_rows_equal(ResultStore.open(spark, store.root).read("t"), data)


def test_upsert_rejects_mismatched_key_columns(spark, store, rows):
    with pytest.raises(ValueError, match="another kind"):
        ResultStore(spark, store.root, ["sweep"]).upsert("detail", rows(("a", 1, 12)))


def test_unknown_store_table_or_format_raises(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        ResultStore.open(spark, str(tmp_path / "nothing"))
    with pytest.raises(KeyError):
        store.read("nothing")
    with pytest.raises(ValueError):
        ResultStore(spark, store.root, file_format="xlsx")
