"""Tests for the transactional table store and for upserting feed deliveries into it."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from corpuslens.operators import archive
from corpuslens.plans import loading, loading_sql
from corpuslens.sources.files import Files
from corpuslens.sources.store import Store, Table
from corpuslens.sources.tables import SCHEMAS, read_table
from tests.comparing import assert_same_rows, run_sql

COUNTS_TABLE = Table(
    "counts", "word string, count long", bucket_by="length(word)", summed="count"
)


def add(store: Store, **deltas: int) -> None:
    with store.transaction():
        deltas_df = store.spark.createDataFrame(
            list(deltas.items()), COUNTS_TABLE.schema
        )
        store.append(COUNTS_TABLE, deltas_df)


def read_counts(spark, path) -> dict:
    return dict(Store(spark, str(path)).read(COUNTS_TABLE).collect())


def test_counts_are_inserted_updated_and_deleted(spark, tmp_path):
    assert read_counts(spark, tmp_path) == {}
    add(Store(spark, str(tmp_path)), a=1, b=2, c=3)
    add(Store(spark, str(tmp_path)), a=-1, b=5, d=1)
    assert read_counts(spark, tmp_path) == {"b": 7, "c": 3, "d": 1}


def test_untouched_buckets_are_not_rewritten(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    add(store, a=1, bb=1, ccc=1)
    old_files = set(store.read(COUNTS_TABLE).inputFiles())
    with store.transaction():
        store.write(
            COUNTS_TABLE,
            spark.createDataFrame([("dd", 2)], COUNTS_TABLE.schema),
            buckets=[2],
        )
    assert (
        len(old_files) == 3
        and len(old_files - set(store.read(COUNTS_TABLE).inputFiles())) == 1
    )
    assert read_counts(spark, tmp_path) == {"a": 1, "dd": 2, "ccc": 1}


def test_small_appends_are_compacted_without_rewriting_large_file(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    add(store, **{f"{i * 7919 % 10**6:06}": 1 for i in range(20_000)})
    (large_file,) = store.read(COUNTS_TABLE).inputFiles()
    for _ in range(7):
        add(store, abcdef=1)
    files = store.read(COUNTS_TABLE).inputFiles()
    assert (
        large_file in files
        and len(files) <= 4
        and read_counts(spark, tmp_path)["abcdef"] == 7
    )


def test_incremental_refresh_writes_counts_only_for_affected_words(
    spark, sample_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    with store.transaction():
        archive.store_archive(store, read_table(spark, sample_dir, "articles"))
        archive.store_word_counts(store)
    old_files = set(tmp_path.rglob("*.parquet"))
    feed_rows = [(1, 10**9, None, None, None, "one two two three", "A")]
    with store.transaction():
        archive.refresh_counts(
            store, spark.createDataFrame(feed_rows, SCHEMAS["article_feed"])
        )
    new_files = set(tmp_path.rglob("*.parquet")) - old_files
    assert sorted(pq.read_metadata(file).num_rows for file in new_files) == [1, 3]


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    add(store, a=1)
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.write(
            COUNTS_TABLE, spark.createDataFrame([("b", 2)], COUNTS_TABLE.schema)
        )
        assert dict(store.read(COUNTS_TABLE).collect()) == {"b": 2}
        raise ZeroDivisionError
    assert (
        dict(store.read(COUNTS_TABLE).collect())
        == read_counts(spark, tmp_path)
        == {"a": 1}
    )


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    add(writer, a=1)
    with pytest.raises(FileExistsError):
        add(stale_writer, b=1)
    assert read_counts(spark, tmp_path) == {"a": 1}


def test_rows_outside_overwritten_buckets_are_rejected(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(ValueError, match="outside"), store.transaction():
        store.write(
            COUNTS_TABLE,
            spark.createDataFrame([("a", 1)], COUNTS_TABLE.schema),
            buckets=[],
        )


def test_store_cleans_up_only_its_own_old_versions(spark, tmp_path):
    add(Store(spark, str(tmp_path)), a=1)
    (preexisting_file,) = tmp_path.rglob("*.parquet")
    store = Store(spark, str(tmp_path))
    for count in range(2, 6):
        with store.transaction():
            store.write(
                COUNTS_TABLE, spark.createDataFrame([("a", count)], COUNTS_TABLE.schema)
            )
    assert preexisting_file.exists() and len(list(tmp_path.rglob("*.parquet"))) == 3
    assert read_counts(spark, tmp_path) == {"a": 5}

    for folder in store.superseded_folders():
        shutil.rmtree(folder)
    assert len(list(tmp_path.rglob("*.parquet"))) == 1 and read_counts(
        spark, tmp_path
    ) == {"a": 5}


def test_refresh_handles_out_of_order_and_duplicate_deliveries(
    spark, odd_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    with store.transaction():
        archive.store_archive(store, read_table(spark, odd_dir, "articles"))
        archive.store_word_counts(store)
    feed_df = read_table(spark, odd_dir, "article_feed")
    delivery_id = col("delivery_id")
    for batch_filter in (
        delivery_id % 3 == 1,
        delivery_id > 30,
        delivery_id < 0,
        delivery_id >= 0,
    ):
        with store.transaction():
            archive.refresh_counts(store, feed_df.filter(batch_filter))
    merged = store.read(archive.ARCHIVE).toArrow()
    assert_same_rows(merged, run_sql(loading_sql.MERGED_ARCHIVE, odd_dir))
    reference_sql = f"""SELECT source, word, count_after AS count
        FROM ({loading_sql.COUNTS_BEFORE_AND_AFTER}) WHERE count_after > 0"""
    assert_same_rows(
        store.read(archive.WORD_COUNTS).toArrow(), run_sql(reference_sql, odd_dir)
    )


def test_refresh_can_be_retried_after_failure_before_commit(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write_json = Files.write_json

    def fail_on_second_commit(fs, path, payload):
        if payload["version"] == 2:
            raise InterruptedError
        original_write_json(fs, path, payload)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "write_json", fail_on_second_commit)
        loading.refresh_word_counts(spark, odd_dir, str(tmp_path))
    retry_result = loading.refresh_word_counts(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        retry_result, run_sql(loading_sql.COUNTS_BEFORE_AND_AFTER, odd_dir)
    )
    rerun_df = loading.refresh_word_counts(spark, odd_dir, str(tmp_path))
    assert rerun_df.filter("count_before != count_after").isEmpty()
