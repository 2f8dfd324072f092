"""Test that shards have exact sizes, contain every row once and are uniformly shuffled."""

import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from corpuslens.llm import jobs
from corpuslens.llm.sharding import (
    CommunicationMatrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    read_table,
    table,
    with_conflicting_columns,
)


def assert_exact_shards(rows, num_shards):
    size, remainder = divmod(len(rows), num_shards)
    expected = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(size + (shard < remainder))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_matrix_marginals_are_exact_for_billions_of_rows():
    sizes = np.array([30_000_000_000, 0, 7, 4_000_000_001, 1])
    matrix = np.array([CommunicationMatrix(sizes, 6, seed=1).row(i) for i in range(5)])
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes.tolist()
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_matrix_cell_follows_hypergeometric_distribution():
    trials, sizes = 3000, np.array([2, 6, 4])
    observed = Counter(
        CommunicationMatrix(sizes, 3, seed).row(1)[2] for seed in range(trials)
    )
    for count in range(5):
        expected = comb(4, count) * comb(8, 6 - count) / comb(12, 6)
        assert observed[count] / trials == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize("count, shards", [(1003, 3), (5, 16), (64, 1)])
def test_shards_are_balanced_with_contiguous_slots(spark, count, shards):
    rows = shuffle_into_shards(spark.range(count, numPartitions=7), shards).collect()
    assert sorted(row.id for row in rows) == list(range(count))
    assert_exact_shards(rows, shards)


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    skewed_df = spark.range(2000, numPartitions=1).union(
        spark.range(2000, 6000, numPartitions=8)
    )
    first_run, same_seed_run, other_seed_run = (
        collect_sorted_by_id(shuffle_into_shards(skewed_df, 4, seed))
        for seed in (1, 1, 2)
    )
    assert first_run == same_seed_run != other_seed_run
    positions = np.array([row.shard * 1500 + row.slot for row in first_run])
    counts = np.histogram2d(np.arange(6000), positions, bins=12)[0]
    # A chi-square statistic with 121 degrees of freedom is outside this range with p = 1e-4.
    assert 69 < ((counts - counts.mean()) ** 2 / counts.mean()).sum() < 192
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05


def test_plan_has_single_exchange(spark):
    plan = (
        shuffle_into_shards(spark.range(100), 4)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    docs = table(spark, [(None, None)] * 3 + [(1, "a")] * 4, "doc_id long, text string")
    rows = shuffle_into_shards(
        with_conflicting_columns(docs, "shard", "slot", "place"), 2
    ).collect()
    assert Counter(row.text for row in rows) == {None: 3, "a": 4}
    assert_exact_shards(rows, 2)
    assert_conflicting_columns_preserved(rows)


def test_output_files_contain_sorted_slot_ranges(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(101, numPartitions=6), 2), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) == 3 and slots == list(range(51))


def test_job_reports_every_document(spark, odd_corpus):
    rows = collect_sorted_by_id(jobs.shuffled_shards(spark, odd_corpus))
    texts = [
        (doc["text"] or "").encode() for doc in read_table(odd_corpus, "documents")
    ]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}
    assert_exact_shards(rows, 16)
