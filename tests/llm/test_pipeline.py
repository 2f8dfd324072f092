"""Test the pipeline on a synthetic corpus, and the invariants shared by all jobs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.udf import UserDefinedFunction

import corpus_pipeline
from corpuslens.llm import jobs
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_table,
    with_conflicting_columns,
)

NATIVE_JOBS = [jobs.license_scan, jobs.line_dedup]
OTHER_JOBS = [
    jobs.shuffled_shards,
    jobs.simhash_groups,
    jobs.bpe_round_trip,
    jobs.quality_verdicts,
    jobs.benchmark_leaks,
    jobs.personal_data,
    jobs.toxicity_severity,
    jobs.page_texts,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def planted_corpus(tmp_path_factory):
    """Write a corpus in which every fifth of the first 100 documents has a synthetic insult."""
    item = generate_text(500, 30)
    data_dir = tmp_path_factory.mktemp("planted_corpus")
    texts = [
        generate_text(n, 60) + " xyzzy xyzzy" * (n % 5 == 0) + "\nfooter"
        for n in range(100)
    ]
    texts += [
        texts[1].removesuffix("\nfooter").upper(),
        f"{generate_text(200, 40)} {item}",
        None,
        "",
    ]
    ids, texts = [*range(104), 2, None], [*texts, texts[2], "no id"]
    sources = ["site"] * 105 + [None]
    lengths = [text and len(text) or None for text in texts]
    tables = {
        "documents": dict(
            doc_id=ids, text=texts, lang=sources, source=sources, n_chars=lengths
        ),
        "labels": {
            "doc_id": ids[:80],
            "toxic": pa.array([1, 0, 0, 0, 0] * 16, pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [item]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, planted_corpus, tmp_path):
    result = corpus_pipeline.run(spark, planted_corpus, str(tmp_path)).collect()
    *stage_outputs, _ = (
        pq.read_table(tmp_path / name).to_pylist() for name, _ in corpus_pipeline.STAGES
    )
    non_toxic_ids = {*range(104), None} - set(range(0, 100, 5))
    deduplicated_ids = non_toxic_ids - {100, 103}
    expected = [
        non_toxic_ids,
        non_toxic_ids,
        deduplicated_ids,
        deduplicated_ids - {101},
    ]
    assert [{doc["doc_id"] for doc in docs} for docs in stage_outputs] == expected
    assert all(
        list(docs[0]) == list(read_table(planted_corpus, "documents")[0])
        for docs in stage_outputs
    )
    assert all(
        len(doc["text"] or "") == (doc["n_chars"] or 0) for doc in stage_outputs[1]
    )
    assert not any("footer" in (doc["text"] or "") for doc in stage_outputs[1])
    assert len(result) == len(expected[-1]) and all(row.decodes for row in result)


def test_stages_preserve_extra_columns(spark, planted_corpus):
    docs = spark.read.parquet(f"{planted_corpus}/documents.parquet")
    docs = with_conflicting_columns(docs, "grade", "n_dropped_lines", "leaks", "coded")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, planted_corpus)
        assert result.dtypes == docs.dtypes
        assert_conflicting_columns_preserved(result.collect())
    assert corpus_pipeline.encode(spark, docs, planted_corpus).count() == docs.count()


@pytest.mark.parametrize("job", NATIVE_JOBS + OTHER_JOBS)
def test_empty_input_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_native_jobs_use_no_python_udfs_or_rdds(spark, sample_dir, job, monkeypatch):
    monkeypatch.delattr(UserDefinedFunction, "__call__")
    monkeypatch.delattr(type(spark.range(0)), "rdd")
    monkeypatch.delattr(type(spark.sparkContext), "parallelize")
    assert job(spark, sample_dir).collect()
