"""Test that operators are deterministic under task retries and tolerate invalid UTF-8."""

import pytest

from corpuslens.llm.decontamination import find_leaks
from corpuslens.llm.html_text import extract_text
from corpuslens.llm.licenses import scan_licenses
from corpuslens.llm.line_dedup import drop_boilerplate
from corpuslens.llm.pii import sanitise
from corpuslens.llm.quality import with_counts
from corpuslens.llm.sharding import shuffle_into_shards
from corpuslens.llm.simhash import drop_near_duplicates
from corpuslens.llm.tables import read_table, read_tokenizer
from tests.llm.samples import collect_sorted_by_id
from tests.test_failures import fail_first_attempt

OPERATORS = {
    "near_duplicates": lambda docs, _: drop_near_duplicates(docs),
    "licenses": lambda docs, _: scan_licenses(docs),
    "boilerplate": lambda docs, _: drop_boilerplate(docs, "lang"),
    "leaks": find_leaks,
    "personal_data": lambda docs, _: sanitise(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_and_repartitioning_do_not_change_results(spark, sample_dir, name):
    docs, benchmark = (
        read_table(spark, sample_dir, table) for table in ("documents", "benchmark")
    )
    operator = OPERATORS[name]
    assert collect_sorted_by_id(
        operator(fail_first_attempt(docs), benchmark)
    ) == collect_sorted_by_id(operator(docs, benchmark))


def test_shards_are_stable_when_shuffle_is_recomputed(spark):
    sharded = shuffle_into_shards(fail_first_attempt(spark.range(500)), 3)
    first_run, second_run = (
        collect_sorted_by_id(sharded.select("id", "shard", "slot")) for _ in range(2)
    )
    assert first_run == second_run and len({row[1:] for row in first_run}) == 500


def test_operators_tolerate_invalid_utf8(spark):
    # Deliberately malformed text: an invalid UTF-8 byte (0xFF) between "a" and "b".
    docs = spark.range(1).selectExpr("id AS doc_id", "string(x'6120ff2062') AS text")
    assert with_counts(docs).select("n_words").first() == (3,)
    assert sanitise(docs).select("spans").first() == ([],)
    assert (
        extract_text(docs.withColumnRenamed("text", "html")).first().text
        == "a \ufffd b"
    )
    decoded = docs.select(read_tokenizer(spark).round_trip("text")["decoded"]).first()[
        0
    ]
    assert decoded.decode() == "a \ufffd b"
