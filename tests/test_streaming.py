"""Streams reach the batch result across batches, restarts and stops at awkward moments."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from corpuslens.operators.archive import WORD_COUNTS
from corpuslens.operators.topics.inference import infer_mixtures
from corpuslens.operators.topics.reports import word_lists
from corpuslens.plans import divergence_sql, streams, streams_sql
from corpuslens.sources.files import Files
from corpuslens.sources.store import Store
from corpuslens.sources.tables import read_table, stream_table
from corpuslens.streaming import ingest, topics
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.corpus import edge_case_tables, generate_topic_articles, write_table

STREAMS = {
    streams.stream_load_articles: ("article_lines", streams_sql.LOADED_ARTICLES),
    streams.stream_word_counts: ("article_feed", streams_sql.LATEST_WORD_COUNTS),
    streams.stream_event_top_words: ("articles", streams_sql.EVENT_TOP_WORDS),
    streams.stream_weekly_top_words: ("article_feed", streams_sql.WEEKLY_TOP_WORDS),
    streams.stream_corpus_divergence: ("articles", divergence_sql.CORPUS_DIVERGENCE),
    streams.stream_source_drift: ("article_feed", streams_sql.DAILY_DRIFT),
}


def simulate_file_arrivals(folder, name: str, portions: int):
    """Write the odd tables, with the named one growing by a file at each step."""
    tables = edge_case_tables()
    arriving = tables.pop(name)
    for other, rows in tables.items():
        write_table(folder, other, rows)
    for portion in range(portions):
        write_table(folder, name, arriving[portion::portions], file=f"part-{portion}")
        yield str(folder)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_each_restart_catches_up_with_the_table(spark, tmp_path, job):
    name, statement = STREAMS[job]
    for data_dir in simulate_file_arrivals(tmp_path / "data", name, 3):
        result = job(spark, data_dir, str(tmp_path / "output"))
        assert_same_rows(result.toArrow(), run_sql(statement, data_dir))


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
@pytest.mark.parametrize(
    "job",
    [streams.stream_corpus_divergence, streams.stream_weekly_top_words],
    ids=lambda job: job.__name__,
)
def test_a_stop_inside_a_batch_loses_and_doubles_nothing(
    spark, tmp_path, monkeypatch, job, committed
):
    name, statement = STREAMS[job]
    output = str(tmp_path / "output")
    write_json = Files.write_json

    def stop(files, file, value):
        if committed:
            write_json(files, file, value)
        raise InterruptedError

    steps = simulate_file_arrivals(tmp_path / "data", name, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "write_json", stop)
        job(spark, next(steps), output)
    data_dir = next(steps)
    assert_same_rows(
        job(spark, data_dir, output).toArrow(), run_sql(statement, data_dir)
    )


def test_a_running_query_takes_in_files_as_they_come(spark, tmp_path):
    steps = simulate_file_arrivals(tmp_path / "data", "article_feed", 3)
    data_dir = next(steps)
    store = Store(spark, str(tmp_path / "output"))
    deliveries = stream_table(spark, data_dir, "article_feed", files_per_batch=1)
    query = ingest.start_word_counts_stream(
        deliveries, store, interval="100 milliseconds"
    )
    try:
        list(steps)
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.batch_id == 2
    expected = run_sql(streams_sql.LATEST_WORD_COUNTS, data_dir)
    assert_same_rows(store.read(WORD_COUNTS).toArrow(), expected)


def test_short_lines_of_a_stream_are_quarantined(spark, odd_dir, tmp_path):
    streams.stream_load_articles(spark, odd_dir, str(tmp_path))
    quarantined = ingest.read_committed_export(
        spark, str(tmp_path)
    ).quarantine.collect()
    assert sorted(row.line for row in quarantined) == [
        "",
        '"09.01.2024";"cut off',
        ";;",
    ]


def test_a_topic_model_grows_with_the_stream_and_follows_corrections(spark, tmp_path):
    sent = edge_case_tables()["article_feed"][0][2]
    first, second = generate_topic_articles(300), generate_topic_articles(
        200, seed=2, first_id=300
    )
    first[0] = (*first[0][:3], "typo typo", None)
    second = [(*row[:3], f"{row[3]} new{row[2]}", row[4]) for row in second]
    corrections = [(0, None, None, None, None), (1, None, None, "mended text", None)]
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "output")

    def deliver(start: int, articles: list[tuple]):
        rows = [(start + n, row[0], sent, *row[1:]) for n, row in enumerate(articles)]
        write_table(tmp_path / "data", "article_feed", rows + rows[:5], file=str(start))
        assert streams.stream_topics(spark, data_dir, output).count() == 8 * 15
        return topics.read_committed_model(Store(spark, output))

    before = dict(word_lists(deliver(0, first)).collect())
    model = deliver(1000, second + corrections)
    after = dict(word_lists(model).collect())
    assert all(len({*before[topic]} & {*after[topic]}) >= 8 for topic in range(8))

    latest = {row[0]: row[3] for row in first + second + corrections}
    vocabulary = {row.word: row for row in model.words.collect()}
    recount = Counter(
        word for text in latest.values() for word in brute_force.words(text)
    )
    assert {word: row.count_all for word, row in vocabulary.items()} == recount
    for word, row in vocabulary.items():
        assert sum(row.topic_counts) == pytest.approx(row.count_all)
        if word.startswith("new"):
            home = row.topic_counts.index(max(row.topic_counts))
            assert any(
                listed.startswith(word.removeprefix("new")) for listed in after[home]
            )


def test_a_flood_of_copies_and_a_late_day_leave_the_windows_right(spark, tmp_path):
    def delivery(number: int, day: int, text: str) -> tuple:
        return number, number, datetime(2024, 7, day), None, None, text, "A"

    leaders = " ".join(f"w{n} w{n} w{n}" for n in range(10))
    first = [delivery(1, 10, f"{leaders} riser riser"), delivery(2, 25, "riser far")]
    files = [first, first * 500, [delivery(3, 4, "riser riser")]]
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "output")
    for number, rows in enumerate(files):
        write_table(tmp_path / "data", "article_feed", rows, file=str(number))
        result = streams.stream_weekly_top_words(spark, data_dir, output)
    assert_same_rows(result.toArrow(), run_sql(streams_sql.WEEKLY_TOP_WORDS, data_dir))


@pytest.mark.parametrize(
    "job", [streams.stream_source_drift, streams.stream_weekly_top_words]
)
def test_a_new_day_leaves_the_files_of_other_days_alone(spark, tmp_path, job):
    data_dir = tmp_path / "data"
    output = tmp_path / "output"
    write_table(data_dir, "articles", [(1, None, None, "a b", "A")])

    def folders_after(*days: int) -> set[str]:
        rows = [
            (day, day, datetime(2024, 7, day), None, None, "a c", "A") for day in days
        ]
        write_table(data_dir, "article_feed", rows, file=str(days[0]))
        job(spark, str(data_dir), str(output))
        tables = Files(spark).read_json(str(max(output.glob("commits/*.json"))))[
            "folders"
        ]
        return {folder for folders in tables.values() for folder in folders}

    assert folders_after(*range(1, 12)) < folders_after(25)


def compute_streaming_perplexity(spark, folder, batches: list[list[tuple]]) -> float:
    """How well the model that these batches lead to explains all their articles."""
    sent = datetime(2024, 7, 1)
    data_dir = str(folder / "data")
    output = str(folder / "output")
    for number, batch in enumerate(batches):
        rows = [(row[0], row[0], sent, *row[1:]) for row in batch]
        write_table(folder / "data", "article_feed", rows, file=str(number))
        streams.stream_topics(spark, data_dir, output)
    model = topics.read_committed_model(Store(spark, output))
    of_word = dict(
        model.probabilities(smoothed=True).select("word", "probabilities").collect()
    )
    inferred = infer_mixtures(model, read_table(spark, data_dir, "article_feed"))
    mixture = dict(inferred.select("article_id", "mixture").collect())
    return brute_force.perplexity(
        np.dot(of_word[word], mixture[row[0]])
        for batch in batches
        for row in batch
        for word in brute_force.words(row[3])
    )


def test_topics_do_not_depend_much_on_how_the_stream_begins(spark, tmp_path):
    articles = generate_topic_articles(400)
    by_subject = sorted(articles, key=lambda row: row[2])
    at_once = compute_streaming_perplexity(spark, tmp_path / "whole", [articles])
    small_start = compute_streaming_perplexity(
        spark, tmp_path / "small", [articles[:3], articles[3:]]
    )
    late = compute_streaming_perplexity(
        spark, tmp_path / "late", [by_subject[:200], by_subject[200:]]
    )
    assert max(small_start, late) < 1.1 * at_once


def test_a_stop_inside_a_batch_of_topics_counts_every_word_once(
    spark, tmp_path, monkeypatch
):
    def stop(*_):
        raise InterruptedError

    output = str(tmp_path / "output")
    steps = simulate_file_arrivals(tmp_path / "data", "article_feed", 2)
    streams.stream_topics(spark, next(steps), output)
    data_dir = next(steps)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "write_json", stop)
        streams.stream_topics(spark, data_dir, output)
    streams.stream_topics(spark, data_dir, output)

    feed = sorted(edge_case_tables()["article_feed"], key=lambda row: row[0])
    latest = {row[1]: row[5] for row in feed}
    recount = Counter(
        word for text in latest.values() for word in brute_force.words(text)
    )
    words = topics.read_committed_model(Store(spark, output)).words
    assert dict(words.select("word", "count_all").collect()) == recount
