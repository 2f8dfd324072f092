"""Worked example with eight synthetic articles and one event, small enough to verify by hand."""

from datetime import date
from math import log

import pytest
from pyspark.ml.linalg import SparseVector

from corpuslens import study
from corpuslens.operators.counts import word_counts
from corpuslens.operators.divergence import divergence_from_pool
from corpuslens.operators.events import event_calendar, tag_articles, tagged_word_counts
from corpuslens.operators.matrix import WordMatrix
from corpuslens.operators.pairwise import shared_word_divergence
from corpuslens.operators.pca.words import WordPca
from corpuslens.operators.ranking import top_words
from corpuslens.operators.vocabulary import count_vectors, ml_vector

WEEK_KEYS = ["source", "event"]


def close(expected):
    return pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def articles(spark):
    rows = [
        (1, 8, "tax vote tax", "A"),
        (2, 11, 'vote "law" law', "A"),
        (3, 9, "tax  faith", "B"),
        (4, 17, "faith faith law vote", "B"),
        (5, 10, "goal tax", "C"),
        (6, 3, "goal goal Tax", "C"),
        (7, 18, "goal vote", "C"),
        (8, 2, "law", "C"),
    ]
    return spark.createDataFrame(
        [
            (article_id, date(2024, 1, day), text, source)
            for article_id, day, text, source in rows
        ],
        "article_id long, pub_date date, text string, source string",
    )


def create_event_calendar(spark, days=7, **events):
    rows = [(event_id, date(2024, 1, day)) for event_id, day in events.items()]
    return event_calendar(
        spark.createDataFrame(rows, "event_id string, event_date date"), days
    )


@pytest.fixture(scope="module")
def week_counts(spark, articles):
    return tagged_word_counts(articles, create_event_calendar(spark, e1=10))


def test_corpus_divergence_with_standard_formula(articles):
    scores_df = divergence_from_pool(word_counts(articles, ["source"])).select(
        "source", "dkl"
    )
    assert dict(scores_df.collect()) == close(
        {"A": log(5 / 3), "B": 0.510826, "C": 0.396430}
    )


def test_corpus_divergence_with_original_formula(articles):
    scores = dict(study.corpus_divergence(articles, ["A", "C", "absent"]).collect())
    assert scores == close({"A": log(21 / 12), "C": 0.977203, "absent": None})


def test_pairwise_divergence_with_standard_formula(articles):
    pairs = shared_word_divergence(word_counts(articles, ["source"])).collect()
    expected = {"AB": 0.693147, "AC": 0.980829, "BA": -0.346574, "BC": 0.143841}
    expected |= {"CA": -0.367811, "CB": -0.107881}
    assert {row.source_p + row.source_q: row.dkl for row in pairs} == close(expected)


@pytest.mark.parametrize(
    "p, q, dkl", [("A", "B", 3.080890), ("C", "A", -0.306495), ("A", "?", None)]
)
def test_pairwise_divergence_with_original_formula(articles, p, q, dkl):
    assert study.pair_divergence(articles, p, q).first().dkl == close(dkl)


def test_event_window_spans_seven_days_each_side_and_excludes_event_date(
    spark, articles
):
    tagged_df = tag_articles(articles, create_event_calendar(spark, e1=10)).select(
        "article_id", "day_offset"
    )
    assert dict(tagged_df.collect()) == {6: -7, 1: -2, 3: -1, 2: 1, 4: 7}


def test_event_window_length_is_configurable(spark, articles):
    tagged_df = tag_articles(
        articles, create_event_calendar(spark, days=1, e1=10)
    ).select("article_id", "event")
    assert dict(tagged_df.collect()) == {3: "e1_start", 2: "e1_end"}


def test_overlapping_windows_tag_article_once_per_window(spark, articles):
    tagged_rows = tag_articles(
        articles, create_event_calendar(spark, e1=10, e2=16)
    ).collect()
    assert sorted(row.article_id for row in tagged_rows) == [
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        6,
        7,
    ]


def test_pivot_creates_one_column_per_nonempty_source_week(week_counts):
    matrix = WordMatrix.from_counts(week_counts, WEEK_KEYS)
    pivoted_df = matrix.pivot()
    week_columns = [
        "A__e1_end",
        "A__e1_start",
        "B__e1_end",
        "B__e1_start",
        "C__e1_start",
    ]
    assert pivoted_df.columns == ["word", *week_columns]
    assert sorted(pivoted_df.collect()) == [
        ("Tax", 0, 0, 0, 0, 1),
        ("faith", 0, 0, 2, 1, 0),
        ("goal", 0, 0, 0, 0, 2),
        ("law", 2, 0, 1, 0, 0),
        ("tax", 0, 2, 0, 1, 0),
        ("vote", 1, 1, 1, 0, 0),
    ]


def test_pivot_rejects_column_name_collisions(spark):
    rows = [("a__b", "c", "w", 1), ("a", "b__c", "w", 1)]
    counts_df = spark.createDataFrame(
        rows, "source string, event string, word string, count long"
    )
    with pytest.raises(ValueError, match="same name"):
        WordMatrix.from_counts(counts_df, WEEK_KEYS).pivot()


def test_principal_components(week_counts):
    pca = WordPca.of_counts(week_counts, WEEK_KEYS)
    first_row = pca.covariance().filter("i = 0").orderBy("j").collect()
    assert [36 * row.covariance for row in first_row] == close([21, -3, 6, -6, -9])
    assert pca.eigenvalues() == close(
        [1.095247, 0.837003, 0.513691, 0.046902, 0.034935]
    )
    x, y = zip(*pca.loadings().orderBy("column").select("x", "y").collect())
    assert x == close([-0.445524, -0.127470, -0.548214, -0.139280, 0.682146])
    assert y == close([-0.396676, 0.772509, -0.258555, 0.338909, -0.253314])
    assert pca.scores().filter("word = 'tax'").first()[1:] == close(
        (-0.394221, 1.883927)
    )


def test_top_words_break_ties_by_word(week_counts):
    ranking_df = top_words(week_counts, WEEK_KEYS).filter(
        "source = 'B' and event = 'e1_end'"
    )
    assert [row.word for row in ranking_df.orderBy("position").collect()] == [
        "faith",
        "law",
        "vote",
    ]


def test_top_words_include_zeros_pads_short_ranking(week_counts):
    ranking_df = top_words(week_counts, WEEK_KEYS, size=4, include_zeros=True).filter(
        "source = 'C'"
    )
    actual = ranking_df.orderBy("position").select("word", "count").collect()
    assert actual == [("goal", 2), ("Tax", 1), ("faith", 0), ("law", 0)]


def test_count_vectors_convert_to_spark_ml(articles):
    vectors = dict(
        count_vectors(articles, ["source"]).select("article_id", ml_vector()).collect()
    )
    assert vectors[4] == SparseVector(4, {0: 2.0, 1: 1.0, 3: 1.0})
