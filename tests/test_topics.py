"""Test topic models against an element-wise reference and on synthetic data with known topics."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from math import log

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.clustering import LDA
from pyspark.sql.functions import col, desc, lit, when

from corpuslens.limits import FAN_IN, TASK_CELLS
from corpuslens.operators.counts import article_terms
from corpuslens.operators.topics.blocks import ArticleBlocks
from corpuslens.operators.topics.fit import fit_topics
from corpuslens.operators.topics.inference import infer_mixtures
from corpuslens.operators.topics.model import TopicModel
from corpuslens.operators.topics.reports import coherence
from corpuslens.operators.topics.settings import (
    MIXTURE_SETTINGS,
    STUDY_SETTINGS,
    TopicSettings,
)
from corpuslens.operators.vocabulary import count_vectors, ml_vector
from corpuslens.sources.tables import read_table
from tests.brute_force import perplexity, words
from tests.comparing import assert_same_rows
from tests.corpus import read_rows, generate_topic_text


@pytest.fixture(scope="module")
def articles(planted_dir) -> list[dict]:
    return [row for row in read_rows(planted_dir, "articles") if words(row["text"])]


def read_output_table(output_dir, name: str) -> list[dict]:
    return pq.read_table(output_dir / name).to_pylist()


def assert_beats_unigram_baseline(
    articles: list[dict], model_rows: list[dict], mixture_rows: list[dict]
) -> None:
    """Assert that the model's perplexity is less than half that of a unigram baseline."""
    probabilities = {row["word"]: np.array(row["probabilities"]) for row in model_rows}
    mixtures = {row["article_id"]: row["mixture"] for row in mixture_rows}
    tokens = [
        (row["article_id"], word) for row in articles for word in words(row["text"])
    ]
    unigram_counts = Counter(word for _, word in tokens)
    assert sum(probabilities.values()) == pytest.approx(np.ones(8))
    assert perplexity(
        probabilities[word] @ mixtures[article_id] for article_id, word in tokens
    ) < 0.5 * (perplexity(unigram_counts[word] / len(tokens) for _, word in tokens))


def assert_weighted_topic_means(
    result_df, group_articles: list[tuple[tuple, dict]], output_dir
) -> None:
    """Assert that each group's topic shares equal the token-weighted mean of its saved mixtures."""
    mixtures = {
        row["article_id"]: np.array(row["mixture"])
        for row in read_output_table(output_dir, "mixtures")
    }
    weighted_sums = defaultdict(float)
    for group_key, article in group_articles:
        if None not in group_key:
            weighted_sums[group_key] += (
                len(words(article["text"])) * mixtures[article["article_id"]]
            )
    actual = {row[:4]: row.share for row in result_df.collect()}
    assert actual == pytest.approx(
        {
            (*group_key, topic, int(totals.sum() + 0.5)): totals[topic] / totals.sum()
            for group_key, totals in weighted_sums.items()
            for topic in range(8)
        }
    )


@pytest.mark.parametrize(
    "settings, fan_in",
    [
        (replace(STUDY_SETTINGS, iterations=12), 64),
        (replace(MIXTURE_SETTINGS, iterations=3), 2),
    ],
    ids=["one_level", "several_levels"],
)
def test_fit_is_invariant_to_block_partitioning(
    spark, planted_dir, configure, settings, fan_in
):
    articles_df = read_table(spark, planted_dir, "articles")
    baseline_fit = fit_topics(articles_df, ["source"], settings)
    configure({TASK_CELLS.key: 4000, FAN_IN.key: fan_in})
    partitioned_fit = fit_topics(articles_df.repartition(5), ["source"], settings)
    assert_same_rows(
        partitioned_fit.model.words.toArrow(), baseline_fit.model.words.toArrow()
    )
    assert_same_rows(
        partitioned_fit.mixtures.toArrow(), baseline_fit.mixtures.toArrow()
    )


def test_skewed_source_with_duplicate_text_is_split_into_balanced_blocks(
    spark, configure
):
    configure({TASK_CELLS.key: 1000})
    source_col = when(col("id") < 3000, "large").otherwise("small").alias("source")
    articles_df = spark.range(3010).select(col("id").alias("article_id"), source_col)
    articles_df = articles_df.withColumn("text", lit("the same text"))
    terms_df = article_terms(articles_df, ["article_id", "source"])
    assigned_df = ArticleBlocks.assign(terms_df, ["source"]).articles
    block_sizes = assigned_df.groupBy("source", "block").count().drop("block").collect()
    assert [size for source, size in block_sizes if source == "small"] == [10]
    assert (
        sum(size for _, size in block_sizes) == 3010
        and max(size for _, size in block_sizes) < 700
    )


def test_fitted_topics_match_spark_ml_lda(spark):
    rng = random.Random(5)
    rows = [(i, "A", generate_topic_text(rng, i % 2, 200)) for i in range(40)]
    articles_df = spark.createDataFrame(
        rows, "article_id long, source string, text string"
    )
    model = fit_topics(
        articles_df, settings=TopicSettings.for_topics(2, iterations=40)
    ).model
    words_by_frequency = model.words.orderBy(desc("count_all"), "word").collect()
    actual = np.array([row.topic_counts for row in words_by_frequency])

    features_df = (
        count_vectors(articles_df, ["source"])
        .select(ml_vector().alias("features"))
        .coalesce(1)
    )
    expected = (
        LDA(k=2, maxIter=40, optimizer="em", seed=1)
        .fit(features_df)
        .topicsMatrix()
        .toArray()
    )
    assert (
        min(
            np.abs(actual - permuted).max()
            for permuted in (expected, expected[:, ::-1])
        )
        < 0.5
    )


def test_fit_handles_invalid_utf8(spark):
    articles_df = spark.range(1).selectExpr(
        "id as article_id", "string(x'6120ff2062') as text"
    )
    model = fit_topics(
        articles_df, settings=replace(STUDY_SETTINGS, iterations=1)
    ).model
    assert sorted(row.word for row in model.words.collect()) == ["a", "b", "\ufffd"]


def test_coherence_is_zero_for_single_word_topics(spark):
    articles_df = spark.createDataFrame(
        [(1, "only only")], "article_id long, text string"
    )
    model = fit_topics(
        articles_df, settings=TopicSettings.for_topics(2, iterations=1)
    ).model
    assert sorted(coherence(model, articles_df).collect()) == [
        (0, ["only"], 0.0),
        (1, ["only"], 0.0),
    ]


def test_inference_ignores_unknown_words_and_unknown_models(spark, either_limits):
    vocabulary = [("A", "x", 50, [50.0, 0.0]), ("A", "y", 50, [0.0, 50.0])]
    schema = "source string, word string, count_all long, topic_counts array<double>"
    settings = replace(MIXTURE_SETTINGS, topics=2)
    model = TopicModel(spark.createDataFrame(vocabulary, schema), ("source",), settings)
    rows = [
        (1, "A", "x x x y"),
        (2, "A", "y new x x new x"),
        (3, "A", "new"),
        (4, "B", "x"),
    ]
    articles_df = spark.createDataFrame(
        rows, "article_id long, source string, text string"
    )
    mixtures = dict(
        infer_mixtures(model, articles_df).select("article_id", "mixture").collect()
    )
    assert mixtures[1] == pytest.approx([3.1 / 4.2, 1.1 / 4.2], abs=0.01)
    assert mixtures[2] == pytest.approx(mixtures[1])
    assert mixtures[3] is None and mixtures[4] is None


@pytest.mark.parametrize(
    "wrong", [{"topics": 0}, {"iterations": 0}, {"word_prior": 1.0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        TopicSettings(**wrong)
