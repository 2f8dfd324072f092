"""Fit topic models by expectation maximization.

Spark counts each article's terms, builds the vocabularies and encodes words as integer ids. Each
word is looked up once per block part that uses it, rather than once per article. The iterations
operate only on ids, which are decoded back to words at the end.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from corpuslens.functions.vectors import sum_vectors
from corpuslens.operators.arrays import from_vectors
from corpuslens.operators.counts import article_terms
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.topics.blocks import ArticleBlocks
from corpuslens.operators.topics.exchange import (
    MESSAGE_FIELDS,
    Exchange,
    build_messages,
)
from corpuslens.operators.topics.iteration import (
    Iteration,
    build_block_headers,
    pack_parts,
    explode_part_words,
    run_iterations,
)
from corpuslens.operators.topics.model import TopicModel, compute_mixtures
from corpuslens.operators.topics.settings import STUDY_SETTINGS, TopicSettings
from corpuslens.operators.vocabulary import decode_terms, encode_terms, assign_word_ids
from corpuslens.workspace import Measured, checkpoint


@dataclass(frozen=True)
class TopicFit:
    """A fitted model with each article's group keys, ``article_id``, ``tokens`` and ``mixture``."""

    model: TopicModel
    mixtures: DataFrame


def fit_topics(
    articles: DataFrame,
    by: Sequence[str] = (),
    settings: TopicSettings = STUDY_SETTINGS,
) -> TopicFit:
    """Fit one model per ``by`` group, each with its own vocabulary.

    The result does not depend on the order or partitioning of the rows.

    Args:
        articles: ``article_id``, ``text`` and the ``by`` columns. Articles with a null key
            or no words are dropped.
    """
    words, article_counts = _fit(articles, by, settings, [settings.topics])
    return TopicFit(
        TopicModel(words, tuple(by), settings),
        compute_mixtures(article_counts, by, settings),
    )


def fit_topic_counts(
    articles: DataFrame, topic_counts: Sequence[int], settings: TopicSettings
) -> TopicModel:
    """Fit one model on all articles per number of topics ``k``, in one run over the same blocks."""
    words, _ = _fit(articles, (), settings, topic_counts)
    models = [
        struct(
            lit(k).alias("k"), F.slice("topic_counts", start, k).alias("topic_counts")
        )
        for start, k in zip(accumulate(topic_counts, initial=1), topic_counts)
    ]
    words = words.select("word", "count_all", inline(array(*models)))
    return TopicModel(words, ("k",), replace(settings, topics=max(topic_counts)))


def fit_with_prior(articles: DataFrame, prior: TopicModel) -> TopicModel:
    """Fit articles using a single model as the prior, and return a model of the combined counts.

    The prior's topic counts stay fixed and contribute to every iteration, as its articles would.
    """
    if prior.by:
        raise ValueError(f"Expected a single model, got one per {prior.by}")
    words, _ = _fit(articles, (), prior.settings, [prior.settings.topics], prior.words)
    grouped = words.unionByName(prior.words).groupBy("word")
    counts = sum_vectors("topic_counts", prior.settings.topics).alias("topic_counts")
    return replace(
        prior, words=grouped.agg(F.sum("count_all").alias("count_all"), counts)
    )


def _fit(
    articles: DataFrame,
    by: Sequence[str],
    settings: TopicSettings,
    topic_counts: Sequence[int],
    prior: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run EM and return expected counts per word (``topic_counts``) and article (``amounts``)."""
    is_unseeded = settings.seed is None
    seed = col("article_id") if is_unseeded else xxhash64("text", lit(settings.seed))
    seeded = articles.withColumn("seed", seed.cast("long"))
    term_counts = article_terms(seeded, [*by, "article_id", "seed"])
    width = sum(topic_counts)
    blocks = ArticleBlocks.assign(term_counts, by, settings.iterations, width)
    parts = checkpoint(pack_parts(blocks))
    terms = explode_part_words(blocks, parts)
    vocabulary = _vocabulary(blocks, terms, prior)

    encoded = encode_terms(terms, vocabulary, by)
    shares_totals = (col("blocks") > 1) | lit(prior is not None)
    headers = build_block_headers(
        blocks, encoded.withColumn("shares_totals", shares_totals)
    )
    num_senders = blocks.count + (prior is not None)
    num_ids = blocks.count + vocabulary.count
    exchange = Exchange.sized(articles.sparkSession, num_senders, num_ids, width)
    prior_messages = (
        _prior_messages(prior, vocabulary, exchange, width)
        if prior and blocks.count
        else None
    )
    iteration = Iteration(settings, tuple(topic_counts), exchange.shard_size)
    sized_headers = _with_vocabulary_size(headers, vocabulary, by, prior)
    expected_counts = run_iterations(
        blocks, parts, sized_headers, iteration, exchange, prior_messages
    )

    by_word = expected_counts.filter(isnotnull("word_id")).groupBy("word_id")
    word_totals = by_word.agg(sum_vectors("amounts", width).alias("topic_counts"))
    words = decode_terms(word_totals, vocabulary, ()).select(
        *by, "word", "count_all", "topic_counts"
    )
    return checkpoint(words), expected_counts.filter(isnull("word_id"))


def _vocabulary(
    blocks: ArticleBlocks, terms: DataFrame, prior: DataFrame | None
) -> Measured:
    """Build the vocabulary of all models, with word ids starting after the last block id.

    ``is_shared`` marks words that occur in multiple blocks or also occur in the prior.
    """
    words = terms.groupBy(*blocks.by, "word").agg(
        F.sum("count").alias("count_all"),
        (F.min("block") < F.max("block")).alias("is_shared"),
    )
    if prior is not None:
        flagged = words.join(
            prior.select("word", lit(True).alias("is_known")), "word", "left"
        )
        words = flagged.withColumn("is_shared", coalesce("is_known", "is_shared")).drop(
            "is_known"
        )
    indexed = assign_word_ids(words, blocks.by, across_groups=True)
    return indexed.view(
        indexed.rows.withColumn("word_id", col("word_id") + blocks.count)
    )


def _with_vocabulary_size(
    headers: DataFrame, vocabulary: Measured, by: Sequence[str], prior: DataFrame | None
) -> DataFrame:
    """Add a ``vocabulary`` column with the vocabulary size of each block's model."""
    if by:
        sizes = vocabulary.rows.groupBy(*by).agg(count("*").alias("vocabulary"))
        return lookup_join(headers, sizes, by, load="vocabulary")
    num_prior_only = (
        prior.join(vocabulary.rows, "word", "left_anti").count() if prior else 0
    )
    return headers.withColumn("vocabulary", lit(vocabulary.count + num_prior_only))


def _prior_messages(
    prior: DataFrame, vocabulary: Measured, exchange: Exchange, width: int
) -> DataFrame:
    """Encode the prior's topic totals and in-vocabulary counts as messages from an extra block."""

    def build_shard_message(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("word_id")
        ids = rows["word_id"].to_numpy()
        counts = from_vectors(rows["topic_counts"], width)
        return pa.table(build_messages(ids, counts, exchange.shard_size))

    totals = prior.agg(
        lit(0).alias("word_id"), sum_vectors("topic_counts", width)
    ).dropna()
    prior_counts = (
        prior.join(vocabulary.rows, "word")
        .select("word_id", "topic_counts")
        .union(totals)
    )
    by_shard = prior_counts.groupBy(floor(col("word_id") / exchange.shard_size))
    messages = by_shard.applyInArrow(build_shard_message, MESSAGE_FIELDS)
    return messages.withColumn("block", lit(exchange.senders - 1))
