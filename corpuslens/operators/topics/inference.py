"""Infer topic mixtures for new articles using a fitted model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from corpuslens.operators.arrays import from_vectors, to_vectors
from corpuslens.operators.counts import article_terms
from corpuslens.operators.topics import em
from corpuslens.operators.topics.blocks import ArticleBlocks, count_part_words
from corpuslens.operators.topics.model import TopicModel, compute_mixtures

# Passes per article, starting from a uniform mixture; further passes barely change the result.
_SWEEPS = 30


def infer_mixtures(model: TopicModel, articles: DataFrame) -> DataFrame:
    """Return ``tokens``, ``known_tokens`` and ``mixture`` per non-empty article, with topics fixed.

    Out-of-vocabulary words are ignored; an article with no known words gets a null mixture.
    """
    return infer_mixtures_from_terms(
        model, article_terms(articles, [*model.by, "article_id"])
    )


def infer_mixtures_from_terms(model: TopicModel, term_counts: DataFrame) -> DataFrame:
    """Infer mixtures as ``infer_mixtures`` does, from the output of ``article_terms``.

    Each word is looked up once per block part, so frequent words do not cause skew.
    """
    by, settings = list(model.by), model.settings
    blocks = ArticleBlocks.assign(term_counts, by)
    part_keys = [col("block").alias("for_block"), col("part").alias("for_part")]
    part_words = blocks.terms.select(*by, *part_keys, "word").distinct()
    known_words = part_words.join(model.probabilities(smoothed=True), [*by, "word"])
    known_words = known_words.select("for_block", "for_part", "word", "probabilities")

    def infer_part(rows: pa.Table, word_probs: pa.Table) -> pa.Table:
        articles, words, counts = count_part_words(rows)
        num_topics = (
            len(word_probs["probabilities"][0])
            if word_probs.num_rows
            else settings.topics
        )
        probabilities = np.zeros((len(words), num_topics))
        word_indices = pc.index_in(word_probs["word"], words).to_numpy()
        probabilities[word_indices] = from_vectors(
            word_probs["probabilities"], num_topics
        )

        expected_counts = em.fit_articles(
            counts, probabilities, settings.article_prior - 1, _SWEEPS
        )
        metadata = articles.select([*by, "article_id", "tokens"])
        return metadata.append_column("amounts", to_vectors(expected_counts))

    article_cols = [*by, col("article_id").cast("long"), "tokens", "words", "counts"]
    parts = blocks.group(
        blocks.articles.select(*article_cols, "block", "part"), "block", "part"
    )
    cogrouped = parts.cogroup(blocks.group(known_words, "for_block", "for_part"))
    schema = blocks.keyed_schema("article_id long, tokens long, amounts array<double>")
    return compute_mixtures(cogrouped.applyInArrow(infer_part, schema), by, settings)
