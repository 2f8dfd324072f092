"""Word distributions and the Kullback-Leibler divergence between them.

Use ``word_distribution``, ``align_distributions``, ``contributions`` and ``divergence`` to compare
any two distributions step by step. ``divergence_from_pool`` is a join-free fast path for the
common case of comparing a source with a pooled distribution that includes it.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from corpuslens.functions.entropy import kl_from_counts, kl_term, non_negative
from corpuslens.operators.counts import filter_by_sources, term_counts, word_counts
from corpuslens.operators.joins import lookup_join, with_totals
from corpuslens.workspace import checkpoint


class Normalize(StrEnum):
    """The denominator used to normalize a group's word counts.

    ``TOKENS`` divides by the group's token count and gives true probabilities. The study's
    formula divides by the vocabulary size of the group (``VOCABULARY``) or of all groups
    (``CORPUS_VOCABULARY``) instead; these weights need not sum to 1.
    """

    TOKENS = "tokens"
    VOCABULARY = "vocabulary"
    CORPUS_VOCABULARY = "corpus_vocabulary"


def word_weights(
    counts: DataFrame, by: Sequence[str], **weights: Normalize
) -> DataFrame:
    """Add one weight column per keyword argument, using the given normalization mode."""
    counts = checkpoint(counts)
    group_totals = {Normalize.TOKENS: F.sum("count"), Normalize.VOCABULARY: count("*")}
    modes = {name: Normalize(mode) for name, mode in weights.items()}
    group_aggs = {
        name: group_totals[mode] for name, mode in modes.items() if mode in group_totals
    }
    with_divisors = with_totals(counts, by, **group_aggs) if group_aggs else counts
    corpus_vocab_size = counts.agg(count_distinct("word")).scalar()
    weight_columns = [
        (col("count") / (col(name) if name in group_aggs else corpus_vocab_size)).alias(
            name
        )
        for name in modes
    ]
    return with_divisors.select(*counts.columns, *weight_columns)


def word_distribution(
    counts: DataFrame, by: Sequence[str] = (), normalize: Normalize = Normalize.TOKENS
) -> DataFrame:
    """Add a ``prob`` column with each word's normalized count within its group."""
    return word_weights(counts, by, prob=normalize)


def align_distributions(
    p: DataFrame, q: DataFrame, on: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join two distributions by ``on`` and word, returning their probabilities as ``p`` and ``q``.

    ``q`` must have one row per join key. Words missing from it are dropped, or get a null
    ``q`` when ``how`` is ``left``.
    """
    baseline = q.select(*on, "word", col("prob").alias("q"))
    return p.withColumnRenamed("prob", "p").join(baseline, [*on, "word"], how)


def contributions(p: DataFrame, q: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Compute each shared word's ``contribution`` to the KL divergence, ``p * ln(p / q)``."""
    return align_distributions(p, q, on).withColumn(
        "contribution", kl_term(col("p"), col("q"))
    )


def divergence(
    p: DataFrame, q: DataFrame, by: Sequence[str] = (), on: Sequence[str] = ()
) -> DataFrame:
    """Compute the unsmoothed KL divergence of each group of ``p`` from ``q`` over shared words.

    ``dkl`` can be negative when words are missing from ``q``, and is null when all are missing.
    Use ``shared_words`` and ``p_coverage`` (their mass under ``p``) to judge its reliability.
    """
    shared_mass = F.sum(when(col("q").isNotNull(), col("p")))
    return (
        align_distributions(p, q, on, "left")
        .groupBy(*by)
        .agg(
            F.sum("count").alias("tokens"),
            count("q").alias("shared_words"),
            coalesce(shared_mass, lit(0.0)).alias("p_coverage"),
            F.sum(kl_term(col("p"), col("q"))).alias("dkl"),
        )
    )


def divergence_from_pool(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute each source's ``tokens`` and ``dkl`` from the pooled counts, per ``within`` group.

    Counts with a null source contribute to the pool but get no output row. Window partitions
    hold one row per source, so frequent words and large sources do not cause skew.
    """
    return pool_scores(pool_sums(counts, within), within)


def pool_sums(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute ``tokens`` and ``terms`` per source. Both are additive over disjoint word sets."""
    pooled = counts.withColumn(
        "pooled", F.sum("count").over(Window.partitionBy(*within, "word"))
    )
    return pooled.groupBy(*within, "source").agg(
        F.sum("count").alias("tokens"),
        F.sum(kl_term(col("count"), col("pooled"))).alias("terms"),
    )


def pool_scores(sums: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the ``divergence_from_pool`` result from ``pool_sums`` over the full vocabulary."""
    if within:
        sums = sums.withColumn(
            "pool", F.sum("tokens").over(Window.partitionBy(*within))
        )
    else:
        sums = with_totals(sums, [], pool=F.sum("tokens"))
    dkl = kl_from_counts(col("terms"), col("tokens"), col("pool"))
    return filter_by_sources(sums).select(*within, "source", "tokens", dkl.alias("dkl"))


def article_divergence(articles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each article's ``tokens`` and its ``dkl`` from its group's word distribution."""
    baseline = word_distribution(word_counts(articles, by), by)
    terms = lookup_join(
        term_counts(articles, ["article_id", *by]),
        baseline.withColumnRenamed("count", "count_all"),
        [*by, "word"],
        load="count_all",
    )
    dkl = F.sum(kl_term(col("count") / col("tokens"), col("prob")))
    return terms.groupBy("article_id", *by, "tokens").agg(
        non_negative(dkl).alias("dkl")
    )
