"""Jobs that measure the divergence between sources' word distributions.

Articles without a source are part of the corpus, but are never scored as a source.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, lag, when

from corpuslens import study
from corpuslens.functions.dates import month_start
from corpuslens.operators import pairwise
from corpuslens.operators.attribution import closest_sources
from corpuslens.operators.counts import (
    filter_valid_dates,
    filter_by_sources,
    word_counts,
)
from corpuslens.operators.divergence import (
    align_distributions,
    article_divergence,
    contributions,
    divergence_from_pool,
    word_distribution,
)
from corpuslens.operators.ranking import top_k
from corpuslens.plans.common import SOURCE_P, SOURCE_Q
from corpuslens.plans.counts import source_word_counts
from corpuslens.sources.tables import read_articles, read_texts
from corpuslens.workspace import checkpoint

DISTINCTIVE_WORDS = 15


def source_corpus_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's Kullback-Leibler (KL) divergence from the corpus word distribution.

    ``dkl`` is 0 when the distributions match and grows with source-specific vocabulary. Interpret
    it alongside ``tokens``: small samples can score high from sampling noise alone.
    """
    return divergence_from_pool(word_counts(read_articles(spark, data_dir), ["source"]))


def corpus_word_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each source's divergence from the corpus into per-word contributions."""
    counts = checkpoint(word_counts(read_articles(spark, data_dir), ["source"]))
    corpus_distribution = word_distribution(
        counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    word_contributions = contributions(
        word_distribution(counts, ["source"]), corpus_distribution
    )
    return word_contributions.select(
        "source", "word", "count", "p", "q", "contribution"
    )


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 15 words that contribute most to each source's divergence from the corpus.

    ``p`` and ``q`` are a word's probabilities in the source and in the corpus, and ``contribution``
    is its term in the KL divergence.
    """
    word_contributions = corpus_word_contributions(spark, data_dir)
    top_words = top_k(
        word_contributions,
        ["source"],
        [desc("contribution"), "word"],
        DISTINCTIVE_WORDS,
    )
    return top_words.select(
        "source", "position", "word", "count", "p", "q", "contribution"
    )


def monthly_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's divergence from each month's corpus, with the previous month's value.

    A ``dkl`` above ``previous_dkl`` means that the source diverged further from the others.
    ``previous_dkl`` is null if the source had no words in the previous month.
    """
    articles = filter_valid_dates(read_articles(spark, data_dir))
    monthly_articles = articles.withColumn("month_start", month_start("pub_date"))
    scores = divergence_from_pool(
        word_counts(monthly_articles, ["source", "month_start"]), ["month_start"]
    )
    source_window = Window.partitionBy("source").orderBy("month_start")
    is_consecutive = lag("month_start").over(source_window) == add_months(
        "month_start", -1
    )
    previous_dkl = when(is_consecutive, lag("dkl").over(source_window))
    return scores.select(
        "source", "month_start", "tokens", "dkl", previous_dkl.alias("previous_dkl")
    )


def language_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's divergence from same-language documents in a multilingual corpus.

    Against the whole corpus, a source's language mix would dominate any differences in style.
    """
    documents = read_texts(spark, data_dir, "documents").filter(col("lang").isNotNull())
    return divergence_from_pool(word_counts(documents, ["lang", "source"]), ["lang"])


def article_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's divergence from its own source. High scores indicate outliers.

    One row per non-empty article with a source. The source's distribution includes the article.
    """
    return article_divergence(
        filter_by_sources(read_articles(spark, data_dir)), ["source"]
    )


def source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a source for each unattributed article from the sources' word frequencies.

    ``closest_source`` is the one with the lowest ``cross_entropy`` on the article's
    ``known_tokens``. Both are null if no source uses any of its words.
    """
    unattributed_articles = read_articles(spark, data_dir).filter(
        col("source").isNull()
    )
    return closest_sources(unattributed_articles, source_word_counts(spark, data_dir))


def source_pair_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise KL divergence and coverage between sources over their shared words.

    No smoothing is applied, so ``dkl`` can be negative and is null without ``shared_words``. The
    further ``p_coverage`` is below 1, the more of ``source_p`` is excluded.
    """
    return pairwise.shared_word_divergence(source_word_counts(spark, data_dir))


def smoothed_pair_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise KL divergence between sources over all words, with add-one smoothing.

    Words used by only one of the two sources are included, so ``dkl`` is never null or
    negative.
    """
    return pairwise.smoothed_divergence(source_word_counts(spark, data_dir))


def source_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the symmetric Jensen-Shannon divergence of each source pair, for use in clustering.

    ``jsd`` ranges from 0 for identical distributions to ln 2 for disjoint vocabularies.
    """
    return pairwise.jensen_shannon(source_word_counts(spark, data_dir))


def pair_word_contributions(
    spark: SparkSession,
    data_dir: str,
    source_p: str = SOURCE_P,
    source_q: str = SOURCE_Q,
) -> DataFrame:
    """Decompose the divergence of ``source_p`` from ``source_q`` over their shared words.

    A ``contribution`` is positive if the word is more probable in ``source_p``, and negative if it
    is less probable.
    """
    word_contributions = contributions(
        *_pair_distributions(read_articles(spark, data_dir), source_p, source_q)
    )
    return word_contributions.select("word", "p", "q", "contribution")


def aligned_pair_distributions(
    spark: SparkSession,
    data_dir: str,
    source_p: str = SOURCE_P,
    source_q: str = SOURCE_Q,
) -> DataFrame:
    """Left join the distributions of ``source_p`` and ``source_q``; ``q`` is null if unmatched."""
    p, q = _pair_distributions(read_articles(spark, data_dir), source_p, source_q)
    return align_distributions(p, q, how="left").select("word", "p", "q")


def study_corpus_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archive source's divergence from the corpus using the study's formula."""
    return study.corpus_divergence(read_articles(spark, data_dir))


def study_pair_divergences(
    spark: SparkSession, data_dir: str, source_q: str = SOURCE_Q
) -> DataFrame:
    """Compute each source's divergence from ``source_q`` using the study's formula."""
    return study.divergence_from_source(read_articles(spark, data_dir), source_q)


def _pair_distributions(articles: DataFrame, *sources: str) -> list[DataFrame]:
    distributions = word_distribution(
        word_counts(filter_by_sources(articles, sources), ["source"]), ["source"]
    )
    return [filter_by_sources(distributions, [source]) for source in sources]
