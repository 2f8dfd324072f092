"""Jobs that count words and turn the counts into distributions, vocabularies and vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from corpuslens.functions.text import Tokenizer
from corpuslens.operators import counts
from corpuslens.operators.counts import filter_by_sources, term_counts, word_counts
from corpuslens.operators.divergence import Normalize, word_distribution, word_weights
from corpuslens.operators.matrix import WordMatrix
from corpuslens.operators.ranking import assign_dense_ids
from corpuslens.operators.vocabulary import (
    build_vocabulary,
    count_vectors,
    decode_terms,
    encode_terms,
)
from corpuslens.plans.common import SOURCE_Q, STUDIED_SOURCES, output_folder
from corpuslens.sources.reports import write_report
from corpuslens.sources.tables import read_articles, read_table, with_typed_date
from corpuslens.workspace import checkpoint


def studied_articles(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = STUDIED_SOURCES
) -> DataFrame:
    """Return the articles whose source exactly matches one of ``sources``."""
    return filter_by_sources(
        with_typed_date(read_table(spark, data_dir, "articles")), sources
    )


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its article id and position in the article."""
    return counts.tokens(read_articles(spark, data_dir), ["article_id"])


def article_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 0-based count matrix row ids to each source's articles, ordered by ``article_id``."""
    articles = filter_by_sources(read_table(spark, data_dir, "articles")).select(
        "source", "article_id"
    )
    return assign_dense_ids(articles, "row_id", ["article_id"], ["source"]).rows


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's word totals across tokenizers.

    One row per source and ``mode``. The analyses use different tokenizers, so many
    ``empty_tokens`` or differing ``distinct_words`` indicate that their results will not match.
    """
    return counts.compare_tokenizers(
        filter_by_sources(read_articles(spark, data_dir)), ["source"]
    )


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles, tokens and distinct words per source and for the whole corpus.

    The corpus row has ``is_total`` set and includes articles without a source.
    """
    return counts.totals(read_articles(spark, data_dir))


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word over all articles."""
    return word_counts(read_articles(spark, data_dir))


def source_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per source."""
    return word_counts(filter_by_sources(read_articles(spark, data_dir)), ["source"])


def corpus_word_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the study's corpus baseline Q: each space-separated word's count and probability.

    ``prob`` sums to 1. Consecutive spaces produce an empty token, which is counted like any other.
    """
    articles = read_articles(spark, data_dir)
    return word_distribution(word_counts(articles, tokenizer=Tokenizer.SPACE))


def baseline_distribution(
    spark: SparkSession, data_dir: str, source: str = SOURCE_Q
) -> DataFrame:
    """Compute the study's baseline distribution Q for the reference source."""
    articles = filter_by_sources(read_articles(spark, data_dir), [source])
    return word_distribution(word_counts(articles, tokenizer=Tokenizer.SPACE))


def source_word_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's P as probabilities and under the study's two normalizations.

    ``prob`` divides a word's ``count`` by the source's token count. ``per_source_vocabulary`` and
    ``per_corpus_vocabulary`` divide it by the source and corpus vocabulary sizes, as the study does
    when comparing against another source and against the corpus, respectively.
    """
    return filter_by_sources(
        word_weights(
            word_counts(
                read_articles(spark, data_dir), ["source"], Tokenizer.LATE_STRIP
            ),
            ["source"],
            prob=Normalize.TOKENS,
            per_source_vocabulary=Normalize.VOCABULARY,
            per_corpus_vocabulary=Normalize.CORPUS_VOCABULARY,
        )
    )


def source_word_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a dense word-by-source count matrix, including zeros.

    The source for each matrix column is written, in order, to the ``columns`` report.
    """
    articles = filter_by_sources(read_articles(spark, data_dir))
    source_counts = word_counts(articles, ["source"], Tokenizer.LATE_STRIP)
    matrix = WordMatrix.from_counts(source_counts, ["source"])
    column_mapping = matrix.columns.rows.select("column", "source")
    write_report(column_mapping, f"{output_folder(spark, output)}/columns", ["column"])
    return matrix.dense_rows("counts")


def article_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per article, for the articles that have a source.

    This is the bag-of-words form of the archive, with one row per ``article_id`` and ``word``.
    """
    articles = filter_by_sources(read_articles(spark, data_dir))
    return term_counts(articles, ["article_id", "source"]).drop("tokens")


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each source's vocabulary, with 0-based word ids in descending frequency order.

    There is no frequency cutoff. A ``word_id`` is only meaningful within its source.
    """
    return build_vocabulary(
        filter_by_sources(read_articles(spark, data_dir)), ["source"]
    )


def encoded_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-article word counts, with words encoded as ids from the source's vocabulary."""
    articles = filter_by_sources(read_articles(spark, data_dir))
    return _encode_articles(articles, build_vocabulary(articles, ["source"]))


def word_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word id's document frequency per source, then decode the ids to words."""
    articles = filter_by_sources(read_articles(spark, data_dir))
    vocabulary = checkpoint(build_vocabulary(articles, ["source"]))
    grouped_terms = _encode_articles(articles, vocabulary).groupBy("source", "word_id")
    doc_frequencies = checkpoint(grouped_terms.agg(count("*").alias("articles")))
    decoded = decode_terms(doc_frequencies, vocabulary, ["source"])
    return decoded.select("source", "word", "count_all", "articles")


def article_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each article as a sparse count vector over its source's vocabulary.

    ``words`` and ``counts`` align with the ascending ``indices``; ``size`` is the vocabulary size.
    Use ``vocabulary.ml_vector`` to convert a row to a Spark ML vector.
    """
    return count_vectors(filter_by_sources(read_articles(spark, data_dir)), ["source"])


def _encode_articles(articles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    terms = term_counts(articles, ["article_id", "source"])
    encoded = encode_terms(terms, vocabulary, ["source"])
    return encoded.select("article_id", "source", "word_id", "count")
