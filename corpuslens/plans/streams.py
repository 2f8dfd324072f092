"""Streaming jobs that process all available data in their input table and then stop.

When rerun with the same ``output``, a job processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from corpuslens.operators.archive import WORD_COUNTS
from corpuslens.plans.common import open_store, output_folder, read_calendar
from corpuslens.sources.tables import read_articles, stream_table, with_typed_date
from corpuslens.streaming import divergence, ingest, rankings, topics


def stream_load_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming export lines to the article table, quarantining those with too few fields.

    Each line is written exactly once, keyed by ``line_no``. Lines matching the standard header are
    dropped.
    """
    output = output_folder(spark, output)
    ingest.start_export_stream(
        stream_table(spark, data_dir, "article_lines"), output
    ).awaitTermination()
    return ingest.read_committed_export(spark, output).articles


def stream_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain per-source word counts over the latest version of each article in the feed.

    A correction retracts the previous version's counts. Stale and duplicate deliveries are
    ignored.
    """
    store = open_store(spark, output)
    deliveries = stream_table(spark, data_dir, "article_feed")
    ingest.start_word_counts_stream(deliveries, store).awaitTermination()
    return store.read(WORD_COUNTS)


def stream_event_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the ten most frequent words per source and event week.

    Articles are assigned to event weeks by publication date, regardless of how late they arrive.
    """
    store = open_store(spark, output)
    articles = with_typed_date(stream_table(spark, data_dir, "articles"))
    calendar = read_calendar(spark, data_dir)
    rankings.start_event_top_words_stream(articles, calendar, store).awaitTermination()
    return store.read(rankings.EVENT_TOP_WORDS)


def stream_weekly_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each source's ten most frequent words over seven-day sliding windows of the feed.

    Windows slide by one day and are keyed by ``window_start``. Deliveries are deduplicated, and a
    correction counts as a separate document.
    """
    store = open_store(spark, output)
    deliveries = stream_table(spark, data_dir, "article_feed")
    rankings.start_window_top_words_stream(deliveries, store).awaitTermination()
    return store.read(rankings.WINDOW_TOP_WORDS)


def stream_corpus_divergence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each source's divergence from all articles received so far.

    After each micro-batch, the result matches ``source_corpus_divergence`` on the same articles.
    """
    store = open_store(spark, output)
    articles = stream_table(spark, data_dir, "articles")
    divergence.start_corpus_divergence_stream(articles, store).awaitTermination()
    return store.read(divergence.CORPUS_DIVERGENCE)


def stream_source_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a daily drift score comparing each source's deliveries with its archived articles.

    Rising ``dkl`` or falling ``p_coverage`` (the fraction of tokens in the source's archived
    vocabulary) indicates that the source or its feed has changed.
    """
    store = open_store(spark, output)
    deliveries = stream_table(spark, data_dir, "article_feed")
    divergence.start_drift_stream(
        deliveries, read_articles(spark, data_dir), store
    ).awaitTermination()
    return store.read(divergence.DRIFT)


def stream_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an online topic model of the article feed, and return each topic's top words.

    The vocabulary grows with the stream, and each article is read only once. A topic's id is stable
    unless it is merged with a similar topic to free a slot for a new one.
    """
    store = open_store(spark, output)
    topics.start_topics_stream(
        stream_table(spark, data_dir, "article_feed"), store
    ).awaitTermination()
    return topics.read_committed_model(store).describe()
