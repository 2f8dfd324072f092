"""Jobs that analyze the week before (``<id>_start``) and after (``<id>_end``) each event.

Both weeks exclude the event date. Unless a job states otherwise, an article is counted once per
matching row of the event list.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from corpuslens.operators import change
from corpuslens.operators.counts import (
    filter_valid_dates,
    filter_by_sources,
    word_counts,
)
from corpuslens.operators.divergence import (
    Normalize,
    divergence_from_pool,
    word_weights,
)
from corpuslens.operators.events import (
    column_name,
    coverage,
    event_map_counts,
    tag_articles,
    tagged_word_counts,
)
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.matrix import WordMatrix
from corpuslens.operators.ranking import top_words
from corpuslens.plans.common import output_folder, read_calendar
from corpuslens.sources.reports import write_report, write_table
from corpuslens.sources.tables import read_articles, read_table, with_typed_date
from corpuslens.workspace import checkpoint


def event_article_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each article to every event one to seven days before or after its publication date.

    ``day_offset`` is negative before the event. Overlapping event weeks produce multiple rows per
    article, and articles with no matching event are dropped.
    """
    articles = with_typed_date(read_table(spark, data_dir, "articles")).drop(
        "title", "text"
    )
    return tag_articles(articles, read_calendar(spark, data_dir)).select(
        "article_id",
        "source",
        "pub_date",
        "event_id",
        "event_date",
        "event",
        "day_offset",
    )


def event_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count space-delimited words per source and event week.

    The counts are keyed by ``source``, ``event`` and ``word``, and are the input to the event map.
    """
    return event_map_counts(
        read_articles(spark, data_dir), read_calendar(spark, data_dir)
    )


def top_words_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent words per source and event week."""
    return top_words(event_word_counts(spark, data_dir), ["source", "event"])


def busiest_week_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent words for the (source, event week) pair with the most tokens."""
    group_keys = ["source", "event"]
    counts = checkpoint(event_word_counts(spark, data_dir))
    token_totals = counts.groupBy(*group_keys).agg(F.sum("count").alias("tokens"))
    largest_group = token_totals.orderBy(desc("tokens"), *group_keys).limit(1)
    return top_words(
        lookup_join(counts, largest_group, group_keys, "left_semi"), group_keys
    )


def event_word_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a dense feature vector for each word from its counts per source and event week.

    The feature names are written to the ``columns`` report in vector order.
    """
    counts = event_word_counts(spark, data_dir).withColumn(
        "count", col("count").cast("double")
    )
    matrix = WordMatrix.from_counts(
        counts, ["source", "event"], [column_name(), "source"]
    )
    names = matrix.columns.rows.select(
        "column", column_name().alias("name"), "source", "event"
    )
    write_report(names, f"{output_folder(spark, output)}/columns", ["column"])
    return matrix.dense_rows("features")


def event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize publication volume per source and event week, including weeks with no articles.

    Returns ``articles``, ``active_days`` and ``tokens`` for every combination, which helps explain
    sparse or missing points on the event map. This job counts each article only once per event
    week.
    """
    return coverage(read_articles(spark, data_dir), read_calendar(spark, data_dir))


def event_word_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten words whose relative frequency changed most, per source and event.

    ``shift`` is the relative frequency in the week after minus that in the week before. Unlike
    ranking by count, this highlights what the event changed. Both weeks must contain words.
    """
    return change.word_shifts(
        read_articles(spark, data_dir), read_calendar(spark, data_dir)
    )


def event_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that occur in the week after an event but in no article before the event.

    Each row has the word's ``count``, the number of ``sources`` that used it, and its
    ``first_date``.
    """
    return change.new_words(
        read_articles(spark, data_dir), read_calendar(spark, data_dir)
    )


def event_phase_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KL divergence of each source's post-event week from both weeks combined.

    Returns one row per source and ``event_id`` with words in both weeks. ``dkl`` is 0 if the word
    distribution is unchanged.
    """
    return change.phase_divergence(
        read_articles(spark, data_dir), read_calendar(spark, data_dir)
    )


def event_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's KL divergence from all articles in the same event week.

    A drop in ``dkl`` after an event means that the source moved closer to the pooled distribution.
    """
    counts = tagged_word_counts(
        read_articles(spark, data_dir), read_calendar(spark, data_dir)
    )
    return divergence_from_pool(counts, ["event"]).select(
        "source", "event", "tokens", "dkl"
    )


def wording_change_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each publication date as a candidate change point; peaks suggest unlisted events.

    ``dkl`` is the divergence of the following seven days from the preceding and following seven
    days combined, across all sources. It is null if either window has no words.
    """
    return change.change_by_day(read_articles(spark, data_dir))


def daily_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily word counts and relative frequencies per source, and return the written table.

    The ``daily_word_counts`` table is partitioned by ``pub_date``, so date filters benefit from
    partition pruning.
    """
    group_keys = ["source", "pub_date"]
    articles = filter_valid_dates(filter_by_sources(read_articles(spark, data_dir)))
    counts = word_weights(
        word_counts(articles, group_keys), group_keys, share=Normalize.TOKENS
    )
    # Rebalance so that a small date partition gets one file and a large one is split across tasks.
    path = f"{output_folder(spark, output)}/daily_word_counts"
    return write_table(
        counts.hint("rebalance", "pub_date"), path, partition_by=["pub_date"]
    )
