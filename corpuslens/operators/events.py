"""Date windows before and after events, and the articles published in them.

An *events* DataFrame has ``event_id`` and a typed ``event_date``. Exploding each event into one
row per calendar day turns the date-range join with the articles into a plain equi-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    explode,
    lit,
    sequence,
    when,
)

from corpuslens.functions.text import Tokenizer, token_count
from corpuslens.operators.counts import filter_by_sources, word_counts
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.ranking import assign_dense_ids

# The window length on each side of an event, the suffixes of the two windows, and the separator
# between source and event in a matrix column name.
WINDOW_DAYS = 7
BEFORE_SUFFIX = "_start"
AFTER_SUFFIX = "_end"
NAME_SEPARATOR = "__"


def day_offsets(days: int) -> Column:
    """Return the offsets ``-days`` to ``days``, except 0: the event day is in neither window."""
    if days < 1:
        raise ValueError(f"An event window needs at least one day, got {days}")
    return array_remove(sequence(lit(-days), lit(days)), 0)


def column_name() -> Column:
    """Build the display name for a source and event. The name is never parsed."""
    return concat("source", lit(NAME_SEPARATOR), "event")


def event_calendar(events: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Explode each event row into one row per ``calendar_date`` in its windows, weekends included.

    ``event`` is the event id plus the window suffix, ``is_after`` flags the post-event window and
    ``day_offset`` is the signed distance in days. Events with a null id or date are dropped.
    """
    offset = col("day_offset")
    suffix = when(offset > 0, AFTER_SUFFIX).otherwise(BEFORE_SUFFIX)
    return (
        events.select("event_id", "event_date")
        .dropna()
        .withColumn("day_offset", explode(day_offsets(days)))
        .withColumn("is_after", offset > 0)
        .withColumn("event", concat("event_id", suffix))
        .withColumn("calendar_date", date_add("event_date", offset))
    )


def tag_articles(articles: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner join articles to the calendar on ``pub_date``, returning one row per match."""
    return lookup_join(
        articles, calendar.withColumnRenamed("calendar_date", "pub_date"), ["pub_date"]
    )


def tagged_word_counts(
    articles: DataFrame,
    calendar: DataFrame,
    group_cols: Sequence[str] = ("event",),
    tokenizer: Tokenizer = Tokenizer.WHITESPACE,
) -> DataFrame:
    """Count words by source and the calendar's ``group_cols``, counting an article once per tag.

    Duplicate tags are aggregated into a weight first to avoid tokenizing the same text twice.
    """
    tag_counts = calendar.groupBy("calendar_date", *group_cols).agg(
        count("*").alias("tags")
    )
    return word_counts(
        tag_articles(articles, tag_counts),
        ["source", *group_cols],
        tokenizer,
        weight="tags",
    )


def event_map_counts(articles: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count words by source and event for the event map and its top words."""
    return tagged_word_counts(
        filter_by_sources(articles), calendar, tokenizer=Tokenizer.SPACE
    )


def coverage(articles: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count articles, active days and tokens for every source and event, including zeros.

    An article counts once per event, regardless of how many calendar rows match it.
    """
    articles = filter_by_sources(articles)
    article_stats = (
        tag_articles(articles, calendar.select("calendar_date", "event").distinct())
        .groupBy("source", "event")
        .agg(
            count("*").alias("articles"),
            count_distinct("pub_date").alias("active_days"),
            F.sum(token_count("text")).alias("tokens"),
        )
    )
    # The result needs every source-event pair, so explode each source over all event indices.
    events = assign_dense_ids(calendar.select("event").distinct(), "slot", ["event"])
    event_index = explode(sequence(lit(0), lit(events.count - 1)))
    exploded_sources = (
        articles.select("source").distinct().withColumn("slot", event_index)
    )
    all_pairs = lookup_join(exploded_sources, events, ["slot"]).drop("slot")
    return all_pairs.join(article_stats, ["source", "event"], "left").fillna(0)
