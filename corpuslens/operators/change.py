"""Changes in word distribution between the windows before and after a date.

Change is measured as the KL divergence of the later window from both windows pooled. Unlike the
divergence from the earlier window alone, it stays finite when new words appear.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, when

from corpuslens.functions.entropy import kl_from_counts, kl_term
from corpuslens.operators.counts import (
    filter_valid_dates,
    filter_by_sources,
    tokens,
    word_counts,
)
from corpuslens.operators.events import (
    WINDOW_DAYS,
    day_offsets,
    tag_articles,
    tagged_word_counts,
)
from corpuslens.operators.joins import with_totals
from corpuslens.operators.partitioning import block_count
from corpuslens.operators.ranking import top_k
from corpuslens.workspace import checkpoint, measure

_GROUP = ["source", "event_id"]


def phase_counts(articles: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute ``count_before`` and ``count_after`` by source, event id and word, once per tag."""
    tags = calendar.groupBy("calendar_date", "event_id", "is_after").count()
    occurrences = tokens(
        tag_articles(filter_by_sources(articles), tags), [*_GROUP, "is_after", "count"]
    )
    return occurrences.groupBy(*_GROUP, "word").agg(*_counts_by_phase(col("is_after")))


def phase_divergence(articles: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the divergence for each source and event id with words in both windows."""
    return _before_after_divergence(phase_counts(articles, calendar), _GROUP).filter(
        col("dkl").isNotNull()
    )


def change_by_day(articles: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute the corpus-wide before/after divergence for each publication date."""
    articles = filter_valid_dates(articles)
    daily_counts = measure(word_counts(articles, ["pub_date"]))
    # Repartition by word first so the fan-out to surrounding days stays within each task. Spark
    # would size the partitions by their small input, so size them by the exploded row count.
    num_partitions = block_count(articles.sparkSession, daily_counts.count * 2 * days)
    window_counts = (
        daily_counts.rows.repartition(num_partitions, "word")
        .withColumn("offset", explode(day_offsets(days)))
        .groupBy("word", date_sub("pub_date", "offset").alias("pub_date"))
        .agg(*_counts_by_phase(col("offset") > 0))
    )
    dates = articles.select("pub_date").distinct()
    scored = dates.join(
        _before_after_divergence(window_counts, ["pub_date"]), "pub_date", "left"
    )
    return scored.fillna(0, ["tokens_before", "tokens_after"])


def word_shifts(articles: DataFrame, calendar: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the words with the largest change in relative frequency per source and event id.

    ``shift`` is the relative frequency after minus that before. Ranking uses its exact integer
    numerator over the common denominator, so equal shifts tie and are ordered by word.
    """

    def as_decimal(name: str) -> Column:
        return col(name).cast("decimal(18, 0)")

    counts = with_totals(
        checkpoint(phase_counts(articles, calendar)),
        _GROUP,
        before=F.sum("count_before"),
        after=F.sum("count_after"),
    )
    numerator = as_decimal("count_after") * as_decimal("before") - as_decimal(
        "count_before"
    ) * as_decimal("after")
    shifted = counts.withColumn("gap", numerator).filter(col("gap") != 0)
    shift = col("gap").cast("double") / col("before") / col("after")
    return top_k(shifted, _GROUP, [F.abs("gap").desc(), "word"], top_n).select(
        *_GROUP, "position", "word", "count_before", "count_after", shift.alias("shift")
    )


def new_words(articles: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find words used after each event that appear in no article before the event date.

    ``count`` and ``sources`` cover the post-event window; ``first_date`` is the word's
    earliest date in the corpus. Duplicate events are counted once.
    """
    event_keys = ["event_id", "event_date"]
    days_after = (
        calendar.filter("is_after").select("calendar_date", *event_keys).distinct()
    )
    post_event_counts = (
        tagged_word_counts(articles, days_after, event_keys)
        .groupBy(*event_keys, "word")
        .agg(F.sum("count").alias("count"), count("source").alias("sources"))
    )
    first_seen = (
        tokens(filter_valid_dates(articles), ["pub_date"])
        .groupBy("word")
        .agg(F.min("pub_date").alias("first_date"))
    )
    return (
        post_event_counts.join(first_seen, "word")
        .filter(col("first_date") >= col("event_date"))
        .select(*event_keys, "word", "count", "sources", "first_date")
    )


def _counts_by_phase(is_after: Column) -> list[Column]:
    return [
        F.sum(when(is_after, 0).otherwise(col("count"))).alias("count_before"),
        F.sum(when(is_after, col("count")).otherwise(0)).alias("count_after"),
    ]


def _before_after_divergence(counts: DataFrame, by: list[str]) -> DataFrame:
    """Compute ``tokens_before``, ``tokens_after`` and ``dkl`` (null if either window is empty)."""
    count_after = col("count_after")
    sums = counts.groupBy(*by).agg(
        F.sum("count_before").alias("tokens_before"),
        F.sum(count_after).alias("tokens_after"),
        F.sum(kl_term(count_after, count_after + col("count_before"))).alias("terms"),
    )
    before = col("tokens_before")
    after = col("tokens_after")
    dkl = when(
        (before > 0) & (after > 0), kl_from_counts(col("terms"), after, before + after)
    )
    return sums.select(*by, before, after, dkl.alias("dkl"))
