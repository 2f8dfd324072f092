"""Streaming top-N word rankings.

Counts only increase, so the new top N must come from the previous top N or the words updated by
the batch. Only those candidates are reranked, regardless of vocabulary size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, date_sub, explode, unix_date
from pyspark.sql.streaming import StreamingQuery

from corpuslens.operators.events import event_map_counts
from corpuslens.operators.ranking import top_words
from corpuslens.sources.store import Store, Table
from corpuslens.streaming.deliveries import DAILY_COUNTS, update_daily_counts
from corpuslens.streaming.runner import start_transactional_stream
from corpuslens.workspace import Measured

_RANK_FIELDS = "position int, word string, count long"

EVENT_TOP_WORDS = Table(
    "event_top_words",
    f"source string, event string, {_RANK_FIELDS}",
    "pmod(xxhash64(event), 16)",
)
WINDOW_TOP_WORDS = Table(
    "window_top_words",
    f"source string, window_start date, {_RANK_FIELDS}",
    "unix_date(window_start)",
)


def start_event_top_words_stream(
    articles_df: DataFrame,
    calendar_df: DataFrame,
    store: Store,
    top_n: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``EVENT_TOP_WORDS`` per source, before and after each event.

    Spark's state store holds the running counts and emits only those changed by each batch.
    """

    def process_batch(changed_counts_df: DataFrame) -> None:
        _update_rankings(store, EVENT_TOP_WORDS, changed_counts_df, top_n)

    return start_transactional_stream(
        event_map_counts(articles_df, calendar_df), store, process_batch, interval
    )


def start_window_top_words_stream(
    deliveries_df: DataFrame,
    store: Store,
    window_days: int = 7,
    top_n: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``WINDOW_TOP_WORDS`` over sliding windows.

    Windows span ``window_days`` days and slide by one day. Words are counted and stored once per
    day rather than once per overlapping window.
    """

    def process_batch(batch_df: DataFrame) -> None:
        new_counts = update_daily_counts(store, batch_df)
        if new_counts.count:
            _update_rankings(
                store,
                WINDOW_TOP_WORDS,
                _changed_window_counts(store, new_counts, window_days),
                top_n,
            )

    return start_transactional_stream(deliveries_df, store, process_batch, interval)


def _changed_window_counts(
    store: Store, new_counts: Measured, window_days: int
) -> DataFrame:
    """Return total counts for the updated words in every window that contains an updated day."""
    start_days = sorted(
        {
            day - offset
            for day in new_counts.figures["buckets"]
            for offset in range(window_days)
        }
    )
    window_starts = array(
        *[date_sub("sent_date", offset) for offset in range(window_days)]
    )
    return (
        store.read(
            DAILY_COUNTS,
            {
                start_day + offset
                for start_day in start_days
                for offset in range(window_days)
            },
        )
        .join(new_counts.for_join, ["source", "word"], "left_semi")
        .withColumn("window_start", explode(window_starts))
        .filter(unix_date("window_start").isin(start_days))
        .groupBy("source", "window_start", "word")
        .agg(F.sum("count").alias("count"))
    )


def _update_rankings(
    store: Store, table: Table, changed_counts_df: DataFrame, top_n: int
) -> None:
    group_cols = changed_counts_df.drop("word", "count").columns
    batch_top_words = store.locate(
        table, top_words(changed_counts_df, group_cols, top_n)
    )
    buckets = batch_top_words.figures["buckets"]
    candidates_df = store.read(table, buckets).unionByName(batch_top_words.rows)
    latest_counts_df = candidates_df.groupBy(*group_cols, "word").agg(
        F.max("count").alias("count")
    )
    store.write(table, top_words(latest_counts_df, group_cols, top_n), buckets)
