"""Aggregate word counts by sent date, counting each delivery exactly once.

Duplicates can arrive arbitrarily late, so no watermark could safely expire a delivery ID. The IDs
and counts are therefore kept in stored tables, to which each batch appends only its new rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from corpuslens.operators.counts import filter_by_sources, word_counts
from corpuslens.sources.store import Store, Table
from corpuslens.workspace import Measured

SOURCE_DAY_KEYS = ["source", "sent_date"]

DAILY_COUNTS = Table(
    "daily_counts",
    "source string, sent_date date, word string, count long",
    bucket_by="unix_date(sent_date)",
    summed="count",
)
_SEEN_DELIVERIES = Table(
    "receipts", "delivery_id long", bucket_by="pmod(delivery_id div 1000000, 65536)"
)


def update_daily_counts(store: Store, deliveries_df: DataFrame) -> Measured:
    """Add word counts for unseen deliveries to ``DAILY_COUNTS``; corrections count as new texts.

    Returns:
        The appended counts, with the affected epoch days in the ``buckets`` metric.
    """
    sent_date = to_date("sent_at").alias("sent_date")
    texts_df = filter_by_sources(deliveries_df).select(
        "delivery_id", "source", sent_date, "text"
    )
    counts_df = word_counts(_deduplicate_deliveries(store, texts_df), SOURCE_DAY_KEYS)
    new_counts = store.locate(DAILY_COUNTS, counts_df)
    store.append(DAILY_COUNTS, new_counts.rows)
    return new_counts


def _deduplicate_deliveries(store: Store, deliveries_df: DataFrame) -> DataFrame:
    """Return previously unseen deliveries and record their IDs.

    Duplicates within a partition are combined before the shuffle.
    """
    incoming = store.locate(
        _SEEN_DELIVERIES, deliveries_df.dropDuplicates(["delivery_id"])
    )
    seen_df = store.read(_SEEN_DELIVERIES, incoming.figures["buckets"])
    new_df = incoming.rows.join(seen_df, "delivery_id", "left_anti")
    store.append(_SEEN_DELIVERIES, new_df)
    return new_df
