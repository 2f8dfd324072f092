"""Incremental updates to the article archive and its word counts.

A *delivery* is a full article record with a ``delivery_id``; the highest id is the latest
version. The archive stores that id, so merges are idempotent and handle out-of-order
deliveries. Call these functions inside ``store.transaction()``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, lit

from corpuslens.operators.counts import filter_by_sources, word_counts
from corpuslens.operators.ranking import top_k
from corpuslens.sources.store import Store, Table
from corpuslens.sources.tables import repartition_small_scan

# Bucket by id range so that new articles and recent corrections touch only a few buckets.
ARCHIVE = Table(
    "articles",
    "article_id long, pub_date string, title string, text string, source string, delivery_id long",
    bucket_by="pmod(article_id div 20000, 65536)",
)
WORD_COUNTS = Table(
    "word_counts", "source string, word string, count long", summed="count"
)


@dataclass(frozen=True)
class Changes:
    """The article versions ``added`` by a merge and the superseded versions it ``removed``."""

    added: DataFrame
    removed: DataFrame

    def count_deltas(self) -> DataFrame:
        """Return the nonzero count deltas per source and word."""
        signed = self.added.withColumn("sign", lit(1)).unionByName(
            self.removed.withColumn("sign", lit(-1))
        )
        return word_counts(filter_by_sources(signed), ["source"], weight="sign").filter(
            "count != 0"
        )


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by article, keeping the highest ``delivery_id``."""
    return top_k(deliveries, ["article_id"], [desc("delivery_id")], 1).drop("position")


def store_archive(store: Store, articles: DataFrame) -> None:
    """Create the archive if it does not exist. Any delivery can overwrite these initial rows."""
    if ARCHIVE not in store:
        store.write(ARCHIVE, articles.withColumn("delivery_id", lit(None).cast("long")))


def store_word_counts(store: Store) -> None:
    """Build the word counts table from the archive if the table does not exist."""
    if WORD_COUNTS not in store:
        articles = filter_by_sources(
            repartition_small_scan(store.read(ARCHIVE), "article_id")
        )
        store.write(WORD_COUNTS, word_counts(articles, ["source"]))


def merge_deliveries(store: Store, deliveries: DataFrame) -> Changes:
    """Upsert deliveries into the archive, rewriting only the affected buckets.

    Archived texts are not shuffled as long as the incoming ids are small enough to broadcast.
    """
    columns = store.read(ARCHIVE, ()).columns
    latest = store.locate(ARCHIVE, latest_versions(deliveries.select(*columns)))
    buckets = latest.figures["buckets"]
    incoming = latest.view(
        latest.rows.select("article_id", col("delivery_id").alias("offered"))
    )
    existing = store.read(ARCHIVE, buckets).join(
        incoming.for_join, "article_id", "left"
    )

    is_matched = col("offered").isNotNull()
    is_stale = is_matched & (
        isnull("delivery_id") | (col("delivery_id") < col("offered"))
    )
    added = latest.rows.join(
        existing.filter(is_matched & ~is_stale), "article_id", "left_anti"
    )
    store.write(ARCHIVE, added, buckets, kept=existing.filter(~is_stale))
    return Changes(added, removed=existing.filter(is_stale).drop("offered"))


def refresh_counts(store: Store, deliveries: DataFrame) -> None:
    """Merge deliveries into the archive and append the resulting word count deltas."""
    store.append(WORD_COUNTS, merge_deliveries(store, deliveries).count_deltas())
