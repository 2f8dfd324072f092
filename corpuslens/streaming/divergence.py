"""Streaming divergence scores, computed from stored word counts so each text is counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslens.operators.counts import filter_by_sources, word_counts
from corpuslens.operators.divergence import (
    divergence,
    pool_scores,
    pool_sums,
    word_distribution,
)
from corpuslens.sources.store import Store, Table
from corpuslens.streaming.deliveries import (
    DAILY_COUNTS,
    SOURCE_DAY_KEYS,
    update_daily_counts,
)
from corpuslens.streaming.runner import start_transactional_stream
from corpuslens.workspace import checkpoint, measure

CORPUS_DIVERGENCE = Table("corpus_divergence", "source string, tokens long, dkl double")

# Bucketed like the daily counts, so only the days affected by a batch are rescored.
DRIFT = Table(
    "drift",
    "source string, sent_date date, tokens long, p_coverage double, dkl double",
    DAILY_COUNTS.bucket_by,
)

_CORPUS_COUNTS = Table(
    "corpus_counts", "source string, word string, count long", summed="count"
)
_CORPUS_SUMS = Table("corpus_sums", "source string, tokens long, terms double")
_BASELINE = Table("baseline", "source string, word string, prob double")


def start_corpus_divergence_stream(
    articles_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates ``CORPUS_DIVERGENCE``.

    A batch changes the corpus distribution and therefore every source's score, but only the terms
    for words in the batch need recomputing. Their old values are subtracted from each source's
    stored sum and their new values are added.
    """

    def process_batch(batch_df: DataFrame) -> None:
        new_counts = measure(word_counts(batch_df, ["source"]))
        old_counts_df = checkpoint(
            store.read(_CORPUS_COUNTS).join(new_counts.for_join, "word", "left_semi")
        )
        retractions_df = pool_sums(old_counts_df).selectExpr(
            "source", "-tokens", "-terms"
        )
        grouped_counts = old_counts_df.unionByName(new_counts.rows).groupBy(
            "source", "word"
        )
        additions_df = pool_sums(grouped_counts.agg(F.sum("count").alias("count")))
        partial_sums_df = (
            store.read(_CORPUS_SUMS).union(retractions_df).union(additions_df)
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("tokens", "terms")]
        store.write(_CORPUS_SUMS, partial_sums_df.groupBy("source").agg(*sum_exprs))
        store.write(CORPUS_DIVERGENCE, pool_scores(store.read(_CORPUS_SUMS)))
        store.append(_CORPUS_COUNTS, new_counts.rows)

    return start_transactional_stream(articles_df, store, process_batch, interval)


def start_drift_stream(
    deliveries_df: DataFrame,
    archive_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``DRIFT``, each source's daily divergence from its archive.

    Each delivery is counted once, and corrections count as new texts. The archive's baseline word
    distribution is computed on the first run only and persisted in the store.
    """
    if _BASELINE not in store:
        with store.transaction():
            archive_counts_df = word_counts(filter_by_sources(archive_df), ["source"])
            store.write(_BASELINE, word_distribution(archive_counts_df, ["source"]))

    def process_batch(batch_df: DataFrame) -> None:
        buckets = update_daily_counts(store, batch_df).figures["buckets"]
        counts_df = store.read(DAILY_COUNTS, buckets)
        source_words = measure(counts_df.select("source", "word").distinct())
        baseline_df = store.read(_BASELINE).join(
            source_words.for_join, ["source", "word"], "left_semi"
        )
        scores_df = divergence(
            word_distribution(counts_df, SOURCE_DAY_KEYS),
            baseline_df,
            SOURCE_DAY_KEYS,
            ["source"],
        )
        store.write(DRIFT, scores_df, buckets)

    return start_transactional_stream(deliveries_df, store, process_batch, interval)
