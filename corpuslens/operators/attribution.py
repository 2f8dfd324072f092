"""Attribution of articles to the source with the best-matching word distribution."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    log,
    log1p,
    min_by,
    struct,
    transform,
)

from corpuslens.operators.arrays import factorize_keys
from corpuslens.operators.counts import term_counts
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.ranking import assign_dense_ids
from corpuslens.workspace import checkpoint, measure

# Compare cross entropies to this many decimal places so ties do not depend on summation order.
_TIE_PLACES = 11


def closest_sources(articles: DataFrame, source_counts: DataFrame) -> DataFrame:
    """Find the source with the lowest cross entropy for each article, using add-one smoothing.

    A source with N tokens assigns each of the V vocabulary words the probability
    ``(count + 1) / (N + V)``. Its cross entropy is therefore ``ln(N + V)`` minus a gain from the
    words it shares with the article. Among sources with no gain, the smallest scores best, so
    scoring only that source and those sharing a word gives an exact result without a cross join.
    Each word's sources are collected into one array to avoid join fan-out on common words.

    Returns:
        ``article_id``, ``known_tokens``, ``closest_source`` and ``cross_entropy``. The last two
        are null for articles with no in-vocabulary words.
    """
    counts = checkpoint(source_counts)
    totals = counts.groupBy("source").agg(F.sum("count").alias("total"))
    sources = assign_dense_ids(totals, "number", ["source"])
    source_gain = struct("number", "total", log1p("count").alias("gain"))
    by_word = lookup_join(counts, sources, ["source"], load="total").groupBy("word")
    vocab = measure(
        by_word.agg(
            F.sum("count").alias("uses"), collect_list(source_gain).alias("gains")
        )
    )

    terms = lookup_join(
        term_counts(articles, ["article_id"]), vocab, ["word"], load="uses"
    )
    weighted = terms.selectExpr(
        "article_id", "count AS known_tokens", "count AS weight", "gains"
    )
    partial_sums = _sum_gains(weighted).groupBy("article_id")
    agg_exprs = F.sum("known_tokens"), lit(1), flatten(collect_list("gains"))
    article_gains = _sum_gains(partial_sums.agg(*agg_exprs).toDF(*weighted.columns))

    def score(source: Column) -> Column:
        entropy = log(source["total"] + vocab.count) - source["gain"] / col(
            "known_tokens"
        )
        sort_key = floor(entropy * 10**_TIE_PLACES + 0.5)
        return struct(
            sort_key, source["number"].alias("number"), entropy.alias("cross_entropy")
        )

    zero_gain = struct("number", "total", lit(0.0).alias("gain"))
    smallest_source = sources.rows.agg(
        min_by(zero_gain, struct("total", "number"))
    ).scalar()
    candidates = article_gains.withColumn(
        "gains", array_append("gains", smallest_source)
    )
    closest = checkpoint(
        candidates.withColumn("gains", array_min(transform("gains", score)))
    )
    matches = lookup_join(
        closest.select("article_id", "known_tokens", "gains.*"), sources, ["number"]
    )
    return (
        articles.select("article_id")
        .join(matches, "article_id", "left")
        .select(
            "article_id",
            coalesce("known_tokens", lit(0)).alias("known_tokens"),
            col("source").alias("closest_source"),
            "cross_entropy",
        )
    )


def _sum_gains(df: DataFrame) -> DataFrame:
    """Sum the weighted ``gains`` by article and source within each batch."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, key_rows = factorize_keys(batch["article_id"])
            entries = batch["gains"].flatten()
            parents = pc.list_parent_indices(batch["gains"])
            entry_codes = codes[parents]
            weights = batch["weight"].to_numpy()[parents]
            pair_keys = entry_codes << 32 | entries.field("number").to_numpy()
            _, first_indices, inverse = np.unique(
                pair_keys, return_index=True, return_inverse=True
            )
            gains = np.bincount(inverse, entries.field("gain").to_numpy() * weights)
            fields = [*entries.take(first_indices).flatten()[:2], pa.array(gains)]
            offsets = np.searchsorted(
                entry_codes[first_indices], np.arange(len(key_rows) + 1)
            ).astype(np.int32)
            summed = pa.StructArray.from_arrays(fields, fields=list(entries.type))
            yield pa.record_batch(
                {
                    "article_id": batch["article_id"].take(key_rows),
                    "known_tokens": np.bincount(codes, batch["known_tokens"]).astype(
                        np.int64
                    ),
                    "gains": pa.ListArray.from_arrays(offsets, summed),
                }
            )

    gains_type = "array<struct<number long, total long, gain double>>"
    id_ddl = df.select("article_id").schema.toDDL()
    return df.mapInArrow(
        aggregate_batches, f"{id_ddl}, known_tokens long, gains {gains_type}"
    )
