"""Approximate statistics for corpora where exact per-source word counts are too expensive.

The sketches have a fixed size per group and merge map-side, so no vocabulary is shuffled.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    call_function,
    col,
    count,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    log,
    octet_length,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from corpuslens.functions.dates import month_start
from corpuslens.functions.entropy import non_negative
from corpuslens.functions.text import words
from corpuslens.operators.counts import filter_by_sources, tokens
from corpuslens.operators.joins import lookup_join, with_totals
from corpuslens.operators.ranking import assign_dense_ids
from corpuslens.session import default_setting
from corpuslens.workspace import checkpoint, measure

# 2**14 entries give both HLL and Theta sketches a standard error of 0.8%.
_SKETCH_BITS = 14

# A task with more groups than this falls back from hash-based to sort-based aggregation.
# Spark's default is 128, which a year of a dozen sources exceeds; 2048 sketches take 32 MiB.
_SORT_FALLBACK_SETTING = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
    "2048",
)

# Used to estimate a source's word count from its size in bytes. Affects only the sample size.
_BYTES_PER_WORD = 7


def estimate_vocabulary_sizes(articles: DataFrame) -> DataFrame:
    """Return exact ``tokens`` and estimated ``distinct_words`` at month, source and corpus level.

    The texts are sketched once, per source and month; the coarser levels merge those sketches.
    """
    month_keys = ["source", "month_start"]
    sketches = (
        tokens(articles.withColumn("month_start", month_start("pub_date")), month_keys)
        .groupBy(*month_keys)
        .agg(
            count("*").alias("tokens"),
            hll_sketch_agg("word", _SKETCH_BITS).alias("sketch"),
        )
    )
    with default_setting(articles.sparkSession, *_SORT_FALLBACK_SETTING):
        monthly_sketches = checkpoint(sketches)
    level = get(lit(["month", "source", "corpus"]), bit_count(grouping_id()))
    rollup = monthly_sketches.rollup(*month_keys).agg(
        level.alias("level"),
        F.sum("tokens").alias("tokens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"),
    )
    has_month = (col("level") == "source") | col("month_start").isNotNull()
    has_keys = (col("level") == "corpus") | (col("source").isNotNull() & has_month)
    return rollup.filter(has_keys).select(
        "level", *month_keys, "tokens", "distinct_words"
    )


def estimate_frequent_words(articles: DataFrame, share: float = 0.002) -> DataFrame:
    """Estimate the ``count`` of words that make up at least ``share`` of a source's ``tokens``.

    No word with less than half that share is reported. The frequent-items sketch tracks enough
    words to keep its error under a quarter of ``share``, so the threshold is ``0.75 * share``.
    """
    max_reported = ceil(2 / share)
    max_tracked = ceil(16 / share)
    top_items = call_function(
        "approx_top_k", col("word"), lit(max_reported), lit(max_tracked)
    )
    return (
        tokens(filter_by_sources(articles), ["source"])
        .groupBy("source")
        .agg(count("*").alias("tokens"), top_items.alias("leaders"))
        .select("source", "tokens", inline("leaders"))
        .filter(col("count") >= 0.75 * share * col("tokens"))
        .select("source", col("item").alias("word"), "tokens", "count")
    )


def estimate_shared_words(articles: DataFrame) -> DataFrame:
    """Estimate ``shared_words`` and ``union_words`` for each pair ``source_a < source_b``.

    The texts are first aggregated into one sketch per source, so only sketches are joined.
    """
    sketches = (
        tokens(filter_by_sources(articles), ["source"])
        .groupBy("source")
        .agg(theta_sketch_agg("word", _SKETCH_BITS).alias("sketch"))
    )
    indexed_sketches = assign_dense_ids(sketches, "number", ["source"])
    side_a, side_b = (
        indexed_sketches.renamed(
            {"source": f"source_{side}", "sketch": f"sketch_{side}"}
        )
        for side in "ab"
    )
    preceding_ids = explode(sequence(lit(0), col("number") - 1))
    exploded_b = (
        side_b.rows.filter("number > 0")
        .repartition("number")
        .withColumn("number", preceding_ids)
    )
    pairs = lookup_join(exploded_b, side_a, ["number"])
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_BITS)
    )
    return pairs.withColumn("union_words", union_size).select(
        "source_a",
        "source_b",
        least(intersection_size, "union_words").alias("shared_words"),
        "union_words",
    )


def estimate_corpus_divergence(
    articles: DataFrame, probes: int = 50_000, seed: int = 0
) -> DataFrame:
    """Return each source's exact ``tokens`` and estimated KL divergence ``dkl`` from the corpus.

    The divergence is the mean of ``ln(p / q)`` over a source's tokens. Roughly ``probes`` tokens
    are sampled per source, at a rate based on its size in bytes. Only the sampled words are
    counted, exactly and over all texts, in the only pass that tokenizes every text. The standard
    error is about ``1 / sqrt(probes)``, and 0 for a source whose tokens are all sampled.
    """
    source_sizes = (
        filter_by_sources(articles)
        .groupBy("source")
        .agg(F.sum(octet_length("text")).alias("bytes"))
    )
    sample = measure(
        _sample_words(
            lookup_join(articles, source_sizes, ["source"], load="bytes"), probes, seed
        )
    )
    sampled_words = sample.rows.groupBy("word").agg(F.sum("draws").alias("draws"))
    all_tokens = tokens(articles, ["article_id", "source"])
    joined_tokens = lookup_join(
        all_tokens, sampled_words, ["word"], "left", load="draws"
    )
    # Count all of a source's unsampled words together under a null key.
    word = when(isnotnull("draws"), col("word")).alias("word")
    counts = joined_tokens.groupBy("source", word).count()
    pooled_counts = counts.withColumn(
        "pooled", F.sum("count").over(Window.partitionBy("word"))
    )
    log_ratio = F.sum(col("draws") * log(col("count") / col("pooled"))) / F.sum("draws")
    source_stats = checkpoint(
        pooled_counts.join(sample.for_join, ["source", "word"], "left")
        .groupBy("source")
        .agg(F.sum("count").alias("tokens"), log_ratio.alias("log_ratio"))
    )
    dkl = col("log_ratio") + log(col("corpus") / col("tokens"))
    stats_with_totals = filter_by_sources(
        with_totals(source_stats, [], corpus=F.sum("tokens"))
    )
    return stats_with_totals.select("source", "tokens", non_negative(dkl).alias("dkl"))


def _sample_words(articles: DataFrame, probes: int, seed: int) -> DataFrame:
    """Sample one token position per interval of text and count the samples by source and word.

    A large source has a sampling interval far longer than its articles. Most articles then yield
    no sample and can be filtered out by length alone, without being tokenized.
    """
    interval = greatest(floor(col("bytes") / _BYTES_PER_WORD / probes), lit(1))

    def sample_position(start: Column) -> Column:
        return start + pmod(
            xxhash64("article_id", start.cast("long"), lit(seed)), "stretch"
        )

    is_long_enough = sample_position(lit(0)) * 2 < octet_length("text")
    candidates = articles.withColumn("stretch", interval).filter(is_long_enough)
    tokenized = candidates.withColumn("words", words("text"))
    starts = explode_outer(sequence(lit(0), array_size("words"), "stretch"))
    position = least(sample_position(col("start")), array_size("words")).cast("int")
    samples = tokenized.withColumn("start", starts).select(
        "source", get("words", position).alias("word")
    )
    return samples.dropna().groupBy("source", "word").agg(count("*").alias("draws"))
