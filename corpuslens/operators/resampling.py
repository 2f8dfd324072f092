"""Article-level bootstrap and permutation test for KL divergence.

Both assign every article a compact ``lot`` (a seed or a bitmask) that determines its weight in each
draw, and delegate aggregation to ``draws.sums_per_draw``. The ``lot`` depends only on the data and
the seed, so results are deterministic across reruns and task retries.
"""

from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    floor,
    lit,
    shiftrightunsigned,
    stddev_samp,
    when,
    xxhash64,
)

from corpuslens.functions.entropy import kl_from_counts
from corpuslens.functions.text import has_words
from corpuslens.limits import TASK_CELLS
from corpuslens.operators.arrays import from_binaries, random_bits, to_binaries
from corpuslens.operators.counts import filter_by_sources
from corpuslens.operators.draws import UNWEIGHTED, sums_per_draw
from corpuslens.operators.events import tag_articles
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.ranking import assign_dense_ids
from corpuslens.workspace import measure

_EVENT_KEYS = ["source", "event_id", "event_date"]

# The permutation test draw in which every article keeps its observed before/after label.
_OBSERVED_DRAW = UNWEIGHTED + 1

# A permuted divergence at most this far below the observed one counts as a tie.
_TIE_TOLERANCE = 1e-9


def bootstrap_divergence(
    articles: DataFrame, draws: int = 300, seed: int = 0
) -> DataFrame:
    """Return each source's exact ``dkl`` from the corpus and its bootstrap ``std_error``.

    Every draw samples each article a Poisson(1) number of times. A draw that leaves a source
    without words is skipped for that source. With the default number of draws, ``std_error`` is
    accurate to about 10%, even for a source with few articles.
    """
    quantiles = _poisson_quantiles()

    def compute_weights(article_seeds: pa.Array) -> np.ndarray:
        uniform = random_bits(
            from_binaries(article_seeds, np.int64), draws // 4 + 1
        ).view(np.uint16)
        return quantiles.take(uniform[:, :draws])

    seeded_articles = articles.withColumns(
        {"scope": lit(0), "lot": xxhash64("article_id", lit(seed))}
    )
    divergences = (
        sums_per_draw(
            seeded_articles, compute_weights, draws, lot_bytes=8, resample_pool=True
        )
        .withColumn("pool", F.sum("tokens").over(Window.partitionBy("draw")))
        .filter("tokens > 0")
        .withColumn("dkl", kl_from_counts(col("terms"), col("tokens"), col("pool")))
    )
    resampled_dkl = when(col("draw") != UNWEIGHTED, col("dkl"))
    return (
        filter_by_sources(divergences)
        .groupBy("source")
        .agg(
            _value_in_draw(UNWEIGHTED, "dkl").alias("dkl"),
            stddev_samp(resampled_dkl).alias("std_error"),
        )
    )


def shift_significance(
    articles: DataFrame, calendar: DataFrame, draws: int = 399, seed: int = 0
) -> DataFrame:
    """Return each source's word distribution shift per event, with a permutation ``p_value``.

    Every draw shuffles the articles' before/after labels, preserving the size of both groups.
    ``p_value`` is the fraction of draws, including the observed one, whose divergence is at least
    the observed divergence.
    """
    event_days = calendar.select(
        "calendar_date", "event_id", "event_date", "is_after"
    ).distinct()
    nonempty_articles = filter_by_sources(articles).filter(has_words("text"))
    tagged = tag_articles(
        nonempty_articles.select("article_id", "source", "pub_date"), event_days
    )
    members = assign_dense_ids(tagged, "member", [*_EVENT_KEYS, "article_id"]).rows
    group_sizes = members.groupBy(*_EVENT_KEYS).agg(
        count_if(~col("is_after")).alias("articles_before"),
        count_if("is_after").alias("articles_after"),
        F.min("member").alias("scope"),
    )
    groups = measure(group_sizes.filter("articles_before > 0 and articles_after > 0"))
    permutations = measure(
        _assign_permutations(lookup_join(members, groups, _EVENT_KEYS), draws, seed)
    )

    def compute_weights(bitmasks: pa.Array) -> np.ndarray:
        packed = from_binaries(bitmasks, np.uint8).reshape(len(bitmasks), -1)
        return np.unpackbits(packed, axis=1, count=draws + 1)

    texts = nonempty_articles.select("article_id", "source", "text").join(
        permutations.for_join, "article_id"
    )
    scope_window = Window.partitionBy("scope")
    is_as_extreme = col("dkl") >= col("observed") - _TIE_TOLERANCE
    results = (
        sums_per_draw(
            texts,
            compute_weights,
            draws + 1,
            lot_bytes=draws // 8 + 1,
            resample_pool=False,
        )
        .withColumn("pool", _value_in_draw(UNWEIGHTED, "tokens").over(scope_window))
        .withColumn("dkl", kl_from_counts(col("terms"), col("tokens"), col("pool")))
        .withColumn(
            "observed", _value_in_draw(_OBSERVED_DRAW, "dkl").over(scope_window)
        )
        .filter(col("draw") != UNWEIGHTED)
        .groupBy("scope")
        .agg(
            F.max("observed").alias("dkl"),
            avg(is_as_extreme.cast("double")).alias("p_value"),
        )
    )
    return results.join(groups.for_join, "scope").select(
        *_EVENT_KEYS, "articles_before", "articles_after", "dkl", "p_value"
    )


def sample_stripe_quotas(
    stripe_sizes: np.ndarray, sample_size: int, draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Return, per draw, how many of ``sample_size`` uniformly sampled articles fall in each stripe.

    Articles are sampled independently, then any surplus or shortfall is corrected the same way
    until the total is exact. Every step treats all articles equally, so the sample is uniform.
    NumPy's hypergeometric sampler is equivalent, but rejects populations of a billion or more.
    """
    quotas = np.zeros((draws, len(stripe_sizes)), np.int64)
    while (shortfall := sample_size - quotas.sum(axis=1, keepdims=True)).any():
        candidates = np.where(shortfall > 0, stripe_sizes - quotas, quotas)
        probability = np.abs(shortfall) / np.maximum(
            candidates.sum(axis=1, keepdims=True), 1
        )
        quotas += np.sign(shortfall) * rng.binomial(candidates, probability)
    return quotas


def _value_in_draw(draw: int, col_name: str) -> Column:
    """Return an aggregate expression for the column's value in the given draw."""
    return F.max(when(col("draw") == draw, col(col_name)))


def _poisson_quantiles() -> np.ndarray:
    """Build a lookup table from each uniform 16-bit value to a Poisson(1) variate."""
    cdf = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _assign_permutations(members: DataFrame, draws: int, seed: int) -> DataFrame:
    """Assign each member a ``lot`` bitmask: its observed label, then its label in each draw.

    A set bit means after the event. Large groups are split into stripes. Every stripe derives the
    same quotas from the group's seed and then shuffles its own labels, which is statistically
    equivalent to shuffling the whole group at once.
    """
    max_stripe_size = max(1, TASK_CELLS.of(members.sparkSession) // 128)

    def permute_stripe(stripe: pa.Table) -> pa.Table:
        stripe = stripe.sort_by("member")
        (group,) = stripe[:1].to_pylist()
        stripe_sizes = np.diff(
            np.append(np.arange(0, group["size"], max_stripe_size), group["size"])
        )
        group_rng = np.random.default_rng(group["seed"])
        stripe_rng = np.random.default_rng([group["seed"], 1 + group["stripe"]])
        quota = sample_stripe_quotas(
            stripe_sizes, group["articles_after"], draws, group_rng
        )[:, [group["stripe"]]]
        permuted_labels = stripe_rng.permuted(
            np.arange(stripe.num_rows) < quota, axis=1
        )
        bitmasks = np.packbits(
            np.vstack([stripe["is_after"].to_numpy(), permuted_labels]).T, axis=1
        )
        return stripe.select(["scope", "article_id"]).append_column(
            "lot", to_binaries(bitmasks)
        )

    striped = members.select(
        *["scope", "member", "article_id", "is_after", "articles_after"],
        (col("articles_before") + col("articles_after")).alias("size"),
        floor((col("member") - col("scope")) / max_stripe_size).alias("stripe"),
        shiftrightunsigned(xxhash64(*_EVENT_KEYS, lit(seed)), 1).alias("seed"),
    )
    schema = striped.select("scope", "article_id").schema.toDDL() + ", lot binary"
    return striped.groupBy("scope", "stripe").applyInArrow(permute_stripe, schema)
