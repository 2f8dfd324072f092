"""Quality rules with thresholds calibrated to bound the false rejection rate in every stratum.

Each rule rejects a text whose signal is too far above the mean for good texts in its stratum,
such as its language. The mean and standard deviation are estimated on a training split of the
labels. On the holdout split, each candidate margin gets an exact binomial test of the null
hypothesis that its false rejection rate is too high. Margins are tested from loose to strict
until one fails (fixed-sequence testing, which needs no multiple-testing correction), and the
significance level is divided among the strata (Bonferroni). Any margin that passed may then be
used (Angelopoulos et al., "Learn then Test", 2021).
"""

from dataclasses import dataclass
from math import lgamma, log, log1p, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    stddev_pop,
    to_json,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from corpuslens.llm.rows import pack_rows, unpack_rows
from corpuslens.llm.signals import COUNTS, text_counts
from corpuslens.operators.joins import lookup_join
from corpuslens.workspace import Measured, checkpoint, measure

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Rule name -> (numerator, denominator, minimum standard deviation). A higher ratio is worse.
# The minimum covers strata where the signal has no variance across good texts.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02),
    "capitals": ("n_capital_words", "n_words", 0.02),
    "letterless_words": ("n_letterless_words", "n_words", 0.02),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.05),
    "repeated_phrases": ("n_repeat_words", "n_words", 0.05),
    "long_words": ("word_chars", "n_words", 0.5),
    "short_words": ("n_words", "word_chars", 0.02),
}

# Candidate margins, in standard deviations above the mean: multiples of the step up to the maximum.
_MARGIN_STEP, _WIDEST_MARGIN = 0.25, 16.0


@dataclass(frozen=True)
class RiskConfig:
    """The false rejection guarantee, for documents distributed like the labelled ones.

    With probability ``confidence``, in all strata simultaneously, the rules reject at most a
    fraction ``max_false_rejection`` of the good documents that pass the base checks.

    Attributes:
        holdout_share: The fraction of labels used to test margins, selected by a hash of the id.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_share: float = 0.8

    def __post_init__(self) -> None:
        if not all(0 < value < 1 for value in vars(self).values()):
            raise ValueError(f"Every share must lie between 0 and 1: {self}")


@dataclass(frozen=True)
class QualityRules:
    """Certified thresholds, stored as a table with one row per calibrated stratum.

    The columns are ``stratum``, ``cutoffs`` (in ``RULES`` order), ``margin``, ``good`` (the number
    of good holdout texts), ``rejected`` (how many of those were rejected) and ``p_value``.
    """

    table: Measured
    stratum: str

    def apply(self, counts_df: DataFrame) -> DataFrame:
        """Add ``failed_rules`` and ``kept`` to the output of ``with_counts``.

        A signal equal to its cutoff passes. A stratum without cutoffs gets only the base checks.
        """
        packed_df = pack_rows(
            counts_df, stratum=_stratum_key(self.stratum), signals=_signal_ratios()
        )
        joined_df = lookup_join(packed_df, self.table, ["stratum"], "left")
        failed_rules = [
            when(col("signals")[index] > col("cutoffs")[index], name)
            for index, name in enumerate(RULES)
        ]
        evaluated_df = joined_df.withColumn(
            "failed", array_compact(array(*failed_rules))
        )
        passes_checks = ~col("row.base_failed") & (array_size("failed") == 0)
        return unpack_rows(evaluated_df, failed_rules=col("failed"), kept=passes_checks)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns and a ``base_failed`` flag for short or repetitive ``text``.

    A null or empty text has no words and therefore fails.
    """
    counts_df = pack_rows(docs, counts=text_counts("text")).select("row", "counts.*")
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return unpack_rows(
        counts_df, **{name: col(name) for name in COUNTS}, base_failed=base_failed
    )


def calibrate(
    counts_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> QualityRules:
    """Calibrate per-stratum cutoffs from all ``labels`` (``doc_id, quality``, where 1 is good).

    Selects the certified margin with the fewest misclassifications on the holdout, taking the
    middle one on ties. A stratum with too few labels to certify a margin gets no cutoffs. Null
    is treated as its own stratum. Labels with a null value or no matching document are ignored,
    an id with any good label counts as good, and duplicate rows count once.
    """
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("quality") > 0).alias("is_good"))
    signals_df = counts_df.where(~col("base_failed")).select(
        "doc_id",
        _stratum_key(stratum).alias("stratum"),
        _signal_ratios().alias("signals"),
    )
    labelled_df = checkpoint(signals_df.distinct().join(doc_labels, "doc_id"))
    is_holdout = pmod(xxhash64("doc_id"), 1000) < 1000 * risk.holdout_share

    stats = measure(_signal_stats(labelled_df.where(~is_holdout & col("is_good"))))
    holdout_df = lookup_join(labelled_df.where(is_holdout), stats, ["stratum"])
    deviations = zip_with("signals", "means", lambda signal, mean: signal - mean)
    max_z_score = array_max(
        zip_with(deviations, "spreads", lambda diff, stddev: diff / stddev)
    )
    # The smallest candidate margin at which a text passes, or one step beyond the maximum.
    margin_steps = ceil(
        least(max_z_score, lit(_WIDEST_MARGIN + _MARGIN_STEP)) / _MARGIN_STEP
    )
    required_margin = (greatest(margin_steps, lit(1)) * _MARGIN_STEP).alias("needs")
    histogram_df = holdout_df.groupBy("stratum", required_margin, "is_good").count()

    level = (1 - risk.confidence) / max(stats.count, 1)
    margins_df = histogram_df.groupBy("stratum").applyInPandas(
        lambda histogram: choose_margin(histogram, risk.max_false_rejection, level),
        "stratum string, margin double, good long, rejected long, p_value double",
    )
    cutoffs = zip_with(
        "means", "spreads", lambda mean, stddev: mean + col("margin") * stddev
    )
    cutoffs_df = margins_df.join(stats.rows, "stratum").withColumn("cutoffs", cutoffs)
    return QualityRules(measure(cutoffs_df.drop("means", "spreads")), stratum)


def choose_margin(
    histogram: pd.DataFrame, max_share: float, level: float
) -> pd.DataFrame:
    """Return the best certified margin for one stratum's ``needs, is_good, count`` histogram.

    The result is empty if no margin can be certified.
    """
    good = histogram[histogram["is_good"]]
    bad = histogram[~histogram["is_good"]]
    n_good, certified = int(good["count"].sum()), []
    for margin in np.arange(_WIDEST_MARGIN, 0, -_MARGIN_STEP):
        n_rejected = int(good["count"][good["needs"] > margin].sum())
        p_value = binomial_cdf(n_rejected, n_good, max_share)
        if p_value > level:
            break
        n_errors = n_rejected + bad["count"][bad["needs"] <= margin].sum()
        certified.append(
            (
                histogram["stratum"].iloc[0],
                margin,
                n_good,
                n_rejected,
                p_value,
                n_errors,
            )
        )
    output_columns = ["stratum", "margin", "good", "rejected", "p_value"]
    candidates = pd.DataFrame(certified, columns=[*output_columns, "errors"])
    best = candidates[candidates["errors"] == candidates["errors"].min()]
    return best[output_columns].iloc[len(best) // 2 :].head(1)


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial P(X <= ``successes``), skipping numerically negligible terms."""
    half_width = 40 * sqrt(trials * probability * (1 - probability)) + 40
    if successes >= min(trials, trials * probability + half_width):
        return 1.0
    k_min = max(int(min(successes, trials * probability) - half_width), 0)
    log_first_term = lgamma(trials + 1) - lgamma(k_min + 1) - lgamma(trials - k_min + 1)
    log_first_term += k_min * log(probability) + (trials - k_min) * log1p(-probability)
    k = np.arange(k_min + 1, successes + 1)
    log_ratios = np.log((trials - k + 1) / k * probability / (1 - probability))
    return min(
        float(np.exp(np.cumsum(np.concatenate([[log_first_term], log_ratios]))).sum()),
        1.0,
    )


def _stratum_key(column: str) -> Column:
    """Encode the column as JSON to get a null-safe join key."""
    return to_json(array(column))


def _signal_ratios() -> Column:
    ratios = [
        try_divide(numerator, denominator)
        for numerator, denominator, _ in RULES.values()
    ]
    return array(*[coalesce(ratio, lit(0.0)) for ratio in ratios])


def _signal_stats(good_df: DataFrame) -> DataFrame:
    signals = [
        (col("signals")[index], rule[2]) for index, rule in enumerate(RULES.values())
    ]
    means = [avg(signal) for signal, _ in signals]
    stddevs = [
        greatest(stddev_pop(signal), lit(min_stddev)) for signal, min_stddev in signals
    ]
    # Round so that floating-point summation order cannot change a cutoff.
    means, stddevs = (
        array(*[F.round(stat, 6) for stat in stats]) for stats in (means, stddevs)
    )
    return good_df.groupBy("stratum").agg(
        means.alias("means"), stddevs.alias("spreads")
    )
