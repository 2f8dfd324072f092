"""Pairwise divergences between sources, computed from word counts by ``source``.

All three are sums over a word matrix's column pairs, so the only intermediate rows per source
pair are the partial sums of the result.
"""

from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, when

from corpuslens.functions.entropy import kl_from_counts, non_negative
from corpuslens.operators.counts import filter_by_sources
from corpuslens.operators.matrix import WordMatrix


def shared_word_divergence(counts: DataFrame) -> DataFrame:
    """Compute the unsmoothed KL divergence of ``source_p`` from ``source_q`` over shared words.

    ``shared_words`` counts those words and ``p_coverage`` is their share of ``source_p``'s tokens.
    ``dkl`` can be negative, and is null for sources with no word in common.
    """
    matrix = _source_matrix(counts)
    sums = matrix.pair_sums(_shared_word_sums, ["shared", "covered", "terms"])
    pairs = matrix.label(sums.filter("i != j"), i="p", j="q")
    p_total = col("total_p")
    q_total = col("total_q")
    p_coverage = col("covered") / p_total
    dkl = col("terms") / p_total + p_coverage * F.log(q_total / p_total)
    return pairs.select(
        "source_p",
        "source_q",
        col("shared").cast("long").alias("shared_words"),
        p_coverage.alias("p_coverage"),
        when(col("shared") > 0, dkl).alias("dkl"),
    )


def smoothed_divergence(counts: DataFrame) -> DataFrame:
    """Compute the KL divergence of ``source_p`` from ``source_q`` with add-one smoothing.

    With counts p and q, a word contributes ``(p + 1) ln(p + 1) - ln(q + 1) - p ln(q + 1)`` before
    normalization. Only the last term depends on both sources, and a word that neither uses
    contributes zero.
    """
    log_count = log1p("count")
    matrix = _source_matrix(
        counts, own=F.sum((col("count") + 1) * log_count), logs=F.sum(log_count)
    )
    sums = matrix.pair_sums(lambda p, q: [p.T @ np.log1p(q)], ["shared"])
    pairs = matrix.label(sums.filter("i != j"), i="p", j="q")
    p_total, q_total = (
        col(total_col) + matrix.height for total_col in ("total_p", "total_q")
    )
    dkl = kl_from_counts(col("own_p") - col("logs_q") - col("shared"), p_total, q_total)
    return pairs.select("source_p", "source_q", dkl.alias("dkl"))


def jensen_shannon(counts: DataFrame) -> DataFrame:
    """Compute Jensen-Shannon divergence ``jsd`` (0 to ln 2) for each ``source_a < source_b``."""
    matrix = _source_matrix(counts).shares()
    sums = matrix.pair_sums(_overlap_sums, ["overlap"], upper=True)
    pairs = matrix.label(sums.filter("i != j"), i="a", j="b")
    jsd = non_negative(log(2) - col("overlap") / 2)
    return pairs.select("source_a", "source_b", jsd.alias("jsd"))


def _source_matrix(counts: DataFrame, **sums: Column) -> WordMatrix:
    return WordMatrix.from_counts(filter_by_sources(counts), ["source"], **sums)


def _shared_word_sums(p: np.ndarray, q: np.ndarray) -> list[np.ndarray]:
    """Return the number of shared words, and the sums of p and ``p ln(p / q)`` over them."""
    in_p, in_q = np.sign(p), np.sign(q)
    log_p = np.log(np.maximum(p, 1))
    log_q = np.log(np.maximum(q, 1))
    return [in_p.T @ in_q, p.T @ in_q, (p * log_p).T @ in_q - p.T @ log_q]


def _overlap_sums(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Sum ``p ln((p + q) / p) + q ln((p + q) / q)`` per column pair. Unshared words add zero."""
    sums = np.zeros((left.shape[1], right.shape[1]))
    row_indices, col_indices = np.nonzero(right)
    right_probs = right[row_indices, col_indices]
    for i, left_probs in enumerate(left.T):
        is_shared = left_probs[row_indices] > 0
        p = left_probs[row_indices[is_shared]]
        q = right_probs[is_shared]
        overlap = p * np.log1p(q / p) + q * np.log1p(p / q)
        sums[i] = np.bincount(col_indices[is_shared], overlap, right.shape[1])
    return [sums]
