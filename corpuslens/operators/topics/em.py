"""NumPy kernels for expectation maximization (EM) on one in-memory batch of articles.

Each article-word count is allocated across the topics. The individual allocations are never
stored, only their sums by article and by word: the *expected counts*, with one column per topic.
"""

from typing import NamedTuple

import numpy as np

from corpuslens.operators.arrays import random_bits
from corpuslens.operators.sparse import SparseRows
from corpuslens.operators.topics.settings import TopicSettings

# Avoids division by zero, which only occurs for words with zero probability in every topic.
_EPSILON = 1e-200


class ExpectedCounts(NamedTuple):
    """Expected topic counts for a batch of articles, by article and by word."""

    by_article: np.ndarray
    by_word: np.ndarray


class PartCounts(NamedTuple):
    """A part's sparse article-word count matrix and its transpose."""

    by_article: SparseRows
    by_word: SparseRows

    @classmethod
    def of(
        cls, article_indices: np.ndarray, word_indices: np.ndarray, counts: np.ndarray
    ) -> "PartCounts":
        """Build both matrices from counts and their part-local article and word indices."""
        by_article = SparseRows.from_cells(article_indices, word_indices, counts)
        return cls(
            by_article, SparseRows.from_cells(word_indices, article_indices, counts)
        )


def start(
    counts: PartCounts, seeds: np.ndarray, num_topics: int, settings: TopicSettings
) -> ExpectedCounts:
    """Initialize expected counts from one topic mixture per article, determined by its seed."""
    if settings.seed is None:
        mixtures = np.eye(num_topics)[seeds % num_topics]
    else:
        uniform = ((random_bits(seeds, num_topics) >> np.uint64(12)) + 0.5) / 2**52
        mixtures = np.log(uniform) / np.log(uniform).sum(axis=1, keepdims=True)
    return ExpectedCounts(
        mixtures * counts.by_article.row_sums()[:, None], counts.by_word.times(mixtures)
    )


def run_em_step(
    counts: PartCounts,
    by_article: np.ndarray,
    probabilities: np.ndarray,
    settings: TopicSettings,
) -> ExpectedCounts:
    """Run one EM iteration from the current article-topic counts and word probabilities."""
    pseudocount = settings.article_prior - 1
    word_probs = np.ascontiguousarray(probabilities)
    if settings.sweeps > 1:
        by_article = fit_articles(counts, word_probs, pseudocount, settings.sweeps - 1)
    weights = by_article + pseudocount
    return ExpectedCounts(
        allocate_counts(counts.by_article, weights, word_probs),
        allocate_counts(counts.by_word, word_probs, weights),
    )


def to_probabilities(
    by_word: np.ndarray,
    topic_totals: np.ndarray,
    vocab_size: int,
    settings: TopicSettings,
) -> np.ndarray:
    """Convert expected word-topic counts to smoothed probabilities in place."""
    pseudocount = settings.word_prior - 1
    by_word += pseudocount
    by_word /= topic_totals + pseudocount * vocab_size
    return by_word


def fit_articles(
    counts: PartCounts, probabilities: np.ndarray, pseudocount: float, sweeps: int
) -> np.ndarray:
    """Estimate article-topic counts with the topics fixed, starting from uniform mixtures."""
    by_article = np.ones((counts.by_article.height, probabilities.shape[1]))
    for article_indices, word_indices, occurrences in counts.by_article.slabs:
        expected_counts = by_article[article_indices]
        word_probs = probabilities.take(word_indices, axis=0)
        for _ in range(sweeps):
            expected_counts = _allocate_slab_counts(
                occurrences, expected_counts + pseudocount, word_probs
            )
        by_article[article_indices] = expected_counts
    return by_article


def allocate_counts(
    counts: SparseRows, row_weights: np.ndarray, column_weights: np.ndarray
) -> np.ndarray:
    """Allocate counts to topics in proportion to row weight times column weight; sum by row."""
    totals = np.zeros_like(row_weights)
    for rows, columns, values in counts.slabs:
        weights = row_weights.take(rows, axis=0), column_weights.take(columns, axis=0)
        totals[rows] = _allocate_slab_counts(values, *weights)
    return totals


def _allocate_slab_counts(
    values: np.ndarray, row_weights: np.ndarray, cell_weights: np.ndarray
) -> np.ndarray:
    normalizers = np.matvec(cell_weights, row_weights) + _EPSILON
    return row_weights * np.vecmat(values / normalizers, cell_weights)
