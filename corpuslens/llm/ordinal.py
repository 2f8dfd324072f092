"""Cumulative-link (proportional odds) regression on a sparse design matrix, with a lasso penalty.

A single weight vector scores each row, and ordered thresholds divide the scores into grades:
``P(grade > k) = sigmoid(score - threshold[k])`` (McCullagh, 1980).
"""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 1500
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class DesignMatrix:
    """A sparse matrix in coordinate (COO) format, with one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X.T @ row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each row and threshold ``k``."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    design: DesignMatrix, labels: np.ndarray, lasso: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds, minimising the penalised loss by accelerated proximal gradient.

    ``labels`` must include every integer from 0 to its maximum, with at least two classes.
    """
    n_cols = design.shape[1]
    cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    penalty = np.concatenate([np.full(n_cols, lasso), np.zeros(len(cdf))])
    # Rare and frequent terms differ widely in curvature, so use per-coordinate step sizes.
    squared_norms = np.bincount(design.columns, design.values**2, n_cols)
    step_sizes = 16 / np.concatenate(
        [squared_norms + 1, np.full(len(cdf), len(labels))]
    )

    params = lookahead = np.concatenate([np.zeros(n_cols), np.log(cdf / (1 - cdf))])
    best_objective, n_accepted = np.inf, 0
    for _ in range(_MAX_STEPS):
        loss, grad = negative_log_likelihood(
            design, labels, lookahead[:n_cols], lookahead[n_cols:]
        )
        candidate = lookahead - step_sizes * grad
        candidate = np.sign(candidate) * np.maximum(
            np.abs(candidate) - step_sizes * penalty, 0
        )
        objective = negative_log_likelihood(
            design, labels, candidate[:n_cols], candidate[n_cols:]
        )[0]
        objective += penalty @ np.abs(candidate)
        if (
            not np.isfinite(loss)
            or objective > best_objective
            or not np.isfinite(objective)
        ):
            # The step overshot: reset the momentum or, if there was none, halve the step sizes.
            step_sizes = step_sizes if n_accepted else step_sizes / 2
            lookahead = params
            n_accepted = 0
            continue
        if n_accepted > 10 and best_objective - objective < _TOLERANCE * objective:
            break
        lookahead = candidate + n_accepted / (n_accepted + 3) * (candidate - params)
        params = candidate
        best_objective = objective
        n_accepted = n_accepted + 1
    return params[:n_cols], params[n_cols:]


def negative_log_likelihood(
    design: DesignMatrix,
    labels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient with respect to the weights, then the thresholds.

    The loss is infinite if the thresholds are not strictly increasing.
    """
    if np.any(np.diff(thresholds) <= 0):
        return np.inf, np.zeros(len(weights) + len(thresholds))
    scores = design.times(weights)
    cuts = np.concatenate([[-np.inf], thresholds, [np.inf]])
    upper = cuts[labels + 1] - scores
    lower = cuts[labels] - scores
    # Factor sigmoid(upper) - sigmoid(lower) as a product to avoid losing precision in the tails.
    gap = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap))
    d_upper = -_sigmoid(-upper) - (1 / gap - 1)
    d_lower = _sigmoid(lower) + (1 / gap - 1)
    d_cuts = np.bincount(labels + 1, d_upper, len(cuts)) + np.bincount(
        labels, d_lower, len(cuts)
    )
    return loss, np.concatenate(
        [design.transposed_times(-d_upper - d_lower), d_cuts[1:-1]]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
