"""Eigendecomposition of a covariance matrix small enough to fit in memory as a dense array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# An eigenvalue below this fraction of the largest is floating-point noise and is reported as 0.
NOISE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Spectrum:
    """All eigenvalues, descending, and the unit eigenvectors as the columns of ``vectors``."""

    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, covariance: np.ndarray) -> "Spectrum":
        """Decompose a symmetric matrix, reading only its upper triangle."""
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        return cls(
            np.maximum(eigenvalues[::-1], 0), normalize_signs(eigenvectors[:, ::-1])
        )

    def components_for(self, variance_ratio: float) -> int:
        """Return the number of components (at least 1) needed to explain ``variance_ratio``."""
        cumulative_variance = np.cumsum(self.values)
        return (
            int(
                np.searchsorted(
                    cumulative_variance, variance_ratio * cumulative_variance[-1]
                )
            )
            + 1
        )

    def loadings(self, spark: SparkSession, num_components: int) -> DataFrame:
        """Return the ``loading`` per ``feature`` and leading component, with explained variance."""
        leading_components = self.vectors[:, :num_components].T
        component, feature = np.indices(leading_components.shape, np.int32).reshape(
            2, -1
        )
        table = {
            "component": component + 1,
            "feature": feature,
            "loading": leading_components.ravel(),
            "eigenvalue": self.values[component],
            "ratio": _variance_ratios(self.values[component], self.values),
        }
        return spark.createDataFrame(pa.table(table))


def variance_explained(
    spark: SparkSession, eigenvalues: np.ndarray, ascending: bool = False
) -> DataFrame:
    """Return each ``eigenvalue`` and its explained variance ``ratio``; ``component`` 1 is largest.

    Args:
        ascending: List the smallest eigenvalue first.
    """
    sorted_values = np.maximum(np.sort(eigenvalues)[::-1], 0)
    values = np.where(
        sorted_values < NOISE_TOLERANCE * sorted_values.max(initial=0), 0, sorted_values
    )
    components = np.arange(1, len(values) + 1, dtype=np.int32)
    table = {
        "component": components,
        "eigenvalue": values,
        "ratio": _variance_ratios(values, sorted_values),
    }
    return spark.createDataFrame(pa.table(table)[:: -1 if ascending else 1])


def normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip column signs so that each largest-magnitude entry (the first on ties) is positive."""
    if not vectors.size:
        return vectors
    magnitude = np.abs(vectors)
    max_indices = np.argmax(magnitude >= magnitude.max(axis=0) * (1 - 1e-12), axis=0)
    return vectors * np.sign(vectors[max_indices, np.arange(vectors.shape[1])])


def _variance_ratios(eigenvalues: np.ndarray, all_eigenvalues: np.ndarray) -> pa.Array:
    total = all_eigenvalues.sum()
    return (
        pa.array(eigenvalues / total)
        if total
        else pa.nulls(len(eigenvalues), pa.float64())
    )
