"""Top principal components of a word matrix too wide to materialize its covariance matrix.

Both methods only multiply the covariance by a few vectors, which takes one pass over the sparse
cells. ``compute_top_eigenvectors`` broadcasts the vectors and converges in few passes.
``compute_top_eigenvector_table`` keeps them in a DataFrame, so it supports any number of columns
but needs more passes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    lit,
    max_by,
    posexplode,
    signum,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from corpuslens.functions.vectors import sum_vectors, weighted_sum
from corpuslens.limits import BROADCAST_BYTES
from corpuslens.operators.arrays import iter_rows, from_vectors, to_vectors
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.matrix import WordMatrix
from corpuslens.operators.pca.spectrum import normalize_signs
from corpuslens.operators.sparse import SparseRows
from corpuslens.workspace import measure

# Extra vectors beyond those requested; they speed up convergence when eigenvalues are close.
_OVERSAMPLING_VECTORS = 14
_BLOCKS_BEFORE_RESTART = 6
_MAX_PASSES = 2000

# Eigenvector error tolerance, and the smallest relative residual resolvable in double precision.
_VECTOR_TOLERANCE = 1e-9
_RESOLUTION = 1e-13


def fits_broadcast(matrix: WordMatrix, num_components: int) -> bool:
    """Return whether one pass of ``compute_top_eigenvectors`` stays within the broadcast limit."""
    size_bytes = (
        matrix.width
        * (num_components + _OVERSAMPLING_VECTORS)
        * np.dtype(float).itemsize
    )
    return size_bytes <= BROADCAST_BYTES.of(matrix.cells.sparkSession)


def compute_top_eigenvectors(
    matrix: WordMatrix, height: int, num_components: int
) -> np.ndarray:
    """Return the top unit eigenvectors as the columns of an array, using block Krylov iteration.

    Each pass extends an orthonormal basis with new search directions and multiplies them by the
    covariance on the cluster. The Ritz vectors are the best approximations within that basis, and
    their residuals become the next directions. A full basis is restarted from the top Ritz vectors.
    """
    totals = matrix.columns.rows.select("column", "total").toArrow().sort_by("column")
    means = totals["total"].to_numpy() / height
    num_vectors = min(num_components + _OVERSAMPLING_VECTORS, matrix.width)
    basis = cov_basis = np.empty((matrix.width, 0))
    directions = np.random.default_rng(0).standard_normal((matrix.width, num_vectors))
    for _ in range(_MAX_PASSES):
        block = np.linalg.qr(np.hstack([basis, directions])).Q[:, basis.shape[1] :]
        cov_block = _multiply_gram(matrix, block) / height - np.outer(
            means, means @ block
        )
        basis = np.hstack([basis, block])
        cov_basis = np.hstack([cov_basis, cov_block])
        eigenvalues, rotation = _ritz_pairs(basis.T @ cov_basis, np.eye(basis.shape[1]))
        eigenvalues = eigenvalues[:num_vectors]
        rotation = rotation[:, :num_vectors]
        vectors = basis @ rotation
        cov_vectors = cov_basis @ rotation
        directions = cov_vectors - vectors * eigenvalues
        if _has_converged(
            np.linalg.norm(directions, axis=0),
            eigenvalues,
            means @ means,
            num_components,
        ):
            return normalize_signs(vectors[:, :num_components])
        if basis.shape[1] + num_vectors > min(
            num_vectors * _BLOCKS_BEFORE_RESTART, matrix.width
        ):
            basis, cov_basis = vectors, cov_vectors
    raise ArithmeticError(
        f"The leading components did not settle in {_MAX_PASSES} passes"
    )


def compute_top_eigenvector_table(
    matrix: WordMatrix, height: int, axes: Sequence[str]
) -> DataFrame:
    """Return each ``column`` with its top unit eigenvector entries, using subspace iteration.

    The vectors are stored in a DataFrame with one row per matrix column. Each pass multiplies them
    by the covariance. Only their few inner products are collected to the driver, to compute the
    linear combinations for the next pass.
    """
    num_vectors = min(len(axes) + _OVERSAMPLING_VECTORS, matrix.width)
    initial_vector = array(
        *[xxhash64("column", lit(i)) / 2.0**63 for i in range(num_vectors)]
    )
    mean = (col("total") / height).alias("mean")
    vectors = matrix.columns.rows.select("column", mean, initial_vector.alias("vector"))
    for _ in range(_MAX_PASSES):
        state = measure(
            _with_covariance_product(matrix, vectors, height, num_vectors),
            scale=F.sum(col("mean") ** 2),
        )
        products = _inner_products(
            state.rows, "vector", concat("image", "vector"), 2 * num_vectors
        )
        eigenvalues, rotation = _ritz_pairs(
            products[:, :num_vectors], products[:, num_vectors:]
        )
        top_weights = rotation[:, : len(axes)]
        residuals = _linear_combination(
            top_weights, -top_weights * eigenvalues[: len(axes)]
        )
        residual_norms = state.rows.agg(
            *[sqrt(F.sum(entry**2)) for entry in residuals]
        ).first()
        if _has_converged(
            np.array(residual_norms), eigenvalues, state.figures["scale"], len(axes)
        ):
            entries = _linear_combination(np.zeros_like(top_weights), top_weights)
            return _normalize_axis_signs(
                state.rows.withColumns(dict(zip(axes, entries))), axes
            )
        # A small shift keeps the vectors linearly independent when the matrix has low rank.
        shift = eigenvalues[0] * np.sqrt(_RESOLUTION)
        weights = rotation / (np.abs(eigenvalues) + shift)
        next_vector = array(*_linear_combination(weights, weights * shift)).alias(
            "vector"
        )
        vectors = state.rows.select("column", "mean", next_vector)
    raise ArithmeticError(
        f"The leading components did not settle in {_MAX_PASSES} passes"
    )


def _multiply_gram(matrix: WordMatrix, vectors: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ vectors`` for the word matrix X in one pass over its blocks."""
    width, num_vectors = vectors.shape
    broadcast_vectors = matrix.cells.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(vectors)
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, num_vectors))
        for block in iter_rows(batches):
            scores = SparseRows.from_bytes(block["by_word"][0].as_buffer()).times(
                broadcast_vectors.value
            )
            by_column = SparseRows.from_bytes(block["by_column"][0].as_buffer())
            sums[block["columns"][0].values.to_numpy()] += by_column.times(scores)
        nonzero_indices = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"column": nonzero_indices, "sums": to_vectors(sums[nonzero_indices])}
        )

    partial_sums = matrix.blocks.rows.mapInArrow(
        multiply_partition, "column long, sums array<double>"
    )
    totals = (
        partial_sums.groupBy("column")
        .agg(sum_vectors("sums", num_vectors).alias("sums"))
        .toArrow()
    )
    broadcast_vectors.destroy()
    product = np.zeros((width, num_vectors))
    product[totals["column"].to_numpy()] = from_vectors(totals["sums"], num_vectors)
    return product


def _with_covariance_product(
    matrix: WordMatrix, vectors: DataFrame, height: int, num_vectors: int
) -> DataFrame:
    """Add an ``image`` column, the covariance times ``vector``, using two joins with the cells."""

    def sum_weighted_vectors(col_name: str) -> Column:
        return array(
            *[F.sum(col("value") * get(col_name, i)) for i in range(num_vectors)]
        )

    measured_vectors = measure(vectors)
    score = sum_weighted_vectors("vector").alias("score")
    by_word = lookup_join(matrix.cells, measured_vectors, ["column"]).groupBy("word")
    scores = measure(by_word.agg(score), sums=sum_vectors("score", num_vectors))
    by_column = lookup_join(matrix.cells, scores, ["word"]).groupBy("column")
    cov_product = zip_with(
        "products",
        lit(list(scores.figures["sums"])),
        lambda product, total: (product - col("mean") * total) / height,
    )
    products = by_column.agg(sum_weighted_vectors("score").alias("products"))
    return (
        measured_vectors.rows.join(products, "column")
        .withColumn("image", cov_product)
        .drop("products")
    )


def _inner_products(
    df: DataFrame, left: str, right: Column, right_width: int
) -> np.ndarray:
    """Compute ``L.T @ R`` for two tall matrices stored as array columns."""
    entries = df.select(posexplode(left).alias("place", "entry"), right.alias("right"))
    sums = [F.sum(col("entry") * get("right", i)) for i in range(right_width)]
    return np.array(sorted(entries.groupBy("place").agg(*sums).collect()))[:, 1:]


def _linear_combination(
    image_weights: np.ndarray, vector_weights: np.ndarray
) -> list[Column]:
    """Return the columns of ``image @ image_weights + vector @ vector_weights``."""
    num_vectors = len(image_weights)
    entries = [
        get(col_name, i) for col_name in ("image", "vector") for i in range(num_vectors)
    ]
    weights = np.vstack([image_weights, vector_weights])
    return [weighted_sum(entries, column) for column in weights.T]


def _normalize_axis_signs(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    def dominant_sign(axis: str) -> Column:
        dominant_entry = max_by(axis, struct(F.abs(axis), -col("column")))
        return df.agg(signum(dominant_entry)).scalar()

    return df.select(
        "column", *[(col(axis) * dominant_sign(axis)).alias(axis) for axis in axes]
    )


def _ritz_pairs(
    projected: np.ndarray, gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a subspace's Ritz values, descending, and the coefficients of its Ritz vectors."""
    whitening = np.linalg.inv(np.linalg.cholesky(gram))
    eigenvalues, rotation = np.linalg.eigh(whitening @ projected @ whitening.T)
    return eigenvalues[::-1], whitening.T @ rotation[:, ::-1]


def _has_converged(
    residual_norms: np.ndarray,
    eigenvalues: np.ndarray,
    scale: float,
    num_components: int,
) -> bool:
    """Check convergence, bounding each vector's error by its residual norm over its eigengap."""
    spacings = np.concatenate(
        [[eigenvalues[0]], -np.diff(eigenvalues), [eigenvalues[0]]]
    )
    gaps = np.minimum(spacings[:-1], spacings[1:])[:num_components]
    tolerances = np.maximum(
        _VECTOR_TOLERANCE * gaps, _RESOLUTION * (eigenvalues[0] + scale)
    )
    return bool((residual_norms[:num_components] <= tolerances).all())
