"""Principal component analysis (PCA) of a word matrix.

Words are the observations and groups are the variables, so a group's coordinates are its
*loadings* and a word's are its *scores*. The sparse matrix's implicit zeros are all included.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from corpuslens.limits import DENSE_SIDE, TILE_COLUMNS
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.matrix import WordMatrix
from corpuslens.operators.pca import band, wide
from corpuslens.operators.pca.spectrum import Spectrum
from corpuslens.workspace import checkpoint, measure


@dataclass(frozen=True)
class WordPca:
    """PCA of a word matrix over ``height`` words, which may include all-zero rows."""

    matrix: WordMatrix
    height: int

    @classmethod
    def of_counts(cls, counts: DataFrame, keys: Sequence[str]) -> "WordPca":
        """Build a PCA of raw counts, so groups that publish more carry more weight."""
        matrix = WordMatrix.from_counts(counts, keys)
        return cls(matrix, matrix.height)

    @classmethod
    def of_correlations(cls, counts: DataFrame, keys: Sequence[str]) -> "WordPca":
        """Build a PCA of counts scaled to unit variance per column, dropping constant columns."""
        counts = checkpoint(counts)
        value = col("count").cast("double")
        height = counts.select("word").distinct().count()
        has_variance = (count("*") < height) | (F.min(value) < F.max(value))
        variance = _covariance(F.sum(value * value), F.sum(value), F.sum(value), height)
        stddevs = counts.groupBy(*keys).agg(
            when(has_variance, sqrt(variance)).alias("spread")
        )
        scaled = lookup_join(counts, stddevs.dropna(), keys).withColumn(
            "count", value / col("spread")
        )
        return cls(WordMatrix.from_counts(scaled.drop("spread"), keys), height)

    def covariance(self, upper: bool = False) -> DataFrame:
        """Return the ``covariance`` of columns ``i`` and ``j``, with keys suffixed to match."""
        pairs = self.matrix.label(
            _compute_gram_entries(self.matrix, upper), i="i", j="j"
        )
        value = _covariance(
            col("products"), col("total_i"), col("total_j"), self.height
        )
        return pairs.withColumn("covariance", value).drop(
            "products", "total_i", "total_j"
        )

    def eigenvalues(self) -> np.ndarray:
        """Return all covariance eigenvalues, descending, for any number of columns and words.

        The Gram matrix of the centred word rows has the same nonzero eigenvalues, so the smaller
        of the two matrices is decomposed.
        """
        width = self.matrix.width
        dim = min(self.matrix.width, self.height)
        if dim < width and self.height == self.matrix.height:
            cells = self._word_products()
        else:
            cells, dim = self.covariance(), width
        if dim <= DENSE_SIDE.of(cells.sparkSession):
            values = np.linalg.eigvalsh(_to_dense_matrix(cells, dim))
        else:
            entries = sort_array(collect_list(struct("j", "covariance")))["covariance"]
            values = band.eigenvalues(
                cells.groupBy("i").agg(entries.alias("entries")), dim
            )
        return np.pad(np.maximum(values[::-1], 0), (0, width - dim))

    def loadings(self, axes: Sequence[str] = ("x", "y")) -> DataFrame:
        """Return the matrix's columns table with each group's loadings on the top components.

        There is one component per name in ``axes``; those beyond the matrix's width are null.
        """
        matrix = self.matrix
        spark = self.matrix.cells.sparkSession
        computed_axes = axes[: matrix.width]
        null_axes = axes[matrix.width :]

        def to_dataframe(vectors: np.ndarray) -> DataFrame:
            data = {
                "column": np.arange(matrix.width),
                **dict(zip(computed_axes, vectors.T)),
            }
            return spark.createDataFrame(pa.table(data))

        if matrix.width <= TILE_COLUMNS.of(spark):
            covariance = _to_dense_matrix(self.covariance(upper=True), matrix.width)
            eigenvectors = to_dataframe(Spectrum.of(covariance).vectors)
        elif wide.fits_broadcast(matrix, len(computed_axes)):
            eigenvectors = to_dataframe(
                wide.compute_top_eigenvectors(matrix, self.height, len(computed_axes))
            )
        else:
            eigenvectors = wide.compute_top_eigenvector_table(
                matrix, self.height, computed_axes
            )
        joined = matrix.columns.rows.join(eigenvectors, "column")
        return joined.select(
            "*", *[lit(None).cast("double").alias(axis) for axis in null_axes]
        )

    def scores(
        self, axes: Sequence[str] = ("x", "y"), loadings: DataFrame | None = None
    ) -> DataFrame:
        """Return each ``word`` with its uncentred row projected onto the top components.

        Args:
            loadings: Optional precomputed result of ``loadings`` for the same axes.
        """
        eigenvectors = (loadings or self.loadings(axes)).select("column", *axes)
        cells = lookup_join(self.matrix.cells, eigenvectors, ["column"])
        return cells.groupBy("word").agg(
            *[F.sum(col("value") * col(axis)).alias(axis) for axis in axes]
        )

    def _word_products(self) -> DataFrame:
        """Return dot products of centred word rows ``i`` and ``j``, scaled like ``covariance``."""
        products = measure(
            _compute_gram_entries(self.matrix.transposed(), upper=False),
            all=F.sum("products"),
        )
        row_sums = measure(
            products.rows.groupBy("i").agg(F.sum("products").alias("sum_i"))
        )
        cells = lookup_join(products.rows, row_sums, ["i"])
        cells = lookup_join(
            cells, row_sums.renamed({"i": "j", "sum_i": "sum_j"}), ["j"]
        )
        height = float(self.height)
        grand_total = products.figures["all"]
        centred = (
            col("products") * height - col("sum_i") - col("sum_j")
        ) * height + grand_total
        return cells.withColumn("covariance", centred / height**3)


def _compute_gram_entries(matrix: WordMatrix, upper: bool) -> DataFrame:
    return matrix.pair_sums(lambda left, right: [left.T @ right], ["products"], upper)


def _to_dense_matrix(cells: DataFrame, dim: int) -> np.ndarray:
    entries = cells.select("i", "j", "covariance").toArrow()
    dense = np.zeros((dim, dim))
    dense[entries["i"].to_numpy(), entries["j"].to_numpy()] = entries[
        "covariance"
    ].to_numpy()
    return dense


def _covariance(
    products: Column, total_i: Column, total_j: Column, height: int
) -> Column:
    """Compute the population covariance from a sum of products and two column totals.

    Dividing last keeps the subtraction exact for counts, so a constant column gives 0.
    """
    return try_divide(
        products * height - total_i.cast("double") * total_j, lit(height**2.0)
    )
