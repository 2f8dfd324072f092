"""Principal component analysis of a DataFrame with one dense vector per row."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, col, desc, get, lit, zip_with

from corpuslens.functions.vectors import is_finite_vector, weighted_sum
from corpuslens.operators.arrays import from_vectors, to_vectors
from corpuslens.operators.pca.spectrum import Spectrum
from corpuslens.sources.files import escape_glob
from corpuslens.sources.reports import write_table

_MOMENTS_SCHEMA = "feature_i int, feature_j int, n long, mean_i double, mean_j double, comoment double"


def filter_valid_vectors(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Keep rows whose vector has ``size`` finite entries. All PCA steps ignore other rows."""
    return df.filter(is_finite_vector(vector_col, size))


def most_common_vector_size(df: DataFrame, vector_col: str) -> int:
    """Return the most common length of the finite vectors (largest on ties), or 0 if none exist."""
    size = array_size(vector_col).alias("size")
    size_counts = (
        df.filter(is_finite_vector(vector_col, array_size(vector_col)))
        .groupBy(size)
        .count()
    )
    most_common = size_counts.orderBy(desc("count"), desc("size")).first()
    return most_common["size"] if most_common else 0


def covariance(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Compute ``rows_used``, ``mean_i`` and ``covariance`` per ``feature_i`` and ``feature_j``.

    In a single pass, each partition computes co-moments about its own means, and the results are
    then merged. This stays numerically stable for features with a large mean and small variance.
    """

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = 0
        mean = np.zeros(size)
        comoment = np.zeros((size, size))
        for batch in batches:
            vectors = from_vectors(batch[vector_col], size)
            batch_mean = vectors[0] + (vectors - vectors[0]).mean(axis=0)
            centred = vectors - batch_mean
            delta = batch_mean - mean
            batch_weight = len(vectors) / (n + len(vectors))
            comoment += centred.T @ centred + np.outer(delta, delta) * n * batch_weight
            n = n + len(vectors)
            mean = mean + delta * batch_weight
        if n:
            i, j = np.indices((size, size), np.int32).reshape(2, -1)
            fields = {"n": np.full(i.size, n), "mean_i": mean[i], "mean_j": mean[j]}
            yield pa.record_batch(
                {"feature_i": i, "feature_j": j, **fields, "comoment": comoment.ravel()}
            )

    pair_cols = ["feature_i", "feature_j"]
    pair_window = Window.partitionBy(*pair_cols)
    n = col("n")
    moments = (
        filter_valid_vectors(df, vector_col, size)
        .select(vector_col)
        .mapInArrow(compute_partition_moments, _MOMENTS_SCHEMA)
    )
    offsets = {
        f"offset_{suffix}": col(f"mean_{suffix}")
        - F.min(f"mean_{suffix}").over(pair_window)
        for suffix in "ij"
    }
    offset_i, offset_j = (F.sum(n * col(name)) / F.sum(n) for name in offsets)
    sum_of_products = F.sum(col("comoment") + n * (col("offset_i") * col("offset_j")))
    return (
        moments.withColumns(offsets)
        .groupBy(*pair_cols)
        .agg(
            F.sum(n).alias("rows_used"),
            (F.min("mean_i") + offset_i).alias("mean_i"),
            (sum_of_products / F.sum(n) - offset_i * offset_j).alias("covariance"),
        )
    )


@dataclass(frozen=True)
class FeatureModel:
    """A fitted PCA model holding the feature means and spectrum of a vector column."""

    column: str
    mean: np.ndarray
    spectrum: Spectrum
    rows_used: int

    @classmethod
    def fit(cls, df: DataFrame, vector_col: str, size: int) -> "FeatureModel":
        """Fit on the valid rows. Only the ``size`` by ``size`` covariance table is collected."""
        cells = covariance(df, vector_col, size).toArrow()
        i = cells["feature_i"].to_numpy()
        j = cells["feature_j"].to_numpy()
        mean = np.zeros(size)
        cov_matrix = np.zeros((size, size))
        mean[i] = cells["mean_i"].to_numpy()
        cov_matrix[i, j] = cells["covariance"].to_numpy()
        rows_used = cells["rows_used"][0].as_py() if cells.num_rows else 0
        return cls(vector_col, mean, Spectrum.of(cov_matrix), rows_used)

    def save(self, spark: SparkSession, path: str, num_components: int) -> None:
        """Write the means, all eigenvalues and the leading components, overwriting ``path``."""
        table = {
            "place": np.arange(len(self.mean)),
            "mean": self.mean,
            "eigenvalue": self.spectrum.values,
            "loadings": to_vectors(self.spectrum.vectors[:, :num_components]),
            "rows_used": np.full(len(self.mean), self.rows_used),
        }
        write_table(spark.createDataFrame(pa.table(table)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, vector_col: str) -> "FeatureModel":
        """Load a model written by ``save``, using ``vector_col`` as its input column."""
        table = spark.read.parquet(escape_glob(path)).toArrow().sort_by("place")
        eigenvectors = from_vectors(table["loadings"], len(table["loadings"][0]))
        spectrum = Spectrum(table["eigenvalue"].to_numpy(), eigenvectors)
        return cls(
            vector_col,
            table["mean"].to_numpy(),
            spectrum,
            table["rows_used"][0].as_py(),
        )

    def centre(self, df: DataFrame) -> DataFrame:
        """Return the valid rows with the feature means subtracted from their vectors."""
        centred = zip_with(
            self.column, lit(self.mean.tolist()), lambda x, mean: x - mean
        )
        return self._usable(df).withColumn(self.column, centred)

    def score(
        self, df: DataFrame, output_cols: Sequence[str] = ("x", "y")
    ) -> DataFrame:
        """Score the valid rows on the leading components, one component per output column."""
        features = [
            get(self.column, index).cast("double") for index in range(len(self.mean))
        ]
        named_components = zip(output_cols, self.spectrum.vectors.T)
        return self._usable(df).withColumns(
            {
                name: weighted_sum(features, component)
                for name, component in named_components
            }
        )

    def reduce(self, df: DataFrame, num_components: int) -> DataFrame:
        """Project the valid rows onto the leading components, adding ``scores`` and ``residual``.

        The residual is the squared reconstruction error of the centred vector.
        """
        mean = self.mean
        components = self.spectrum.vectors[:, :num_components]

        @arrow_udf("scores array<double>, residual double")
        def project(batch: pa.Array) -> pa.Array:
            vectors = from_vectors(batch, len(mean))
            residuals = (vectors - mean) - (vectors - mean) @ components @ components.T
            fields = [
                to_vectors(vectors @ components),
                np.square(residuals).sum(axis=1),
            ]
            return pa.StructArray.from_arrays(fields, ["scores", "residual"])

        projected = self._usable(df).withColumn("_projected", project(self.column))
        return projected.select(*df.columns, "_projected.*")

    def _usable(self, df: DataFrame) -> DataFrame:
        return filter_valid_vectors(df, self.column, len(self.mean))
