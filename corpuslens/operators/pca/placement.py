"""A saved PCA map onto which new groups of text can be projected without refitting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, struct, var_pop, when

from corpuslens.operators.joins import lookup_join
from corpuslens.operators.pca.spectrum import NOISE_TOLERANCE
from corpuslens.operators.pca.words import WordPca
from corpuslens.sources.files import Files, escape_glob
from corpuslens.sources.reports import write_table

_AXES = ("x", "y")


@dataclass(frozen=True)
class StoredMap:
    """A saved PCA map: the scores of each ``word``, and each axis's mean score and eigenvalue."""

    words: DataFrame
    height: int
    means: dict[str, float | None]
    eigenvalues: dict[str, float | None]

    @classmethod
    def write(cls, pca: WordPca, path: str) -> "StoredMap":
        """Write a map's ``points`` and ``words``, overwriting existing output, and reload it."""
        points = write_table(pca.loadings(_AXES), f"{path}/points")
        words = write_table(pca.scores(_AXES, points), f"{path}/words")
        # The variance of the scores on an axis is that axis's eigenvalue.
        means, variances = (
            struct(*[agg_func(axis).alias(axis) for axis in _AXES])
            for agg_func in (avg, var_pop)
        )
        stats = words.agg(F.count("*"), means, variances).toDF(
            "height", "means", "eigenvalues"
        )
        spark = words.sparkSession
        Files(spark).write_json(
            f"{path}/words/_map.json", stats.first().asDict(recursive=True)
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredMap":
        """Load a map saved by ``write``."""
        reader = spark.read.schema("word string, x double, y double")
        stats = Files(spark).read_json(f"{path}/words/_map.json")
        return cls(reader.parquet(escape_glob(f"{path}/words")), **stats)

    def place(self, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each group's ``known_tokens``, ``unknown_tokens`` and projected ``x`` and ``y``.

        A coordinate is the covariance of the group's counts with the axis's scores, over the
        map's vocabulary, divided by the eigenvalue. Projecting a training group therefore
        reproduces its fitted point. A coordinate is null if all of the group's words are out of
        vocabulary or the axis has no variance.
        """
        count, is_known = col("count"), isnotnull("x")

        def project_onto_axis(axis: str) -> Column:
            variance = self.eigenvalues[axis] or 0.0
            if variance <= NOISE_TOLERANCE * (self.eigenvalues["x"] or 0.0):
                return lit(None).cast("double")
            return F.sum(count * (col(axis) - self.means[axis])) / (
                self.height * variance
            )

        return (
            lookup_join(counts, self.words, ["word"], "left")
            .groupBy(*keys)
            .agg(
                F.sum(when(is_known, count).otherwise(0)).alias("known_tokens"),
                F.sum(when(is_known, 0).otherwise(count)).alias("unknown_tokens"),
                *[project_onto_axis(axis).alias(axis) for axis in _AXES],
            )
        )
