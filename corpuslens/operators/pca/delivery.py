"""Pipeline that fits PCA on vectors of unknown length and writes the model and its scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from corpuslens.operators.pca.features import FeatureModel, most_common_vector_size
from corpuslens.operators.pca.spectrum import variance_explained
from corpuslens.sources.reports import write_report, write_table
from corpuslens.sources.tables import empty_table

_SUMMARY_SCHEMA = """component int, rows_used long, rows_rejected long, eigenvalue double, ratio double,
    loadings array<double>"""


def fit_and_write_pca_model(
    df: DataFrame, num_components: int, output_path: str, ascending: bool = False
) -> DataFrame:
    """Fit PCA on an (id, vector) DataFrame and write its ``model``, ``scores`` and ``variance``.

    Only finite vectors of the most common length are used; all other rows are rejected. Scores
    are computed with the reloaded model. Nothing is written if there are no finite vectors.

    Returns:
        One row per ``component`` with its ``eigenvalue`` and ``ratio``, largest first unless
        ``ascending``. Only the leading components have ``loadings``.
    """
    if num_components < 1:
        raise ValueError(f"Need at least one component, got {num_components}")
    spark, (id_col, vector_col) = df.sparkSession, df.columns
    if not (size := most_common_vector_size(df, vector_col)):
        return empty_table(spark, _SUMMARY_SCHEMA)
    FeatureModel.fit(df, vector_col, size).save(
        spark, f"{output_path}/model", num_components
    )
    model = FeatureModel.load(spark, f"{output_path}/model", vector_col)
    write_table(
        model.reduce(df, num_components).select(id_col, "scores"),
        f"{output_path}/scores",
    )

    variance = variance_explained(spark, model.spectrum.values, ascending)
    write_report(
        variance.orderBy("component", ascending=not ascending),
        f"{output_path}/variance",
    )
    return variance.select(
        "component",
        lit(model.rows_used).cast("long").alias("rows_used"),
        lit(df.count() - model.rows_used).cast("long").alias("rows_rejected"),
        "eigenvalue",
        "ratio",
        get(lit(model.spectrum.vectors.T.tolist()), col("component") - 1).alias(
            "loadings"
        ),
    )
