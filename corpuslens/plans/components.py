"""Principal component analysis (PCA) jobs for word counts and numeric vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from corpuslens import study
from corpuslens.operators.archive import latest_versions
from corpuslens.operators.counts import (
    filter_valid_dates,
    filter_by_sources,
    word_counts,
)
from corpuslens.operators.events import event_map_counts
from corpuslens.operators.pca.delivery import fit_and_write_pca_model
from corpuslens.operators.pca.features import FeatureModel, covariance
from corpuslens.operators.pca.placement import StoredMap
from corpuslens.operators.pca.spectrum import variance_explained
from corpuslens.operators.pca.words import WordPca
from corpuslens.plans.common import output_folder, read_calendar
from corpuslens.plans.events import event_word_counts
from corpuslens.sources.reports import write_report
from corpuslens.sources.tables import read_articles, read_table, with_typed_date

# Expected lengths of valid feature vectors and embeddings.
FEATURE_SIZE = 24
EMBEDDING_SIZE = 64

KEPT_VARIANCE = 0.9

_EVENT_WEEK_KEYS = ["source", "event"]


def event_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's 2D PCA event map, with one point per source and event week."""
    return study.event_map(event_word_counts(spark, data_dir))


def event_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise covariance of word counts between (source, event week) groups.

    Words are the observations, and a word missing from a week counts as 0. The event map is the
    eigendecomposition of this matrix.
    """
    covariances = _event_pca(spark, data_dir).covariance()
    return covariances.select(
        "source_i", "event_i", "source_j", "event_j", "covariance"
    )


def event_variance_explained(
    spark: SparkSession, data_dir: str, ascending: bool = False
) -> DataFrame:
    """Return the explained variance of all event components, to show what the 2D map omits.

    One row per 1-based ``component``, with its ``eigenvalue`` and explained variance ``ratio``.
    """
    return variance_explained(
        spark, _event_pca(spark, data_dir).eigenvalues(), ascending
    )


def event_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each word onto the event map's axes. Extreme scores help interpret the axes.

    A word's ``x`` and ``y`` are the sums of its raw counts weighted by the map's coordinates.
    """
    return _event_pca(spark, data_dir).scores()


def event_correlation_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event map from correlations, so large and small sources have equal weight.

    Weeks whose word counts have zero variance are excluded, as their correlation is undefined.
    """
    loadings = WordPca.of_correlations(
        event_word_counts(spark, data_dir), _EVENT_WEEK_KEYS
    ).loadings()
    return loadings.select(*_EVENT_WEEK_KEYS, "x", "y")


def source_day_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a PCA map with one point per source and day, with no limit on the number of points.

    No event list is required, and outlier days are candidate events. ``tokens`` is the token count
    for each point.
    """
    group_keys = ["source", "pub_date"]
    counts = word_counts(
        filter_valid_dates(filter_by_sources(read_articles(spark, data_dir))),
        group_keys,
    )
    loadings = WordPca.of_counts(counts, group_keys).loadings()
    return loadings.select(*group_keys, col("total").alias("tokens"), "x", "y")


def centred_features(
    spark: SparkSession, data_dir: str, size: int = FEATURE_SIZE
) -> DataFrame:
    """Subtract each feature's mean from the valid feature vectors."""
    features_df = read_table(spark, data_dir, "feature_rows")
    return FeatureModel.fit(features_df, "features", size).centre(features_df)


def feature_covariance(
    spark: SparkSession, data_dir: str, size: int = FEATURE_SIZE
) -> DataFrame:
    """Compute the means and population covariance of the valid feature vectors.

    One row per ``feature_i`` and ``feature_j``. A vector is valid if it has the expected length and
    only finite values. ``rows_used`` is the number of valid vectors.
    """
    return covariance(read_table(spark, data_dir, "feature_rows"), "features", size)


def feature_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = FEATURE_SIZE,
    components: int = 2,
    ascending: bool = False,
) -> DataFrame:
    """Return the loadings of the feature vectors' top principal components.

    All eigenvalues are written to ``eigenvalues``, in descending order unless ``ascending`` is set.
    """
    model = FeatureModel.fit(
        read_table(spark, data_dir, "feature_rows"), "features", size
    )
    has_valid_rows = lit(model.rows_used > 0)
    eigenvalues = variance_explained(spark, model.spectrum.values).filter(
        has_valid_rows
    )
    sorted_eigenvalues = eigenvalues.orderBy("component", ascending=not ascending)
    write_report(sorted_eigenvalues, f"{output_folder(spark, output)}/eigenvalues")
    return model.spectrum.loadings(spark, components).filter(has_valid_rows)


def feature_scores(
    spark: SparkSession, data_dir: str, size: int = FEATURE_SIZE, components: int = 2
) -> DataFrame:
    """Project each valid feature vector onto the top principal components.

    The vectors are not centred first, so ``x`` and ``y`` are offset by the projected mean.
    Additional axes are named ``axis_3`` and so on.
    """
    features_df = read_table(spark, data_dir, "feature_rows")
    axis_cols = ["x", "y", *[f"axis_{i}" for i in range(3, size + 1)]][
        : min(components, size)
    ]
    return (
        FeatureModel.fit(features_df, "features", size)
        .score(features_df, axis_cols)
        .select("row_id", *axis_cols)
    )


def embedding_reduction(
    spark: SparkSession,
    data_dir: str,
    size: int = EMBEDDING_SIZE,
    kept_variance: float = KEPT_VARIANCE,
) -> DataFrame:
    """Reduce the embeddings to the ``k`` components that explain ``kept_variance`` (default 90%).

    ``scores`` is the reduced vector. ``residual`` is the squared reconstruction error, which
    identifies vectors that the components represent poorly.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings")
    model = FeatureModel.fit(embeddings_df, "embedding", size)
    k = model.spectrum.components_for(kept_variance)
    return model.reduce(embeddings_df, k).select(
        "vec_id", lit(k).alias("k"), "scores", "residual"
    )


def feed_map_placement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project the article feed's event weeks onto the archive's map without refitting it.

    The map is written to ``map`` and reloaded. Only the latest version of each article is used. A
    high ``unknown_tokens`` count means that a point is based on only a small part of its text.
    """
    stored_map = StoredMap.write(
        _event_pca(spark, data_dir), f"{output_folder(spark, output)}/map"
    )
    feed_articles = with_typed_date(
        latest_versions(read_table(spark, data_dir, "article_feed"))
    )
    return stored_map.place(
        event_map_counts(feed_articles, read_calendar(spark, data_dir)),
        _EVENT_WEEK_KEYS,
    )


def vector_component_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feature_components: int = 5,
    embedding_components: int = 3,
    ascending: bool = False,
) -> DataFrame:
    """Fit, save and apply a PCA model for each vector table, regardless of vector length.

    One row per ``table_name`` and component. See ``fit_and_write_pca_model`` for the output files.
    """
    output = output_folder(spark, output)
    summaries = []
    components_by_table = {
        "feature_rows": feature_components,
        "embeddings": embedding_components,
    }
    for table_name, num_components in components_by_table.items():
        vectors_df = read_table(spark, data_dir, table_name)
        summary = fit_and_write_pca_model(
            vectors_df, num_components, f"{output}/{table_name}", ascending
        )
        summaries.append(summary.select(lit(table_name).alias("table_name"), "*"))
    return summaries[0].union(summaries[1])


def _event_pca(spark: SparkSession, data_dir: str) -> WordPca:
    return WordPca.of_counts(event_word_counts(spark, data_dir), _EVENT_WEEK_KEYS)
