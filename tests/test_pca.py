"""Tests for PCA, compared against NumPy results on the dense matrix."""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from corpuslens.limits import BROADCAST_BYTES, DENSE_SIDE, TASK_CELLS, TILE_COLUMNS
from corpuslens.operators.pca.features import FeatureModel, covariance
from corpuslens.operators.pca.spectrum import variance_explained
from corpuslens.operators.pca.words import WordPca
from corpuslens.plans import components
from tests import brute_force
from tests.corpus import edge_case_tables, read_rows, write_tables

# Config overrides that force each of the three methods for a matrix with a few dozen columns.
CONFIG_BY_METHOD = {
    "dense": {},
    "broadcast_vectors": {TILE_COLUMNS.key: 1, TASK_CELLS.key: 500},
    "vector_table": {TILE_COLUMNS.key: 1, BROADCAST_BYTES.key: 100},
}


def assert_points(df, keys: list, expected: np.ndarray) -> None:
    """Assert that the sorted rows hold the given keys followed by the expected ``x`` and ``y``."""
    actual = sorted(df.collect())
    assert [row[:-2] for row in actual] == keys
    np.testing.assert_allclose(
        [row[-2:] for row in actual], expected[:, :2], 1e-8, 1e-8
    )


def create_counts_df(spark, matrix: np.ndarray):
    entries = [
        (f"w{w}", int(g), int(matrix[w, g])) for w, g in zip(*np.nonzero(matrix))
    ]
    return spark.createDataFrame(entries, "word string, group long, count long")


def read_valid_vectors(
    data_dir: str, table_name: str, dim: int
) -> tuple[list, np.ndarray]:
    rows = sorted(tuple(row.values())[:2] for row in read_rows(data_dir, table_name))
    rows = [
        (key, np.array(vector, float))
        for key, vector in rows
        if len(vector or []) == dim
    ]
    rows = [(key, vector) for key, vector in rows if np.isfinite(vector).all()]
    return [(key,) for key, _ in rows], np.array([vector for _, vector in rows])


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def event_matrix(data_dir):
    return brute_force.to_dense_matrix(
        brute_force.counts_by(
            ((article["source"], event), brute_force.space_words(article["text"]))
            for article, event in brute_force.tag_archive(data_dir)
            if article["source"] is not None
        )
    )


def test_event_map_and_word_scores(spark, data_dir, event_matrix):
    words, weeks, matrix = event_matrix
    _, eigvecs = brute_force.eigendecompose(np.cov(matrix.T, bias=True))
    assert_points(components.event_map(spark, data_dir).drop("name"), weeks, eigvecs)
    scores_df = components.event_word_scores(spark, data_dir)
    assert_points(scores_df, [(word,) for word in words], matrix @ eigvecs)


def test_variance_explained(spark, data_dir, event_matrix):
    eigvals, _ = brute_force.eigendecompose(np.cov(event_matrix[2].T, bias=True))
    eigvals[eigvals < 1e-9 * eigvals[0]] = 0
    expected = np.column_stack(
        [np.arange(len(eigvals)) + 1, eigvals, eigvals / eigvals.sum()]
    )
    actual = sorted(components.event_variance_explained(spark, data_dir).collect())
    np.testing.assert_allclose(actual, expected, rtol=1e-6)


def test_correlation_map(spark, data_dir, event_matrix):
    _, weeks, matrix = event_matrix
    _, eigvecs = brute_force.eigendecompose(np.corrcoef(matrix.T))
    assert_points(components.event_correlation_map(spark, data_dir), weeks, eigvecs)


def test_correlation_pca_drops_constant_column_but_keeps_its_words(spark):
    matrix = np.array(
        [[2, 5, 0, 1], [2, 0, 3, 1], [2, 1, 1, 4], [2, 0, 0, 0], [2, 0, 0, 0]]
    )
    loadings_df = WordPca.of_correlations(
        create_counts_df(spark, matrix), ["group"]
    ).loadings()
    _, eigvecs = brute_force.eigendecompose(np.corrcoef(matrix[:, 1:].T))
    assert_points(loadings_df.select("group", "x", "y"), [(1,), (2,), (3,)], eigvecs)


@pytest.mark.parametrize("method", ["dense", "broadcast_vectors"])
def test_source_day_map(spark, data_dir, configure, method):
    configure(CONFIG_BY_METHOD[method])
    _, source_days, matrix = brute_force.to_dense_matrix(
        brute_force.counts_by(
            ((row["source"], day), brute_force.words(row["text"]))
            for row in read_rows(data_dir, "articles")
            if row["source"] is not None
            and (day := brute_force.parse_article_date(row["pub_date"]))
        )
    )
    keys = [
        (*source_day, total)
        for source_day, total in zip(source_days, matrix.sum(axis=0))
    ]
    _, eigvecs = brute_force.eigendecompose(np.cov(matrix.T, bias=True))
    assert_points(components.source_day_map(spark, data_dir), keys, eigvecs)


@pytest.mark.parametrize("method", CONFIG_BY_METHOD)
@pytest.mark.parametrize("noise", [0, 1], ids=["low_rank", "full_rank"])
def test_all_methods_find_the_same_components(spark, configure, method, noise):
    configure(CONFIG_BY_METHOD[method])
    rng = np.random.default_rng(2)
    matrix = rng.poisson(9, (50, 3)) @ rng.integers(0, 40, (3, 24)) + rng.poisson(
        noise, (50, 24)
    )
    loadings_df = WordPca.of_counts(
        create_counts_df(spark, matrix), ["group"]
    ).loadings()
    _, eigvecs = brute_force.eigendecompose(np.cov(matrix.T, bias=True))
    assert_points(
        loadings_df.select("group", "x", "y"),
        [(group,) for group in range(24)],
        eigvecs,
    )


def test_flat_spectrum_converges_with_restarts(spark, configure):
    configure({TILE_COLUMNS.key: 1})
    matrix = np.random.default_rng(4).poisson(0.5, (300, 150))
    loadings_df = WordPca.of_counts(
        create_counts_df(spark, matrix), ["group"]
    ).loadings()
    _, eigvecs = brute_force.eigendecompose(np.cov(matrix.T, bias=True))
    assert_points(
        loadings_df.select("group", "x", "y"),
        [(group,) for group in range(150)],
        eigvecs,
    )


def test_single_constant_column_has_one_component_and_zero_variance(spark):
    pca = WordPca.of_counts(
        create_counts_df(spark, np.array([[3], [3], [3]])), ["group"]
    )
    assert pca.loadings().select("x", "y").collect() == [(1.0, None)]
    assert set(pca.scores().select("x", "y").collect()) == {(3.0, None)}
    assert variance_explained(spark, pca.eigenvalues()).collect() == [(1, 0.0, None)]


@pytest.mark.parametrize("side", [2048, 1], ids=["collected", "reduced_on_the_cluster"])
@pytest.mark.parametrize(
    "shape", [(60, 23), (18, 50)], ids=["more_words", "more_columns"]
)
def test_full_spectrum_of_tall_and_wide_matrices(spark, configure, shape, side):
    configure({DENSE_SIDE.key: side, TASK_CELLS.key: 240})
    matrix = np.random.default_rng(1).poisson(2, shape)
    matrix[:, 3] = matrix[:, 4]
    expected = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1]
    actual = WordPca.of_counts(create_counts_df(spark, matrix), ["group"]).eigenvalues()
    np.testing.assert_allclose(actual, expected, atol=1e-11 * expected[0])


def test_variance_explained_scales_to_thousands_of_event_weeks(spark, tmp_path):
    days = "09.01.2024", "11.01.2024"
    articles = [
        (n, days[n % 2], None, f"a w{n % 40}", f"s{n // 2}") for n in range(600)
    ]
    news_events = [(f"e{i}", "2024-01-10") for i in range(14)]
    data_dir = write_tables(tmp_path, articles=articles, news_events=news_events)
    rows = components.event_variance_explained(
        spark, data_dir, ascending=True
    ).collect()
    assert [row.component for row in rows] == list(range(8400, 0, -1))
    assert sum(row.ratio for row in rows[-40:]) == pytest.approx(1)


def test_component_model_is_saved_for_any_vector_dimension(spark, odd_dir, tmp_path):
    actual = components.vector_component_model(spark, odd_dir, str(tmp_path)).collect()
    for table_name, dim, k in (("feature_rows", 24, 5), ("embeddings", 64, 3)):
        ids, vectors = read_valid_vectors(odd_dir, table_name, dim)
        eigvals, eigvecs = brute_force.eigendecompose(np.cov(vectors.T, bias=True))
        rows, num_rejected = (
            sorted(row for row in actual if row.table_name == table_name),
            8,
        )
        assert [row[1:4] for row in rows] == [
            (n + 1, len(ids), num_rejected) for n in range(dim)
        ]
        np.testing.assert_allclose(
            [row.ratio for row in rows], eigvals / eigvals.sum(), atol=1e-9
        )
        np.testing.assert_allclose(
            [row.loadings for row in rows[:k]], eigvecs.T[:k], atol=1e-8
        )
        assert rows[k].loadings is None
        saved_rows = pq.read_table(tmp_path / table_name / "scores").to_pylist()
        scores = sorted(tuple(row.values()) for row in saved_rows)
        assert [row[:1] for row in scores] == ids
        np.testing.assert_allclose(
            [row[1] for row in scores], vectors @ eigvecs[:, :k], atol=1e-4
        )


def test_tie_for_most_common_dimension_uses_the_larger(spark, tmp_path):
    vectors = [[1.0], [2.0], [0.0, 0.0], [0.0, -2.0], [], [], [], *[[np.nan] * 3] * 3]
    data_dir = write_tables(
        tmp_path, feature_rows=list(enumerate(vectors)), embeddings=[(1, None)]
    )
    assert sorted(components.vector_component_model(spark, data_dir).collect()) == [
        ("feature_rows", 1, 2, 8, 1.0, 1.0, [0.0, 1.0]),
        ("feature_rows", 2, 2, 8, 0.0, 0.0, [1.0, 0.0]),
    ]


def test_projecting_archived_articles_reproduces_event_map(spark, tmp_path):
    tables, timestamp = edge_case_tables(), datetime(2024, 7, 1)
    feed = [
        (n + 10, row[0], timestamp, *row[1:])
        for n, row in enumerate(tables["articles"])
    ]
    feed += [
        feed[0],
        (1, feed[0][1], timestamp, "09.01.2024", None, "outdated", "Gone"),
    ]
    feed += [(2, -77, timestamp, "09.01.2024", None, "unheard unheard", "New")]
    tables |= {"article_feed": feed, "news_events": [("vote", "2024-01-10")]}
    data_dir = write_tables(tmp_path, **tables)
    projected_df = components.feed_map_placement(spark, data_dir)
    assert projected_df.filter("unknown_tokens > 0").collect() == [
        ("New", "vote_start", 0, 2, None, None)
    ]
    points = sorted(components.event_map(spark, data_dir).collect())
    in_vocab_df = projected_df.filter("known_tokens > 0").select(
        "source", "event", "x", "y"
    )
    assert_points(
        in_vocab_df, [row[:2] for row in points], np.array([row[-2:] for row in points])
    )


@pytest.mark.parametrize(
    "archived, point", [("a a a b", (1, 1, 0.5)), (None, (0, 2, None))]
)
def test_missing_component_yields_null_coordinate(spark, tmp_path, archived, point):
    data_dir = write_tables(
        tmp_path,
        articles=[(1, "09.01.2024", None, archived, "A")],
        article_feed=[(1, 2, datetime(2024, 7, 1), "11.01.2024", None, "a c", "B")],
        news_events=[("vote", "2024-01-10")],
    )
    actual = components.feed_map_placement(spark, data_dir).collect()
    assert actual == [("B", "vote_end", *point, None)]


def test_feature_components_and_scores(spark, data_dir, tmp_path):
    ids, vectors = read_valid_vectors(data_dir, "feature_rows", 24)
    eigvals, eigvecs = brute_force.eigendecompose(np.cov(vectors.T, bias=True))
    expected = [
        (
            axis + 1,
            feature,
            eigvecs[feature, axis],
            eigvals[axis],
            eigvals[axis] / eigvals.sum(),
        )
        for axis in range(2)
        for feature in range(24)
    ]
    actual_df = components.feature_components(spark, data_dir, str(tmp_path))
    np.testing.assert_allclose(sorted(actual_df.collect()), expected, 1e-8, 1e-9)
    (report_path,) = tmp_path.glob("eigenvalues/*.csv")
    saved_rows = np.loadtxt(report_path, delimiter=",", skiprows=1)
    np.testing.assert_allclose(saved_rows[:, 1], eigvals, atol=1e-9 * eigvals[0])

    scores = sorted(components.feature_scores(spark, data_dir).collect())
    assert [row[:1] for row in scores] == ids
    np.testing.assert_allclose(
        [row[1:] for row in scores], vectors @ eigvecs[:, :2], atol=1e-5
    )


def test_embedding_reduction(spark, data_dir):
    ids, vectors = read_valid_vectors(data_dir, "embeddings", 64)
    eigvals, eigvecs = brute_force.eigendecompose(np.cov(vectors.T, bias=True))
    k = next(k for k in range(1, 65) if eigvals[:k].sum() >= 0.9 * eigvals.sum())
    actual = sorted(components.embedding_reduction(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [(*key, k) for key in ids]
    np.testing.assert_allclose(
        [row.scores for row in actual], vectors @ eigvecs[:, :k], atol=1e-5
    )
    centred = vectors - vectors.mean(axis=0)
    residuals = centred - centred @ eigvecs[:, :k] @ eigvecs[:, :k].T
    np.testing.assert_allclose(
        [row.residual for row in actual], (residuals**2).sum(axis=1), rtol=1e-6
    )


def test_covariance_is_numerically_stable_with_large_mean(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    vectors = np.random.default_rng(1).integers(0, 64, (200, 3)) / 1024
    df = spark.createDataFrame(
        [(v,) for v in (vectors + [1e6, 0, -1e6]).tolist()], ["features"]
    )
    entries = sorted(covariance(df.repartition(5), "features", 3).collect())
    expected = np.cov(vectors.T, bias=True).ravel()
    np.testing.assert_allclose(
        [entry.covariance for entry in entries], expected, atol=1e-11
    )


def test_feature_model_transforms_unseen_data(spark):
    train_df = spark.createDataFrame([([0.0, 5.0],), ([4.0, 5.0],)], "v array<double>")
    model = FeatureModel.fit(train_df, "v", 2)
    unseen_df = spark.createDataFrame([([3.0, 8.0],), ([1.0],)], "v array<double>")
    assert model.centre(unseen_df).collect() == [([1.0, 3.0],)]
    assert model.reduce(unseen_df, 1).collect() == [([3.0, 8.0], [3.0], 9.0)]


@pytest.mark.parametrize(
    "job",
    [
        components.event_word_scores,
        components.event_variance_explained,
        components.event_correlation_map,
        components.feature_components,
        components.embedding_reduction,
    ],
    ids=lambda job: job.__name__,
)
def test_returns_no_rows_without_valid_input(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, feature_rows=[(1, [1.0])])).collect() == []
