"""Test that per-task memory is bounded and that the limits do not change results."""

import gc
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    format_string,
    lit,
)

from corpuslens.limits import PART_CELLS, TASK_CELLS, TILE_COLUMNS
from corpuslens.operators.change import change_by_day
from corpuslens.operators.counts import article_terms, word_counts
from corpuslens.operators.draws import sums_per_draw
from corpuslens.operators.pca.words import WordPca
from corpuslens.operators.sparse import SparseRows
from corpuslens.operators.topics import fit
from corpuslens.operators.topics.blocks import ArticleBlocks
from corpuslens.operators.topics.em import PartCounts
from corpuslens.operators.topics.inference import infer_mixtures
from corpuslens.operators.topics.settings import (
    MIXTURE_SETTINGS,
    REPEATABLE_SETTINGS,
    TopicSettings,
)
from corpuslens.workspace import PartitionedLoop
from tests.comparing import assert_same_rows

_FAST_SETTINGS = TopicSettings(iterations=2)


@pytest.fixture
def articles(spark):
    """Generate 600 synthetic articles across 4 sources and 30 days, each with 4 of 26 words."""
    id_col = col("id")
    words = [
        concat(lit(f"w{mod}_"), (id_col % mod).cast("string")) for mod in (3, 5, 7, 11)
    ]
    return spark.range(600, numPartitions=1).select(
        id_col.alias("article_id"),
        (id_col % 4).cast("string").alias("source"),
        date_from_unix_date((id_col % 30).cast("int")).alias("pub_date"),
        concat_ws(" ", *words).alias("text"),
    )


def test_fit_deduplicates_word_lookups_across_articles(articles, monkeypatch):
    lookup_counts, encode_terms = [], fit.encode_terms

    def spy_encode_terms(terms, *args):
        lookup_counts.append(terms.count())
        return encode_terms(terms, *args)

    monkeypatch.setattr(fit, "encode_terms", spy_encode_terms)
    words = fit.fit_topics(articles, settings=_FAST_SETTINGS).model.words.collect()
    assert lookup_counts == [26]
    assert sum(sum(row.topic_counts) for row in words) == pytest.approx(2400)


def test_long_fit_uses_fewer_blocks_of_bounded_size(articles, configure):
    configure({TASK_CELLS.key: 50})
    terms = article_terms(articles, ["source", "article_id"])
    block_counts = [
        ArticleBlocks.assign(terms, ["source"], length).count
        for length in (8, 100, 9999)
    ]
    assert block_counts == [48, 8, 8]


@pytest.mark.parametrize(
    "settings, wanted",
    [
        (MIXTURE_SETTINGS, 12),
        (REPEATABLE_SETTINGS, 12),
        (TopicSettings(topics=200), 48),
    ],
)
def test_blocks_are_sized_by_iterations_and_topics(
    articles, configure, monkeypatch, settings, wanted
):
    def abort_with_block_count(blocks):
        raise InterruptedError(f"{blocks.count} blocks")

    configure({TASK_CELLS.key: 50})
    monkeypatch.setattr(fit, "pack_parts", abort_with_block_count)
    with pytest.raises(InterruptedError, match=f"^{wanted} blocks$"):
        fit.fit_topics(articles, settings=settings)


@pytest.mark.parametrize("task_cells", [1000, TASK_CELLS.default])
def test_block_partitioning_does_not_change_fit(articles, configure, task_cells):
    baseline = fit.fit_topics(articles, settings=_FAST_SETTINGS)
    configure({TASK_CELLS.key: task_cells, PART_CELLS.key: 200})
    partitioned = fit.fit_topics(articles, settings=_FAST_SETTINGS)
    assert_same_rows(partitioned.model.words.toArrow(), baseline.model.words.toArrow())
    assert_same_rows(partitioned.mixtures.toArrow(), baseline.mixtures.toArrow())
    terms = ArticleBlocks.assign(article_terms(articles, ["article_id"]), []).terms
    assert (
        max(row["count"] for row in terms.groupBy("block", "part").count().collect())
        < 400
    )


def settings_with_partition_limit(max_parts):
    """Return fast settings that raise if a worker reads `sweeps` with over `max_parts` parts loaded."""

    class MemoryGuardSettings(TopicSettings):
        def __getattribute__(self, name):
            if name == "sweeps":
                live_parts = sum(type(obj) is PartCounts for obj in gc.get_objects())
                if live_parts > max_parts:
                    raise MemoryError(f"{live_parts} parts at once")
            return super().__getattribute__(name)

    return MemoryGuardSettings(iterations=_FAST_SETTINGS.iterations)


def test_worker_limits_block_partitions_in_memory(articles, configure):
    baseline = fit.fit_topics(articles, ["source"], _FAST_SETTINGS)
    configure({TASK_CELLS.key: 300, PART_CELLS.key: 60})
    subset_df = articles.filter("source < '2'")
    partitioned = fit.fit_topics(
        subset_df, ["source"], settings_with_partition_limit(2)
    )
    assert_same_rows(
        partitioned.model.words.toArrow(),
        baseline.model.words.filter("source < '2'").toArrow(),
    )
    assert_same_rows(
        partitioned.mixtures.toArrow(),
        baseline.mixtures.filter("source < '2'").toArrow(),
    )


def test_sparse_multiplication_avoids_full_deserialization():
    rows, columns = np.divmod(np.arange(10**6), 1000)
    serialized = SparseRows.from_cells(rows, columns, np.ones_like(rows)).to_bytes()
    tracemalloc.start()
    product = SparseRows.from_bytes(serialized).times(np.ones((1000, 2), np.uint8))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (product == 1000).all() and peak < len(serialized) / 2


def test_block_partitioning_does_not_change_fit_with_prior(articles, configure):
    prior = fit.fit_topics(
        articles.filter("article_id < 4"), settings=_FAST_SETTINGS
    ).model
    expected = fit.fit_with_prior(articles, prior).words.toArrow()
    configure({PART_CELLS.key: 200})
    assert_same_rows(fit.fit_with_prior(articles, prior).words.toArrow(), expected)


def test_block_partitioning_does_not_change_multi_model_fit(articles, configure):
    single_model_df = fit.fit_topics(articles, settings=_FAST_SETTINGS).model.words
    configure({TASK_CELLS.key: 1000, PART_CELLS.key: 200})
    multi_model_df = fit.fit_topic_counts(articles, [4, 8], _FAST_SETTINGS).words
    assert_same_rows(
        multi_model_df.filter("k = 8").drop("k").toArrow(), single_model_df.toArrow()
    )


@pytest.mark.parametrize("has_prior", [False, True])
def test_block_message_payload_size_is_bounded(
    articles, configure, monkeypatch, has_prior
):
    def fit_topic_words():
        if has_prior:
            return fit.fit_with_prior(large_vocab_df, prior).words.toArrow()
        return fit.fit_topic_counts(
            large_vocab_df, [4, 8], _FAST_SETTINGS
        ).words.toArrow()

    def spy_advance(loop, state):
        state_df = advance(loop, state)
        if "last_sent" in state_df.columns:
            for local_payload, sent in state_df.select(
                "last_own", "last_sent"
            ).collect():
                payload_sizes.append(
                    len(local_payload)
                    + sum(len(message.amounts) for message in sent or ())
                )
        return state_df

    rare_words = format_string("once%d twice%d", "article_id", col("article_id") % 300)
    large_vocab_df = articles.withColumn("text", concat_ws(" ", "text", rare_words))
    prior = (
        has_prior
        and fit.fit_topics(
            large_vocab_df.filter("article_id < 99"), settings=_FAST_SETTINGS
        ).model
    )
    expected = fit_topic_words()
    payload_sizes = []
    advance = PartitionedLoop.advance
    configure({TASK_CELLS.key: 1000, PART_CELLS.key: 200})
    monkeypatch.setattr(PartitionedLoop, "advance", spy_advance)
    assert_same_rows(fit_topic_words(), expected)
    assert max(payload_sizes) < 8000


def test_small_word_matrix_blocks_do_not_change_pca_results(articles, configure):
    counts_df = word_counts(articles.filter("article_id < 97"), ["pub_date"])
    baseline = WordPca.of_counts(counts_df, ["pub_date"])
    covariance = baseline.covariance().toArrow()
    loadings = baseline.loadings().toArrow()
    configure({PART_CELLS.key: 40, TILE_COLUMNS.key: 20})
    partitioned = WordPca.of_counts(counts_df, ["pub_date"])
    assert partitioned.matrix.blocks.count > 4 and partitioned.height == 26
    assert_same_rows(partitioned.covariance().toArrow(), covariance)
    actual, expected = (
        table.sort_by("pub_date")
        for table in (partitioned.loadings().toArrow(), loadings)
    )
    np.testing.assert_allclose(
        [actual["x"], actual["y"]], [expected["x"], expected["y"]], atol=1e-8
    )


def test_partitioned_inference_does_not_split_articles(articles, configure):
    model = fit.fit_topics(
        articles.filter("article_id < 2"), settings=_FAST_SETTINGS
    ).model
    expected = infer_mixtures(model, articles).toArrow()
    configure({TASK_CELLS.key: 1000, PART_CELLS.key: 20})
    assert_same_rows(infer_mixtures(model, articles).toArrow(), expected)


def test_daily_change_sizes_partitions_for_window_expansion(articles, configure):
    expected = change_by_day(articles).toArrow()
    configure({TASK_CELLS.key: 500})
    result_df = change_by_day(articles)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(word#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert int(num_partitions) * 500 >= 14 * word_counts(articles, ["pub_date"]).count()
    assert_same_rows(result_df.toArrow(), expected)


def test_resampling_weights_are_computed_in_bounded_batches(articles, configure):
    def compute_weights(batch):
        if len(batch) > 150:
            raise MemoryError(f"{len(batch)} articles at once")
        return np.ones((len(batch), 99), np.uint8)

    configure({TASK_CELLS.key: 4000, PART_CELLS.key: 100})
    keyed_df = articles.withColumns({"scope": lit(0), "lot": col("article_id")})
    sums = sums_per_draw(
        keyed_df, compute_weights, 99, lot_bytes=8, resample_pool=True
    ).collect()
    assert len(sums) == 400 and {row.tokens for row in sums} == {600}
