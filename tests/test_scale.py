"""Tests for skew handling, partitioning and checkpointing, and the resulting query plans."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when

from corpuslens.limits import BROADCAST_BYTES, TASK_CELLS
from corpuslens.operators.counts import article_terms, term_counts
from corpuslens.operators.joins import lookup_join, with_totals
from corpuslens.operators.matrix import WordMatrix
from corpuslens.operators.ranking import assign_dense_ids
from corpuslens.operators.topics.blocks import ArticleBlocks
from corpuslens.operators.topics.fit import fit_topics
from corpuslens.operators.topics.settings import TopicSettings
from corpuslens.plans import counts, divergence, events
from corpuslens.session import default_setting
from corpuslens.sources.tables import resolve_raw_path, read_table, read_texts
from corpuslens.workspace import (
    LoopCheckpoint,
    PartitionedLoop,
    checkpoint,
    measure,
    new_folder,
    shared_folder,
)
from tests.corpus import write_table


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table of 6,000 rows: half have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 97 != 0, col("id") % 501)
    return spark.range(6000).withColumn("key", key)


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        *[(key, f"v{key}") for key in range(400)],
        (0, "again"),
        (None, "unmatched"),
    ]
    return spark.createDataFrame(rows, "key long, value string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(facts, table, either_limits, how):
    joined_df = lookup_join(facts, table, ["key"], how)
    expected_df = facts.join(table, "key", how)
    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_salted_join_spreads_hot_key_across_partitions(
    facts, table, tight_limits, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    joined_df = lookup_join(facts, table, ["key"], "left_semi").select(
        "key", spark_partition_id()
    )
    assert len({partition for key, partition in joined_df.collect() if key == 0}) > 2


def test_broadcast_decision_uses_measured_size(spark, facts, configure):
    configure({BROADCAST_BYTES.key: 10_000, "spark.sql.autoBroadcastJoinThreshold": -1})

    def get_join_plan(text_bytes: int) -> str:
        lookup_df = spark.range(1).toDF("key").withColumn("text", lit("x" * text_bytes))
        return get_executed_plan(lookup_join(facts, lookup_df, ["key"]).select("id"))

    assert "SortMergeJoin" not in get_join_plan(100)
    assert "SortMergeJoin" in get_join_plan(20_000)


def test_measure_collects_row_count_and_metrics(spark):
    measured = measure(spark.range(10), largest=F.max("id"))
    assert (measured.count, measured.figures, measured.rows.count()) == (
        10,
        {"largest": 9},
        10,
    )


def test_measured_size_is_correct_after_rename_and_projection(spark):
    measured = measure(spark.range(10).withColumn("text", lit("x" * 100)))
    assert (
        measured.size_bytes
        == measured.renamed({"text": "body"}).size_bytes
        == 10 * (24 + 100)
    )
    assert measured.view(measured.rows.select("id")).size_bytes == 10 * 16


def test_single_row_group_is_repartitioned_regardless_of_split_count(
    spark, sample_dir, configure
):
    configure({"spark.sql.files.openCostInBytes": 1})
    assert read_table(spark, sample_dir, "articles").rdd.getNumPartitions() >= 4
    partition_ids_df = read_texts(spark, sample_dir, "articles").select(
        spark_partition_id()
    )
    assert partition_ids_df.distinct().count() == 4


def test_multi_file_table_is_not_shuffled(spark, sample_dir, tmp_path):
    articles_df = read_table(spark, sample_dir, "articles")
    articles_df.repartition(4).write.parquet(str(tmp_path / "articles.parquet"))
    assert "Exchange" not in get_executed_plan(
        read_texts(spark, str(tmp_path), "articles")
    )


def test_default_setting_reverts_on_exit_and_respects_session_config(spark, configure):
    key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    with default_setting(spark, key, "500"):
        assert spark.conf.get(key) == "500"
    assert spark.conf.get(key) == "128"
    configure({key: 7})
    with default_setting(spark, key, "500"):
        assert spark.conf.get(key) == "7"


def test_with_totals_adds_group_and_global_totals(facts):
    key_counts = Counter(row.key for row in facts.collect())
    totals_df = (
        with_totals(facts, ["key"], rows=count("*")).select("key", "rows").distinct()
    )
    assert dict(totals_df.collect()) == {
        key: n for key, n in key_counts.items() if key is not None
    }
    assert with_totals(facts, [], rows=count("*")).first().rows == 6000


@pytest.mark.parametrize("by", [[], ["odd"]])
def test_dense_ids_follow_sort_order(spark, either_limits, by):
    df = spark.range(1000).withColumn("odd", col("id") % 2).repartition(7)
    indexed_df = assign_dense_ids(df, "number", [desc("id")], by).rows.select(
        "id", "number"
    )
    assert dict(indexed_df.collect()) == {
        n: (999 - n) // (1 + len(by)) for n in range(1000)
    }


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_rdd = checkpoint(spark.range(3))._jdf.queryExecution().logical().rdd()
    assert checkpoint_dir in checkpointed_rdd.getCheckpointFile().get()
    assert checkpoint_dir in new_folder(spark, "report")


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


@pytest.mark.parametrize(
    "job",
    [
        counts.tokenizer_comparison,
        events.top_words_per_event,
        events.event_phase_divergence,
        divergence.source_corpus_divergence,
        divergence.monthly_source_divergence,
    ],
    ids=lambda job: job.__name__,
)
def test_count_jobs_avoid_python_udfs_and_cross_joins_and_prune_title(
    spark, sample_dir, job
):
    plan = get_executed_plan(job(spark, sample_dir))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop|title", plan)


def test_corpus_total_reuses_exchange(spark, sample_dir):
    assert "ReusedExchange" in get_executed_plan(
        divergence.source_corpus_divergence(spark, sample_dir)
    )


def test_ranking_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(events.top_words_per_event(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan) and "BroadcastHashJoin" in plan


def test_corpus_wide_model_uses_default_parallelism_without_join(
    spark, larger_sample_dir
):
    terms = article_terms(
        read_texts(spark, larger_sample_dir, "articles"), ["article_id"]
    )
    blocks = ArticleBlocks.assign(terms, [])
    assert blocks.count == spark.sparkContext.defaultParallelism
    assert "Join" not in get_executed_plan(blocks.articles.select("block"))


def test_topic_iteration_shuffles_only_messages(
    spark, sample_dir, configure, monkeypatch
):
    plans = []
    original_advance = PartitionedLoop.advance

    def spy_advance(loop, state):
        plans.append(state._jdf.queryExecution().executedPlan().toString())
        return original_advance(loop, state)

    monkeypatch.setattr(PartitionedLoop, "advance", spy_advance)
    configure({TASK_CELLS.key: 10_000})
    fit_topics(
        read_table(spark, sample_dir, "articles"), settings=TopicSettings(iterations=3)
    )
    assert [plan.count("Exchange") for plan in plans] == [0, 2, 2, 2]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_partitioned_loop_balances_partitions_and_deletes_previous_checkpoint(spark):
    loop = PartitionedLoop(spark, tasks=5)
    first_df = loop.advance(loop.enter(loop.deal(spark.range(10), "id")))
    checkpoint_uri = (
        first_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    second_df = loop.leave(loop.advance(first_df.select(spark_partition_id())))
    assert Counter(second_df.collect()) == {(partition,): 2 for partition in range(5)}
    assert not Path(urlparse(checkpoint_uri).path).exists()


def test_source_filter_is_pushed_down(spark, sample_dir):
    assert "PushedFilters: [In(source" in get_executed_plan(
        counts.studied_articles(spark, sample_dir)
    )


def test_term_counts_tokenizes_once_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        term_counts(read_table(spark, sample_dir, "articles"), ["article_id"])
    )
    assert "Exchange" not in plan and plan.count("split(") == 1


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the optimized plan of every checkpointed DataFrame."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return plans


def test_article_vectors_tokenizes_once(spark, sample_dir, stored_plans):
    checkpoint(counts.article_vectors(spark, sample_dir))
    assert "".join(stored_plans).count("split(") == 1


def test_attribution_does_not_group_by_article_source_pair(
    spark, sample_dir, stored_plans
):
    checkpoint(divergence.source_attribution(spark, sample_dir))
    grouping_keys = re.findall(
        r"Aggregate \[([^]]*article_id[^]]*)]", "".join(stored_plans)
    )
    assert grouping_keys and not any("," in key for key in grouping_keys)


def test_blocks_emit_no_partial_sums_for_columns_without_shared_words(
    spark, monkeypatch
):
    counts_df = spark.range(40).selectExpr(
        "string(id) AS word", "id AS group", "1 AS count"
    )
    matrix = WordMatrix.from_counts(counts_df, ["group"])
    df_class = type(counts_df)
    outputs = []
    original_map = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda *args: outputs.append(original_map(*args)) or outputs[-1],
    )
    sums_df = matrix.pair_sums(lambda left, right: [left.T @ right], ["products"])
    assert (outputs[-1].count(), sums_df.count()) == (40, 1600)


def test_raw_files_are_regenerated_only_when_lines_table_changes(spark, tmp_path):
    write_table(tmp_path, "event_lines", [(1, "id;data")], file="first")
    raw_path = resolve_raw_path(spark, str(tmp_path), "event_lines")
    assert resolve_raw_path(spark, str(tmp_path), "event_lines") == raw_path
    write_table(tmp_path, "event_lines", [(2, "vote;2024-01-10")], file="second")
    assert (
        spark.read.text(
            f"{resolve_raw_path(spark, str(tmp_path), 'event_lines')}/*"
        ).count()
        == 2
    )


def test_daily_counts_overwrite_stale_output_and_allow_partition_pruning(
    spark, odd_dir, tmp_path
):
    stale_dir = tmp_path / "daily_word_counts" / "pub_date=1999-01-01"
    unrelated_dir = tmp_path / "notes"
    stale_dir.mkdir(parents=True)
    unrelated_dir.mkdir()
    daily_df = events.daily_word_counts(spark, odd_dir, str(tmp_path))
    assert unrelated_dir.exists() and not stale_dir.exists()
    plan = get_executed_plan(
        daily_df.where("pub_date between '2024-01-08' and '2024-01-09'")
    )
    assert re.search(r"PartitionFilters: \[.*pub_date#\d+ >= 2024-01-08", plan)


def test_loop_checkpoint_keeps_only_latest_state(spark):
    loop_checkpoint = LoopCheckpoint()
    first_df = loop_checkpoint.advance(spark.range(3))
    previous_files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    second_df = loop_checkpoint.advance(first_df.withColumn("id", col("id") + 1))
    assert previous_files and not any(file.exists() for file in previous_files)
    assert sorted(second_df.collect()) == [(1,), (2,), (3,)]
