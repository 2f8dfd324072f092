"""Test that task failures and retries do not change results."""

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from corpuslens.limits import TASK_CELLS
from corpuslens.operators.resampling import bootstrap_divergence
from corpuslens.operators.topics.fit import fit_topics
from corpuslens.operators.topics.settings import STUDY_SETTINGS
from corpuslens.operators.vocabulary import build_vocabulary
from corpuslens.sources.tables import read_table
from corpuslens.workspace import measure
from tests.comparing import assert_same_rows


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.repartition(3).mapInArrow(yield_then_fail, df.schema)


def vocabularies(articles):
    return build_vocabulary(articles.dropna(subset="source"), ["source"])


def topic_words(articles):
    return fit_topics(
        articles, settings=replace(STUDY_SETTINGS, iterations=2)
    ).model.words


@pytest.mark.parametrize("operator", [vocabularies, topic_words, bootstrap_divergence])
def test_task_retries_do_not_change_results(spark, odd_dir, configure, operator):
    articles = read_table(spark, odd_dir, "articles")
    expected = operator(articles).toArrow()
    configure({TASK_CELLS.key: 640})
    assert_same_rows(operator(fail_first_attempt(articles)).toArrow(), expected)


def test_metrics_exclude_failed_attempts(spark):
    measured = measure(fail_first_attempt(spark.range(100)), total=F.sum("id"))
    assert (measured.count, measured.figures["total"], measured.rows.count()) == (
        100,
        4950,
        100,
    )
