"""Report jobs for the study, run on raw files stored as tables of lines in the data directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from corpuslens import study
from corpuslens.operators.events import event_calendar, event_map_counts
from corpuslens.plans.common import SOURCE_P, SOURCE_Q, STUDIED_SOURCES, output_folder
from corpuslens.sources.event_list import read_event_list
from corpuslens.sources.export import read_export
from corpuslens.sources.tables import resolve_raw_path, read_articles

# Default pair of sources to compare.
PAIRED_SOURCES = ("Mirzan Evening Mail", "Ilvane_24/7")


def source_topics_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sources: Sequence[str] = STUDIED_SOURCES,
) -> DataFrame:
    """Write a topic summary per source: the top 15 words by weight for each of its 8 topics.

    Each source has its own model, vocabulary and ``topics_<source>`` report. ``weight`` is the
    word's probability within the topic, and ``count_all`` is its total count in the source.
    """
    summaries = study.write_topic_summaries(
        _articles(spark, data_dir), sources, output_folder(spark, output)
    )
    return reduce(DataFrame.unionByName, summaries.values())


def event_map_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the event map, which places event weeks with similar word counts close together.

    The ``event_map`` report has one point per source and event week. ``x`` and ``y`` are the
    week's loadings on the first two principal components of the raw counts.
    """
    counts = _event_counts(spark, data_dir)
    return study.write_event_map(counts, output_folder(spark, output))


def event_top_words_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ten most frequent words for each point on the event map.

    The ``event_top_words`` report helps interpret the map by listing each point's words by
    ``position``, with their ``count``.
    """
    counts = _event_counts(spark, data_dir)
    return study.write_event_top_words(counts, output_folder(spark, output))


def corpus_divergence_report(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = STUDIED_SOURCES
) -> DataFrame:
    """Compute each given source's divergence from the full export, using the study's formula.

    Always returns one row per source; ``dkl`` is null for a source with no words.
    """
    return study.corpus_divergence(_articles(spark, data_dir), sources)


def pair_divergence_report(
    spark: SparkSession,
    data_dir: str,
    source_p: str = SOURCE_P,
    source_q: str = SOURCE_Q,
) -> DataFrame:
    """Compute the divergence of ``source_p`` from ``source_q``, using the study's formula.

    Returns one row. ``dkl`` covers only the ``shared_words`` and is null if there are none.
    """
    return study.pair_divergence(_articles(spark, data_dir), source_p, source_q)


def full_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sources: Sequence[str] = STUDIED_SOURCES,
) -> DataFrame:
    """Generate all five reports from a single load, and return row counts and divergences.

    See ``study.run_study`` for the returned summary and rerun behavior.
    """
    return study.run_study(
        spark,
        resolve_raw_path(spark, data_dir, "article_lines"),
        resolve_raw_path(spark, data_dir, "event_lines"),
        output_folder(spark, output),
        study.StudySettings(sources),
    )


def two_source_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sources: Sequence[str] = PAIRED_SOURCES,
) -> DataFrame:
    """Write topic reports for any two archived sources and compute their pairwise divergence.

    Uses the study's formula and returns one row per direction. ``topic_rows`` is the row count of
    the report for ``source_p``.
    """
    articles = read_articles(spark, data_dir)
    return study.study_pair(articles, sources, output_folder(spark, output))


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(
        spark, resolve_raw_path(spark, data_dir, "article_lines")
    ).articles


def _event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_event_list(
        spark, resolve_raw_path(spark, data_dir, "event_lines")
    ).events
    return event_map_counts(_articles(spark, data_dir), event_calendar(events))
