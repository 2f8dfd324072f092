"""Newspaper study pipeline: computes topics, the event map and divergences from two raw files.

The study uses a custom divergence formula: P is normalized by vocabulary size, and P and Q are
tokenized slightly differently. Its scores can be negative and are only comparable with each
other. For a true Kullback-Leibler divergence, see ``operators.divergence``.
"""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, when

from corpuslens.functions.dates import EVENT_DATE_PATTERN
from corpuslens.functions.text import Tokenizer
from corpuslens.operators.counts import filter_by_sources, piece_counts, word_counts
from corpuslens.operators.divergence import Normalize, divergence, word_distribution
from corpuslens.operators.events import (
    WINDOW_DAYS,
    column_name,
    event_calendar,
    event_map_counts,
)
from corpuslens.operators.joins import reindex_by_key
from corpuslens.operators.pca.words import WordPca
from corpuslens.operators.ranking import top_words
from corpuslens.operators.topics.fit import fit_topics
from corpuslens.operators.topics.settings import STUDY_SETTINGS, TopicSettings
from corpuslens.sources.event_list import read_event_list
from corpuslens.sources.export import load_export
from corpuslens.sources.reports import write_report
from corpuslens.sources.tables import empty_table
from corpuslens.workspace import checkpoint, shared_folder

_EVENT_WEEK_KEYS = ["source", "event"]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudySettings:
    """Analysis and input parsing settings for a study.

    Attributes:
        sources: The sources to analyze. The first two are also used for the pairwise divergence.
        topics: The topic model settings applied to each source.
        event_days: The window size in days before and after each event.
        event_date_pattern: The date format of the event list.
        quoted: Whether semicolons inside quoted fields of the article file are treated as data.
    """

    sources: Sequence[str]
    topics: TopicSettings = STUDY_SETTINGS
    event_days: int = WINDOW_DAYS
    event_date_pattern: str = EVENT_DATE_PATTERN
    quoted: bool = False

    def __post_init__(self) -> None:
        if len(self.sources) < 2:
            raise ValueError("The study compares sources, so it needs at least two")


def write_topic_summaries(
    articles: DataFrame,
    sources: Sequence[str],
    output: str,
    settings: TopicSettings = STUDY_SETTINGS,
) -> dict[str, DataFrame]:
    """Fit a topic model per source and write each topic's top words to ``topics_<source>``.

    Returns:
        Each source's summary, read back from storage. It is empty if the source has no words.
    """
    model = fit_topics(filter_by_sources(articles, sources), ["source"], settings).model
    summary = checkpoint(model.describe().orderBy("source", "topic_id", "position"))
    paths = {source: f"{output}/topics_{quote(source, safe='')}" for source in sources}
    return {
        source: write_report(filter_by_sources(summary, [source]), paths[source])
        for source in paths
    }


def event_map(counts: DataFrame) -> DataFrame:
    """Return labeled PCA loadings ``x``, ``y`` for each source and event in ``event_map_counts``."""
    loadings = WordPca.of_counts(counts, _EVENT_WEEK_KEYS).loadings()
    return loadings.select(*_EVENT_WEEK_KEYS, column_name().alias("name"), "x", "y")


def write_event_map(counts: DataFrame, output: str) -> DataFrame:
    """Write the event map to ``event_map`` and read it back."""
    return write_report(event_map(counts), f"{output}/event_map", _EVENT_WEEK_KEYS)


def write_event_top_words(counts: DataFrame, output: str) -> DataFrame:
    """Write the top words per source and event to ``event_top_words`` and read them back."""
    ranking = top_words(counts, _EVENT_WEEK_KEYS)
    return write_report(
        ranking, f"{output}/event_top_words", [*_EVENT_WEEK_KEYS, "position"]
    )


def corpus_divergence(
    articles: DataFrame, sources: Sequence[str] | None = None
) -> DataFrame:
    """Compute each source's ``dkl`` from the corpus, normalizing P by the corpus vocabulary size.

    Returns one row per source in ``sources``, with a null score if it has no words. If ``sources``
    is None, returns one row per source that has words.
    """
    if sources is not None:
        # Other sources only contribute to the corpus totals, so group them under a single null key.
        is_selected = col("source").isin(list(sources))
        articles = articles.withColumn("source", when(is_selected, col("source")))
    raw_counts = checkpoint(piece_counts(articles, ["source"]))
    p = word_distribution(
        _p_counts(raw_counts, ["source"]), ["source"], Normalize.CORPUS_VOCABULARY
    )
    scores = divergence(
        filter_by_sources(p), _q_distribution(raw_counts), ["source"]
    ).select("source", "dkl")
    return scores if sources is None else reindex_by_key(scores, "source", sources)


def pair_divergence(articles: DataFrame, source_p: str, source_q: str) -> DataFrame:
    """Return one row with one source's ``dkl`` from another, normalizing P by its vocabulary size."""
    raw_counts = checkpoint(
        piece_counts(filter_by_sources(articles, [source_p, source_q]), ["source"])
    )
    return _pair_score(raw_counts, source_p, source_q)


def study_pair(
    articles: DataFrame,
    sources: Sequence[str],
    output: str,
    settings: TopicSettings = STUDY_SETTINGS,
) -> DataFrame:
    """Write the topic summaries of two sources and return ``pair_divergence`` in both directions.

    ``topic_rows`` is the row count of ``source_p``'s summary. If a source has no words, a warning
    is logged, its summary is empty and the divergences are null.
    """
    if len(sources) != 2 or sources[0] == sources[1]:
        raise ValueError(f"Name two different sources, not {list(sources)}")
    summaries = write_topic_summaries(articles, sources, output, settings)
    raw_counts = checkpoint(
        piece_counts(filter_by_sources(articles, sources), ["source"])
    )
    results = []
    for source_p, source_q in (sources, reversed(sources)):
        if not (topic_row_count := summaries[source_p].count()):
            _log.warning("The source %r has no words", source_p)
        score = _pair_score(raw_counts, source_p, source_q)
        results.append(
            score.withColumn("topic_rows", lit(topic_row_count).cast("long"))
        )
    return results[0].unionByName(results[1])


def divergence_from_source(articles: DataFrame, source_q: str) -> DataFrame:
    """Compute ``pair_divergence`` against ``source_q`` for every source that has words."""
    raw_counts = checkpoint(piece_counts(filter_by_sources(articles), ["source"]))
    p = word_distribution(
        _p_counts(raw_counts, ["source"]), ["source"], Normalize.VOCABULARY
    )
    scores = divergence(
        p, _q_distribution(filter_by_sources(raw_counts, [source_q])), ["source"]
    )
    source_cols = [col("source").alias("source_p"), lit(source_q).alias("source_q")]
    return scores.select(*source_cols, "shared_words", "dkl")


def run_study(
    spark: SparkSession,
    article_file: str,
    event_file: str,
    output: str,
    settings: StudySettings,
) -> DataFrame:
    """Load both files once, run the three analyses concurrently and write their results.

    Each result overwrites a fixed path under ``output``. ``summary`` is truncated first and
    written last, so it is non-empty only when all outputs are complete.

    Returns:
        The summary, with one row per ``item``: a ``row_count`` for each report and a ``dkl``
        for each divergence.
    """
    # Fail fast on a missing checkpoint directory or invalid event header, before overwriting output.
    shared_folder(spark)
    event_list = read_event_list(spark, event_file, settings.event_date_pattern)
    calendar = event_calendar(event_list.events, settings.event_days)
    summary = empty_table(spark, "item string, row_count long, dkl double")
    write_report(summary, f"{output}/summary")
    write_report(event_list.unusable, f"{output}/unusable_events")
    articles = load_export(
        spark, article_file, f"{output}/articles", settings.quoted
    ).articles

    analyses = [
        lambda: _study_topics(articles, output, settings),
        lambda: _study_events(articles, calendar, output),
        lambda: _study_divergences(articles, settings.sources),
    ]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(analysis))
            for analysis in analyses
        ]
    for item in chain.from_iterable(future.result() for future in futures):
        summary = summary.unionByName(item, allowMissingColumns=True)
    return write_report(checkpoint(summary), f"{output}/summary", ["item"])


def _study_topics(
    articles: DataFrame, output: str, settings: StudySettings
) -> list[DataFrame]:
    summaries = write_topic_summaries(
        articles, settings.sources, output, settings.topics
    )
    return [
        _report_row_count(f"topics_{source}", summary)
        for source, summary in summaries.items()
    ]


def _study_events(
    articles: DataFrame, calendar: DataFrame, output: str
) -> list[DataFrame]:
    counts = checkpoint(event_map_counts(articles, calendar))
    return [
        _report_row_count("event_map", write_event_map(counts, output)),
        _report_row_count("event_top_words", write_event_top_words(counts, output)),
    ]


def _study_divergences(articles: DataFrame, sources: Sequence[str]) -> list[DataFrame]:
    item = concat(lit("corpus_"), "source").alias("item")
    corpus_scores = corpus_divergence(articles, sources).select(item, "dkl")
    pair_score = pair_divergence(articles, *sources[:2]).select(
        lit("pair").alias("item"), "dkl"
    )
    return [checkpoint(corpus_scores.unionByName(pair_score))]


def _pair_score(raw_counts: DataFrame, source_p: str, source_q: str) -> DataFrame:
    p = word_distribution(
        _p_counts(filter_by_sources(raw_counts, [source_p])), (), Normalize.VOCABULARY
    )
    score = divergence(p, _q_distribution(filter_by_sources(raw_counts, [source_q])))
    source_cols = [lit(source_p).alias("source_p"), lit(source_q).alias("source_q")]
    return score.select(*source_cols, "shared_words", "dkl")


def _p_counts(raw_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return word_counts(raw_counts, by, Tokenizer.LATE_STRIP, weight="copies")


def _q_distribution(raw_counts: DataFrame) -> DataFrame:
    return word_distribution(
        word_counts(raw_counts, (), Tokenizer.SPACE, weight="copies")
    )


def _report_row_count(item: str, report: DataFrame) -> DataFrame:
    return report.agg(lit(item).alias("item"), count("*").alias("row_count"))
