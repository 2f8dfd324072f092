"""Every job that SQL can state returns what its SQL statement returns in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from corpuslens.plans import (
    components,
    components_sql,
    counts,
    counts_sql,
    divergence,
    divergence_sql,
    events,
    events_sql,
    loading,
    loading_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_same_rows, run_sql
from tests.corpus import write_tables

SQL_BY_JOB = {
    loading.load_articles: loading_sql.EXPORTED_ARTICLES,
    loading.load_quoted_articles: loading_sql.QUOTED_ARTICLES,
    loading.article_file_audit: loading_sql.LINE_FINDINGS,
    loading.load_event_calendar: loading_sql.EVENT_CALENDAR,
    loading.export_articles: loading_sql.ARCHIVED_ARTICLES,
    loading.merge_article_feed: loading_sql.MERGED_ARCHIVE,
    loading.refresh_word_counts: loading_sql.COUNTS_BEFORE_AND_AFTER,
    reports.event_top_words_report: reports_sql.EVENT_TOP_WORDS,
    reports.corpus_divergence_report: reports_sql.CORPUS_DIVERGENCES,
    reports.pair_divergence_report: reports_sql.PAIR_DIVERGENCE,
    reports.full_study: reports_sql.STUDY_SUMMARY,
    counts.studied_articles: counts_sql.STUDIED_ARTICLES,
    counts.article_tokens: counts_sql.ARTICLE_TOKENS,
    counts.article_numbers: counts_sql.ARTICLE_NUMBERS,
    counts.tokenizer_comparison: counts_sql.TOKENIZER_TOTALS,
    counts.corpus_totals: counts_sql.CORPUS_TOTALS,
    counts.corpus_word_counts: counts_sql.CORPUS_WORD_COUNTS,
    counts.source_word_counts: counts_sql.SOURCE_WORD_COUNTS,
    counts.corpus_word_distribution: counts_sql.CORPUS_DISTRIBUTION,
    counts.baseline_distribution: counts_sql.BASELINE_DISTRIBUTION,
    counts.source_word_distributions: counts_sql.SOURCE_DISTRIBUTIONS,
    counts.source_word_matrix: counts_sql.SOURCE_WORD_MATRIX,
    counts.article_term_counts: counts_sql.ARTICLE_TERM_COUNTS,
    counts.source_vocabularies: counts_sql.SOURCE_VOCABULARIES,
    counts.encoded_terms: counts_sql.ENCODED_TERMS,
    counts.word_reach: counts_sql.WORD_REACH,
    counts.article_vectors: counts_sql.ARTICLE_VECTORS,
    events.event_article_tags: events_sql.ARTICLE_TAGS,
    events.event_word_counts: events_sql.WORD_COUNTS,
    events.busiest_week_top_words: events_sql.BUSIEST_WEEK_TOP_WORDS,
    events.top_words_per_event: events_sql.TOP_WORDS,
    events.event_word_matrix: events_sql.WORD_MATRIX,
    events.event_coverage: events_sql.COVERAGE,
    events.event_word_shifts: events_sql.WORD_SHIFTS,
    events.event_new_words: events_sql.NEW_WORDS,
    events.event_phase_divergence: events_sql.PHASE_DIVERGENCE,
    events.event_source_divergence: events_sql.SOURCE_DIVERGENCE,
    events.wording_change_by_day: events_sql.CHANGE_BY_DAY,
    events.daily_word_counts: events_sql.DAILY_WORD_COUNTS,
    components.event_covariance: components_sql.EVENT_COVARIANCE,
    components.centred_features: components_sql.CENTRED_FEATURES,
    components.feature_covariance: components_sql.FEATURE_COVARIANCE,
    divergence.source_corpus_divergence: divergence_sql.CORPUS_DIVERGENCE,
    divergence.corpus_word_contributions: divergence_sql.CORPUS_WORD_CONTRIBUTIONS,
    divergence.distinctive_words: divergence_sql.DISTINCTIVE_WORDS,
    divergence.monthly_source_divergence: divergence_sql.MONTHLY_DIVERGENCE,
    divergence.language_source_divergence: divergence_sql.LANGUAGE_DIVERGENCE,
    divergence.article_source_divergence: divergence_sql.ARTICLE_DIVERGENCE,
    divergence.source_attribution: divergence_sql.CLOSEST_SOURCES,
    divergence.source_pair_divergence: divergence_sql.SHARED_WORD_DIVERGENCE,
    divergence.smoothed_pair_divergence: divergence_sql.SMOOTHED_DIVERGENCE,
    divergence.source_distance_matrix: divergence_sql.JENSEN_SHANNON,
    divergence.pair_word_contributions: divergence_sql.PAIR_WORD_CONTRIBUTIONS,
    divergence.aligned_pair_distributions: divergence_sql.ALIGNED_PAIR,
    divergence.study_corpus_divergences: divergence_sql.STUDY_CORPUS_DIVERGENCES,
    divergence.study_pair_divergences: divergence_sql.STUDY_PAIR_DIVERGENCES,
    streams.stream_load_articles: streams_sql.LOADED_ARTICLES,
    streams.stream_word_counts: streams_sql.LATEST_WORD_COUNTS,
    streams.stream_event_top_words: streams_sql.EVENT_TOP_WORDS,
    streams.stream_weekly_top_words: streams_sql.WEEKLY_TOP_WORDS,
    streams.stream_corpus_divergence: divergence_sql.CORPUS_DIVERGENCE,
    streams.stream_source_drift: streams_sql.DAILY_DRIFT,
}

# Between them, these jobs take every path that is kept for tables too large for the usual one.
LARGE_SCALE_JOBS = [
    loading.refresh_word_counts,
    counts.article_numbers,
    counts.source_word_distributions,
    counts.article_vectors,
    events.event_article_tags,
    events.event_word_matrix,
    events.event_coverage,
    components.event_covariance,
    divergence.article_source_divergence,
    divergence.source_attribution,
    divergence.source_pair_divergence,
    divergence.smoothed_pair_divergence,
    divergence.source_distance_matrix,
    streams.stream_event_top_words,
]

# These jobs promise rows, or compute figures up front, even when there is no article.
EMPTY_INPUT_JOBS = [
    loading.load_articles,
    loading.article_file_audit,
    loading.refresh_word_counts,
    reports.full_study,
    counts.corpus_totals,
    events.event_word_matrix,
    events.event_coverage,
    components.event_covariance,
    components.feature_covariance,
    divergence.source_attribution,
]

JOBS_BY_SETUP = {
    "generated_tables": SQL_BY_JOB,
    "odd_rows": SQL_BY_JOB,
    "tight_limits": LARGE_SCALE_JOBS,
    "empty_tables": EMPTY_INPUT_JOBS,
}


@pytest.fixture(scope="module")
def setups(
    spark, tight_spark, sample_dir, odd_dir, tmp_path_factory
) -> dict[str, tuple]:
    """The session and the data folder of each setup."""
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), event_lines=[(1, "id;data")]
    )
    return {
        "generated_tables": (spark, sample_dir),
        "odd_rows": (spark, odd_dir),
        "tight_limits": (tight_spark, odd_dir),
        "empty_tables": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def runs(request, setups):
    """The selected jobs, run a few at a time: on tiny tables, one alone leaves most cores idle."""

    def run(setup: str, job):
        return job(*setups[setup]).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        started = {}
        for case in selected:
            pool = (
                stream_pool
                if case["job"].__module__ == streams.__name__
                else batch_pool
            )
            started[case["setup"], case["job"]] = pool.submit(run, **case)
        yield started
        for pending in started.values():
            pending.cancel()


@pytest.mark.parametrize(
    "setup, job",
    [(setup, job) for setup, jobs in JOBS_BY_SETUP.items() for job in jobs],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_a_job_matches_its_statement(setups, runs, setup, job):
    _, data_dir = setups[setup]
    assert_same_rows(runs[setup, job].result(), run_sql(SQL_BY_JOB[job], data_dir))
