"""Edge cases checked against hand-computed results on minimal input tables."""

from datetime import date
from math import log

import pytest

from corpuslens.plans import counts, divergence, estimates, events
from tests.corpus import write_tables

BEFORE = "09.01.2024"
ON_THE_DAY = "10.01.2024"
AFTER = "11.01.2024"
VOTE_EVENT = ("vote", "2024-01-10")


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a helper that runs a job on (source, text[, date]) tuples and sorts its output."""

    def run_job(job, *articles, news_events=(VOTE_EVENT,), **tables):
        rows = [
            (article_id, day[0] if day else None, None, text, source)
            for article_id, (source, text, *day) in enumerate(articles)
        ]
        data_dir = write_tables(
            tmp_path, articles=rows, news_events=list(news_events), **tables
        )
        actual = sorted(
            map(tuple, job(spark, data_dir).collect()), key=lambda row: [*map(str, row)]
        )
        return [pytest.approx(row) for row in actual]

    return run_job


def test_smoothing_vocabulary_covers_only_non_null_sources(result_of):
    articles = ("A", "x x x"), ("B", "y"), ("C", "z"), (None, "w")
    actual = result_of(divergence.smoothed_pair_divergence, *articles)
    # Smoothed distributions: A = (4, 1, 1) / 6, B = (1, 2, 1) / 4, C = (1, 1, 2) / 4.
    assert actual[0] == ("A", "B", 4 / 6 * log(8 / 3) + log(1 / 3) / 6 + log(2 / 3) / 6)
    assert actual[3] == ("B", "C", log(2) / 4) and len(actual) == 6


def test_distances_range_from_zero_to_ln_2(result_of):
    articles = ("A", "x y"), ("B", "y y x x"), ("C", "z"), ("D", "x z")
    actual = result_of(divergence.source_distance_matrix, *articles)
    assert actual[:3] == [("A", "B", 0), ("A", "C", log(2)), ("A", "D", log(2) / 2)]


def test_attribution_breaks_ties_by_name_and_allows_source_without_word(
    result_of, either_limits
):
    labeled = ("B", "x y"), ("A", "x z"), ("C", "r" + " w" * 30)
    unlabeled = (
        (None, "x new"),
        (None, "y y z"),
        (None, "r"),
        (None, "new"),
        (None, None),
    )
    assert result_of(divergence.source_attribution, *labeled, *unlabeled) == [
        (3, 1, "A", log(7 / 2)),
        (4, 3, "B", log(7) - 2 / 3 * log(2)),
        (5, 1, "A", log(7)),
        (6, 0, None, None),
        (7, 0, None, None),
    ]


def test_word_shifts_break_ties_by_word_and_exclude_unchanged_words(result_of):
    articles = (
        ("A", "same b b c", BEFORE),
        ("A", "same a a c", AFTER),
        ("B", "one side", AFTER),
    )
    assert result_of(
        events.event_word_shifts, *articles, news_events=[VOTE_EVENT, VOTE_EVENT]
    ) == [
        ("A", "vote", 1, "a", 0, 4, 0.5),
        ("A", "vote", 2, "b", 4, 0, -0.5),
    ]


def test_duplicate_event_doubles_token_counts_but_not_divergence(result_of):
    articles = (
        ("A", "x x x", BEFORE),
        ("A", "no", ON_THE_DAY),
        ("A", "y", AFTER),
        ("B", "y", AFTER),
    )
    actual = result_of(
        events.event_phase_divergence, *articles, news_events=[VOTE_EVENT, VOTE_EVENT]
    )
    assert actual == [("A", "vote", 6, 2, log(4))]


def test_daily_change_excludes_current_day_and_requires_both_windows(result_of):
    articles = (
        ("A", "x", "03.01.2024"),
        (None, "own", ON_THE_DAY),
        ("B", "x y y", "17.01.2024"),
    )
    assert result_of(events.wording_change_by_day, *articles, ("A", "undated")) == [
        (date(2024, 1, 3), 0, 1, None),
        (date(2024, 1, 10), 1, 3, log(2 / 3) / 3 + 2 / 3 * log(4 / 3)),
        (date(2024, 1, 17), 1, 0, None),
    ]


def test_new_words_exclude_words_seen_before_event_date(result_of):
    earlier = (None, "old", "01.01.2020"), ("C", "today", ON_THE_DAY), ("C", "fresh")
    later = ("A", "old today fresh fresh", AFTER), (None, "fresh", "17.01.2024")
    assert result_of(
        events.event_new_words, *earlier, *later, news_events=[VOTE_EVENT, VOTE_EVENT]
    ) == [
        ("vote", date(2024, 1, 10), "fresh", 3, 1, date(2024, 1, 11)),
        ("vote", date(2024, 1, 10), "today", 1, 1, date(2024, 1, 10)),
    ]


def test_event_baseline_uses_same_week_and_includes_null_sources(result_of):
    articles = ("A", "x y", BEFORE), ("A", "x", AFTER), (None, "y y", AFTER)
    actual = result_of(events.event_source_divergence, *articles)
    assert actual == [("A", "vote_end", 1, log(3)), ("A", "vote_start", 2, 0)]


def test_coverage_zero_fills_gaps_and_counts_each_article_once(result_of):
    articles = (
        ("A", "x y", AFTER),
        ("A", None, AFTER),
        ("A", "z", "12.01.2024"),
        ("B", "undated"),
    )
    assert result_of(
        events.event_coverage, *articles, news_events=[VOTE_EVENT, VOTE_EVENT]
    ) == [
        ("A", "vote_end", 3, 2, 3),
        ("A", "vote_start", 0, 0, 0),
        ("B", "vote_end", 0, 0, 0),
        ("B", "vote_start", 0, 0, 0),
    ]


def test_previous_score_is_null_after_missing_month(result_of):
    articles = (
        ("A", "x", "31.12.2023"),
        ("A", "x", "01.01.2024"),
        ("A", "x", "01.03.2024"),
    )
    assert result_of(
        divergence.monthly_source_divergence, *articles, (None, "y", "01.12.2023")
    ) == [
        ("A", date(2023, 12, 1), 1, log(2), None),
        ("A", date(2024, 1, 1), 1, 0, log(2)),
        ("A", date(2024, 3, 1), 1, 0, None),
    ]


def test_divergence_is_computed_per_language(result_of):
    records = [
        ("x", "en", "A"),
        ("y y", "en", None),
        ("y", "de", "A"),
        ("x", None, "A"),
    ]
    documents = [(doc_id, *record) for doc_id, record in enumerate(records)]
    actual = result_of(divergence.language_source_divergence, documents=documents)
    assert actual == [("de", "A", 1, 0), ("en", "A", 1, log(3))]


def test_source_baseline_includes_scored_article(result_of):
    articles = ("A", "x"), ("A", "y y y"), ("B", "x z"), ("B", '""'), (None, "x")
    actual = result_of(divergence.article_source_divergence, *articles)
    assert actual == [(0, "A", 1, log(4)), (1, "A", 3, log(4 / 3)), (2, "B", 2, 0)]


def test_distinctive_words_break_ties_by_code_point_and_rank_underused_last(result_of):
    assert result_of(
        divergence.distinctive_words, ("A", "b the B"), (None, "the the the")
    ) == [
        ("A", 1, "B", 1, 1 / 3, 1 / 6, log(2) / 3),
        ("A", 2, "b", 1, 1 / 3, 1 / 6, log(2) / 3),
        ("A", 3, "the", 1, 1 / 3, 2 / 3, -log(2) / 3),
    ]


def test_corpus_total_deduplicates_shared_words_and_includes_null_sources(result_of):
    articles = ("A", "x y x"), ("B", "y"), ("C", None), (None, "z")
    assert result_of(counts.corpus_totals, *articles) == [
        (False, "A", 1, 3, 2),
        (False, "B", 1, 1, 1),
        (False, "C", 1, 0, 0),
        (True, None, 4, 5, 3),
    ]


def test_tokenizers_differ_on_lone_quotes_double_spaces_and_tabs(result_of):
    assert result_of(counts.tokenizer_comparison, ("A", 'a  " "a"\tb')) == [
        ("A", "space", 4, 2, 3),
        ("A", "whitespace", 3, 0, 2),
        ("A", "whitespace_late_strip", 4, 1, 3),
    ]


def test_shift_is_not_significant_with_one_article_per_phase(result_of):
    actual = result_of(
        estimates.event_shift_significance, ("A", "x", BEFORE), ("A", "y", AFTER)
    )
    assert actual == [("A", "vote", date(2024, 1, 10), 1, 1, log(2), 1.0)]
