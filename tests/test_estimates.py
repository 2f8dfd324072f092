"""Test that sketch and resampling estimates stay within their error bounds."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import stdev

import numpy as np
import pytest

from corpuslens.operators import resampling, sketches
from corpuslens.plans import estimates
from tests import brute_force
from tests.brute_force import words
from tests.comparing import assert_same_rows
from tests.corpus import read_rows, generate_topic_text, write_tables


@pytest.fixture(scope="module", params=["odd_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def articles(data_dir):
    return read_rows(data_dir, "articles")


@pytest.fixture(scope="module")
def counts(articles):
    return brute_force.source_counts(
        row for row in articles if row["source"] is not None
    )


def test_vocabulary_sizes(spark, data_dir, articles):
    def group_keys(row):
        yield "corpus", None, None
        if row["source"] is not None:
            yield "source", row["source"], None
            if day := brute_force.parse_article_date(row["pub_date"]):
                yield "month", row["source"], day.replace(day=1)

    exact = brute_force.counts_by(
        (g, words(row["text"])) for row in articles for g in group_keys(row)
    )
    actual = estimates.approx_vocabulary_sizes(spark, data_dir).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        (*g, n.total()) for g, n in exact.items()
    )
    for row in actual:
        assert row.distinct_words == pytest.approx(len(exact[row[:3]]), rel=0.05)


def test_frequent_words(spark, data_dir, counts):
    actual = estimates.approx_frequent_words(spark, data_dir).collect()
    totals = {source: word_counts.total() for source, word_counts in counts.items()}
    required = {
        (s, w) for s in counts for w, n in counts[s].items() if n >= 0.002 * totals[s]
    }
    assert required <= {row[:2] for row in actual}
    for source, word, tokens, count in actual:
        assert tokens == totals[source] and counts[source][word] >= 0.001 * tokens
        assert abs(count - counts[source][word]) <= 0.001 * tokens


def test_shared_words(spark, data_dir, counts):
    actual = sorted(estimates.approx_shared_words(spark, data_dir).collect())
    assert [row[:2] for row in actual] == list(combinations(sorted(counts), 2))
    for a, b, intersection, union in actual:
        exact_union = len(counts[a].keys() | counts[b].keys())
        expected = (len(counts[a].keys() & counts[b].keys()), exact_union)
        assert 0 <= intersection <= union
        assert (intersection, union) == pytest.approx(expected, abs=0.05 * exact_union)


def test_corpus_divergence(spark, data_dir, articles, counts):
    actual = estimates.approx_corpus_divergence(spark, data_dir).collect()
    assert {row.source: row.tokens for row in actual} == {
        s: n.total() for s, n in counts.items()
    }
    exact = brute_force.corpus_divergences(articles)
    assert {row.source: row.dkl for row in actual} == pytest.approx(exact, abs=0.03)


def test_bootstrap_matches_reference_resampling(spark, odd_dir):
    rows = read_rows(odd_dir, "articles")
    rng = np.random.default_rng(0)
    replicates = defaultdict(list)
    for _ in range(1500):
        sample = [
            row for row, n in zip(rows, rng.poisson(1, len(rows))) for _ in range(n)
        ]
        for source, dkl in brute_force.corpus_divergences(sample).items():
            replicates[source].append(dkl)
    actual = estimates.divergence_bootstrap(spark, odd_dir).collect()
    exact = brute_force.corpus_divergences(rows)
    assert {row.source: row.dkl for row in actual} == pytest.approx(exact)
    std_errors = {source: stdev(values) for source, values in replicates.items()}
    assert {row.source: row.std_error for row in actual} == pytest.approx(
        std_errors, rel=0.25
    )


def test_permutation_p_values_match_exact_enumeration(spark, tmp_path, either_limits):
    rng = random.Random(3)
    topics_by_source = {
        "changed": ([0] * 6, [1] * 6),
        "steady": ([2] * 7, [2] * 4),
        "mixed": ([0, 0, 1, 2], [1, 1, 0]),
        "pair": ([3], [4]),
    }
    texts = {
        source: [
            [generate_topic_text(rng, t, rng.randrange(5, 40)) for t in phase]
            for phase in phases
        ]
        for source, phases in topics_by_source.items()
    }
    texts["copies"] = [["same words"] * 3, ["same words"] * 2]
    records = [
        (day, None, text, source)
        for source, phases in texts.items()
        for day, phase in zip(["03.01.2024", "17.01.2024"], phases)
        for text in phase
    ]
    records += [
        ("11.01.2024", None, *pair) for pair in product(("x", None), (None, "late"))
    ]
    records += [
        ("10.01.2024", None, "on the day", "pair"),
        ("11.01.2024", None, '"', "pair"),
    ]
    events = [("e", "2024-01-10"), ("e", "2024-01-10"), (None, "2024-01-10")]
    articles = [(article_id, *record) for article_id, record in enumerate(records)]
    data_dir = write_tables(tmp_path, articles=articles, news_events=events)

    result_df = estimates.event_shift_significance(spark, data_dir)
    actual = {row.source: row for row in result_df.collect()}
    assert actual.keys() == texts.keys()
    for source, (before, after) in texts.items():
        pooled_counts = Counter(" ".join(before + after).split())
        after_samples = [after, *combinations(before + after, len(after))]
        after_counts = [Counter(" ".join(sample).split()) for sample in after_samples]
        observed, *scores = (
            brute_force.divergence(c, pooled_counts) for c in after_counts
        )
        exact_p = np.mean(np.array(scores) >= observed - 1e-9)
        row = actual[source]
        assert (row.articles_before, row.articles_after) == (len(before), len(after))
        assert row.dkl == pytest.approx(observed, abs=1e-12)
        assert (
            0
            < row.p_value
            == pytest.approx(exact_p, abs=0.02 if exact_p < 0.01 else 0.1)
        )


def test_bootstrap_is_independent_of_arrow_batch_size(spark, odd_dir, configure):
    expected = estimates.divergence_bootstrap(spark, odd_dir).toArrow()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    assert_same_rows(estimates.divergence_bootstrap(spark, odd_dir).toArrow(), expected)


def test_stripe_quotas_follow_hypergeometric_distribution():
    sizes = np.array([50, 50, 20])
    quotas = resampling.sample_stripe_quotas(
        sizes, 30, 20_000, np.random.default_rng(0)
    )
    share = sizes / sizes.sum()
    assert (quotas.sum(axis=1) == 30).all() and (
        (0 <= quotas) & (quotas <= sizes)
    ).all()
    assert quotas.mean(axis=0) == pytest.approx(30 * share, rel=0.02)
    assert quotas.var(axis=0) == pytest.approx(
        30 * share * (1 - share) * 90 / 119, rel=0.05
    )


def test_bootstrap_handles_large_counts_without_overflow(spark):
    texts = [
        ("A", "often " * 70_000 + "rare"),
        ("A", "often other " * 200),
        ("B", "other rare"),
    ]
    rows = [
        {"article_id": n, "source": s, "text": text}
        for n, (s, text) in enumerate(texts)
    ]
    result_df = resampling.bootstrap_divergence(spark.createDataFrame(rows)).select(
        "source", "dkl"
    )
    assert dict(result_df.collect()) == pytest.approx(
        brute_force.corpus_divergences(rows)
    )


def test_estimate_is_unbiased_when_source_far_exceeds_sample_size(spark):
    short, long = "a b", "c " * 18
    rows = [
        {"source": "A", "text": long if n % 10 == 0 else short} for n in range(20_000)
    ]
    rows += [{"source": "B", "text": "c " * 60_000}]
    articles = spark.createDataFrame(
        [{"article_id": n, **row} for n, row in enumerate(rows)]
    )
    result_df = sketches.estimate_corpus_divergence(articles, probes=4000).select(
        "source", "dkl"
    )
    assert dict(result_df.collect()) == pytest.approx(
        brute_force.corpus_divergences(rows), abs=0.03
    )
