"""Test quality counts against a Python reference, and the risk bound of calibrated thresholds."""

import re
from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pandas as pd
import pytest

from corpuslens.llm import jobs
from corpuslens.llm.quality import binomial_cdf, calibrate, choose_margin, with_counts
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    generate_text,
    read_table,
    table,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_counts_match_reference(spark, odd_corpus):
    rows = collect_sorted_by_id(jobs.quality_verdicts(spark, odd_corpus))
    expected = [
        reference_counts(doc["text"] or "")
        for doc in read_table(odd_corpus, "documents")
    ]
    assert [row[1:7] for row in rows] == expected
    assert not any(row.kept for row in rows if row.base_failed)


def test_rules_reject_low_quality_and_keep_high_quality_documents(
    spark, larger_sample_dir
):
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_table(larger_sample_dir, "labels")
    }
    rows = (
        jobs.quality_verdicts(spark, larger_sample_dir)
        .where("not base_failed")
        .collect()
    )
    kept_by_label = [
        [row.kept for row in rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    ]
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.05


@pytest.mark.parametrize(
    "successes, trials", [(0, 0), (0, 59), (3, 200), (40, 900), (60, 60)]
)
def test_binomial_cdf_matches_exact_sum(successes, trials):
    p = Fraction(1, 20)
    terms = (
        comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(
        float(sum(terms)), rel=1e-9
    )


def test_binomial_cdf_handles_a_billion_trials():
    assert binomial_cdf(50_000_000, 10**9, 0.05) == pytest.approx(0.5, abs=1e-3)


def test_chosen_margin_rarely_exceeds_max_false_rejection_rate():
    """Bad texts outnumber and resemble good ones, so the strictest certified margin is selected."""
    rng = np.random.default_rng(0)
    required_margins = np.arange(1, 66) * 0.25
    probabilities = 0.9 ** np.arange(65) / np.sum(0.9 ** np.arange(65))
    rejection_rates = []
    for _ in range(100):
        good = pd.DataFrame(
            {"is_good": True, "count": rng.multinomial(400, probabilities)}
        )
        bad = pd.DataFrame({"is_good": False, "count": np.full(65, 1000)})
        histogram = pd.concat(
            [pdf.assign(stratum="s", needs=required_margins) for pdf in (good, bad)]
        )
        (margin,) = choose_margin(histogram, max_share=0.1, level=0.1)["margin"]
        rejection_rates.append(probabilities[required_margins > margin].sum())
    assert (
        np.mean(np.array(rejection_rates) > 0.1) <= 0.1
        and np.mean(rejection_rates) > 0.06
    )


def test_calibrates_thresholds_per_stratum(spark, either_limits):
    def make_text(seed, has_symbols):
        return generate_text(seed, 60).replace(" ", " # " if has_symbols else " ")

    # Symbols indicate low quality in the prose and null strata, but are normal in code.
    cases = [("prose", False, 1), ("code", True, 1), (None, False, 1)] * 150
    cases += [
        ("prose", True, 0),
        (None, True, 0),
        ("rare", True, 0),
        ("rare", False, 1),
    ] * 20
    rows = [
        (n, make_text(n, has_symbols), lang)
        for n, (lang, has_symbols, _) in enumerate(cases)
    ]
    rows += [rows[0], (None, None, "prose")]
    labels = [(n, case[2]) for n, case in enumerate(cases)] + [
        (0, 1),
        (None, 1),
        (1, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, lang string"), "kept"
    )
    counts_df = with_counts(docs)
    rules = calibrate(counts_df, table(spark, labels, "doc_id long, quality int"))

    certified_rules = rules.table.rows.collect()
    assert len(certified_rules) == 3 and all(
        row.p_value <= 0.05 / 4 for row in certified_rules
    )
    actual = collect_sorted_by_id(rules.apply(counts_df))
    expected = (
        [True] + [bool(label) or lang == "rare" for lang, _, label in cases] + [False]
    )
    assert [row.kept for row in actual] == expected
    assert "symbols" in actual[451].failed_rules
    assert_conflicting_columns_preserved(actual)
