"""Test license detection on license names, reworded notices and near misses."""

import re

from corpuslens.llm import jobs
from corpuslens.llm.license_templates import NOTICES, TEMPLATES
from corpuslens.llm.licenses import scan_licenses
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    read_table,
    table,
    with_conflicting_columns,
)

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MIT_NOTICE = NOTICES[0].text


def reference_scan(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(matches)


def run_license_scan(spark, texts):
    return [
        row.licenses
        for row in collect_sorted_by_id(
            scan_licenses(create_documents_df(spark, texts))
        )
    ]


def test_job_matches_reference(spark, odd_corpus):
    rows = collect_sorted_by_id(jobs.license_scan(spark, odd_corpus))
    assert any(row.n_base for row in rows) and any(
        row.labels != row.base_labels for row in rows
    )
    for row, doc in zip(rows, read_table(odd_corpus, "documents"), strict=True):
        word_count, matches = reference_scan(doc["text"])
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert row[1:6] == (
            word_count,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and row.score == bool(row.labels)


def test_finds_every_occurrence_of_base_phrases(spark):
    texts = [
        "MIT license mit-LICENSE\nMit_License, apache\tlicense",
        "general public general public license public license",
        "mit licenses, submit license, mit élicense, MİT license, general x public license",
        "GNU Lesser General Public License",
        "mit license " * 20_000,
    ]
    for text, matches in zip(texts, run_license_scan(spark, texts)):
        assert [(m.start, m.label) for m in matches if m.is_base] == reference_scan(
            text
        )[1]


def test_finds_every_occurrence_of_repeated_license_name(spark):
    (matches,) = run_license_scan(spark, ["CC BY-NC-SA. " * 10_000])
    assert [(m.start, m.label) for m in matches] == [
        (4 * n, "cc-by-nc-sa") for n in range(10_000)
    ]


def test_distinguishes_similar_templates(spark):
    texts = [
        f"{generate_text(1, 30)} {template.text} {generate_text(2, 30)}"
        for template in TEMPLATES
    ]
    for template, matches in zip(TEMPLATES, run_license_scan(spark, texts)):
        actual = [
            (m.start, m.label, m.similarity)
            for m in matches
            if m.is_base == template.is_base
        ]
        assert actual == [(30, template.label, 1.0)]


def test_merges_adjacent_diagonals_into_one_span(spark):
    # Insert a word after every ninth word so that no single diagonal meets the vote threshold.
    words = MIT_NOTICE.split()
    padded = " ".join(word + " so" * (pos % 9 == 8) for pos, word in enumerate(words))
    trimmed = " ".join(words[:20] + words[24:])
    padded_matches, trimmed_matches, repeated_matches = run_license_scan(
        spark,
        [f"{generate_text(1, 10)} {padded} end", trimmed, f"{MIT_NOTICE} {MIT_NOTICE}"],
    )
    assert [(m.start, m.label) for m in padded_matches] == [(10, "mit")]
    assert [(m.start, m.end) for m in trimmed_matches] == [
        (0, reference_scan(trimmed)[0])
    ]
    assert (
        0.9 < padded_matches[0].similarity < 1
        and 0.9 < trimmed_matches[0].similarity < 1
    )
    assert [m.similarity for m in repeated_matches] == [1.0, 1.0]


def test_votes_alone_do_not_produce_a_match(spark):
    partial_notice = " ".join(MIT_NOTICE.split()[:30])
    assert run_license_scan(
        spark,
        [
            f"{partial_notice} {generate_text(1, 60)}",
            " ".join(reversed(MIT_NOTICE.split())),
        ],
    ) == [[], []]


def test_handles_edge_case_rows_and_conflicting_columns(spark, either_limits):
    rows = [(1, MIT_NOTICE), (1, MIT_NOTICE), (2, None), (3, ""), (None, "MIT License")]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "licenses", "spans"
    )
    actual = collect_sorted_by_id(scan_licenses(docs))
    assert [[m.label for m in row.licenses] for row in actual] == [
        ["mit"],
        ["mit"],
        [],
        [],
        ["mit"],
    ]
    assert_conflicting_columns_preserved(actual)
