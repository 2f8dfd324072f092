"""Tests for tokenizers, date parsing and vector functions."""

import random
import sys
from collections import Counter
from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from corpuslens.functions import vectors
from corpuslens.functions.dates import ARTICLE_DATE_PATTERN, parse_date
from corpuslens.functions.text import Tokenizer, has_words, token_count, words
from corpuslens.operators.counts import piece_counts, term_counts, word_counts
from tests import brute_force
from tests.corpus import EDGE_CASE_DATES, EDGE_CASE_TEXTS

REFERENCE_TOKENIZERS = {
    Tokenizer.WHITESPACE: brute_force.words,
    Tokenizer.LATE_STRIP: lambda text: [
        token.replace('"', "") for token in (text or "").split()
    ],
    Tokenizer.SPACE: brute_force.space_words,
}

_rng = random.Random(3)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("".join(_rng.choices('ab"  \t\n ż', k=n % 14)) for n in range(400)),
]


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("tokenizer", Tokenizer)
def test_tokenizers_match_python_reference(spark, tokenizer):
    actual = evaluate_expression(spark, words("value", tokenizer), TEXTS)
    assert [tokens or [] for tokens in actual] == [
        REFERENCE_TOKENIZERS[tokenizer](text) for text in TEXTS
    ]


def test_delimiters_match_unicode_whitespace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    text = "x".join(characters)
    assert evaluate_expression(spark, words("value"), [text]) == [
        brute_force.words(text)
    ]


def test_token_count_and_has_words_match_tokenizer(spark):
    lengths = [len(brute_force.words(text)) for text in TEXTS]
    assert evaluate_expression(spark, token_count("value"), TEXTS) == lengths
    assert evaluate_expression(spark, has_words("value"), TEXTS) == [
        length > 0 for length in lengths
    ]


@pytest.mark.parametrize("tokenizer", Tokenizer)
def test_preaggregated_word_counts_match_full_text_counts(spark, tokenizer):
    pieces_df = piece_counts(
        spark.createDataFrame([(text,) for text in TEXTS], "text string"), []
    )
    counts_df = word_counts(pieces_df, tokenizer=tokenizer, weight="copies")
    expected = Counter(
        word for text in TEXTS for word in REFERENCE_TOKENIZERS[tokenizer](text)
    )
    assert dict(counts_df.collect()) == expected


def test_term_counts_handle_very_long_text(spark):
    text = " ".join(f"w{n * n % 9973}" for n in range(200_000))
    counts = term_counts(spark.createDataFrame([(text,)], "text string"), []).collect()
    assert {row.word: row["count"] for row in counts} == Counter(text.split())
    assert {row.tokens for row in counts} == {200_000}


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parse_date_requires_valid_date_and_exact_pattern(spark, configure, policy):
    configure({"spark.sql.legacy.timeParserPolicy": policy})
    texts = [
        *EDGE_CASE_DATES,
        "29.02.2024",
        "29.02.2023",
        "10.10.1582",
        "01x01x2024",
        "00.01.2024",
    ]
    parsed = evaluate_expression(
        spark, parse_date("value", ARTICLE_DATE_PATTERN), texts
    )
    assert parsed == [brute_force.parse_article_date(text) for text in texts]


def test_parse_date_supports_custom_patterns(spark):
    assert evaluate_expression(
        spark, parse_date("value", "MM/dd/yyyy"), ["01/31/2024"]
    ) == [date(2024, 1, 31)]
    with pytest.raises(ValueError, match="once each"):
        parse_date("value", "dd.MM.yy")


def test_only_complete_finite_vectors_are_valid(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
    ]
    is_valid = vectors.is_finite_vector("value", 2)
    assert (
        evaluate_expression(spark, is_valid, [[1.0, -2.0], *invalid], "array<double>")
        == [True] + [False] * 8
    )


def test_densify_fills_missing_indices_with_zero(spark):
    dense = vectors.densify(col("value.indices"), col("value.values"), 5)
    sparse = [([0, 1, 4], [7, 8, 9]), ([2], [5])]
    actual = evaluate_expression(
        spark, dense, sparse, "struct<indices array<int>, values array<long>>"
    )
    assert actual == [[7, 8, 0, 0, 9], [0, 0, 5, 0, 0]]


def test_argmax_returns_first_index_on_tie(spark):
    max_index = vectors.argmax("value")
    assert evaluate_expression(
        spark, max_index, [[0.2, 0.4, 0.4]], "array<double>"
    ) == [1]
