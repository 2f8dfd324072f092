"""Text statistics used to compute the signals for the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from corpuslens.llm.batches import Tokens, make_text_udf

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
)

_SYMBOLS = r"[#*$%&|<>]"
_REPEAT_WORDS = 3


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNTS`` over the full text. All counts are 0 for null or blank text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``word_chars`` counts the
    code points in words, ``n_dup_lines`` the lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a word trigram that occurs more than once in the text.
    """
    return make_text_udf(_counts, ", ".join(f"{name} long" for name in COUNTS))(text)


def _counts(texts: pa.Array) -> pa.Array:
    words = Tokens.words(texts)
    lines = Tokens.of(pc.split_pattern(texts, "\n"))
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
    counts = {
        "n_words": words.per_text(),
        "word_chars": words.per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.per_text(
            pc.count_substring_regex(words.vocabulary, _SYMBOLS)
        ),
        "n_dup_lines": lines.per_text() - lines.distinct().per_text(),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.per_text(),
        "n_capital_words": words.per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": words.per_text(pc.invert(has_letter)),
    }
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def _count_repeated_words(words: Tokens) -> np.ndarray:
    last_offset = _REPEAT_WORDS - 1
    starts = np.flatnonzero(words.owners[last_offset:] == words.owners[:-last_offset])
    ngrams = {offset: words.codes[starts + offset] for offset in range(_REPEAT_WORDS)}
    duplicate_starts = starts[
        pd.DataFrame({"text": words.owners[starts], **ngrams}).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WORDS):
        is_repeated[duplicate_starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=words.texts)
