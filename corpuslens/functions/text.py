"""Word tokenization for lemmatized text.

No lowercasing, normalization or filtering is applied, so tokens are compared verbatim.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    lit,
    regexp_like,
    replace,
    split,
    transform,
)

# Whitespace is the Unicode White_Space property plus the separators U+001C to U+001F. Java matches
# the named property many times faster than an explicit list of the same characters.
_WHITE_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"


class Tokenizer(StrEnum):
    """Tokenization strategies. All three remove double quotes.

    ``WHITESPACE`` splits on any whitespace and never produces empty tokens.
    ``LATE_STRIP`` removes quotes after splitting, so a standalone quote becomes an empty token.
    ``SPACE`` splits on each space character, preserving empty tokens and other whitespace.
    """

    WHITESPACE = "whitespace"
    LATE_STRIP = "whitespace_late_strip"
    SPACE = "space"


def strip_quotes(text: Column | str) -> Column:
    """Remove all double quotes from the text."""
    return replace(text, lit('"'))


def words(text: Column | str, tokenizer: Tokenizer = Tokenizer.WHITESPACE) -> Column:
    """Split text into an ordered array of tokens. Return null for null text."""
    match Tokenizer(tokenizer):
        case Tokenizer.WHITESPACE:
            return _split_on_whitespace(strip_quotes(text))
        case Tokenizer.LATE_STRIP:
            return transform(_split_on_whitespace(text), strip_quotes)
        case Tokenizer.SPACE:
            return split(strip_quotes(text), " ")


def has_words(text: Column | str) -> Column:
    """Check whether the default tokenizer would produce a token, stopping at the first match."""
    return coalesce(regexp_like(text, lit(f'[^{_WHITE_SPACE}"]')), lit(False))


def token_count(text: Column | str) -> Column:
    """Count tokens using the default tokenizer. Return 0 for null text."""
    return coalesce(array_size(words(text)), lit(0)).cast("long")


def _split_on_whitespace(text: Column | str) -> Column:
    return array_remove(split(text, f"[{_WHITE_SPACE}]"), "")
