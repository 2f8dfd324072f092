"""Detect direct identifiers (PII): email and IP addresses, payment cards and phone numbers."""

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Span:
    """A range of text in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Identifier:
    """Detection rules for one type of identifier.

    Attributes:
        pattern: Regex matched left to right without overlap. Invalid matches are dropped.
        canonical: Normalises a match so that occurrences of the same identifier compare equal.
        lead: Regex for the pattern's leading run of characters. If no match starts at the run's
            first character, none starts later in it, so skipping it keeps the search linear.
        hint: A cheaper prefilter regex that matches every text containing a valid match.
    """

    pattern: str
    is_valid: Callable[[str], bool]
    canonical: Callable[[str], str]
    lead: str
    hint: str


def _extract_digits(found: str) -> str:
    return re.sub(r"\D", "", found)


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


IDENTIFIERS = {
    "email": Identifier(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        is_valid=lambda found: True,
        canonical=str.lower,
        lead=r"[A-Za-z0-9._%+-]+",
        hint=r"@[A-Za-z0-9-]+\.",
    ),
    "ip": Identifier(
        r"[0-9]+(?:\.[0-9]+){3}",
        is_valid=_is_ip_address,
        canonical=str,
        lead=r"[0-9]+",
        hint=r"\.[0-9]+\.[0-9]+\.",
    ),
    "card": Identifier(
        r"[0-9](?:[ -]?[0-9])++",
        is_valid=_is_card_number,
        canonical=_extract_digits,
        lead=r"[0-9]",
        hint=r"[0-9](?:[ -]?[0-9]){11}",
    ),
    "phone": Identifier(
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=lambda found: 9 <= len(_extract_digits(found)) <= 15,
        canonical=_extract_digits,
        lead=r"\+",
        hint=r"\+[0-9]",
    ),
}


def find_identifiers(texts: pa.Array) -> dict[int, list[Span]]:
    """Return identifier spans keyed by text index, omitting texts with no matches.

    Spans are sorted by start offset, then by the order of their kind in ``IDENTIFIERS``.
    """
    spans_by_index: dict[int, list[Span]] = {}
    for kind, identifier in IDENTIFIERS.items():
        find_matches = re.compile(f"({identifier.pattern})|{identifier.lead}").finditer
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, identifier.hint)
        ).tolist():
            for match in find_matches(texts[index].as_py()):
                if match.lastindex and identifier.is_valid(match[0]):
                    spans_by_index.setdefault(index, []).append(
                        Span(kind, *match.span())
                    )
    return {
        index: sorted(spans, key=lambda span: span.start)
        for index, spans in spans_by_index.items()
    }
