"""Strict date parsing. Invalid dates and values that do not match the pattern exactly become null.

Results are independent of the session's parser policy, time zone and ANSI mode.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_like, substring, trunc, when

# Date formats used in the articles and the event list.
ARTICLE_DATE_PATTERN = "dd.MM.yyyy"
EVENT_DATE_PATTERN = "yyyy-MM-dd"

_PARTS = ("yyyy", "MM", "dd")


def parse_date(text: Column | str, pattern: str) -> Column:
    """Parse ``text`` as a date. ``pattern`` must contain ``yyyy``, ``MM`` and ``dd`` once each."""
    if any(pattern.count(part) != 1 for part in _PARTS):
        raise ValueError(
            f"A date pattern needs yyyy, MM and dd once each, got {pattern!r}"
        )
    date_regex = re.sub(
        "|".join(_PARTS), lambda match: "[0-9]" * len(match[0]), re.escape(pattern)
    )
    year, month, day = (
        substring(text, pattern.index(part) + 1, len(part)) for part in _PARTS
    )
    is_well_formed = regexp_like(text, lit(rf"\A{date_regex}\z")) & (year != "0000")
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
