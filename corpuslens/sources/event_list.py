"""Reader for the raw event list, a semicolon-delimited file with a header row."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, lit, nullif, split, when

from corpuslens.functions.dates import EVENT_DATE_PATTERN, parse_date
from corpuslens.functions.text import strip_quotes
from corpuslens.sources.lines import SEPARATOR, first_line, read_lines

# Header names of the event id and event date fields.
ID_FIELD = "id"
DATE_FIELD = "data"


@dataclass(frozen=True)
class EventList:
    """Parsed event list: valid ``events``, and ``unusable`` lines with a rejection ``reason``."""

    events: DataFrame
    unusable: DataFrame


def read_event_list(
    spark: SparkSession, path: str, date_pattern: str = EVENT_DATE_PATTERN
) -> EventList:
    """Read ``event_id`` and ``event_date``, resolving their field positions from the header.

    Raises:
        ValueError: Either required field is missing from the header.
    """
    lines = read_lines(spark, path)
    header = first_line(lines) or ""
    field_names = header.replace('"', "").split(SEPARATOR)
    if missing := [name for name in (ID_FIELD, DATE_FIELD) if name not in field_names]:
        raise ValueError(
            f"The header {header!r} of the event list {path} lacks {missing}"
        )

    fields = split(strip_quotes("line"), SEPARATOR)
    event_id = nullif(get(fields, field_names.index(ID_FIELD)), lit(""))
    event_date = parse_date(get(fields, field_names.index(DATE_FIELD)), date_pattern)
    parsed = lines.filter(col("line") != header).withColumns(
        {"event_id": event_id, "event_date": event_date}
    )
    reason = when(isnull("event_id"), "no_id").when(isnull("event_date"), "bad_date")
    return EventList(
        events=parsed.select("event_id", "event_date").dropna(),
        unusable=parsed.select("line", reason.alias("reason")).dropna(),
    )
