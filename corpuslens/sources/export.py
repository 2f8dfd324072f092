"""Parse the raw article export: one article per line, with date, title, text and source.

Exports are concatenated, so the header can repeat anywhere. Every line is assigned exactly one
``status``: header, quarantined (with a ``reason``) or loaded.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from corpuslens.functions.dates import ARTICLE_DATE_PATTERN, parse_date
from corpuslens.functions.text import has_words, strip_quotes
from corpuslens.operators.joins import reindex_by_key
from corpuslens.sources.lines import SEPARATOR, first_line, read_lines
from corpuslens.sources.reports import write_table
from corpuslens.sources.tables import repartition_small_scan

# The export's fields, in order, and its standard header line.
ARTICLE_SCHEMA = "pub_date date, title string, text string, source string"
ARTICLE_FIELDS = ("pub_date", "title", "text", "source")
STANDARD_HEADER = '"date";"title";"text";"source"'

HEADER = "header"
QUARANTINED = "quarantined"
LOADED = "loaded"

# A field is either quoted, with inner quotes doubled, or contains no quotes or semicolons.
# Possessive quantifiers keep matching linear and avoid a stack overflow on long texts.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^";]*+'

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedExport:
    """Export lines with their ``status``, either freshly parsed or read from storage."""

    lines: DataFrame

    @property
    def articles(self) -> DataFrame:
        """The successfully loaded lines, as article records."""
        return self.lines.filter(col("status") == LOADED).drop(
            "status", "reason", "line"
        )

    @property
    def quarantine(self) -> DataFrame:
        """Each quarantined ``line`` with its ``reason``."""
        return self.lines.filter(col("status") == QUARANTINED).drop(
            "status", *ARTICLE_FIELDS
        )


def parse_lines(
    lines_df: DataFrame, header: str | None, quoted: bool = False
) -> LoadedExport:
    """Split each ``line`` into the fields of ``ARTICLE_SCHEMA``; other columns pass through.

    Args:
        quoted: Honour quotes, so that a field may contain semicolons, and quarantine lines with
            malformed quoting. Otherwise split on every semicolon, matching how the study reads
            its export, and strip quotes only from the date and source.
    """
    line = col("line")
    fields, reason = (_parse_quoted_fields if quoted else _parse_plain_fields)(line)
    date, title, text, source = (
        get("_fields", index) for index in range(len(ARTICLE_FIELDS))
    )
    if not quoted:
        date = strip_quotes(date)
        source = strip_quotes(source)
    values = [parse_date(date, ARTICLE_DATE_PATTERN), title, text, source]

    has_reason = col("reason").isNotNull()
    status = (
        when(line == header, HEADER).when(has_reason, QUARANTINED).otherwise(LOADED)
    )
    is_loaded, is_quarantined = (
        col("status") == value for value in (LOADED, QUARANTINED)
    )
    parsed_df = lines_df.withColumns({"_fields": fields, "reason": reason}).withColumn(
        "status", status
    )
    return LoadedExport(
        parsed_df.select(
            *[name for name in lines_df.columns if name != "line"],
            *[
                when(is_loaded, value).alias(name)
                for name, value in zip(ARTICLE_FIELDS, values)
            ],
            *[
                when(is_quarantined, col(name)).alias(name)
                for name in ("line", "reason")
            ],
            "status",
        )
    )


def read_export(spark: SparkSession, path: str, quoted: bool = False) -> LoadedExport:
    """Parse an export file, or a folder of export files, without writing the result.

    Each line is assigned an ``article_id`` that is unique within this read.
    """
    lines_df = read_lines(spark, path)
    numbered_df = lines_df.select(
        monotonically_increasing_id().alias("article_id"), "line"
    )
    return parse_lines(
        repartition_small_scan(numbered_df, "article_id"), first_line(lines_df), quoted
    )


def load_export(
    spark: SparkSession, path: str, output_path: str, quoted: bool = False
) -> LoadedExport:
    """Parse and write an export in a single pass, overwriting ``output_path``.

    Articles go to the ``status=loaded`` partition and rejected lines to ``status=quarantined``.
    """
    observation = Observation()
    status = col("status")
    status_counts = [
        count_if(status == value).alias(value)
        for value in (HEADER, QUARANTINED, LOADED)
    ]
    parsed_df = read_export(spark, path, quoted).lines.observe(
        observation, *status_counts
    )
    stored_df = write_table(parsed_df, output_path, partition_by=["status"])
    _log.info("Lines of %s by status: %s", path, observation.get)
    return LoadedExport(stored_df)


def audit_lines(lines_df: DataFrame) -> DataFrame:
    """Count export lines, given as ``line_no`` and ``line``, by the first check they fail.

    Returns one row per finding with its ``line_count`` and its ``first_line_no``, if any.
    """
    header = lines_df.orderBy("line_no").limit(1).select("line").scalar()
    fields = col("fields")
    checks = {
        "header": col("line") == header,
        "short": array_size(fields) < len(ARTICLE_FIELDS),
        "extra_fields": array_size(fields) > len(ARTICLE_FIELDS),
        "no_source": get(fields, 3) == "",
        "bad_date": parse_date(get(fields, 0), ARTICLE_DATE_PATTERN).isNull(),
        "no_words": ~has_words(get(fields, 2)),
        "ok": lit(True),
    }
    finding = coalesce(*[when(condition, name) for name, condition in checks.items()])
    counts_df = (
        lines_df.withColumn("fields", split(strip_quotes("line"), SEPARATOR))
        .withColumn("finding", finding)
        .groupBy("finding")
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )
    return reindex_by_key(counts_df, "finding", list(checks)).fillna(0, ["line_count"])


def _parse_plain_fields(line: Column) -> tuple[Column, Column]:
    """Split a line, ignoring quotes, and return its fields and quarantine reason (null if valid)."""
    num_fields = len(ARTICLE_FIELDS)
    is_short = substring_index(line, SEPARATOR, num_fields - 1) == line
    return split(line, SEPARATOR, num_fields + 1), when(is_short, "short")


def _parse_quoted_fields(line: Column) -> tuple[Column, Column]:
    """Return a line's unquoted field values and its quarantine reason (null if valid)."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(SEPARATOR))
    field_regex = f"(?:{_FIELD_PATTERN}){SEPARATOR}"
    is_valid = terminated_line.rlike(
        rf"\A(?:{field_regex}){{{len(ARTICLE_FIELDS)},}}+\z"
    )
    reason = when(
        terminated_line.rlike(rf"\A(?:{field_regex})++\z"), "short"
    ).otherwise("malformed")
    fields = regexp_extract_all(
        terminated_line, lit(rf"\G({_FIELD_PATTERN}){SEPARATOR}"), 1
    )
    return transform(F.slice(fields, 1, len(ARTICLE_FIELDS)), unquote_field), when(
        ~is_valid, reason
    )
