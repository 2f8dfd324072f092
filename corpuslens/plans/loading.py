"""Ingestion jobs for articles and events: raw file loads, audits and correction feed upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators import archive
from corpuslens.operators.events import event_calendar
from corpuslens.plans.common import open_store, output_folder
from corpuslens.sources.event_list import read_event_list
from corpuslens.sources.export import ARTICLE_FIELDS, audit_lines, load_export
from corpuslens.sources.reports import write_report
from corpuslens.sources.tables import resolve_raw_path, read_table, read_texts


def load_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw export into a typed article table, splitting on every semicolon.

    Header rows are dropped, and lines with fewer than four fields are quarantined. Valid and
    quarantined rows are separate partitions of ``articles``. Each valid line becomes a row of
    ``pub_date``, ``title``, ``text`` and ``source``, with invalid dates set to null.
    """
    return _load(spark, data_dir, output, quoted=False)


def load_quoted_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw export into a typed article table, preserving semicolons in quoted fields.

    Lines with malformed quoting or too few fields are quarantined with a reason. Prefer this to
    ``load_articles`` when an audit finds many lines with extra fields; the schema is the same.
    """
    return _load(spark, data_dir, output, quoted=True)


def article_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a raw export, reporting the count and first occurrence of each data quality issue.

    Returns one row per ``finding``, with ``line_count`` and ``first_line_no``. Each line is counted
    only under its first failed check, so the counts sum to the file's total line count.
    """
    return audit_lines(read_texts(spark, data_dir, "article_lines"))


def load_event_calendar(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand each event in the raw list into the seven days before and the seven days after it.

    Lines missing an id or a valid date are written to ``unusable_events``. Valid lines produce one
    row per ``calendar_date``, the join key used to tag articles with their ``event``.
    """
    event_list = read_event_list(
        spark, resolve_raw_path(spark, data_dir, "event_lines")
    )
    write_report(event_list.unusable, f"{output_folder(spark, output)}/unusable_events")
    return event_calendar(event_list.events).select(
        "event_id", "event_date", "event", "calendar_date"
    )


def export_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive to ``export`` as semicolon-delimited text, and return the written data.

    The round trip preserves quotes, semicolons, line breaks, empty strings and nulls.
    """
    articles = read_table(spark, data_dir, "articles")
    return write_report(
        articles, f"{output_folder(spark, output)}/export", separator=";"
    )


def merge_article_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the archive, then upsert the latest version of each article from the feed.

    The merge is atomic and idempotent, so it is safe to retry or to replay deliveries. Returns the
    stored archive; ``delivery_id`` is null for articles that the feed has not inserted or updated.
    """
    store = open_store(spark, output)
    with store.transaction():
        archive.store_archive(store, read_table(spark, data_dir, "articles"))
    with store.transaction():
        archive.merge_deliveries(store, read_table(spark, data_dir, "article_feed"))
    return store.read(archive.ARCHIVE)


def refresh_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored word counts from the feed, and return old and new counts.

    Only incoming versions and the versions they replace are counted. Returns one row per source and
    word, with ``count_before`` and ``count_after``, either of which may be 0.
    """
    store = open_store(spark, output)
    with store.transaction():
        archive.store_archive(store, read_table(spark, data_dir, "articles"))
        archive.store_word_counts(store)
    counts_before = store.read(archive.WORD_COUNTS).withColumnRenamed(
        "count", "count_before"
    )
    with store.transaction():
        archive.refresh_counts(store, read_table(spark, data_dir, "article_feed"))
    counts_after = store.read(archive.WORD_COUNTS).withColumnRenamed(
        "count", "count_after"
    )
    combined_counts = counts_before.unionByName(
        counts_after, allowMissingColumns=True
    ).fillna(0)
    agg_exprs = [F.sum(name).alias(name) for name in ("count_before", "count_after")]
    return combined_counts.groupBy("source", "word").agg(*agg_exprs)


def _load(
    spark: SparkSession, data_dir: str, output: str | None, quoted: bool
) -> DataFrame:
    export_path = resolve_raw_path(spark, data_dir, "article_lines")
    export = load_export(
        spark, export_path, f"{output_folder(spark, output)}/articles", quoted
    )
    return export.articles.select(*ARTICLE_FIELDS)
