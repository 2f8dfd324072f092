"""Streaming ingestion of export lines and deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corpuslens.operators.archive import refresh_counts
from corpuslens.sources.export import (
    ARTICLE_SCHEMA,
    STANDARD_HEADER,
    LoadedExport,
    parse_lines,
)
from corpuslens.sources.files import escape_glob
from corpuslens.sources.store import Store
from corpuslens.streaming.runner import start_transactional_stream, start


def start_export_stream(
    lines_df: DataFrame,
    output_path: str,
    header: str = STANDARD_HEADER,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that routes ``line_no`` and ``line`` rows to the article table or quarantine.

    Both are partitions of one file sink, whose log commits them atomically and exactly once.
    """
    writer = (
        parse_lines(lines_df, header)
        .lines.writeStream.format("parquet")
        .partitionBy("status")
    )
    return start(
        writer.option("path", f"{output_path}/lines"),
        f"{output_path}/progress",
        interval,
    )


def read_committed_export(spark: SparkSession, output_path: str) -> LoadedExport:
    """Read the lines committed so far by ``start_export_stream``."""
    schema = (
        f"line_no long, {ARTICLE_SCHEMA}, line string, reason string, status string"
    )
    return LoadedExport(
        spark.read.schema(schema).parquet(escape_glob(f"{output_path}/lines"))
    )


def start_word_counts_stream(
    deliveries_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that syncs the archive and word counts with each article's latest version."""
    return start_transactional_stream(
        deliveries_df, store, lambda batch_df: refresh_counts(store, batch_df), interval
    )
