"""Schemas and readers for the input tables and files used by this package's jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from corpuslens.llm.bpe import Tokenizer
from corpuslens.sources.files import escape_glob
from corpuslens.sources.tables import repartition_small_scan, table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema, without repartitioning."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the input is a few small files."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web pages, repartitioning across all cores if the input is a few small files."""
    return repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")


def read_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level tokenizer. The directory defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        spark, str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    )
