"""Schemas and readers for the tables in a data folder, each stored as ``<name>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from corpuslens.functions.dates import (
    ARTICLE_DATE_PATTERN,
    EVENT_DATE_PATTERN,
    parse_date,
)
from corpuslens.sources.files import Files, escape_glob
from corpuslens.sources.lines import restore_files
from corpuslens.workspace import new_folder, shared_folder

_ARTICLE_SCHEMA = "pub_date string, title string, text string, source string"
_NUMBERED_LINES_SCHEMA = "line_no long, line string"

SCHEMAS = {
    "articles": f"article_id long, {_ARTICLE_SCHEMA}",
    "article_feed": f"delivery_id long, article_id long, sent_at timestamp_ntz, {_ARTICLE_SCHEMA}",
    "article_lines": _NUMBERED_LINES_SCHEMA,
    "news_events": "event_id string, event_date string",
    "event_lines": _NUMBERED_LINES_SCHEMA,
    "feature_rows": "row_id long, features array<double>",
    "embeddings": "vec_id long, embedding array<float>",
    "documents": "doc_id long, text string, lang string, source string",
}

# Maximum input bytes per core in one micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 2**20

# Cache of restored raw file folders, keyed by application and the source table's file versions.
_restored_paths: dict[tuple, str] = {}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema and no transformations."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table, repartitioning small inputs so that tokenization uses all cores."""
    df = read_table(spark, data_dir, name)
    return repartition_small_scan(df, df.columns[0])


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the article archive, parsing ``pub_date`` as a date (null if invalid)."""
    return with_typed_date(read_texts(spark, data_dir, "articles"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the news events, parsing ``event_date`` as a date (null if invalid)."""
    events_df = read_table(spark, data_dir, "news_events")
    return events_df.withColumn(
        "event_date", parse_date("event_date", EVENT_DATE_PATTERN)
    )


def resolve_raw_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to the raw text of ``article_lines`` or ``event_lines``.

    Uses ``<name>.csv`` if it exists. Raw text that has been archived as a table of numbered
    lines is first restored to files, so that both formats go through the same loader.
    Restored files are cached per application and rebuilt only if the table's files change.
    """
    if f"{name}.csv" in Files(spark).names(str(data_dir)):
        return f"{data_dir}/{name}.csv"
    lines_df = read_table(spark, data_dir, name)
    fs = Files(spark)
    versions = [
        (path, fs.version(unquote(path))) for path in sorted(lines_df.inputFiles())
    ]
    cache_key = shared_folder(spark), *versions
    if cache_key not in _restored_paths:
        _restored_paths[cache_key] = restore_files(lines_df, new_folder(spark, name))
    return _restored_paths[cache_key]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream: existing files first, then new files as they arrive.

    Micro-batches are limited to ``files_per_batch`` files if set, or otherwise to a byte size
    that scales with the cluster's core count.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    # Spark can stream a single file only if its path is a glob pattern, hence the braces.
    stream_df = reader.parquet(table_path(escape_glob(str(data_dir)), "{" + name + "}"))
    return repartition_small_scan(
        stream_df, stream_df.columns[0], like=read_table(spark, data_dir, name)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    fields = StructType.fromDDL(schema)
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).limit(0)


def with_typed_date(articles_df: DataFrame) -> DataFrame:
    """Parse the ``pub_date`` string column as a date."""
    return articles_df.withColumn(
        "pub_date", parse_date("pub_date", ARTICLE_DATE_PATTERN)
    )


def repartition_small_scan(
    df: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan of few files by ``key``, so that tokenization uses all cores.

    Such input is often a single row group or a compressed file, which one task reads regardless
    of the number of splits. Scans of many files or of large files are returned unchanged.

    Args:
        like: For a streaming DataFrame, a batch scan of the same files.
    """
    spark = df.sparkSession
    paths = (df if like is None else like).inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(paths) >= num_cores:
        return df
    total_bytes = sum(Files(spark).size(unquote(path)) for path in paths)
    return (
        df.repartition(num_cores, key)
        if total_bytes < num_cores * _BATCH_BYTES_PER_CORE
        else df
    )
