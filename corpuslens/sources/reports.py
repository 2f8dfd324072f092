"""Write results as Parquet tables or CSV reports that round-trip losslessly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corpuslens.sources.files import escape_glob

# Override Spark's writer defaults to escape quotes by doubling them and to preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default value, the reader drops NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path``, then read it back and return it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return stored_df.select(*df.columns)


def write_report(
    df: DataFrame, path: str, order_by: Sequence[str] = (), separator: str = ","
) -> DataFrame:
    """Overwrite ``path`` with a CSV report, including a header, then read it back and return it.

    Nulls are written as empty fields and empty strings as ``""``. With ``order_by``, a small
    report is written as one sorted file and a large one as consecutive sorted files.
    """
    output_df = df.orderBy(*order_by) if order_by else df
    output_df.write.mode("overwrite").options(**_CSV_OPTIONS, sep=separator).csv(path)
    return read_report(df.sparkSession, path, df.schema, separator)


def read_report(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read CSV files with a header, allowing line breaks in quoted values."""
    # By default the reader also parses "" as null; a null marker that never occurs prevents this.
    options = {"sep": separator, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **options)
        .csv(escape_glob(path))
    )
