"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, substring, unhex


def pack_rows(df: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_columns`` at the top level."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_rows(packed_df: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing columns of the same name."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return packed_df.select(row.alias("row")).select("row.*")


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte SHA-256 prefix to use as an exact-match key. Null hashes as empty text."""
    return substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, 16)
