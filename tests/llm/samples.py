"""Small test datasets. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import Row, StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "identity",
    "host",
    "stratum",
    "piece",
    "_salt",
    "_key",
    "a.b",
)

_SYLLABLES = [
    consonant + vowel for consonant in "bcdfghklmnprstvw" for vowel in "aeiou"
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "one  TWO",
    "İstanbul STRASSE Straße ΣΟΦΟΣ\u00a0no\u2003break \x1c\x1f\x85 e\u0301 漢字 😀 \x00 \u212a",
    "line\r\nline\r\n\nline\r\n",
    "x" * 200_000,
    generate_text(0, 60_000),
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add a map column and columns whose names conflict with internal and output columns."""
    extra_cols = [
        lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *output_cols)
    ]
    return df.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("tags"))


def assert_conflicting_columns_preserved(rows: Sequence[Row]) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(row["tags"] == {"k": 1} for row in rows)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read a table from a data directory without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
