"""Five-stage pipeline that converts raw documents into token ids for a training corpus.

Each stage takes the session, the previous stage's full output, and the data directory, which also
contains the labels and benchmark tables. Every stage except the last preserves its input columns.
See each operator for how it handles null or empty text, null or duplicate ids, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit

from corpuslens.llm.decontamination import drop_contaminated
from corpuslens.llm.line_dedup import drop_boilerplate
from corpuslens.llm.simhash import SimHashConfig, drop_near_duplicates
from corpuslens.llm.tables import read_documents, read_table, read_tokenizer
from corpuslens.llm.toxicity import fit_toxicity
from corpuslens.sources.files import escape_glob
from corpuslens.workspace import new_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and drop all documents classified as toxic."""
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars``."""
    cleaned_df = drop_boilerplate(docs, host="source", count_as=None)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, ``n_tokens`` and whether the ids decode to its text."""
    encoded_df = docs.select(
        "doc_id", "text", read_tokenizer(spark).round_trip("text").alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        col("coded.ids").alias("token_ids"),
        array_size("coded.ids").cast("long").alias("n_tokens"),
        (col("coded.decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "decodes"
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the final stage's output.

    Each stage's output is written as Parquet to a new directory under ``output`` (by default in
    the shared checkpoint directory) and read back, so losing an executor recomputes at most part
    of one stage.
    """
    output_dir = output or new_folder(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(
            escape_glob(f"{output_dir}/{name}")
        )
    return docs
