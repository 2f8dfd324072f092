"""Build vocabularies with dense word ids and encode articles against them.

Vocabularies are always kept as DataFrames, with no size limit or frequency cutoff.
"""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from corpuslens.operators.counts import article_terms, word_counts
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.ranking import assign_dense_ids
from corpuslens.workspace import Measured, checkpoint


def build_vocabulary(articles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's words with ``count_all`` and a ``word_id`` by descending frequency."""
    counts = word_counts(articles, by).withColumnRenamed("count", "count_all")
    indexed_words = assign_word_ids(counts, by).rows
    return indexed_words.select(*by, "word", col("word_id").cast("int"), "count_all")


def assign_word_ids(
    counts: DataFrame, by: Sequence[str], across_groups: bool = False
) -> Measured:
    """Assign each ``word`` a ``word_id`` within its group, ordered by descending ``count_all``.

    Args:
        across_groups: Continue the numbering across groups, so that ids are globally unique.
    """
    order_by = [desc("count_all"), "word"]
    if across_groups:
        return assign_dense_ids(counts, "word_id", [*by, *order_by])
    return assign_dense_ids(counts, "word_id", order_by, by)


def encode_terms(
    terms: DataFrame, vocabulary: DataFrame | Measured, by: Sequence[str]
) -> DataFrame:
    """Add ``word_id`` and the other vocabulary columns by joining on ``by`` and ``word``."""
    return lookup_join(terms, vocabulary, [*by, "word"], load="count_all")


def decode_terms(
    terms: DataFrame, vocabulary: DataFrame | Measured, by: Sequence[str]
) -> DataFrame:
    """Replace each row's ``word_id`` with its ``word`` and ``count_all``."""
    return lookup_join(terms, vocabulary, [*by, "word_id"], load="count_all").drop(
        "word_id"
    )


def count_vectors(articles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Encode each non-empty article as a sparse count vector over its group's vocabulary.

    ``size`` is the vocabulary size. ``words`` and ``counts`` align with the ascending ``indices``.
    """
    article_cols = ["article_id", *by, "tokens"]
    terms_by_article = checkpoint(article_terms(articles, ["article_id", *by]))
    terms = terms_by_article.select(*article_cols, inline("terms"))
    vocabulary = assign_word_ids(
        terms.groupBy(*by, "word").agg(F.sum("count").alias("count_all")), by
    )
    word_id = col("word_id").cast("int")
    count = col("count").cast("double")
    entry = struct(word_id.alias("word_id"), "word", count.alias("count"))
    encoded = encode_terms(terms, vocabulary, by)
    vectors = encoded.groupBy(*article_cols).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    if by:
        vocabulary_sizes = vocabulary.rows.groupBy(*by).agg(F.count("*").alias("size"))
        vectors = lookup_join(vectors, vocabulary_sizes, by, load="size")
    return vectors.select(
        "article_id",
        *by,
        (col("size") if by else lit(vocabulary.count)).cast("int").alias("size"),
        "tokens",
        col("entries.word_id").alias("indices"),
        col("entries.word").alias("words"),
        col("entries.count").alias("counts"),
    )


def ml_vector() -> Column:
    """Return an expression that converts a ``count_vectors`` row to a Spark ML sparse vector."""
    # Spark SQL has no sparse vector constructor, but it can parse the type from JSON in the JVM.
    vector_struct = struct(
        lit(0).alias("type"), "size", "indices", col("counts").alias("values")
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]
