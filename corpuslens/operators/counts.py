"""Long-format word counts, the base table for every analysis.

An *articles* DataFrame has a ``text`` column and any grouping columns. A *counts* DataFrame
has the grouping columns, ``word`` and ``count``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from corpuslens.functions.text import Tokenizer, has_words, words
from corpuslens.workspace import checkpoint


def filter_by_sources(df: DataFrame, sources: Sequence[str] | None = None) -> DataFrame:
    """Filter to the given sources, or to all non-null sources if ``sources`` is None."""
    source = col("source")
    return df.filter(
        source.isNotNull() if sources is None else source.isin(list(sources))
    )


def filter_valid_dates(articles: DataFrame) -> DataFrame:
    """Filter to articles with a non-null publication date."""
    return articles.filter(col("pub_date").isNotNull())


def tokens(
    articles: DataFrame,
    keep_cols: Sequence[str],
    tokenizer: Tokenizer = Tokenizer.WHITESPACE,
) -> DataFrame:
    """Explode to one row per token, with ``keep_cols``, a 0-based ``position`` and ``word``."""
    return articles.select(
        *keep_cols, posexplode(words("text", tokenizer)).alias("position", "word")
    )


def word_counts(
    articles: DataFrame,
    by: Sequence[str] = (),
    tokenizer: Tokenizer = Tokenizer.WHITESPACE,
    weight: str | None = None,
) -> DataFrame:
    """Count each word's occurrences per group. Null keys form groups like any other value.

    Args:
        weight: Name of an integer column holding each article's frequency weight.
    """
    occurrences = articles.withColumn("word", explode(words("text", tokenizer)))
    total = F.sum(weight) if weight else count("*")
    return occurrences.groupBy(*by, "word").agg(total.alias("count"))


def piece_counts(articles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-aggregate articles into space-delimited segments (``text``) and counts (``copies``).

    Tokens never span a space, so ``word_counts(segments, weight="copies")`` matches the articles'
    word counts under every tokenizer. This lets jobs with several tokenizers scan the texts once.
    """
    segments = articles.select(*by, explode_outer(split("text", " ")).alias("text"))
    return segments.groupBy(*by, "text").agg(count("*").alias("copies"))


def term_counts(articles: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols``, ``tokens``, ``word`` and ``count`` per article and distinct word."""
    # inline_outer stops Spark from tokenizing each text again just to filter out empty arrays.
    with_terms = article_terms(articles, keep_cols)
    return with_terms.select(*keep_cols, "tokens", inline_outer("terms"))


def article_terms(articles: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols``, ``tokens`` and (word, count) ``terms`` for each article with words.

    Words are sorted and run-length encoded within each row to avoid a shuffle.
    """
    sorted_words = col("_ordered")
    run_ends = col("_run_ends")

    def mark_run_end(word: Column, index: Column) -> Column:
        return when(word == get(sorted_words, index + 1), 0).otherwise(index + 1)

    def build_term(end: Column, run_index: Column) -> Column:
        length = end - coalesce(get(run_ends, run_index - 1), lit(0))
        return struct(
            get(sorted_words, end - 1).alias("word"), length.cast("long").alias("count")
        )

    return (
        articles.filter(has_words("text"))
        .select(*keep_cols, sort_array(words("text")).alias("_ordered"))
        .withColumn("_run_ends", array_remove(transform(sorted_words, mark_run_end), 0))
        .withColumn("tokens", array_size(sorted_words).cast("long"))
        .select(*keep_cols, "tokens", transform(run_ends, build_term).alias("terms"))
    )


def totals(articles: DataFrame) -> DataFrame:
    """Count articles, tokens and distinct words per source, and add a grand total row."""
    occurrences = articles.select(
        "source", posexplode_outer(words("text")).alias("position", "word")
    )
    counts = checkpoint(
        occurrences.groupBy("source", "word").agg(
            count_if(coalesce("position", lit(0)) == 0).alias("articles"),
            count("word").alias("tokens"),
        )
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("articles", "tokens")
    ]
    distinct_words = count("word").alias("distinct_words")
    per_source = filter_by_sources(counts).groupBy("source").agg(*sums, distinct_words)
    overall = counts.groupBy("word").agg(*sums).agg(*sums, distinct_words)
    return per_source.select(lit(False).alias("is_total"), "*").unionByName(
        overall.withColumn("is_total", lit(True)), allowMissingColumns=True
    )


def compare_tokenizers(articles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count tokens, empty tokens and distinct words per group for each tokenizer."""
    tokenizations = [
        struct(
            lit(tokenizer.value).alias("mode"), words("text", tokenizer).alias("words")
        )
        for tokenizer in Tokenizer
    ]
    counts = (
        piece_counts(articles, by)
        .select(*by, "copies", inline(array(*tokenizations)))
        .withColumn("word", explode_outer("words"))
        .groupBy(*by, "mode", "word")
        .agg(F.sum("copies").alias("count"))
    )

    def count_tokens_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return counts.groupBy(*by, "mode").agg(
        count_tokens_if(col("word").isNotNull()).alias("tokens"),
        count_tokens_if(col("word") == "").alias("empty_tokens"),
        count("word").alias("distinct_words"),
    )
