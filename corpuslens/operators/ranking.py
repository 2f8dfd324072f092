"""Ranking and numbering rows without sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from corpuslens.operators.joins import lookup_join
from corpuslens.operators.partitioning import block_count
from corpuslens.workspace import Measured, checkpoint, measure

Order = Sequence[Column | str]


def top_k(rows: DataFrame, by: Sequence[str], order: Order, size: int) -> DataFrame:
    """Return the first ``size`` rows of each group, with their 1-based ``position``.

    Spark limits every group to ``size`` rows in each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= size)


def top_words(
    counts: DataFrame, by: Sequence[str], size: int = 10, include_zeros: bool = False
) -> DataFrame:
    """Return each group's most frequent words, breaking ties by code point order.

    Args:
        include_zeros: Pad a short ranking with other groups' words at a count of 0, as
            sorting a column of the zero-filled word matrix would.
    """
    if include_zeros:
        # Words with a count of 0 tie, so padding needs at most the first ``size`` of all words.
        first_words = counts.select("word").distinct().orderBy("word").limit(size)
        padding_words = explode(first_words.agg(collect_list("word")).scalar()).alias(
            "word"
        )
        zero_counts = (
            counts.select(*by)
            .distinct()
            .select(*by, padding_words, lit(0).alias("count"))
        )
        counts = (
            counts.unionByName(zero_counts)
            .groupBy(*by, "word")
            .agg(F.max("count").alias("count"))
        )
    return top_k(counts, by, [desc("count"), "word"], size)


def assign_dense_ids(
    rows: DataFrame | Measured, name: str, order: Order, by: Sequence[str] = ()
) -> Measured:
    """Add a column ``name`` with consecutive 0-based IDs within each group, in the given order.

    The ordering must have no ties, and the group keys must not be null.
    """
    table = rows if isinstance(rows, Measured) else measure(rows)
    fits_one_task = block_count(table.rows.sparkSession, table.count) == 1
    assign_ids = _number_in_one_task if fits_one_task else _number_by_ranges
    return table.view(assign_ids(table.rows, name, order, by))


def _number_in_one_task(
    rows: DataFrame, name: str, order: Order, by: Sequence[str]
) -> DataFrame:
    if by:
        dense_id = row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1
        return rows.coalesce(1).withColumn(name, dense_id.cast("long"))
    sorted_rows = rows.coalesce(1).sortWithinPartitions(*order)
    return sorted_rows.withColumn(name, monotonically_increasing_id())


def _number_by_ranges(
    rows: DataFrame, name: str, order: Order, by: Sequence[str]
) -> DataFrame:
    """Number rows within each range partition of a distributed sort, then add partition offsets."""
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_rows = checkpoint(rows.orderBy(*by, *order).withColumns(position_cols))
    partition_stats = sorted_rows.groupBy(*by, "_range").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    rows_before = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_range")) - col(
        "_rows"
    )
    offsets = partition_stats.select(
        *by, "_range", (rows_before - col("_first")).alias("_offset")
    )
    dense_id = (col("_place") + col("_offset")).alias(name)
    return lookup_join(sorted_rows, offsets, [*by, "_range"]).select(
        *rows.columns, dense_id
    )
