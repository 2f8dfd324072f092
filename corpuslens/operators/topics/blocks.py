"""Partitioning of articles and their term counts into blocks of bounded size.

A block holds articles of one model. Each model gets a proportional share of the blocks needed to
use all cores, and at least as many as its data size requires, so even a source with a third of all
articles causes no skew. Blocks are split further into *parts*, which a task unpacks one at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_zip,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    split,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from corpuslens.limits import PART_CELLS, TASK_CELLS
from corpuslens.operators.arrays import factorize
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.partitioning import block_count, group_by_number
from corpuslens.operators.ranking import assign_dense_ids
from corpuslens.operators.topics.em import PartCounts
from corpuslens.workspace import checkpoint, measure

# A block exchanges one value per word, topic and iteration, and larger blocks have fewer distinct
# words per cell. Block capacity is therefore TASK_CELLS per this many values per word, up to a cap.
_NUMBERS_PER_STRETCH = 16
_MOST_STRETCH = 6

# A worker holds a block's vocabulary once per topic, so more topics lower the maximum scale factor.
_MOST_STRETCH_TIMES_TOPICS = 192


@dataclass(frozen=True)
class ArticleBlocks:
    """The articles of one or more models, each assigned to a block.

    Attributes:
        articles: The articles with their ``block`` and ``part``. ``model`` is the ID of their
            model's first block, and ``blocks`` is its block count. Terms are stored as
            space-separated ``words`` and a ``counts`` array, which is far smaller than structs.
        by: The columns that identify a model.
        count: The total number of blocks.
        most: The number of blocks in the largest model.
    """

    articles: DataFrame
    by: tuple[str, ...]
    count: int
    most: int

    @classmethod
    def assign(
        cls,
        term_counts: DataFrame,
        by: Sequence[str],
        iterations: int = 0,
        topics: int = 1,
    ) -> "ArticleBlocks":
        """Hash ``article_terms`` rows into blocks by article ID, dropping rows with null keys."""
        spark = term_counts.sparkSession
        cells = col("cells")
        passthrough_cols = [name for name in term_counts.columns if name != "terms"]
        words = array_join("terms.word", " ").alias("words")
        counts = col("terms.count").cast("array<int>").alias("counts")
        articles = checkpoint(
            term_counts.dropna(subset=list(by)).select(*passthrough_cols, words, counts)
        )
        model_sizes = articles.groupBy(*by).agg(
            F.sum(array_size("counts")).alias("cells")
        )
        models = measure(model_sizes, total=F.sum(cells))
        total_cells = models.figures["total"] or 1
        max_scale_factor = min(_MOST_STRETCH, _MOST_STRETCH_TIMES_TOPICS // topics)
        scale_factor = max(
            min(iterations * topics // _NUMBERS_PER_STRETCH, max_scale_factor), 1
        )
        proportional_blocks = floor(
            cells / total_cells * block_count(spark, total_cells, scale_factor)
        )
        num_blocks = greatest(
            ceil(cells / (scale_factor * TASK_CELLS.of(spark))), proportional_blocks
        ).cast("int")
        block_number = explode(sequence(lit(1), "blocks"))
        model_blocks = models.rows.withColumn("blocks", num_blocks).withColumn(
            "piece", block_number
        )
        model_blocks = measure(model_blocks, most=F.max("blocks"))
        if by:
            # Give the largest models the lowest IDs so that their tasks are scheduled first.
            indexed_blocks = assign_dense_ids(
                model_blocks, "model", [desc("cells"), *by, "piece"]
            )
            first_blocks = indexed_blocks.view(indexed_blocks.rows.filter("piece = 1"))
            articles = lookup_join(articles, first_blocks, by, load="cells")
        else:
            single_model_cols = {
                "model": lit(0),
                "blocks": lit(model_blocks.count),
                "cells": lit(total_cells),
            }
            articles = articles.withColumns(single_model_cols)
        model = col("model").cast("long")
        block = (
            (model + pmod(xxhash64("article_id"), "blocks")).cast("int").alias("block")
        )
        num_parts = ceil(try_divide(cells, "blocks") / PART_CELLS.of(spark))
        part = pmod(F.hash("article_id"), num_parts).cast("int").alias("part")
        assigned = articles.select(
            *passthrough_cols, "words", "counts", model, "blocks", block, part
        )
        return cls(
            assigned, tuple(by), model_blocks.count, model_blocks.figures["most"] or 0
        )

    @property
    def terms(self) -> DataFrame:
        """One row per article and ``word``, with its ``count``."""
        terms = arrays_zip(split("words", " "), "counts")
        return self.articles.select("*", inline(terms).alias("word", "count")).drop(
            "words", "counts"
        )

    def group(
        self, df: DataFrame, block_col: str = "block", *extra_keys: str
    ) -> GroupedData:
        """Group rows by a column of block IDs, and then by ``extra_keys``."""
        return group_by_number(df, block_col, self.count, *extra_keys)

    def keyed_schema(self, fields_ddl: str) -> StructType:
        """Return a schema with the model's key columns followed by the given DDL fields."""
        key_fields = [
            StructField(name, self.articles.schema[name].dataType) for name in self.by
        ]
        return StructType([*key_fields, *StructType.fromDDL(fields_ddl)])


def count_part_words(articles: pa.Table) -> tuple[pa.Table, pa.Array, PartCounts]:
    """Return a part's articles deduplicated by ID, its vocabulary, and counts indexed by both."""
    articles = articles.sort_by("article_id")
    _, first_indices, row_indices = np.unique(
        articles["article_id"].to_numpy(), True, return_inverse=True
    )
    column_indices, vocabulary = factorize(
        pc.list_flatten(pc.split_pattern(articles["words"], " "))
    )
    row_indices = np.repeat(
        row_indices, pc.list_value_length(articles["counts"]).to_numpy()
    )
    counts = PartCounts.of(
        row_indices, column_indices, pc.list_flatten(articles["counts"]).to_numpy()
    )
    return (
        articles.drop_columns(["words", "counts"]).take(first_indices),
        vocabulary,
        counts,
    )
