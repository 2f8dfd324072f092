"""Word counts as a sparse matrix with a row per word and a column per group.

Sums over pairs of columns, such as covariances, are matrix products. A self-join of the counts
would emit every pair of groups for every word. Instead, each task multiplies one block of words,
and only the partial sums are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from corpuslens.functions.vectors import densify
from corpuslens.limits import BROADCAST_BYTES, PART_CELLS, TILE_COLUMNS
from corpuslens.operators.arrays import factorize
from corpuslens.operators.events import NAME_SEPARATOR
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.partitioning import block_count, group_by_number
from corpuslens.operators.ranking import Order, assign_dense_ids
from corpuslens.operators.sparse import Slab, SparseRows
from corpuslens.workspace import Measured, measure

# Takes two dense tiles with the same word rows and returns sums for each left-right column pair.
PairKernel = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]

_BLOCK_SCHEMA = "height long, by_word binary, columns array<long>, by_column binary"


@dataclass(frozen=True)
class WordMatrix:
    """A distributed sparse word-by-group matrix. Missing cells are zero.

    Attributes:
        keys: The grouping columns of the input counts.
        columns: One row per group: its keys, its ``total`` and its 0-based ``column`` index.
        cells: The entries in coordinate format: ``word``, ``column`` and ``value``.
        cell_count: The number of stored cells.
    """

    keys: tuple[str, ...]
    columns: Measured
    cells: DataFrame
    cell_count: int

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        keys: Sequence[str],
        order: Order | None = None,
        **sums: Column,
    ) -> "WordMatrix":
        """Build a matrix from word counts with non-null keys.

        Args:
            order: The sort order of the matrix columns. Defaults to sorting by ``keys``.
            sums: Additional per-group aggregates to include in ``columns``.
        """
        measured = measure(counts)
        aggregates = [expr.alias(name) for name, expr in sums.items()]
        groups = measured.rows.groupBy(*keys).agg(
            F.sum("count").alias("total"), *aggregates
        )
        columns = assign_dense_ids(groups, "column", order or keys)
        cells = lookup_join(measured.rows, columns, keys).select(
            "word", "column", col("count").alias("value")
        )
        return cls(tuple(keys), columns, cells, measured.count)

    @property
    def width(self) -> int:
        """The number of columns."""
        return self.columns.count

    @property
    def height(self) -> int:
        """The number of words."""
        return self.blocks.figures["height"] or 0

    @cached_property
    def blocks(self) -> Measured:
        """The matrix hash-partitioned by word into blocks, with one row per block.

        ``by_word`` is the block serialized as ``SparseRows``, and ``by_column`` is its transpose,
        with a row for each of the ``columns`` that the block uses. Each partition is split into
        blocks so that a task holds only one unpacked block in memory at a time.
        """
        spark = self.cells.sparkSession
        num_partitions = block_count(spark, self.cell_count)
        blocks_per_partition = max(
            ceil(self.cell_count / num_partitions / PART_CELLS.of(spark)), 1
        )
        block_id = pmod(xxhash64("word"), lit(num_partitions * blocks_per_partition))
        cells = self.cells.withColumns(
            {"block": block_id, "share": (block_id % num_partitions).cast("int")}
        )
        grouped = group_by_number(cells, "share", num_partitions, "block")
        return measure(
            grouped.applyInArrow(_pack_words, _BLOCK_SCHEMA), height=F.sum("height")
        )

    def shares(self) -> "WordMatrix":
        """Return the matrix with each column normalized by its total."""
        cells = lookup_join(self.cells, self.columns, ["column"]).select(
            "word", "column", (col("value") / col("total")).alias("value")
        )
        return replace(self, cells=cells)

    def transposed(self) -> "WordMatrix":
        """Return the transpose, with a row per column index and a column per word."""
        swapped = self.cells.selectExpr(
            "word AS key", "column AS word", "value AS count"
        )
        return WordMatrix.from_counts(swapped, ["key"])

    def column_names(self) -> list[str]:
        """Return the column names in order, each built by concatenating its group's keys."""
        if not self.columns.fits_broadcast:
            raise ValueError(
                f"The names of {self.width} columns exceed {BROADCAST_BYTES.key}; "
                "read them from the columns table instead"
            )
        sorted_rows = sorted(self.columns.rows.select("column", *self.keys).collect())
        return [NAME_SEPARATOR.join(map(str, row[1:])) for row in sorted_rows]

    def dense_rows(self, output_col: str) -> DataFrame:
        """Return each ``word`` with its zero-filled row in ``output_col``, in column order."""
        entry = struct(col("column").cast("int").alias("column"), "value")
        sparse_rows = self.cells.groupBy("word").agg(
            sort_array(collect_list(entry)).alias("entries")
        )
        dense = densify(col("entries.column"), col("entries.value"), self.width)
        return sparse_rows.select("word", dense.alias(output_col))

    def pivot(self) -> DataFrame:
        """Pivot to wide format: ``word`` and one zero-filled column named after each group."""
        names = self.column_names()
        if len({"word", *names}) <= len(names):
            raise ValueError("Two columns of the matrix would have the same name")
        entries = [get("row", index).alias(name) for index, name in enumerate(names)]
        return self.dense_rows("row").select("word", *entries)

    def pair_sums(
        self, kernel: PairKernel, output_cols: Sequence[str], upper: bool = False
    ) -> DataFrame:
        """Sum the kernel over all words for each ordered pair of columns ``i`` and ``j``.

        The kernel must contribute zero for a word that is zero in either column. A wide matrix is
        processed in tiles, so task memory does not grow with the number of columns, and a rare
        word is processed only in the few tiles that contain it. Blocks emit only nonzero partial
        sums; missing pairs are zero-filled once at the end.

        Args:
            output_cols: One column name for each array that the kernel returns.
            upper: Return only the upper triangle, where ``i <= j``.
        """
        width = self.width
        tile_size = TILE_COLUMNS.of(self.cells.sparkSession)
        tiles = [
            range(start, min(start + tile_size, width))
            for start in range(0, width, tile_size)
        ]

        def compute_tile_sums(
            blocks: list[SparseRows], left: range, right: range
        ) -> pa.RecordBatch:
            sums = np.zeros((len(output_cols), len(left), len(right)))
            for slab in chain.from_iterable(block.slabs for block in blocks):
                left_dense, right_dense = _to_dense_tiles(slab, left, right)
                if len(left_dense):
                    sums += kernel(left_dense, right_dense)
            i, j = np.meshgrid(left, right, indexing="ij")
            mask = ((i <= j) | (not upper)) & sums.any(axis=0)
            return pa.record_batch(
                [i[mask], j[mask], *sums[:, mask]], ["i", "j", *output_cols]
            )

        def multiply_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = [
                    SparseRows.from_bytes(block.as_buffer())
                    for block in batch["by_word"]
                ]
                for left, right in product(tiles, repeat=2):
                    if not upper or left.start <= right.start:
                        yield compute_tile_sums(blocks, left, right)

        schema = "i long, j long, " + ", ".join(
            f"{name} double" for name in output_cols
        )
        partial_sums = self.blocks.rows.select("by_word").mapInArrow(
            multiply_blocks, schema
        )
        zero_sums = self.cells.sparkSession.range(width**2).selectExpr(
            f"id div {width} AS i",
            f"id % {width} AS j",
            *[f"0D AS {name}" for name in output_cols],
        )
        zero_filled = partial_sums.union(
            zero_sums.filter("i <= j") if upper else zero_sums
        )
        return zero_filled.groupBy("i", "j").agg(
            *[F.sum(name).alias(name) for name in output_cols]
        )

    def label(self, pairs: DataFrame, **suffixes: str) -> DataFrame:
        """Join the ``columns`` metadata on each given index column, suffixing the added names."""
        for index_col, suffix in suffixes.items():
            aliases = {name: f"{name}_{suffix}" for name in self.columns.rows.columns}
            pairs = lookup_join(
                pairs,
                self.columns.renamed({**aliases, "column": index_col}),
                [index_col],
            )
        return pairs


def _pack_words(cells: pa.Table) -> pa.Table:
    (row_indices, words), (col_indices, columns) = factorize(cells["word"]), factorize(
        cells["column"]
    )
    values = cells["value"].to_numpy()
    return pa.table(
        {
            "height": [len(words)],
            "by_word": [
                SparseRows.from_cells(
                    row_indices, cells["column"].to_numpy(), values
                ).to_bytes()
            ],
            "columns": [columns.to_numpy()],
            "by_column": [
                SparseRows.from_cells(col_indices, row_indices, values).to_bytes()
            ],
        }
    )


def _to_dense_tiles(slab: Slab, *tiles: range) -> list[np.ndarray]:
    """Build a dense matrix per tile, keeping only the slab's words that occur in every tile."""
    _, columns, values = slab
    masks = [
        (tile.start <= columns) & (columns < tile.stop) & (values != 0)
        for tile in tiles
    ]
    in_all_tiles = np.any(masks, axis=2).all(axis=0)
    dense_tiles = [np.zeros((in_all_tiles.sum(), len(tile))) for tile in tiles]
    for dense, tile, mask in zip(dense_tiles, tiles, masks):
        cell_mask = mask & in_all_tiles[:, None]
        dense[np.nonzero(mask[in_all_tiles])[0], columns[cell_mask] - tile.start] = (
            values[cell_mask]
        )
    return dense_tiles
