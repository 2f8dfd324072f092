"""A uniform random shuffle into exactly sized shards, using a single exchange of the rows.

Under a uniform permutation, the row counts sent from each input partition to each output
partition ("piece") follow a multivariate hypergeometric distribution. This communication matrix is
sampled first. Each input partition then permutes its rows and distributes them according to its
row of the matrix, and each piece permutes the rows it receives (Gustedt, "Randomized permutations
in a coarse grained parallel environment", 2003).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from corpuslens.llm.rows import pack_rows, unpack_rows
from corpuslens.workspace import checkpoint

# ``monotonically_increasing_id`` stores the row position in these low bits, the partition id above.
_POSITION_BITS = 33


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows uniformly at random into shards whose sizes differ by at most one row.

    Adds ``shard`` and ``slot``, the row's zero-based, gapless index within the shard. A shard
    consists of pieces, each a slot range in its own partition, so no task holds a whole shard.

    Row values are ignored: null, long and duplicate rows each take one slot. With fewer rows than
    shards, the last shards are empty. The order is deterministic for a given seed and input
    partitions. The permuted partitions are checkpointed, so task retries assign rows identically.
    """
    if n_shards < 1:
        raise ValueError(f"Need at least one shard, got {n_shards}")
    local_order = xxhash64(lit(seed), lit("deal"), monotonically_increasing_id())
    permuted_df = pack_rows(df, order=local_order).sortWithinPartitions("order")
    indexed_df = checkpoint(
        permuted_df.select("row", monotonically_increasing_id().alias("place"))
    )

    partition_sizes = _partition_sizes(indexed_df)
    n_tasks = max(
        len(partition_sizes),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    matrix = CommunicationMatrix(
        partition_sizes, n_shards * ceil(n_tasks / n_shards), seed
    )
    assigned_df = indexed_df.withColumn(
        "piece", _assign_destination(matrix, col("place"))
    )
    repartitioned_df = assigned_df.repartitionById(matrix.pieces, "piece")

    final_order = xxhash64(lit(seed), lit("receive"), "place"), "place"
    position = row_number().over(Window.partitionBy("piece").orderBy(*final_order)) - 1
    # Pieces are assigned to shards round-robin; the first ``remainder`` pieces have one extra row.
    base_size, remainder = divmod(int(partition_sizes.sum()), matrix.pieces)
    shard = col("piece") % n_shards
    prior_pieces = floor(col("piece") / n_shards)
    first_slot = prior_pieces * base_size + least(
        prior_pieces, F.ceil((remainder - shard) / n_shards)
    )
    numbered_df = repartitioned_df.withColumn("slot", first_slot + position)
    return unpack_rows(numbered_df, shard=shard, slot=col("slot"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Each file is a sorted slot range."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each input partition to each of ``pieces`` near-equal output partitions.

    The full matrix is never materialized. The partition range is bisected recursively, and a
    sample seeded by the range splits the output capacity between the halves. Each task computes
    only the path to its own partition, and all tasks get identical samples on shared paths.
    """

    partition_sizes: np.ndarray
    pieces: int
    seed: int

    def row(self, partition: int) -> np.ndarray:
        """Return the number of rows that this partition sends to each piece."""
        base_size, remainder = divmod(int(self.partition_sizes.sum()), self.pieces)
        capacity = base_size + (np.arange(self.pieces) < remainder)
        low, high = 0, len(self.partition_sizes)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            left_counts = draw_hypergeometric(
                rng, capacity, int(self.partition_sizes[low:middle].sum())
            )
            if partition < middle:
                capacity, high = left_counts, middle
            else:
                capacity, low = capacity - left_counts, middle
        return capacity


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count for each category.

    A binomial draw gets close to the sample size, and further draws add or remove the difference.
    Every step treats all items symmetrically, so the distribution is exactly multivariate
    hypergeometric. NumPy's own sampler is limited to populations below 10^9.
    """
    sample = np.zeros_like(population)
    while shortfall := sample_size - int(sample.sum()):
        pool = population - sample if shortfall > 0 else sample
        sample += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sample


def _partition_sizes(indexed_df: DataFrame) -> np.ndarray:
    counts = dict(
        indexed_df.groupBy(shiftright("place", _POSITION_BITS)).count().collect()
    )
    return np.array(
        [counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)]
    )


def _assign_destination(matrix: CommunicationMatrix, row_id: Column) -> Column:
    @arrow_udf("int")
    def assign_partitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_boundaries = lru_cache(1)(
            lambda partition: np.cumsum(matrix.row(partition))
        )
        for row_ids in batches:
            partitions, positions = np.divmod(row_ids.to_numpy(), 2**_POSITION_BITS)
            destinations = np.empty(len(row_ids), np.int32)
            for partition in np.unique(partitions).tolist():
                mask = partitions == partition
                destinations[mask] = np.searchsorted(
                    get_boundaries(partition), positions[mask], "right"
                )
            yield pa.array(destinations)

    return assign_partitions(row_id)
