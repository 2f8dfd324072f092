"""Helpers for splitting work into blocks of bounded size and assigning them to partitions."""

from math import ceil

from pyspark.sql import DataFrame, GroupedData, SparkSession

from corpuslens.limits import TASK_CELLS

_TASKS_PER_CORE = 4

# Below this fraction of TASK_CELLS, a task's startup overhead exceeds its processing time.
_SMALLEST_BLOCK_SHARE = 1 / 64


def parallelism(spark: SparkSession) -> int:
    """Return the task limit per stage: a few per core, or the shuffle partition count if larger."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def block_count(spark: SparkSession, num_cells: int, size_multiplier: int = 1) -> int:
    """Return the number of blocks to split ``num_cells`` matrix cells into.

    The count needed to meet the block size limit is rounded up to a multiple of the core count,
    then capped to avoid very small blocks.

    Args:
        size_multiplier: The block size limit, as a multiple of ``TASK_CELLS``.
    """
    full_blocks = num_cells / TASK_CELLS.of(spark)
    num_cores = spark.sparkContext.defaultParallelism
    max_blocks = ceil(full_blocks / _SMALLEST_BLOCK_SHARE)
    return max(
        1, min(num_cores * ceil(full_blocks / size_multiplier / num_cores), max_blocks)
    )


def group_by_number(
    df: DataFrame, id_col: str, num_ids: int, *group_cols: str
) -> GroupedData:
    """Group by an integer column with ``num_ids`` consecutive values, then by ``group_cols``.

    Ids are assigned to partitions round-robin. Hash partitioning would put several ids in some
    partitions and leave others empty.
    """
    num_partitions = max(1, min(num_ids, parallelism(df.sparkSession)))
    return df.repartitionById(num_partitions, id_col).groupBy(id_col, *group_cols)
