"""Size thresholds that control execution strategy, trading off speed against memory.

Each limit is a Spark config that can be tuned per application with ``--conf``. Exceeding a limit
switches to another strategy with the same result; data is never dropped.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark config entry with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = Limit("spark.corpuslens.broadcastBytes", 64 * 2**20)

# Approximate number of non-zero matrix cells a NumPy task holds in memory at once.
TASK_CELLS = Limit("spark.corpuslens.taskCells", 4_000_000)

# Approximate number of cells a task unpacks at once. The rest stay packed at a few bytes each.
PART_CELLS = Limit("spark.corpuslens.partCells", 250_000)

# Maximum dimension of the dense, square column-by-column tile that a task builds.
TILE_COLUMNS = Limit("spark.corpuslens.tileColumns", 1024)

# Maximum number of blocks whose partial sums one task merges. More blocks use tree aggregation.
FAN_IN = Limit("spark.corpuslens.fanIn", 64)

# Maximum dimension of a matrix collected to compute its eigenvalues. Larger matrices are reduced
# on the cluster first.
DENSE_SIDE = Limit("spark.corpuslens.denseSide", 2048)
