"""Durable intermediate results, stored in the cluster's shared checkpoint directory.

DataFrames reused by several steps are checkpointed rather than cached: the source text is scanned
once, nothing stays pinned in executor memory, and the data survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    get,
    lit,
    octet_length,
    pmod,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from corpuslens.limits import BROADCAST_BYTES
from corpuslens.session import default_setting
from corpuslens.sources.files import Files, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Makes Spark delete shuffle files when a query ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A partitioned loop processes a few large rows, so whole-stage codegen is not worth its overhead
# and the Arrow batches sent to Python workers are kept small.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.ui.explainMode": "simple",
    _SHUFFLE_CLEANUP_SETTING: "true",
}
_TRIES_PER_TASK = 32

# Spark allocates a slot of this size for every field; variable-width values need additional space.
_SLOT_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out and use a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="corpuslens-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory whose name starts with ``prefix``."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint and return them with truncated lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


class LoopCheckpoint:
    """Repeatedly truncates the lineage of an iterative job while keeping disk usage bounded."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint and return the loop state. The previous state is deleted and unreadable."""
        spark = state.sparkSession
        checkpoint_dir = new_folder(spark, "loop")
        with default_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            state.write.parquet(checkpoint_dir)
        if self._own_folder:
            Files(spark).remove_folder(self._own_folder)
        self._own_folder = checkpoint_dir
        return spark.read.schema(state.schema).parquet(escape_glob(checkpoint_dir))


class PartitionedLoop:
    """Checkpoints a loop's DataFrames, preserving their partitioning across iterations.

    A checkpoint only preserves partitioning when adaptive query execution is disabled. The loop
    therefore runs in a separate session, leaving the caller's configuration unchanged.
    """

    def __init__(self, spark: SparkSession, tasks: int) -> None:
        self._home = spark
        self._session = spark.newSession()
        self._own_folder: str | None = None
        for key, value in {
            **_LOOP_SETTINGS,
            "spark.sql.shuffle.partitions": tasks,
        }.items():
            self._session.conf.set(key, value)
        ids_by_partition = spark.range(_TRIES_PER_TASK * tasks).groupBy(
            pmod(F.hash("id"), tasks)
        )
        partition_keys = sorted(row[1] for row in ids_by_partition.min("id").collect())
        self._homes = lit(partition_keys).cast("array<long>")

    def deal(self, rows: DataFrame, index_col: str) -> DataFrame:
        """Assign consecutive values of an integer column to partitions in round-robin order.

        Only hash partitioning survives a checkpoint, so this adds a partition key column,
        ``home``, whose value hashes to the target partition.
        """
        partition_key = get(self._homes, pmod(index_col, array_size(self._homes)))
        return rows.withColumn("home", partition_key).repartition("home")

    def enter(self, rows: DataFrame) -> DataFrame:
        """Bind a loop-invariant DataFrame to the loop's session and checkpoint it."""
        return checkpoint(_bind_to_session(rows, self._session))

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint and return the loop state. The previous state is deleted and unreadable."""
        checkpointed = checkpoint(state)
        if self._own_folder:
            Files(self._session).remove_folder(self._own_folder)
        self._own_folder = (
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        return checkpointed

    def leave(self, rows: DataFrame) -> DataFrame:
        """Bind a result back to the caller's session."""
        return _bind_to_session(rows, self._home)


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame and the statistics collected while writing it.

    Attributes:
        count: The number of rows.
        payloads: The total size in bytes of each variable-width column.
        figures: The aggregate metrics requested by the caller, keyed by name.
    """

    rows: DataFrame
    count: int
    payloads: dict[str, int]
    figures: dict[str, Any]

    @property
    def size_bytes(self) -> int:
        """The estimated in-memory size in bytes."""
        fixed_bytes = self.count * (len(self.rows.columns) + 1) * _SLOT_BYTES
        return fixed_bytes + sum(
            self.payloads[field.name] for field in _variable_width_fields(self.rows)
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is within the broadcast size limit."""
        return self.size_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it fits. Use only for join keys that cannot be skewed."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows

    def view(self, rows: DataFrame) -> "Measured":
        """Reuse the statistics for a derived DataFrame that adds no rows or variable-width columns."""
        return replace(self, rows=rows)

    def renamed(self, renames: Mapping[str, str]) -> "Measured":
        """Return a copy with the given columns renamed."""
        payloads = {
            renames.get(name, name): size for name, size in self.payloads.items()
        }
        return replace(
            self, rows=self.rows.withColumnsRenamed(dict(renames)), payloads=payloads
        )


def measure(rows: DataFrame, /, **figures: Column) -> Measured:
    """Checkpoint ``rows``, collecting size statistics and the given aggregates in the same pass."""
    fields = _variable_width_fields(rows)
    size_exprs = {
        f"_bytes_{field.name}": F.sum(_payload_bytes(field)) for field in fields
    }
    agg_exprs = {"_count": F.count("*"), **size_exprs, **figures}
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, *[agg_exprs[name].alias(name) for name in agg_exprs])
    )
    metrics = observation.get
    payloads = {field.name: metrics[f"_bytes_{field.name}"] or 0 for field in fields}
    return Measured(
        checkpointed,
        metrics["_count"],
        payloads,
        {name: metrics[name] for name in figures},
    )


def _bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    view_name = f"corpuslens_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _variable_width_fields(rows: DataFrame) -> list[StructField]:
    return [
        field
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]


def _payload_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return octet_length(field.name)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return array_size(field.name).cast("long") * _SLOT_BYTES
    return octet_length(to_json(field.name))
