"""Sparse all-reduce: sum matrix rows by integer id across blocks.

Ids are range-partitioned into fixed-size *shards*, and a block sends one message to each shard it
has ids in. Each task sums messages from a bounded number of blocks; beyond that fan-in, groups of
blocks (the ``team`` column) are combined by tree aggregation. This avoids skew even for ids in
every block, such as the most frequent word, and no task or broadcast ever holds a whole model.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, floor

from corpuslens.limits import FAN_IN, TASK_CELLS
from corpuslens.operators.arrays import factorize, from_binaries, to_binaries
from corpuslens.operators.partitioning import parallelism

MESSAGE_FIELDS = "shard int, ids binary, amounts binary"
_TOTALS_SCHEMA = "block int, shard int, amounts binary"
_SPLIT_DOUBLE_DTYPE = np.dtype([("lower", "V2"), ("upper", "V6")])
_ROWS_PER_CHUNK = 2**12


@dataclass(frozen=True)
class Exchange:
    """Layout of an all-reduce over ``senders`` blocks, numbered from 0."""

    senders: int
    fan_in: int
    shard_size: int
    tasks: int

    @classmethod
    def sized(
        cls, spark: SparkSession, num_senders: int, num_ids: int, width: int
    ) -> "Exchange":
        """Create an exchange sized for ``num_ids`` rows of ``width`` values each."""
        fan_in = max(min(FAN_IN.of(spark), num_senders), 2)
        ids_per_core = ceil(num_ids / spark.sparkContext.defaultParallelism)
        shard_size = max(min(TASK_CELLS.of(spark) // (fan_in * width), ids_per_core), 1)
        num_groups = ceil(num_ids / shard_size) * ceil(num_senders / fan_in)
        return cls(
            num_senders, fan_in, shard_size, max(min(num_groups, parallelism(spark)), 1)
        )

    def totals(self, sent: DataFrame, num_senders: int | None = None) -> DataFrame:
        """Reply to each message with the ``amounts`` for its ids, summed over all blocks."""
        num_teams = ceil((num_senders or self.senders) / self.fan_in)
        if num_teams == 1:
            return self._by_team(sent).applyInArrow(_reply_with_sums, _TOTALS_SCHEMA)
        combined = self._by_team(sent).applyInArrow(
            _combine_messages, f"block int, {MESSAGE_FIELDS}"
        )
        team_replies = self.totals(combined, num_teams).toDF("team", "shard", "amounts")
        cogrouped = self._by_team(sent.drop("amounts")).cogroup(
            self._grouped(team_replies)
        )
        return cogrouped.applyInArrow(_forward_replies, _TOTALS_SCHEMA)

    def _by_team(self, sent: DataFrame) -> GroupedData:
        team = floor(col("block") / self.fan_in).cast("int")
        return self._grouped(sent.withColumn("team", team))

    def _grouped(self, df: DataFrame) -> GroupedData:
        return df.repartition(self.tasks, "team", "shard").groupBy("team", "shard")


def build_messages(
    ids: np.ndarray, rows: np.ndarray, shard_size: int
) -> pa.RecordBatch:
    """Serialize a block's rows into one message per shard. ``ids`` must be sorted ascending."""
    shards, lengths = np.unique(ids // shard_size, return_counts=True)
    local_ids = to_binaries((ids % shard_size).astype(np.uint32)[:, None], lengths)
    amounts = to_binaries(_to_wire(rows), lengths)
    return pa.record_batch(
        {"shard": shards.astype(np.int32), "ids": local_ids, "amounts": amounts}
    )


def from_wire(amounts: pa.BinaryScalar) -> np.ndarray:
    """Deserialize the ``amounts`` of a message or reply into a flat float64 array."""
    packed = np.frombuffer(amounts.as_buffer(), "V6")
    values = np.zeros(len(packed), _SPLIT_DOUBLE_DTYPE)
    values["upper"] = packed
    return values.view("<f8")


def _to_wire(rows: np.ndarray) -> np.ndarray:
    """Round each float64 to its upper six bytes, preserving eleven significant digits."""
    packed = np.empty(rows.shape, "V6")
    for start in range(0, len(rows), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        rounded = np.ascontiguousarray(rows[chunk], "<f8").view("<u8") + 2**15
        packed[chunk] = rounded.view(_SPLIT_DOUBLE_DTYPE)["upper"]
    return packed.view(np.uint8)


def _sum_by_id(sent: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids, their sums, and each sent row's index into the distinct ids."""
    indices, ids = _factorize_ids(sent)
    end_offsets = np.cumsum(_message_lengths(sent))
    sums = None
    for message_indices, amounts in zip(
        np.split(indices, end_offsets[:-1]), sent["amounts"]
    ):
        rows = from_wire(amounts).reshape(len(message_indices), -1)
        if sums is None:
            sums = np.zeros((len(ids), rows.shape[1]))
        sums[message_indices] += rows
    return ids.to_numpy(), sums, indices


def _factorize_ids(sent: pa.Table) -> tuple[np.ndarray, pa.Array]:
    return factorize(pa.array(from_binaries(sent["ids"], np.uint32)))


def _message_lengths(sent: pa.Table) -> np.ndarray:
    return pc.binary_length(sent["ids"]).to_numpy() // np.uint32().nbytes


def _build_replies(sent: pa.Table, sums: np.ndarray, indices: np.ndarray) -> pa.Table:
    amounts = to_binaries(_to_wire(sums).take(indices, axis=0), _message_lengths(sent))
    return sent.select(["block", "shard"]).append_column("amounts", amounts)


def _reply_with_sums(sent: pa.Table) -> pa.Table:
    _, sums, indices = _sum_by_id(sent := sent.sort_by("block"))
    return _build_replies(sent, sums, indices)


def _combine_messages(sent: pa.Table) -> pa.Table:
    ids, sums, _ = _sum_by_id(sent.sort_by("block"))
    message = {"ids": [ids.tobytes()], "amounts": [_to_wire(sums).tobytes()]}
    return pa.table({"block": sent["team"][:1], "shard": sent["shard"][:1], **message})


def _forward_replies(sent: pa.Table, of_team: pa.Table) -> pa.Table:
    indices, ids = _factorize_ids(sent := sent.sort_by("block"))
    return _build_replies(
        sent, from_wire(of_team["amounts"][0]).reshape(len(ids), -1), indices
    )
