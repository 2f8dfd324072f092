"""Distributed EM loop: each block computes expected counts, which are summed across blocks.

A block's expected counts form one matrix, with a row of topic totals followed by a row per word.
Only the leading rows are *shared* with other blocks and go through the exchange. The other rows,
the word counts and the article-topic counts stay in the block's partition between iterations.

A block has one DataFrame row per part, plus a *header* row with metadata common to all parts.
A worker reads the header and then streams the parts, so it holds the block's per-word state in
memory but not all of its sparse counts or articles.

The matrix is never transferred whole, because Spark and Arrow copy each value several times in
transit. It is split into chunks (*strips*), each with an input row before the parts and an output
row after them.
"""

import logging
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby, islice, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from corpuslens.limits import PART_CELLS
from corpuslens.operators.arrays import to_binaries, to_vectors
from corpuslens.operators.partitioning import parallelism
from corpuslens.operators.sparse import SparseRows
from corpuslens.operators.topics import em
from corpuslens.operators.topics.blocks import ArticleBlocks, count_part_words
from corpuslens.operators.topics.exchange import (
    MESSAGE_FIELDS,
    Exchange,
    from_wire,
    build_messages,
)
from corpuslens.operators.topics.settings import TopicSettings
from corpuslens.workspace import PartitionedLoop, checkpoint

_PART_FIELDS = """
    block int, part int, model long, blocks int, words array<string>, counts array<long>,
    article_ids binary, seeds binary, by_article binary, by_word binary
"""
_HEADER_FIELDS = "block int, shared int, ids binary, word_rows array<binary>"
_BLOCK_KEYS = ["home", "block"]
_PART_KEYS = [*_BLOCK_KEYS, "part"]
_RESULT_FIELDS = "word_id long, article_id long, tokens long, amounts array<double>"
_STATE_FIELDS = f"part int, own binary, sent array<struct<{MESSAGE_FIELDS}>>"
_MESSAGES_TYPE = pa.list_(
    pa.struct({"shard": pa.int32(), "ids": pa.binary(), "amounts": pa.binary()})
)
_STATE_TYPE = pa.struct(
    {"part": pa.int32(), "own": pa.binary(), "sent": _MESSAGES_TYPE}
)
_RESULT_BATCH_SIZE = 2**14

# Sorting by ``part`` orders a block's rows as: header, input strips, parts, output strips.
# A strip's ``part`` value is its index plus the input or output offset.
_HEAD_PART = -(2**30) - 1
_STRIPS_IN = -(2**30)
_STRIPS_OUT = 2**30

_log = logging.getLogger(__name__)


def pack_parts(blocks: ArticleBlocks) -> DataFrame:
    """Pack each part into one row: serialized count matrices, distinct ``words`` and ``counts``."""
    keys = [*blocks.by, "block", "part", "model", "blocks"]

    def pack_part(rows: pa.Table) -> pa.Table:
        articles, words, counts = count_part_words(rows)
        packed = {
            "words": pa.ListArray.from_arrays([0, len(words)], words),
            "counts": to_vectors(counts.by_word.row_sums().astype(np.int64)[None]),
            "article_ids": [
                articles["article_id"].to_numpy().astype(np.int64).tobytes()
            ],
            "seeds": [articles["seed"].to_numpy().tobytes()],
            "by_article": [counts.by_article.to_bytes()],
            "by_word": [counts.by_word.to_bytes()],
        }
        return pa.table({name: articles[name][:1] for name in keys} | packed)

    rows = blocks.articles.select(*keys, "article_id", "seed", "words", "counts")
    return blocks.group(rows, "block", "part").applyInArrow(
        pack_part, blocks.keyed_schema(_PART_FIELDS)
    )


def explode_part_words(blocks: ArticleBlocks, parts: DataFrame) -> DataFrame:
    """Return one row per part and ``word``, with its index (``place``) and ``count`` in the part."""
    terms = posexplode(arrays_zip("words", "counts")).alias("place", "term")
    keys = [*blocks.by, "block", "part", "model", "blocks"]
    fields = col("term.words").alias("word"), col("term.counts").alias("count")
    return parts.select(*keys, terms).select(*keys, "place", *fields)


def build_block_headers(blocks: ArticleBlocks, encoded: DataFrame) -> DataFrame:
    """Build one header per block: its ``ids``, ``shared`` row count and per-part ``word_rows``.

    Args:
        encoded: Output of ``explode_part_words`` with ``word_id`` and ``is_shared``. Word ids
            must exceed all block ids, because a model's number is the id of its topic totals row.
            That row is shared when ``shares_totals`` is true.
    """
    keys = [*blocks.by, "block"]

    def build_header(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        unshared_offset = pc.max(pc.list_flatten(parts["word_id"])).as_py() + 1
        sort_keys = [
            ids.values.to_numpy()
            + unshared_offset * ~flags.values.to_numpy(zero_copy_only=False)
            for ids, flags in zip(parts["word_id"], parts["is_shared"])
        ]
        ids = np.sort(pc.unique(pa.chunked_array(sort_keys)).to_numpy())
        word_rows = [
            np.searchsorted(ids, part_keys).astype(np.uint32).tobytes()
            for part_keys in sort_keys
        ]
        header = {
            "shared": np.int32(
                [
                    parts["shares_totals"][0].as_py()
                    + np.searchsorted(ids, unshared_offset)
                ]
            ),
            "ids": [
                np.append(parts["model"][0].as_py(), ids % unshared_offset).tobytes()
            ],
            "word_rows": [word_rows],
        }
        return pa.table({name: parts[name][:1] for name in keys} | header)

    words = sort_array(collect_list(struct("place", "word_id", "is_shared"))).alias(
        "words"
    )
    part_cols = [*blocks.by, "part", "model", "shares_totals"]
    parts = blocks.group(encoded, "block", *part_cols).agg(words)
    grouped = parts.select(
        "block", *part_cols, "words.word_id", "words.is_shared"
    ).groupBy("block")
    return grouped.applyInArrow(build_header, blocks.keyed_schema(_HEADER_FIELDS))


@dataclass(frozen=True)
class Iteration:
    """EM iteration parameters. One model per ``topic_counts`` entry is stacked column-wise."""

    settings: TopicSettings
    topic_counts: tuple[int, ...]
    shard_size: int
    strips: int = 1


class _Part(NamedTuple):
    """A batch of articles with expected counts (``amounts``) and block word indices (``words``)."""

    article_ids: np.ndarray
    seeds: np.ndarray
    counts: em.PartCounts
    words: np.ndarray
    amounts: np.ndarray | None


class _Block:
    """Worker state while streaming a block's parts: per-word expected counts and probabilities."""

    def __init__(
        self, header: pa.StructScalar, iteration: Iteration, by: Sequence[str] = ()
    ) -> None:
        self._iteration = iteration
        self._keys = {name: header[name] for name in by}
        self._ids = _decode_array(header["ids"])
        self._shared = header["shared"].as_py()
        self._vocabulary = header["vocabulary"].as_py()
        self._word_rows = deque(
            _decode_array(rows, np.uint32) for rows in header["word_rows"].values
        )
        self._shape = len(self._ids), sum(iteration.topic_counts)
        self._strips = (
            self._ids[: self._shared] // iteration.shard_size % iteration.strips
        )
        self._amounts = self._probabilities = None

    def load(self, row: pa.StructScalar) -> None:
        """Load a strip's shared ``totals`` and local (``own``) rows. No-op on the first pass."""
        if not row["own"].is_valid:
            return
        if self._amounts is None:
            self._amounts = np.empty(self._shape)
        shared_rows, local_rows = self._rows_of(row["part"].as_py() - _STRIPS_IN)
        totals = np.concatenate([[], *map(from_wire, row["totals"].values or ())])
        self._amounts[shared_rows] = totals.reshape(-1, self._shape[1])
        self._amounts[local_rows] = _decode_array(row["own"], float).reshape(
            -1, self._shape[1]
        )

    def read(self, row: pa.StructScalar) -> _Part:
        """Deserialize the block's next part from its row."""
        # Workers are reused across tasks, and Arrow's pool would otherwise retain all its memory.
        pa.default_memory_pool().release_unused()
        buffers = row["by_article"].as_buffer(), row["by_word"].as_buffer()
        ids = _decode_array(row["article_ids"])
        counts = map(SparseRows.from_bytes, buffers)
        expected_counts = (
            _decode_array(row["own"], float).reshape(len(ids), -1)
            if row["own"].is_valid
            else None
        )
        word_rows = self._word_rows.popleft()
        return _Part(
            ids,
            _decode_array(row["seeds"]),
            em.PartCounts(*counts),
            word_rows,
            expected_counts,
        )

    def begin_step(self) -> None:
        """Convert the previous counts, if any, to probabilities and reset the accumulator."""
        if (previous := self._amounts) is not None:
            settings = self._iteration.settings
            self._probabilities = em.to_probabilities(
                previous[1:], previous[0], self._vocabulary, settings
            )
        self._amounts = np.zeros(self._shape)

    def advance(self, part: _Part) -> _Part:
        """Return the part with updated expected counts, and add them to the block's totals."""
        by_article, by_word = map(np.hstack, zip(*self._divide(part)))
        self._amounts[0] += by_article.sum(axis=0)
        self._amounts[1:][part.words] += by_word
        return part._replace(amounts=by_article)

    def state(self, strip: int) -> pa.StructArray:
        """Return a strip's local rows and outgoing messages. Call after advancing all parts."""
        self._probabilities = None
        shared_rows, local_rows = self._rows_of(strip)
        messages = build_messages(
            self._ids[shared_rows],
            self._amounts[shared_rows],
            self._iteration.shard_size,
        )
        return _state(_STRIPS_IN + strip, self._amounts[local_rows].copy(), messages)

    def finish(
        self, rows: Iterable[pa.StructScalar], num_steps: int = 1
    ) -> Iterator[pa.RecordBatch]:
        """Run the final steps and yield results. Multiple steps keep all packed parts in memory."""
        parts = map(self.read, rows)
        for _ in range(num_steps - 1):
            self.begin_step()
            parts = list(map(self.advance, parts))
        self.begin_step()
        for part in map(self.advance, parts):
            tokens = part.counts.by_article.row_sums().astype(np.int64)
            yield self._tallies(
                part.amounts, article_id=part.article_ids, tokens=tokens
            )
        for start in range(1, len(self._ids), _RESULT_BATCH_SIZE):
            word_rows = slice(start, start + _RESULT_BATCH_SIZE)
            yield self._tallies(
                self._amounts[word_rows].copy(), word_id=self._ids[word_rows]
            )

    def _rows_of(self, strip: int) -> tuple[np.ndarray, slice]:
        """Return the indices of a strip's shared rows (whole exchange shards) and local rows."""
        local_rows = slice(self._shared + strip, None, self._iteration.strips)
        return np.flatnonzero(self._strips == strip), local_rows

    def _divide(self, part: _Part) -> Iterator[em.ExpectedCounts]:
        """Yield the part's next expected counts for each model."""
        settings = self._iteration.settings
        bounds = [0, *accumulate(self._iteration.topic_counts)]
        for start, end in pairwise(bounds):
            if part.amounts is None:
                yield em.start(part.counts, part.seeds, end - start, settings)
            else:
                word_probs = self._probabilities[part.words, start:end]
                yield em.run_em_step(
                    part.counts, part.amounts[:, start:end], word_probs, settings
                )

    def _tallies(
        self, expected_counts: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        keys = {
            name: pa.repeat(key, len(expected_counts))
            for name, key in self._keys.items()
        }
        nulls = pa.nulls(len(expected_counts), pa.int64())
        null_cols = dict.fromkeys(["word_id", "article_id", "tokens"], nulls)
        return pa.record_batch(
            keys | null_cols | columns | {"amounts": to_vectors(expected_counts)}
        )


def run_iterations(
    blocks: ArticleBlocks,
    parts: DataFrame,
    headers: DataFrame,
    iteration: Iteration,
    exchange: Exchange,
    prior_messages: DataFrame | None = None,
) -> DataFrame:
    """Run EM and materialize each block's ``amounts``, one row per ``word_id`` or ``article_id``.

    Args:
        parts: Output of ``pack_parts``.
        headers: Output of ``build_block_headers``, with each model's ``vocabulary`` size.
        prior_messages: Constant messages added to the totals in every iteration.
    """
    spark, by = parts.sparkSession, list(blocks.by)
    part_rows = parts.select(
        "block", "part", "article_ids", "seeds", "by_article", "by_word"
    )
    null_cols = {
        "own": lit(None).cast("binary"),
        "totals": lit(None).cast("array<binary>"),
    }
    headers = headers.withColumn("part", lit(_HEAD_PART))
    schema = blocks.keyed_schema(_RESULT_FIELDS)

    def run_final_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_iter_rows(batches), lambda row: row["block"].as_py()):
            block = _Block(next(rows), iteration, by)
            for strip in islice(rows, iteration.strips):
                block.load(strip)
            yield from block.finish(rows)

    def fit_single_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        header, *rows = sorted(_iter_rows(batches), key=lambda row: row["part"].as_py())
        yield from _Block(header, iteration, by).finish(
            rows, 1 + iteration.settings.iterations
        )

    if blocks.most <= 1 and prior_messages is None:
        # Blocks with no shared rows need no synchronization between iterations.
        state = part_rows.unionByName(headers, allowMissingColumns=True).withColumns(
            null_cols
        )
        return checkpoint(blocks.group(state).applyInArrow(fit_single_block, schema))

    headers = checkpoint(headers)
    iteration = replace(
        iteration, strips=_strip_count(headers, sum(iteration.topic_counts))
    )
    control_rows = headers.unionByName(
        _strip_rows(headers, iteration.strips), allowMissingColumns=True
    )
    state = part_rows.unionByName(control_rows, allowMissingColumns=True).withColumns(
        null_cols
    )
    loop = PartitionedLoop(spark, tasks=min(blocks.count, parallelism(spark)))
    state = _run_em_loop(loop, state, iteration, exchange, prior_messages)
    return loop.leave(loop.advance(state.mapInArrow(run_final_step, schema)))


def _strip_count(headers: DataFrame, width: int) -> int:
    """Return how many strips of about ``PART_CELLS`` values the largest matrix needs."""
    max_rows = headers.agg(F.max(octet_length("ids"))).first()[0] // np.int64().nbytes
    return min(ceil(max_rows * width / PART_CELLS.of(headers.sparkSession)), max_rows)


def _strip_rows(headers: DataFrame, num_strips: int) -> DataFrame:
    """Generate the ``block`` and ``part`` keys of each strip's input and output rows."""
    ranges = [
        sequence(lit(start), lit(start + num_strips - 1))
        for start in (_STRIPS_IN, _STRIPS_OUT)
    ]
    return headers.select("block", explode(concat(*ranges)).alias("part"))


def _run_em_loop(
    loop: PartitionedLoop,
    initial_state: DataFrame,
    iteration: Iteration,
    exchange: Exchange,
    prior_messages: DataFrame | None,
) -> DataFrame:
    """Run all but the last iteration and return the sorted rows with ``own`` and ``totals``."""
    active_blocks: dict[int, _Block] = {}
    last_strip = iteration.strips - 1

    # Unlike a map, an aggregate preserves partitioning. It loads a whole group at once, so each
    # row is its own group. A task processes the rows in order and keeps block state between calls.
    @arrow_udf(f"array<struct<{_STATE_FIELDS}>>")
    def process_row(rows: pa.Array) -> pa.Scalar:
        (row,) = rows
        block_id = row["block"].as_py()
        part = row["part"].as_py()
        if part == _HEAD_PART:
            active_blocks[block_id] = _Block(row, iteration)
        elif part < 0:
            active_blocks[block_id].load(row)
            if part == _STRIPS_IN + last_strip:
                active_blocks[block_id].begin_step()
        elif part < _STRIPS_OUT:
            return _to_list_array(
                _state(
                    part,
                    active_blocks[block_id]
                    .advance(active_blocks[block_id].read(row))
                    .amounts,
                )
            )[0]
        else:
            block = (
                active_blocks.pop(block_id)
                if part == _STRIPS_OUT + last_strip
                else active_blocks[block_id]
            )
            return _to_list_array(block.state(part - _STRIPS_OUT))[0]
        return pa.scalar([], pa.list_(_STATE_TYPE))

    next_states = process_row(struct(*initial_state.columns)).alias("states")
    totals = sort_array(collect_list(struct("shard", "amounts")))["amounts"].alias(
        "totals"
    )
    strip = (col("shard") % iteration.strips + _STRIPS_IN).alias("part")
    current = loop.enter(
        loop.deal(initial_state, "block").sortWithinPartitions(_PART_KEYS)
    )
    static_rows = current.drop("own", "totals")
    prior_messages = prior_messages and loop.enter(prior_messages)
    for step in range(iteration.settings.iterations):
        state = (
            current.groupBy(_PART_KEYS)
            .agg(next_states)
            .select(*_BLOCK_KEYS, inline("states"))
        )
        # Materialize under different column names, or Spark would detect a self-join below and
        # shuffle the state.
        materialized = loop.advance(
            state.toDF(*[f"last_{name}" for name in state.columns])
        )
        state = materialized.toDF(*state.columns)
        messages = state.selectExpr("block", "inline(sent)")
        replies = exchange.totals(
            messages.unionByName(prior_messages) if prior_messages else messages
        )
        strip_totals = (
            loop.deal(replies, "block").groupBy(*_BLOCK_KEYS, strip).agg(totals)
        )
        expected_counts = state.drop("sent").join(strip_totals, _PART_KEYS, "left")
        current = static_rows.join(expected_counts, _PART_KEYS, "left")
        _log.debug(
            "Topic iteration %d of %d is done", step, iteration.settings.iterations
        )
    return current.filter(col("part") < _STRIPS_OUT).sortWithinPartitions(_PART_KEYS)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _decode_array(binary: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(binary.as_buffer(), dtype)


def _to_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _state(
    part: int, local_counts: np.ndarray, messages: pa.RecordBatch | None = None
) -> pa.StructArray:
    message_list = (
        pa.nulls(1, _MESSAGES_TYPE)
        if messages is None
        else _to_list_array(messages.to_struct_array())
    )
    values = [
        pa.array([part], pa.int32()),
        to_binaries(local_counts.reshape(1, -1)),
        message_list,
    ]
    return pa.StructArray.from_arrays(values, fields=list(_STATE_TYPE))
