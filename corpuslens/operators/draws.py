"""Single-pass aggregation of KL divergence sums for hundreds of resamples of the articles.

Each *draw* (resample) gives every article an integer weight derived from its sampling key, the
*lot*. For rare words, tasks emit one lot per occurrence and the weights are derived after the
shuffle. For frequent words, they emit one pre-aggregated vector of per-draw counts. Adding draws
therefore multiplies neither the shuffled row count nor, for most words, the row size.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, posexplode

from corpuslens.functions.text import has_words
from corpuslens.limits import PART_CELLS, TASK_CELLS
from corpuslens.operators.arrays import (
    count_pairs,
    factorize,
    from_binaries,
    factorize_keys,
    split_words,
    to_binaries,
    to_vectors,
)
from corpuslens.operators.sparse import SparseRows, downcast_integers, sum_rows_by_group

# Maps binary-encoded lots to a weight matrix with one row per article and one column per draw.
WeightFunction = Callable[[pa.Array], np.ndarray]

# A batch of (``scope``, ``source``, ``word``) keys and a count matrix with one row per key.
_Vectors = tuple[pa.RecordBatch, np.ndarray]

# Index of the extra, prepended draw that gives every article a weight of 1.
UNWEIGHTED = 0

# Estimated bytes of text per matrix cell, i.e. per distinct word in an article.
_TEXT_BYTES_PER_CELL = 10

# Number of in-memory copies needed to merge the counts of frequent words.
_MERGE_COPIES = 4

_COUNTS_SCHEMA = "scope long, source string, word string, lots binary, counts binary"
_SUMS_SCHEMA = "scope long, source string, tokens array<double>, terms array<double>"


def sums_per_draw(
    articles: DataFrame,
    weight_fn: WeightFunction,
    num_draws: int,
    lot_bytes: int,
    resample_pool: bool,
) -> DataFrame:
    """Compute ``tokens`` and ``terms`` for ``kl_from_counts`` per scope, source and draw.

    Args:
        articles: DataFrame with ``scope``, ``source``, ``lot`` and ``text``. Each source is
            compared with the pool of all articles in the same integer scope.
        lot_bytes: Fixed size in bytes of each lot, which is a long or a binary value.
        resample_pool: Whether to apply each draw's weights to the pool as well as the source.
    """
    spark = articles.sparkSession
    buffer_limit = TASK_CELLS.of(spark) // _MERGE_COPIES
    batch_limit = PART_CELLS.of(spark)

    def build_weights(lots: pa.Array) -> np.ndarray:
        return np.insert(weight_fn(lots), UNWEIGHTED, 1, axis=1)

    def estimate_text_cells(batch: pa.RecordBatch) -> np.ndarray:
        return _byte_lengths(batch["text"]) // _TEXT_BYTES_PER_CELL

    def estimate_lot_cells(batch: pa.RecordBatch) -> np.ndarray:
        return np.maximum(_byte_lengths(batch["lots"]) // lot_bytes, 1) * (
            num_draws + 1
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in _rebatch(batches, estimate_text_cells, batch_limit):
            rare, *frequent = _count_batch(batch, build_weights, num_draws + 1)
            yield rare
            buffer = [_sum_by_key([*buffer, frequent])] if len(frequent[0]) else buffer
            if buffer and buffer[0][1].size > buffer_limit:
                yield _pack_counts(*buffer.pop())
        yield from (_pack_counts(*vectors) for vectors in buffer)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = _rebatch(batches, estimate_lot_cells, max(buffer_limit, batch_limit))
        partials = (
            _decode_draw_counts(batch, build_weights, num_draws + 1, lot_bytes)
            for batch in slices
        )
        for keys, counts in _totals_by_word(partials):
            yield _score_words(
                keys, counts, counts if resample_pool else counts[:, [UNWEIGHTED]]
            )

    return (
        articles.filter(has_words("text"))
        .select(col("scope").cast("long"), "source", "lot", "text")
        .sortWithinPartitions("scope", "source")
        .mapInArrow(count_partition, _COUNTS_SCHEMA)
        .repartition("scope", "word")
        .sortWithinPartitions("scope", "word")
        .mapInArrow(score_partition, _SUMS_SCHEMA)
        .select("*", posexplode(arrays_zip("tokens", "terms")).alias("draw", "sums"))
        .groupBy("scope", "source", "draw")
        .agg(F.sum("sums.tokens").alias("tokens"), F.sum("sums.terms").alias("terms"))
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Split batches, in order, into slices whose size exceeds ``limit`` by at most one row."""
    for batch in batches:
        splits = np.flatnonzero(np.diff(np.cumsum(size_fn(batch)) // limit)) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *splits.tolist(), len(batch)])
        )


def _byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def _count_batch(
    articles: pa.RecordBatch, weight_fn: WeightFunction, vector_size: int
) -> tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]:
    """Return the rare words with their lots, then the keys and counts of the frequent words."""
    group_keys = articles.select(["scope", "source"])
    lots = articles["lot"]
    lots = (
        to_binaries(lots.to_numpy()[:, None])
        if pa.types.is_integer(lots.type)
        else lots
    )
    rows, words = split_words(articles["text"])
    group_codes, _ = factorize_keys(*group_keys.columns)
    codes, key_rows = factorize_keys(pa.array(group_codes[rows]), words)
    keys = group_keys.take(rows[key_rows]).append_column("word", words.take(key_rows))

    packed = from_binaries(lots, np.uint8).reshape(len(lots), -1)
    freqs = np.bincount(codes)
    is_rare = freqs * packed.shape[1] <= vector_size
    is_rare_token = is_rare[codes]
    rare_rows = rows[is_rare_token][np.argsort(codes[is_rare_token], kind="stable")]
    rare = keys.filter(is_rare).append_column(
        "lots", to_binaries(packed[rare_rows], freqs[is_rare])
    )
    counts = np.zeros((0, vector_size))
    if not is_rare.all():
        cells = count_pairs(
            np.cumsum(~is_rare)[codes[~is_rare_token]] - 1, rows[~is_rare_token]
        )
        counts = SparseRows.from_cells(*cells).times(weight_fn(lots))
    rare = rare.append_column("counts", pa.nulls(len(rare), pa.binary()))
    return rare, keys.filter(~is_rare), counts


def _pack_counts(keys: pa.RecordBatch, counts: np.ndarray) -> pa.RecordBatch:
    """Serialize each frequent word's counts using the smallest integer type that fits."""
    vectors = pa.array(
        [downcast_integers(row).tobytes() for row in counts.astype(np.int64)],
        pa.binary(),
    )
    keys = keys.append_column("lots", pa.nulls(len(keys), pa.binary()))
    return keys.append_column("counts", vectors)


def _sum_by_key(partials: list[_Vectors]) -> _Vectors:
    """Sum the count vectors by key, keeping the keys in first-seen order."""
    keys = pa.concat_batches([keys for keys, _ in partials])
    codes, key_rows = factorize_keys(*keys.columns)
    return keys.take(key_rows), sum_rows_by_group(
        np.vstack([counts for _, counts in partials]), codes
    )


def _decode_draw_counts(
    batch: pa.RecordBatch, weight_fn: WeightFunction, vector_size: int, lot_bytes: int
) -> _Vectors:
    """Decode each row's per-draw counts from its packed vector or its lots."""
    counts = _unpack_counts(batch["counts"].fill_null(b""), vector_size)
    row_lots = batch["lots"].fill_null(b"")
    if len(packed := from_binaries(row_lots, np.uint8)):
        codes, lots = factorize(to_binaries(packed.reshape(-1, lot_bytes)))
        rows = np.repeat(
            np.arange(len(batch)), pc.binary_length(row_lots).to_numpy() // lot_bytes
        )
        counts += SparseRows.from_cells(*count_pairs(rows, codes), len(batch)).times(
            weight_fn(lots)
        )
    return batch.drop_columns(["lots", "counts"]), counts


def _totals_by_word(partials: Iterator[_Vectors]) -> Iterator[_Vectors]:
    """Sum partial counts sorted by word, buffering the last word because it may span batches."""
    buffer = []
    for partial in partials:
        keys, counts = _sum_by_key([*buffer, partial])
        word_codes, _ = factorize_keys(keys["scope"], keys["word"])
        num_complete = int(np.count_nonzero(word_codes != word_codes[-1]))
        if num_complete:
            yield keys[:num_complete], counts[:num_complete]
        buffer = [(keys[num_complete:], counts[num_complete:])]
    yield from buffer


def _score_words(
    keys: pa.RecordBatch, counts: np.ndarray, pool_counts: np.ndarray
) -> pa.RecordBatch:
    """Compute partial sums per scope and source. The batch must hold all rows for its words."""
    word_codes, _ = factorize_keys(keys["scope"], keys["word"])
    pooled = sum_rows_by_group(pool_counts, word_codes)[word_codes]
    terms = counts * np.log(np.maximum(counts, 1) / np.maximum(pooled, 1))
    group_codes, key_rows = factorize_keys(keys["scope"], keys["source"])
    return (
        keys.select(["scope", "source"])
        .take(key_rows)
        .append_column("tokens", to_vectors(sum_rows_by_group(counts, group_codes)))
        .append_column("terms", to_vectors(sum_rows_by_group(terms, group_codes)))
    )


def _unpack_counts(vectors: pa.Array, vector_size: int) -> np.ndarray:
    """Decode ``_pack_counts`` vectors, inferring dtype from length. Empty values become zeros."""
    widths = pc.binary_length(vectors).to_numpy() // vector_size
    counts = np.zeros((len(vectors), vector_size))
    for width in np.unique(widths[widths > 0]):
        mask = widths == width
        counts[mask] = from_binaries(vectors.filter(mask), f"u{width}").reshape(
            -1, vector_size
        )
    return counts
