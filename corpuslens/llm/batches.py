"""Executor-side helpers for processing Arrow text batches in size-bounded slices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from corpuslens.operators.arrays import to_valid_utf8

# Intermediate arrays are many times larger than the input text, so batches are sliced to roughly
# this size and the worker emits each output chunk before computing the next.
SLICE_BYTES = 2 * 2**20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_SPACE = ord(" ")
_ASCII_NON_ALNUM_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function whose first argument is a text array.

    ``func`` receives whole texts, with nulls converted to empty strings and invalid UTF-8 replaced.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else [batch]
            yield from starmap(func, _iter_slices(*columns))

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batches, return_type)


def map_texts(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` as in ``make_text_udf``, but allow any number of output rows.

    ``func`` receives the columns of ``df``, the first of which must be the text column, and yields
    dicts of output columns keyed by name.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _iter_slices(*batch.columns):
                yield from map(pa.record_batch, func(*columns))

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets: each text's start, then the final end."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalise(texts: pa.Array) -> pa.Array:
    """Normalize texts to lowercase alphanumeric tokens separated by single spaces."""
    data, offsets = text_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " ")
    )
    data = np.frombuffer(data.tobytes().translate(_ASCII_NON_ALNUM_TO_SPACE), np.uint8)
    is_space = data == _SPACE
    extra_space_indices = np.flatnonzero(is_space[1:] & is_space[:-1])
    offsets = (offsets - np.searchsorted(extra_space_indices, offsets)).astype(np.int32)
    buffers = pa.py_buffer(offsets), pa.py_buffer(np.delete(data, extra_space_indices))
    return pc.ascii_trim(pa.StringArray.from_buffers(len(texts), *buffers), " ")


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts, in order.

    Attributes:
        vocabulary: The distinct tokens.
        codes: The vocabulary index of each token.
        owners: The index of the text each token belongs to.
        texts: The number of texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, token_lists: pa.Array) -> "Tokens":
        """Build from one token list per text, dropping empty and ASCII-whitespace-only tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        is_non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[codes]
        return cls(
            encoded.dictionary,
            codes[is_non_blank],
            text_indices[is_non_blank],
            len(token_lists),
        )

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(texts))

    def rewritten(self, replacements: pa.Array) -> "Tokens":
        """Map tokens using one replacement per vocabulary entry, dropping those mapped to null."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()[self.codes]
        return Tokens(
            encoded.dictionary, codes[codes >= 0], self.owners[codes >= 0], self.texts
        )

    def stems(self, length: int) -> "Tokens":
        """Keep tokens over ``length`` characters, truncated to that length with a ``*`` suffix."""
        stems = pc.utf8_replace_slice(self.vocabulary, length, 2**31, "*")
        is_longer = pc.greater(pc.utf8_length(self.vocabulary), length)
        return self.rewritten(pc.if_else(is_longer, stems, None))

    def distinct(self) -> "Tokens":
        """Deduplicate tokens within each text. Token order is not preserved."""
        keys = np.sort(self.owners << 32 | self.codes)
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return Tokens(self.vocabulary, keys & (2**32 - 1), keys >> 32, self.texts)

    def per_text(self, vocab_weights: pa.Array | None = None) -> np.ndarray:
        """Count the tokens in each text, optionally weighted per vocabulary entry."""
        weights = (
            None
            if vocab_weights is None
            else vocab_weights.to_numpy(zero_copy_only=False)[self.codes]
        )
        return np.bincount(self.owners, weights, self.texts).astype(np.int64)

    def per_entry(self, text_weights: np.ndarray | None = None) -> np.ndarray:
        """Count the occurrences of each vocabulary entry, optionally weighted per text."""
        weights = None if text_weights is None else text_weights[self.owners]
        return np.bincount(self.codes, weights, len(self.vocabulary)).astype(np.int64)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as batch copies use off-heap memory."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 4 * SLICE_BYTES)


def _iter_slices(texts: pa.Array, *other_columns: pa.Array) -> Iterator[list[pa.Array]]:
    columns = (
        to_valid_utf8(texts.fill_null("") if texts.null_count else texts),
        *other_columns,
    )
    end_offsets = np.cumsum(pc.binary_length(columns[0]).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield [column[start:end] for column in columns]
    # Workers are reused across tasks, and Arrow's pool would otherwise retain all allocated memory.
    pa.default_memory_pool().release_unused()
