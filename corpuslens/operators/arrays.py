"""NumPy and Arrow helpers for processing a batch of rows within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment, the shifts and the multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

Values = pa.Array | pa.ChunkedArray


def factorize(values: Values) -> tuple[np.ndarray, pa.Array]:
    """Return dense integer codes and the unique values in first-seen order, including null."""
    encoded = _combine_chunks(values).dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def factorize_keys(*keys: Values) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense code for each row's composite key and a representative row index per code."""
    combined = np.zeros(len(keys[0]), np.int64)
    for key in keys:
        codes, uniques = factorize(key)
        combined = combined * len(uniques) + codes
    codes, uniques = factorize(pa.array(combined))
    key_rows = np.empty(len(uniques), np.int64)
    key_rows[codes] = np.arange(len(codes))
    return codes, key_rows


def split_words(texts: Values) -> tuple[np.ndarray, pa.Array]:
    """Split texts with the default tokenizer and return each token's row index and word.

    This is the Arrow equivalent of ``functions.text.words`` for tasks that count in NumPy.
    Passing them whole texts is much cheaper than passing arrays of words.
    """
    tokens = pc.utf8_split_whitespace(
        pc.replace_substring(to_valid_utf8(_combine_chunks(texts)), '"', "")
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    rows = pc.list_parent_indices(tokens).filter(is_word)
    return rows.to_numpy(), tokens.flatten().filter(is_word)


def count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and count of each distinct pair."""
    width = columns.max() + 1
    flat_indices, counts = np.unique(rows * width + columns, return_counts=True)
    return *np.divmod(flat_indices, width), counts


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's rows as single-row tables, for DataFrames with one block per row."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield pa.table(batch.slice(row, 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an array column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def from_vectors(vectors: Values, size: int) -> np.ndarray:
    """Convert an array column of vectors of length ``size`` to a matrix of doubles."""
    return (
        _combine_chunks(vectors)
        .flatten()
        .to_numpy()
        .astype(float, copy=False)
        .reshape(-1, size)
    )


def to_binaries(
    matrix: np.ndarray, run_lengths: np.ndarray | None = None
) -> pa.BinaryArray:
    """Serialize a matrix to a binary column with one value per row, or per run of rows."""
    bounds = (
        np.arange(len(matrix) + 1)
        if run_lengths is None
        else np.cumsum([0, *run_lengths])
    )
    offsets = pa.array(bounds * matrix.shape[1] * matrix.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(matrix.ravel())]
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binaries(binaries: Values, dtype: np.dtype | type | str = float) -> np.ndarray:
    """Deserialize all values of a binary column into one flat array of ``dtype``."""
    return np.frombuffer(b"".join(binaries.to_numpy(zero_copy_only=False)), dtype)


def random_bits(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit integers per key, deterministically across tasks."""
    increments = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_SPLITMIX_GAMMA)
    state = keys.astype(np.uint64)[:, None] + increments
    for shift, multiplier in _SPLITMIX_STEPS:
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return state


def to_valid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes from raw files, as the JVM does when it splits text."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in raw])
    return texts


def _combine_chunks(values: Values) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
