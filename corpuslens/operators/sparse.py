"""In-memory representation of the sparse matrix block processed by one task.

NumPy has no sparse matrix multiplication, but it multiplies batches of small dense matrices
quickly. Rows of similar length are therefore zero-padded to the same length and processed
together in a batch called a *slab*.
"""

from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Small enough for a slab's dense operands to fit in the CPU cache.
_SLAB_CELLS = 2048

# Row lengths are rounded up to this many significant bits, which keeps padding under 25%.
_LENGTH_BITS = 3


class Slab(NamedTuple):
    """A batch of equal-length rows: their indices, and each row's column indices and values."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class SparseRows:
    """A sparse matrix with ``height`` rows, whose non-empty rows are stored in ``slabs``."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> None:
        """Initialize from padded row lengths and flattened cells, ordered shortest row first."""
        self._arrays = lengths, columns, values
        self.height = len(lengths)
        self._slabs = list(_split_into_slabs(lengths, columns, values))

    @property
    def slabs(self) -> Iterator[Slab]:
        """Yield the slabs, lazily upcasting each one for arithmetic."""
        for rows, columns, values in self._slabs:
            yield Slab(rows, columns.astype(np.intp), values.astype(float))

    @classmethod
    def from_cells(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int = 0
    ) -> "SparseRows":
        """Build a matrix with at least ``height`` rows from COO-format cells in any order."""
        row_nnz = np.bincount(rows, minlength=height)
        alignment = 2 ** np.maximum(np.frexp(row_nnz)[1] - _LENGTH_BITS, 0)
        lengths = (row_nnz + alignment - 1) // alignment * alignment
        length_order = np.argsort(lengths, kind="stable")
        row_offsets = np.empty_like(lengths)
        row_offsets[length_order] = _start_offsets(lengths[length_order])

        row_major_order = np.argsort(
            rows.astype(np.int64) * (int(columns.max()) + 1) + columns
        )
        positions = np.arange(len(rows)) + np.repeat(
            row_offsets - _start_offsets(row_nnz), row_nnz
        )

        def pad_rows(cells: np.ndarray) -> np.ndarray:
            padded = np.zeros(lengths.sum(), cells.dtype)
            padded[positions] = cells[row_major_order]
            return padded

        return cls(
            downcast_integers(lengths),
            pad_rows(downcast_integers(columns)),
            pad_rows(downcast_integers(values)),
        )

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> "SparseRows":
        """Deserialize the output of ``to_bytes`` as a zero-copy view of ``data``."""
        reader = pa.BufferReader(data)
        return cls(_read_array(reader), _read_array(reader), _read_array(reader))

    def to_bytes(self) -> bytes:
        """Serialize the matrix to a binary value, which Spark transfers as a plain memory copy."""
        buffer = BytesIO()
        for array in self._arrays:
            np.save(buffer, array)
        return buffer.getvalue()

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per column of this matrix."""
        product = np.zeros((self.height, dense.shape[1]))
        for rows, columns, values in self.slabs:
            product[rows] = np.vecmat(values, dense.take(columns, axis=0))
        return product

    def row_sums(self) -> np.ndarray:
        """Return the sum of each row."""
        sums = np.zeros(self.height)
        for rows, _, values in self.slabs:
            sums[rows] = values.sum(axis=1)
        return sums


def sum_rows_by_group(matrix: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Sum the rows of a dense matrix by their 0-based group IDs."""
    row_indices = np.arange(len(group_ids))
    return SparseRows.from_cells(
        group_ids, row_indices, np.ones_like(row_indices)
    ).times(matrix)


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that fits; return other arrays unchanged."""
    if values.dtype.kind in "iu" and values.min() >= 0:
        return values.astype(np.min_scalar_type(values.max()))
    return values


def _read_array(reader: pa.BufferReader) -> np.ndarray:
    np.lib.format.read_magic(reader)
    (size,), _, dtype = np.lib.format.read_array_header_1_0(reader)
    return np.frombuffer(reader.read_buffer(size * dtype.itemsize), dtype)


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _split_into_slabs(
    lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> Iterator[Slab]:
    length_order = np.argsort(lengths, kind="stable")
    unique_lengths, bucket_starts = np.unique(lengths[length_order], return_index=True)
    offset = 0
    for length, bucket in zip(
        unique_lengths.tolist(), np.split(length_order, bucket_starts[1:])
    ):
        if length == 0:
            continue
        rows_per_slab = max(1, _SLAB_CELLS // length)
        for start in range(0, len(bucket), rows_per_slab):
            rows = bucket[start : start + rows_per_slab]
            cells = slice(offset, offset + len(rows) * length)
            yield Slab(
                rows,
                columns[cells].reshape(-1, length),
                values[cells].reshape(-1, length),
            )
            offset = cells.stop
