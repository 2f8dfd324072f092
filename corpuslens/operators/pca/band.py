"""Distributed computation of all eigenvalues of a symmetric matrix too large for one machine.

The rows are distributed across executors. Each pass collects a narrow panel of columns, computes
the Householder reflections that zero it below the band, and applies them to the trailing
submatrix on the executors. Only the band is assembled on the driver, where it is tridiagonalized
and its eigenvalues are found by bisection (Bischof, Lang and Sun, "A framework for symmetric band
reduction", 2000).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from corpuslens.limits import TASK_CELLS
from corpuslens.operators.arrays import from_vectors, to_vectors
from corpuslens.workspace import LoopCheckpoint

_MAX_PANEL_WIDTH = 128
_BISECTION_STEPS = 56


def eigenvalues(df: DataFrame, size: int) -> np.ndarray:
    """Return the eigenvalues, ascending, of the matrix whose row ``i`` is the array ``entries``."""
    bandwidth = min(
        max(TASK_CELLS.of(df.sparkSession) // (2 * size), 1), _MAX_PANEL_WIDTH
    )
    band = _reduce_to_band(df, size, bandwidth)
    _tridiagonalize(band, bandwidth)
    return _bisect_eigenvalues(band.diagonal(), band.diagonal(-1))


def _reduce_to_band(df: DataFrame, size: int, bandwidth: int) -> np.ndarray:
    # Indexed as a square matrix, but only entries within 2 * bandwidth of the diagonal are stored.
    stride = 4 * bandwidth
    storage = np.zeros(size * (4 * bandwidth + 1))
    band = np.lib.stride_tricks.as_strided(storage, (size, size), (8 * stride, 8))
    loop_checkpoint = LoopCheckpoint()
    for start in range(0, size, bandwidth):
        df = loop_checkpoint.advance(df)
        stop = min(start + bandwidth, size)
        panel = _collect_matrix(
            df.withColumn("entries", F.slice("entries", 1, bandwidth)), stop - start
        )
        band[start:stop, start:stop] = panel[: stop - start]
        if stop < size:
            reflectors, t_factor, r_factor = _householder_qr(panel[bandwidth:])
            band[stop : stop + len(r_factor), start:stop] = r_factor
            band[start:stop, stop : stop + len(r_factor)] = r_factor.T
            trailing = df.withColumn("entries", F.slice("entries", bandwidth + 1, size))
            df = _apply_reflections(
                trailing.filter(col("i") >= stop), stop, reflectors, t_factor
            )
    return band


def _householder_qr(panel: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return V, T and R of the panel's QR factorization in compact WY form, ``Q = I - V T V'``."""
    packed, tau = np.linalg.qr(panel, mode="raw")
    num_reflectors = len(tau)
    reflectors = np.tril(packed.T[:, :num_reflectors], -1) + np.eye(
        len(panel), num_reflectors
    )
    t_factor = np.diag(tau)
    for j in range(1, num_reflectors):
        dot_products = reflectors[:, :j].T @ reflectors[:, j]
        t_factor[:j, j] = -tau[j] * t_factor[:j, :j] @ dot_products
    return reflectors, t_factor, np.triu(packed.T[:num_reflectors])


def _apply_reflections(
    df: DataFrame, row_offset: int, reflectors: np.ndarray, t_factor: np.ndarray
) -> DataFrame:
    """Apply the two-sided Householder update ``A - V W' - W V'`` to the matrix."""
    sc = df.sparkSession.sparkContext
    size = len(reflectors)
    vt_broadcast = sc.broadcast(reflectors @ t_factor)
    product = _collect_matrix(
        _map_rows(df, size, lambda _, block: block @ vt_broadcast.value), len(t_factor)
    )
    vt_broadcast.destroy()
    vw_broadcast = sc.broadcast(
        (reflectors, product - reflectors @ (t_factor.T @ reflectors.T @ product) / 2)
    )

    def update_block(row_indices: np.ndarray, block: np.ndarray) -> np.ndarray:
        v, w = vw_broadcast.value
        return (
            block
            - v[row_indices - row_offset] @ w.T
            - w[row_indices - row_offset] @ v.T
        )

    return _map_rows(df, size, update_block)


def _map_rows(
    df: DataFrame, size: int, transform: Callable[..., np.ndarray]
) -> DataFrame:
    @arrow_udf("array<double>")
    def apply_transform(row_indices: pa.Array, entries: pa.Array) -> pa.Array:
        return to_vectors(
            transform(row_indices.to_numpy(), from_vectors(entries, size))
        )

    return df.withColumn("entries", apply_transform("i", "entries"))


def _collect_matrix(df: DataFrame, width: int) -> np.ndarray:
    return from_vectors(df.toArrow().sort_by("i")["entries"], width)


def _tridiagonalize(band: np.ndarray, bandwidth: int) -> None:
    """Reduce the band matrix to tridiagonal form in place by column-wise bulge chasing."""
    size = len(band)
    for column in range(size - 2):
        for start in range(column + 1, size - 1, bandwidth):
            reflector = band[start : start + bandwidth, column].copy()
            reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
            if norm := np.linalg.norm(reflector):
                reflector /= norm
                for view in (band, band.T):
                    block = view[
                        start : start + bandwidth, column : start + 2 * bandwidth
                    ]
                    block -= np.outer(2 * reflector, reflector @ block)
            column = start


def _bisect_eigenvalues(diagonal: np.ndarray, off_diagonal: np.ndarray) -> np.ndarray:
    """Find all eigenvalues by vectorized bisection, using the Sturm count at each midpoint."""
    bound = np.abs(diagonal).max() + 2 * np.abs(off_diagonal).max(initial=0)
    low = np.full(len(diagonal), -bound)
    high = np.full(len(diagonal), bound)
    for _ in range(_BISECTION_STEPS):
        midpoint = (low + high) / 2
        pivot = np.ones_like(low)
        num_below = np.zeros(len(low), int)
        for diagonal_entry, off_diagonal_sq in zip(
            diagonal, np.append(0, off_diagonal**2)
        ):
            pivot = diagonal_entry - midpoint - off_diagonal_sq / pivot
            pivot[pivot == 0] = 1e-100
            num_below += pivot < 0
        is_above = num_below > np.arange(len(low))
        low = np.where(is_above, low, midpoint)
        high = np.where(is_above, midpoint, high)
    return (low + high) / 2
