"""Early pruning of walks that cannot produce a known key.

A key is the sum of a walk's samples, so a window with a known key has the same partial sums as the
known window. A bitmap filter of those sums therefore prunes most other walks halfway through, with
no false negatives. Only the low bits of the sums are tracked, three symbols at a time.
"""

from functools import lru_cache

import numpy as np

from corpuslens.llm.cgk import SYMBOLS, WindowHasher, draw_walk, symbol_effects

# A 32-bit state holds the walk's step in these low bits and its partial sum in the rest.
_STEP_BITS = 6
LARGEST_FILTER_BYTES = 2 ** (32 - _STEP_BITS) // 8

_PREFIX_SYMBOLS = 4
_SYMBOLS_PER_READ = 3
_WINDOW_BATCH_SIZE = 2**16


def build_partial_sum_filter(
    hasher: WindowHasher,
    walk: int,
    data: np.ndarray,
    starts: np.ndarray,
    filter_bytes: int,
) -> np.ndarray:
    """Build a bitmap of these windows' partial sums. ``filter_bytes`` must be a power of two."""
    bitmap = np.zeros(8 * filter_bytes, bool)
    states = np.zeros(len(starts), np.uint32)
    pointers = starts.copy()
    ends = starts + hasher.window
    bitmap[_bit_indices(states, filter_bytes)] = True
    for moves, addends in zip(*draw_walk(hasher.window, hasher.seed, walk)):
        symbols = data.take(pointers, mode="clip") % SYMBOLS
        if addends.any():
            states += (addends << _STEP_BITS).astype(np.uint32)[symbols] * (
                pointers < ends
            )
            bitmap[_bit_indices(states, filter_bytes)] = True
        pointers += moves[symbols]
    return np.packbits(bitmap, bitorder="little")


class WindowPrefilter:
    """A prefilter over all sliding windows of a byte array, reusable across walks."""

    def __init__(self, hasher: WindowHasher, data: np.ndarray) -> None:
        if (
            not _PREFIX_SYMBOLS + _SYMBOLS_PER_READ
            <= hasher.window
            < 2**_STEP_BITS // 2
        ):
            raise ValueError(f"Windows of {hasher.window} bytes cannot be sifted")
        self._hasher = hasher
        self._count = len(data) - hasher.window + 1
        symbols = (data & SYMBOLS - 1).astype(np.uint16)
        trigrams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        self._firsts = trigrams[:-1] * SYMBOLS + symbols[3:]
        self._nexts = trigrams.astype(np.uint32)

    def hopeful(self, walk: int, bitmap: np.ndarray) -> np.ndarray:
        """Return the offsets of windows whose partial sums are in ``bitmap`` from the midpoint on."""
        window = self._hasher.window
        initial_states, transitions = _build_transition_tables(self._hasher, walk)
        offsets = range(
            _PREFIX_SYMBOLS, window - _SYMBOLS_PER_READ + 1, _SYMBOLS_PER_READ
        )
        first_half_offsets = [offset for offset in offsets if offset <= window // 2]
        candidates = []
        for batch_start in range(0, self._count, _WINDOW_BATCH_SIZE):
            batch_end = min(batch_start + _WINDOW_BATCH_SIZE, self._count)
            states = _take(initial_states, self._firsts[batch_start:batch_end])
            for offset in first_half_offsets:
                _advance_states(
                    transitions,
                    states,
                    self._nexts[batch_start + offset : batch_end + offset],
                )
            hits = _probe_filter(bitmap, states)
            candidates.append((hits + batch_start, _take(states, hits)))
        starts, states = map(np.concatenate, zip(*candidates))
        for offset in offsets[len(first_half_offsets) :]:
            _advance_states(transitions, states, _take(self._nexts[offset:], starts))
            hits = _probe_filter(bitmap, states)
            starts = _take(starts, hits)
            states = _take(states, hits)
        return starts


@lru_cache(maxsize=32)
def _build_transition_tables(
    hasher: WindowHasher, walk: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of initial states by prefix, and state deltas by step and next symbols."""
    step_deltas, sum_deltas = symbol_effects(hasher.window, hasher.seed, walk)
    transitions = symbol_deltas = ((sum_deltas << _STEP_BITS) + step_deltas).astype(
        np.uint32
    )
    next_steps = np.arange(len(step_deltas))[:, None] + step_deltas
    for _ in range(_SYMBOLS_PER_READ - 1):
        transitions = (symbol_deltas[:, :, None] + transitions[next_steps]).reshape(
            len(step_deltas), -1
        )
    return (
        symbol_deltas[0, :, None] + transitions[next_steps[0]]
    ).ravel(), transitions.ravel()


def _advance_states(
    transitions: np.ndarray, states: np.ndarray, symbols: np.ndarray
) -> None:
    indices = states & 2**_STEP_BITS - 1
    indices *= SYMBOLS**_SYMBOLS_PER_READ
    indices |= symbols
    states += _take(transitions, indices)


def _probe_filter(bitmap: np.ndarray, states: np.ndarray) -> np.ndarray:
    indices = _bit_indices(states, len(bitmap))
    bits = _take(bitmap, indices >> 3) >> (indices.astype(np.uint8) & 7) & 1
    return np.flatnonzero(bits.view(bool))


def _bit_indices(states: np.ndarray, filter_bytes: int) -> np.ndarray:
    return states >> 32 - (8 * filter_bytes - 1).bit_length()


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values by index. Indices are always in range; ``wrap`` is NumPy's fastest mode."""
    return values.take(indices, mode="wrap")
