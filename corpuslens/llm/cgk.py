"""Locality-sensitive hashing for edit distance using sampled CGK walks, vectorized over windows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from math import ceil, sqrt

import numpy as np

# Each byte is reduced to its low four bits, so two adjacent symbols form one lookup table index.
SYMBOLS = 16
_PAIRS = SYMBOLS**2

# Sampled positions per key, capped at the window size. Each gives two or three bits of information.
_SAMPLES = 16

# Walk state layout, from low to high bits: eight reserved bits, the step, then the key.
_STATE_BITS = 20

# Left shift of the remaining string after an insertion, a substitution and a deletion.
_SHIFTS = (-1, 0, 1)

_MAX_WALKS = 256
_PIECE_BYTES = 4
_TRIALS = 2000
_WINDOW_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class WindowHasher:
    """Hash even-length byte windows with independent walks, each with its own sampled positions."""

    window: int
    walks: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls,
        window: int,
        num_edits: int,
        recall: float,
        seed: int = 0,
        length: int | None = None,
    ) -> "WindowHasher":
        """Build a hasher with the fewest walks needed to reach the target ``recall``.

        Recall is the fraction of strings that retain a key after ``num_edits`` edits. Each string
        has ``length`` bytes (one window by default) and is hashed at every offset.
        The embedding's theoretical bounds are far too loose, so recall is estimated on random
        strings. The estimate must clear the target by two standard errors for scattered edits
        (typos), one contiguous run of edits (replaced words), and evenly spaced edits of each
        type, which affect every window.
        """
        rng = np.random.default_rng([seed % 2**64, window])
        length = length or window
        originals = rng.integers(
            SYMBOLS, size=(_TRIALS, length + num_edits), dtype=np.uint8
        )
        scattered = _apply_random_edits(
            rng, originals, rng.random((num_edits, _TRIALS)), length=1
        )
        contiguous = _apply_random_edits(
            rng, originals, rng.random((1, _TRIALS)), length=num_edits
        )
        positions = (np.arange(num_edits)[::-1, None] + rng.random(_TRIALS)) / max(
            num_edits, 1
        )
        evenly_spaced = [
            _apply_random_edits(rng, originals, positions, length=1, shifts=[shift])
            for shift in _SHIFTS
        ]
        edited = np.stack([scattered, contiguous, *evenly_spaced])
        is_matched = np.zeros(edited.shape[:2], bool)
        for walk in range(_MAX_WALKS):
            scenarios, trials = np.nonzero(~is_matched)
            unmatched = originals[trials, :length], edited[scenarios, trials, :length]
            is_matched[scenarios, trials] = _has_shared_key(
                _build_transition_table(window, seed, walk), window, *unmatched
            )
            worst_recall = is_matched.mean(axis=1).min()
            if (
                worst_recall - 2 * sqrt(worst_recall * (1 - worst_recall) / _TRIALS)
                >= recall
            ):
                return cls(window, walk + 1, seed)
        raise ValueError(
            f"Recall {recall} is out of reach with {num_edits} edits in {length} bytes"
        )

    def keys(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice of ``starts`` and its window keys, with one row per walk."""
        bounds = np.linspace(
            0, len(starts), ceil(len(starts) / _WINDOW_BATCH_SIZE) + 1
        ).astype(int)
        for batch_slice in map(slice, bounds, bounds[1:]):
            pairs = _symbol_pairs(data, starts[batch_slice], self.window).astype(
                np.int64
            )
            yield batch_slice, np.stack(
                [_compute_walk_keys(table, pairs) for table in self._tables]
            )

    def keys_of_walk(
        self, walk: int, data: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Compute the keys of the given windows for a single walk."""
        start_batches = np.split(
            starts, range(_WINDOW_BATCH_SIZE, len(starts), _WINDOW_BATCH_SIZE)
        )
        pair_batches = (
            _symbol_pairs(data, batch, self.window) for batch in start_batches
        )
        return np.concatenate(
            [_compute_walk_keys(self._tables[walk], pairs) for pairs in pair_batches]
        )

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        return [
            _build_transition_table(self.window, self.seed, walk)
            for walk in range(self.walks)
        ]


def draw_walk(window: int, seed: int, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate a walk's pointer-advance flags and key increments, indexed by step and symbol.

    Only sampled steps contribute to the key, one per segment of the walk. A symbol takes two steps
    on average, so the walk is truncated at twice the window size.
    """
    rng = np.random.default_rng([seed % 2**64, window, walk])
    num_steps = 2 * window
    advances = rng.integers(2, size=(num_steps, SYMBOLS)).astype(bool)
    num_samples = min(window, _SAMPLES)
    bounds = np.linspace(0, num_steps, num_samples + 1).astype(int)
    increments = np.zeros((num_steps, SYMBOLS), np.int64)
    sampled_steps = rng.integers(bounds[:-1], bounds[1:])
    increment_limit = 2 ** (63 - _STATE_BITS) // num_samples
    increments[sampled_steps] = rng.integers(
        increment_limit, size=(num_samples, SYMBOLS)
    )
    return advances, increments


def symbol_effects(window: int, seed: int, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the steps consumed and total key increment, indexed by starting step and symbol."""
    advances, increments = draw_walk(window, seed, walk)
    num_steps = len(advances)
    step_counts, key_deltas = np.zeros((2, num_steps + 1, SYMBOLS), np.int64)
    for step in reversed(range(num_steps)):
        step_counts[step] = 1 + np.where(advances[step], 0, step_counts[step + 1])
        key_deltas[step] = increments[step] + np.where(
            advances[step], 0, key_deltas[step + 1]
        )
    return step_counts, key_deltas


def substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from the pattern to any text substring (Myers, 1999)."""
    if pattern in text:
        return 0
    position_masks = _position_bitmasks(pattern)
    last_bit = len(pattern) - 1
    vert_pos = (1 << len(pattern)) - 1
    vert_neg = 0
    full_mask = vert_pos
    min_distance = len(pattern)
    distance = len(pattern)
    for byte in text:
        match_mask = position_masks[byte] | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = full_mask & diag_zero & horiz_pos << 1
    return min_distance


def unmatched_bytes(pattern: bytes, text: bytes) -> int:
    """Count the pattern bytes outside a longest common subsequence with the text.

    Each requires an edit, so this is a cheap lower bound on ``substring_distance``.
    """
    full_mask = unmatched = (1 << len(pattern)) - 1
    for match_mask in map(_position_bitmasks(pattern).__getitem__, text):
        matched = unmatched & match_mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return unmatched.bit_count()


def missing_pieces(pattern: bytes, text: bytes) -> int:
    """Count the pattern's non-overlapping chunks that do not occur in the text.

    An edit affects at most one chunk, so this is an even cheaper lower bound on edit distance.
    """
    chunks = _split_pattern(pattern)
    return len(chunks) - sum(map(text.decode("latin-1").__contains__, chunks))


@lru_cache(maxsize=256)
def _split_pattern(pattern: bytes) -> list[str]:
    chars = pattern.decode("latin-1")
    return [
        chars[start : start + _PIECE_BYTES]
        for start in range(0, len(chars), _PIECE_BYTES)
    ]


@lru_cache(maxsize=256)
def _position_bitmasks(pattern: bytes) -> list[int]:
    """Return a bitmask for each byte value, marking its positions in the pattern."""
    masks = [0] * 256
    for index, byte in enumerate(pattern):
        masks[byte] |= 1 << index
    return masks


def _build_transition_table(window: int, seed: int, walk: int) -> np.ndarray:
    """Build a flat lookup table of state deltas, indexed by step and symbol pair."""
    step_counts, key_deltas = symbol_effects(window, seed, walk)
    symbol_deltas = (key_deltas << _STATE_BITS) + step_counts * _PAIRS
    return (
        symbol_deltas[:, :, None]
        + symbol_deltas[np.arange(len(step_counts))[:, None] + step_counts]
    ).ravel()


def _symbol_pairs(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return packed symbol pairs, where row i holds the i-th pair of every window."""
    windows = np.lib.stride_tricks.sliding_window_view(data, window)[starts]
    return np.ascontiguousarray(
        (windows[:, ::2] * SYMBOLS | windows[:, 1::2] & (SYMBOLS - 1)).T
    )


def _compute_walk_keys(transitions: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    states, indices, deltas = np.zeros((3, pairs.shape[1]), np.int64)
    for pair in pairs:
        np.bitwise_and(states, 2**_STATE_BITS - 1, out=indices)
        indices |= pair
        # Indices are always in range; mode="wrap" only avoids a buffered copy in NumPy.
        states += transitions.take(indices, out=deltas, mode="wrap")
    return states >> _STATE_BITS


def _has_shared_key(
    transitions: np.ndarray, window: int, originals: np.ndarray, edited: np.ndarray
) -> np.ndarray:
    """Check, per row, whether the original and edited strings share any window key."""
    num_rows, length = originals.shape
    row_indices = np.arange(num_rows)[:, None]
    starts = (row_indices * length + np.arange(length - window + 1)).ravel()
    original_keys, edited_keys = (
        _compute_walk_keys(
            transitions, _symbol_pairs(strings.ravel(), starts, window)
        ).reshape(num_rows, -1)
        | row_indices << 63 - _STATE_BITS
        for strings in (originals, edited)
    )
    original_keys = np.sort(original_keys).ravel()
    return (
        original_keys.take(np.searchsorted(original_keys, edited_keys), mode="clip")
        == edited_keys
    ).any(axis=1)


def _apply_random_edits(
    rng: np.random.Generator,
    rows: np.ndarray,
    positions: np.ndarray,
    length: int,
    shifts: Sequence[int] = _SHIFTS,
) -> np.ndarray:
    """Apply runs of same-type edits to each row. Shifting makes the trailing symbols unusable.

    ``positions`` holds each run's relative start position (0 to 1), indexed by run and row.
    """
    columns = np.arange(rows.shape[1])
    for run_starts in positions:
        offsets = columns - (
            run_starts[:, None] * (rows.shape[1] - len(positions) * length)
        ).astype(int)
        shift = rng.choice(shifts, size=(len(rows), 1)) * length
        source_indices = np.clip(columns + shift * (offsets >= 0), 0, columns[-1])
        random_symbols = rng.integers(SYMBOLS, size=rows.shape, dtype=np.uint8)
        shifted = np.take_along_axis(rows, source_indices, axis=1)
        rows = np.where(
            (offsets >= 0) & (offsets < length) & (shift < 1), random_symbols, shifted
        )
    return rows
