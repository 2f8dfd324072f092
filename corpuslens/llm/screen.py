"""An n-gram count filter that lets an item's walks skip text regions with no possible match nearby.

One edit changes at most five of an item's byte 5-grams, so an approximate match retains a known
minimum number of them within the item's length (Jokinen and Ukkonen, 1991). Far from such regions,
any key hit would fail verification. The filter only prunes; candidates come from the walks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# N-grams are counted per item, so with many more items it is cheaper to run the walks unfiltered.
MOST_ITEMS = 512

_GRAM_BYTES = 5
_BUCKET_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# N-grams are counted in the block where they start. A block's count fits in a nibble.
_BLOCK_BYTES = 15
_BLOCK_BATCH_SIZE = 150_000
_BLOCKS_IN_CACHE = 256

# Longer items must match on this many bytes with their full edit budget, so counts fit in 16 bits.
_COUNTED_BYTES = 2**15


def ngram_bitmap(item: bytes) -> bytes:
    """Return a bitmap with one bit per hash bucket, set if the item has an n-gram in it."""
    bitmap = np.zeros(2**_BUCKET_BITS, bool)
    bitmap[_buckets(np.frombuffer(item, np.uint8))] = True
    return np.packbits(bitmap).tobytes()


@dataclass(frozen=True, eq=False)
class NgramScreen:
    """A filter built from each item's ``ngram_bitmap``, byte length, edit budget and walk count."""

    grams: np.ndarray
    sizes: np.ndarray
    edits: np.ndarray
    walks: np.ndarray

    def walks_needed(self, data: np.ndarray) -> np.ndarray:
        """Return, per byte, the maximum walk count of the items whose hit there could be a match."""
        spans = np.minimum(self.sizes, _COUNTED_BYTES) - _GRAM_BYTES + 1
        thresholds = (spans - _GRAM_BYTES * self.edits).clip(0)
        # A match may extend beyond its counted span, and hits are verified on the surrounding text.
        margins = 2 * self.sizes - spans + 3 * self.edits
        item_params = np.stack(
            [spans, thresholds, margins, self.walks], axis=1
        ).tolist()
        block_walks = np.zeros(_block_count(len(data)), np.uint16)
        for batch_start in range(0, len(block_walks), _BLOCK_BATCH_SIZE):
            n_blocks = min(
                len(block_walks) - batch_start, _BLOCK_BATCH_SIZE
            ) + _max_blocks_spanned(spans.max())
            n_bytes = n_blocks * _BLOCK_BYTES + _GRAM_BYTES - 1
            remaining = data[batch_start * _BLOCK_BYTES :]
            buckets = _buckets(
                np.pad(remaining[:n_bytes], (0, max(n_bytes - len(remaining), 0)))
            )
            for counts, bitmap, params in zip(
                self._counts(buckets), self.grams, item_params
            ):
                span, threshold, margin, walks = params
                if len(
                    starts := _dense_starts(buckets, counts, bitmap, span, threshold)
                ):
                    nearby_blocks = _covered_positions(
                        (starts - margin) // _BLOCK_BYTES,
                        _max_blocks_spanned(span + 2 * margin),
                    )
                    nearby_blocks = (batch_start + nearby_blocks).clip(
                        0, len(block_walks) - 1
                    )
                    block_walks[nearby_blocks] = np.maximum(
                        block_walks[nearby_blocks], walks
                    )
        return np.repeat(block_walks, _BLOCK_BYTES)[: len(data)]

    def _counts(self, buckets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each item, the number of n-grams per block that hit its bitmap."""
        bucket_rows, membership = self._holders
        blocks = buckets.reshape(-1, _BLOCK_BYTES)
        packed_counts = np.empty((membership.shape[1], len(blocks)), np.uint8)
        for batch_start in range(0, len(blocks), _BLOCKS_IN_CACHE):
            batch = slice(batch_start, batch_start + _BLOCKS_IN_CACHE)
            packed_counts[:, batch] = (
                membership.take(bucket_rows.take(blocks[batch].T), axis=0)
                .sum(0, np.uint8)
                .T
            )
        return (counts for pair in packed_counts for counts in (pair >> 4, pair & 15))

    @cached_property
    def _holders(self) -> tuple[np.ndarray, np.ndarray]:
        """The bucket-to-row index and the membership table it points into.

        Each row has one nibble per item, set to 1 if the item has an n-gram in that bucket.
        """
        used_buckets = np.unpackbits(np.bitwise_or.reduce(self.grams))
        bucket_rows = np.cumsum(used_buckets, dtype=np.int32) * used_buckets
        membership = np.zeros(
            (bucket_rows.max() + 1, (len(self.grams) + 1) // 2), np.uint8
        )
        for item, bitmap in enumerate(self.grams):
            membership[bucket_rows[np.unpackbits(bitmap).view(bool)], item // 2] |= (
                1 if item % 2 else 16
            )
        return bucket_rows, membership


def _dense_starts(
    buckets: np.ndarray,
    counts: np.ndarray,
    bitmap: np.ndarray,
    span: int,
    threshold: int,
) -> np.ndarray:
    """Return the start offsets where at least ``threshold`` of ``span`` n-grams hit the bitmap.

    Prunes by block-level counts before checking individual offsets.
    """
    blocks = np.flatnonzero(
        _window_sums(counts, _max_blocks_spanned(span)) >= threshold
    )
    if not len(blocks):
        return blocks
    blocks = _covered_positions(blocks, _max_blocks_spanned(span))
    hits = np.unpackbits(bitmap).take(
        buckets.reshape(-1, _BLOCK_BYTES).take(blocks, axis=0).ravel()
    )
    block_indices, offsets = np.divmod(
        np.flatnonzero(_window_sums(hits, span) >= threshold), _BLOCK_BYTES
    )
    return blocks[block_indices] * _BLOCK_BYTES + offsets


def _buckets(data: np.ndarray) -> np.ndarray:
    """Return the hash bucket of the n-gram at each offset."""
    hashes = np.zeros(len(data) - _GRAM_BYTES + 1, np.uint32)
    for offset in range(_GRAM_BYTES):
        hashes += data[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes >> 32 - _BUCKET_BITS


def _window_sums(counts: np.ndarray, span: int) -> np.ndarray:
    """Return sliding-window sums of width ``span``. Doubling is far faster than a cumulative sum."""
    if not (half_span := span // 2):
        return counts
    half_sums = _window_sums(counts, half_span)
    dtype = np.uint8 if span * _BLOCK_BYTES < 2**8 else np.uint16
    sums = np.add(half_sums[:-half_span], half_sums[half_span:], dtype=dtype)
    return sums[:-1] + counts[span - 1 :] if span % 2 else sums


def _covered_positions(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct positions in all ranges ``[start, start + length)``; starts must ascend."""
    lengths = np.minimum(np.diff(starts, append=starts[-1:] + length), length)
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _block_count(size: int) -> int:
    return -(-size // _BLOCK_BYTES)


def _max_blocks_spanned(size: int) -> int:
    """Return the maximum number of blocks that ``size`` consecutive offsets can span."""
    return _block_count(size - 1) + 1
