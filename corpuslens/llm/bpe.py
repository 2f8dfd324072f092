"""Byte-level BPE encoding and decoding using a tiktoken-format rank file.

The segments of a pre-token form a linked list. Adjacent pairs found in the vocabulary are queued
in buckets by rank, and a hierarchical bitmap tracks the lowest non-empty bucket. A merge updates
only its two neighbours, so a million-byte pre-token costs no more per byte than a single word.
"""

import base64
from array import array
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from corpuslens.llm.batches import make_text_udf

# Pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Caps the broadcast size. The largest public vocabularies have a quarter as many tokens.
MAX_TOKENS = 2**20

# Limits for the per-worker cache of encoded pre-tokens: entry count and length in characters.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32

_WORD_BITS = 256
_BIT = [1 << index for index in range(MAX_TOKENS // _WORD_BITS)]


class Tokenizer:
    """Column functions for BPE encoding and decoding with one vocabulary and no special tokens.

    No shuffle is required. Texts of any length are encoded without truncation.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        if len(set(ranks.values()) & set(range(MAX_TOKENS))) < len(ranks):
            raise ValueError(
                f"Ranks must be distinct and lie between 0 and {MAX_TOKENS - 1}"
            )
        self._codec = spark.sparkContext.broadcast(
            _PickleByValue(_Codec(dict(ranks), pattern))
        )

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Only the driver reads the file."""
        return cls(spark, read_ranks(path), pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text produces an empty array."""
        return make_text_udf(
            lambda texts: self._codec.value.encode(texts), "array<int>"
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null for a null array or any null or unknown id."""

        def decode(id_lists: pa.Array) -> pa.Array:
            return self._codec.value.decode(id_lists)

        return arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            codec = self._codec.value
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return make_text_udf(encode_and_decode, "ids array<int>, decoded binary")(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file into a token-to-rank mapping. Ranks also serve as token ids."""
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class RankQueue:
    """Bucket priority queue ordered by lowest rank, then leftmost position.

    One bit per rank marks non-empty buckets, and one summary bit per bitmap word marks non-zero
    words, so two find-first-set operations locate the next rank. Lower ranks map to higher bits,
    which makes each operation a single ``bit_length`` call.
    """

    def __init__(self, last_rank: int) -> None:
        self._last_rank, self._summary = last_rank, 0
        self._words = [0] * (last_rank // _WORD_BITS + 1)
        bit_positions = (
            divmod(last_rank - rank, _WORD_BITS) for rank in range(last_rank + 1)
        )
        self._buckets = [
            ([], word_index, _BIT[bit_index]) for word_index, bit_index in bit_positions
        ]

    def push(self, rank: int, position: int) -> None:
        """Add an entry. Safe to call while the queue is being drained."""
        positions, word_index, mask = self._buckets[rank]
        self._words[word_index] |= mask
        self._summary |= _BIT[word_index]
        heappush(positions, position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield ``(rank, position)`` entries until the queue is empty."""
        words = self._words
        buckets = self._buckets
        num_ranks = self._last_rank + 1
        while summary := self._summary:
            word_index = summary.bit_length() - 1
            bits = words[word_index]
            rank = num_ranks - word_index * _WORD_BITS - bits.bit_length()
            positions, _, mask = buckets[rank]
            position = heappop(positions)
            if not positions:
                if bits == mask:
                    words[word_index], self._summary = 0, summary ^ _BIT[word_index]
                else:
                    words[word_index] = bits ^ mask
            yield rank, position


def merge_bytes(
    piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Apply BPE merges to a pre-token and return its ids. The queue must start, and ends, empty."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    get_rank = ranks.get
    push = queue.push
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    # Current rank of the pair starting at each segment. Queue entries that differ are stale.
    pair_ranks = [get_rank(piece[start : start + 2]) for start in range(size - 1)] + [
        None
    ]
    for start, rank in enumerate(pair_ranks):
        if rank is not None:
            push(rank, start)
    for rank, start in queue.drain():
        if pair_ranks[start] != rank:
            continue
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end], pair_ranks[right_start] = start, None
        rank = pair_ranks[start] = (
            get_rank(piece[start : next_pos[end]]) if end < size else None
        )
        if rank is not None:
            push(rank, start)
        if start:
            prev_start = prev_pos[start]
            rank = pair_ranks[prev_start] = get_rank(piece[prev_start:end])
            if rank is not None:
                push(rank, prev_start)
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class _Codec(dict):
    """Per-worker encoder and decoder that also acts as a cache from pre-token to packed ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._split = regex.compile(pattern)
        self._queue = RankQueue(max(ranks.values()))
        self._tokens: pa.Array | None = None

    def __missing__(self, piece: str) -> bytes:
        ids = array(
            "i", merge_bytes(piece.encode(), self._ranks, self._queue)
        ).tobytes()
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        # By default, the regex module releases and reacquires the GIL for every match.
        split = partial(self._split.findall, concurrent=False)
        packed_ids = [
            b"".join(map(self.__getitem__, split(text))) for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        offsets = np.cumsum([0, *map(len, packed_ids)]) // ids.itemsize
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        if self._tokens is None:
            id_to_token = {rank: token for token, rank in self._ranks.items()}
            self._tokens = pa.array(
                map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
            )
        ids = id_lists.values
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(is_in_range, ids, None))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


class _PickleByValue:
    """Pickle an object with its class definition so workers do not need this module installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)
