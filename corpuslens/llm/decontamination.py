"""Detect exact and near-duplicate copies of benchmark items in documents.

The CGK embedding is a random walk over a string: each step emits the current symbol, then either
advances or stays put, based on a random bit determined by the step and the symbol. Walks over two
strings resynchronise soon after each edit, so a small edit distance maps to a small Hamming
distance (Chakraborty, Goldenberg and Koucky, 2016). Sampling a few positions of the embedding then
gives a locality-sensitive hash (LSH) key (Zhang and Zhang, "EmbedJoin", 2017).

Items are bucketed into size classes. Each class has a window size and enough walks for its shortest
items to retain a matching key at the maximum accepted edit distance. Items and documents are hashed
at every offset, so a copy can start anywhere. Joining on the keys yields candidates, which are
verified by the edit distance between the whole item and the text around the window.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_or,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    octet_length,
    shiftright,
    struct,
    when,
)

from corpuslens.limits import BROADCAST_BYTES
from corpuslens.llm.batches import map_texts, normalise, text_bytes, make_text_udf
from corpuslens.llm.cgk import (
    WindowHasher,
    missing_pieces,
    substring_distance,
    unmatched_bytes,
)
from corpuslens.llm.rows import pack_rows, text_digest, unpack_rows
from corpuslens.llm.screen import MOST_ITEMS, NgramScreen, ngram_bitmap
from corpuslens.llm.sieve import (
    LARGEST_FILTER_BYTES,
    WindowPrefilter,
    build_partial_sum_filter,
)
from corpuslens.operators.joins import lookup_join, salted_join
from corpuslens.workspace import Measured, measure

# Window size per size class, keyed by the class's minimum item size in bytes. Windows are short
# because the number of walks required grows quickly with the edits per window. Classes with the
# same window size share walks, and longer items use fewer of them, which reduces false positives.
WINDOWS = {16: 8, 28: 12, 40: 12, 60: 16, 80: 24, 120: 24, 160: 24, 240: 24}
_SHORTEST_WINDOWED = min(WINDOWS)

_OFFSET_BATCH_SIZE = 2**18
_PREFILTER_BATCH_SIZE = 3 * 2**20
# Target and minimum useful size of a walk's filter, in bytes per byte of item content.
_SIEVE_BYTES, _FEWEST_SIEVE_BYTES = 32, 4
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_FILTER_BITS_PER_KEY = 256
# Filters up to this size ignore the broadcast limit; otherwise every window would be shuffled.
_SMALL_FILTER_BYTES = 2**17
_LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))


@dataclass(frozen=True)
class DecontaminationConfig:
    """Leak detection settings. Edit distance is measured in bytes of normalised text.

    Attributes:
        target_recall: Recall for copies at the maximum accepted edit distance. Determines the
            number of walks. Exact copies are always found.
        accepted_share: Maximum edit distance for a leak, as a fraction of the item's length.
        seed: Random seed for the walks and their sampled positions.
    """

    target_recall: float = 0.95
    accepted_share: float = 0.15
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.accepted_share < 1 and 0 < self.target_recall < 1):
            raise ValueError(f"Not a valid setting: {self}")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and ``edits`` of each benchmark item found in ``text``.

    Case, punctuation and spacing are ignored on both sides. Null and empty texts have no leaks.
    Null and empty items match nothing. Items shorter than 16 bytes match exactly on word
    boundaries, so an item that is a common word flags every text containing that word.
    Items with identical text are all reported, each id at most once, and a null id as null.

    Neither input has to be small. Only bit filters of the items' keys and n-grams must be
    broadcast, and the windows that pass them are joined to the items.
    """
    short_size = when(isnull("size_class"), octet_length("content"))
    metrics = {
        "classes": collect_set("size_class"),
        "short_sizes": collect_set(short_size),
    }
    for size in WINDOWS:
        item_bytes = when(col("size_class") == size, octet_length("content"))
        metrics |= {
            f"bytes_{size}": F.sum(item_bytes),
            f"items_{size}": F.count(item_bytes),
        }
    items = measure(
        _prepare_benchmark_items(benchmark).filter(col("content") != ""), **metrics
    )
    hashers = {
        size: _hasher(size, settings) for size in sorted(items.figures["classes"])
    }
    index = measure(_item_keys(items.rows, hashers))
    screens = _build_screens(items, hashers, settings.accepted_share)
    probes = _window_keys(docs, hashers, items, index, screens)
    hits = lookup_join(probes, index, ["key"])

    hit_offsets = hits.withColumn("offset", explode(array("first", "last")))
    # One copy yields the same start thousands of times, and distinct() is far faster than
    # aggregating into sets.
    starts = hit_offsets.selectExpr(
        "digest", "item", "position - offset AS start"
    ).distinct()
    grouped_starts = starts.groupBy("digest", "item").agg(
        collect_list("start").alias("starts")
    )
    candidate = struct("item_id", "content", "starts")
    candidates = (
        lookup_join(grouped_starts, items, ["item"])
        .groupBy("digest")
        .agg(collect_list(candidate).alias("candidates"))
    )
    joined = salted_join(
        pack_rows(docs, digest=text_digest("text")), candidates, ["digest"], "left"
    )
    candidate_text = when(isnotnull("candidates"), col("row.text"))
    return unpack_rows(
        joined,
        leaks=_verify_candidates(
            candidate_text, col("candidates"), settings.accepted_share
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop rows whose ``text`` contains a benchmark item and return the rest unchanged."""
    with_leaks = find_leaks(pack_rows(docs, text=col("text")), benchmark, settings)
    return unpack_rows(with_leaks.filter(array_size("leaks") == 0))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return distinct items with normalised ``content``, ``item`` digest and ``size_class``."""
    content = make_text_udf(normalise, "string")("text").alias("content")
    items = benchmark.select(col("item_id").cast("long"), content).distinct()
    size = octet_length("content")
    classes = [when(size >= min_size, min_size) for min_size in WINDOWS]
    return items.withColumns(
        {"item": text_digest("content"), "size_class": greatest(*classes)}
    )


@cache
def _hasher(size: int, settings: DecontaminationConfig) -> WindowHasher:
    window = WINDOWS[size]
    max_edits = ceil(settings.accepted_share * size)
    return WindowHasher.for_recall(
        window, max_edits, settings.target_recall, settings.seed, size
    )


def _keys(
    texts: pa.Array, hasher: WindowHasher
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the per-walk keys, text indexes and positions for each batch of windows."""
    data, offsets = text_bytes(texts)
    for batch_start in range(0, len(data), _OFFSET_BATCH_SIZE):
        starts = np.arange(
            batch_start, min(batch_start + _OFFSET_BATCH_SIZE, len(data))
        )
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(batch_start, starts[-1] + 1))
        )
        in_bounds = starts + hasher.window <= offsets[1:][text_idx]
        starts = starts[in_bounds]
        text_idx = text_idx[in_bounds]
        for chunk, keys in hasher.keys(data, starts):
            yield keys, text_idx[chunk], starts[chunk] - offsets[text_idx[chunk]]


def _prefiltered_keys(
    texts: pa.Array,
    hasher: WindowHasher,
    filters: list[np.ndarray],
    screen: NgramScreen | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``_keys``, but per walk, skipping windows rejected by its filter or the screen."""
    data, offsets = text_bytes(texts)
    for walk, starts in _candidate_window_starts(data, hasher, filters, screen):
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + hasher.window <= offsets[text_idx + 1]
        starts = starts[in_bounds]
        text_idx = text_idx[in_bounds]
        yield hasher.keys_of_walk(walk, data, starts)[None], text_idx, starts - offsets[
            text_idx
        ]


def _candidate_window_starts(
    data: np.ndarray,
    hasher: WindowHasher,
    filters: list[np.ndarray],
    screen: NgramScreen | None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(walk, starts)`` batches for the windows that pass the prefilters."""
    walks_needed = (
        screen.walks_needed(data)
        if screen
        else np.full(len(data), len(filters), np.uint16)
    )
    walk_counts = np.unique(screen.walks).tolist() if screen else [len(filters)]
    for batch_start in range(0, len(data), _PREFILTER_BATCH_SIZE):
        batch = slice(
            batch_start, batch_start + _PREFILTER_BATCH_SIZE + hasher.window - 1
        )
        for prev_count, walk_count in pairwise([0, *walk_counts]):
            positions = np.flatnonzero(walks_needed[batch] >= walk_count)
            if len(positions) >= hasher.window:
                prefilter = WindowPrefilter(hasher, data[batch][positions])
                for walk in range(prev_count, walk_count):
                    yield walk, batch_start + positions[
                        prefilter.hopeful(walk, filters[walk])
                    ]


def _phrase_keys(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes at each start offset."""
    keys = np.full(len(starts), size, np.int64)
    for offset in range(size):
        keys = (keys * _HASH_MULTIPLIER + data[starts + offset]) * _HASH_MULTIPLIER
        keys ^= keys >> 32
    return keys


def _iter_phrase_keys(
    texts: pa.Array, sizes: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``_keys``, but for whole-word phrases whose byte length is in ``sizes``."""
    data, offsets = text_bytes(texts)
    spaces = np.flatnonzero(data == ord(" "))
    is_start, is_end = np.zeros((2, len(data) + _SHORTEST_WINDOWED), bool)
    is_start[offsets] = is_start[spaces + 1] = is_end[offsets] = is_end[spaces] = True
    starts = np.flatnonzero(is_start[: len(data)])
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    for size in sizes:
        is_phrase = is_end[starts + size] & (starts + size <= offsets[text_idx + 1])
        keys = _phrase_keys(data, starts[is_phrase], size)
        yield keys[None], text_idx[is_phrase], starts[is_phrase] - offsets[
            text_idx[is_phrase]
        ]


def _item_keys(items: DataFrame, hashers: Mapping[int, WindowHasher]) -> DataFrame:
    """Return one row per ``key`` and ``item``, with the key's ``first`` and ``last`` offset.

    These two offsets bound all others, so keeping only them avoids a join explosion when both the
    item and the text are repetitive.
    """

    def hash_items(
        contents: pa.Array, digests: pa.Array, classes: pa.Array
    ) -> Iterator[dict]:
        data, bounds = text_bytes(contents)
        for size in range(1, _SHORTEST_WINDOWED):
            item_idx = np.flatnonzero(np.diff(bounds) == size)
            keys = _phrase_keys(data, bounds[item_idx], size)
            yield {
                "key": keys,
                "item": digests.take(item_idx),
                "offset": np.zeros_like(item_idx),
            }
        for size, hasher in hashers.items():
            item_idx = np.flatnonzero(classes.to_numpy() == size)
            for keys, text_idx, offsets in _keys(contents.take(item_idx), hasher):
                locations = {
                    "item": digests.take(item_idx[text_idx]),
                    "offset": offsets,
                }
                yield from ({"key": walk_keys, **locations} for walk_keys in keys)

    unique_items = (
        items.select("content", "item", "size_class").fillna(0, "size_class").distinct()
    )
    keys = map_texts(
        unique_items, hash_items, "key long, item binary, offset long"
    ).groupBy("key", "item")
    return keys.agg(F.min("offset").alias("first"), F.max("offset").alias("last"))


def _window_keys(
    docs: DataFrame,
    hashers: Mapping[int, WindowHasher],
    items: Measured,
    index: Measured,
    screens: Mapping[int, NgramScreen],
) -> DataFrame:
    """Return the ``key``, text ``digest`` and ``position`` of windows that may match an item."""
    bloom_bc = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(index))
    filters_bc = docs.sparkSession.sparkContext.broadcast(
        _build_partial_sum_filters(items, hashers)
    )
    screens_bc = docs.sparkSession.sparkContext.broadcast(screens)
    max_walk_hashers = {
        h.window: h for h in sorted(hashers.values(), key=lambda h: h.walks)
    }
    short_sizes = list(items.figures["short_sizes"])

    def probe_windows(texts: pa.Array, digests: pa.Array) -> Iterator[dict]:
        normalised = normalise(texts)
        filters = filters_bc.value
        key_iterators = [
            (
                _prefiltered_keys(
                    normalised, hasher, filters[window], screens_bc.value.get(window)
                )
                if window in filters
                else _keys(normalised, hasher)
            )
            for window, hasher in max_walk_hashers.items()
        ]
        if short_sizes:
            key_iterators.append(_iter_phrase_keys(normalised, short_sizes))
        for key_batches in key_iterators:
            for keys, text_idx, positions in key_batches:
                hits = [
                    _probe_bloom_filter(bloom_bc.value, walk_keys) for walk_keys in keys
                ]
                hit_keys = np.hstack(list(map(np.take, keys, hits)))
                hit_idx = np.hstack(hits)
                locations = {
                    "digest": digests.take(text_idx[hit_idx]),
                    "position": positions[hit_idx],
                }
                yield {"key": hit_keys, **locations}

    texts = docs.select("text", text_digest("text").alias("digest"))
    return map_texts(texts, probe_windows, "key long, digest binary, position long")


def _build_screens(
    items: Measured, hashers: Mapping[int, WindowHasher], accepted_share: float
) -> dict[int, NgramScreen]:
    """Build an n-gram screen for each window size with few enough items for it to save time."""
    item_counts, screens = Counter(), {}
    for size, hasher in hashers.items():
        item_counts[hasher.window] += items.figures[f"items_{size}"]

    def build_bitmaps(contents: pa.Array, classes: pa.Array) -> Iterator[dict]:
        for item, size in zip(
            contents.cast(pa.binary()).to_pylist(), classes.to_pylist()
        ):
            hasher_columns = {
                "window": [hashers[size].window],
                "walks": [hashers[size].walks],
            }
            yield {**hasher_columns, "size": [len(item)], "bits": [ngram_bitmap(item)]}

    if screened_sizes := [
        size for size, h in hashers.items() if item_counts[h.window] <= MOST_ITEMS
    ]:
        rows = items.rows.filter(col("size_class").isin(screened_sizes)).select(
            "content", "size_class"
        )
        bitmap_table = map_texts(
            rows, build_bitmaps, "window long, walks long, size long, bits binary"
        ).toArrow()
        for window in set(bitmap_table["window"].to_pylist()):
            group = bitmap_table.filter(bitmap_table["window"].to_numpy() == window)
            bitmaps = np.stack(list(map(_decode_bitmap, group["bits"])))
            sizes = group["size"].to_numpy()
            max_edits = (accepted_share * sizes).astype(np.int64)
            screens[window] = NgramScreen(
                bitmaps, sizes, max_edits, group["walks"].to_numpy()
            )
    return screens


def _partial_sum_filter_sizes(
    items: Measured, hashers: Mapping[int, WindowHasher]
) -> dict[tuple[int, int], int]:
    """Return the filter size in bytes for each ``(window, walk)``.

    The result is empty if the broadcast limit is too low for the filters to be useful.
    """
    item_bytes = Counter()
    for size, hasher in hashers.items():
        for walk in range(hasher.walks):
            item_bytes[hasher.window, walk] += items.figures[f"bytes_{size}"]
    ratio = min(_SIEVE_BYTES, _max_filter_bytes(items) // max(item_bytes.total(), 1))
    if ratio < _FEWEST_SIEVE_BYTES:
        return {}
    target_sizes = {
        key: min(ratio * count, LARGEST_FILTER_BYTES)
        for key, count in item_bytes.items()
    }
    return {key: 2 ** (size.bit_length() - 1) for key, size in target_sizes.items()}


def _build_partial_sum_filters(
    items: Measured, hashers: Mapping[int, WindowHasher]
) -> dict[int, list[np.ndarray]]:
    """Build a filter of the item keys' partial sums for each walk, grouped by window size."""
    sizes = _partial_sum_filter_sizes(items, hashers)
    filters = {}

    def build_bitmaps(contents: pa.Array, classes: pa.Array) -> Iterator[dict]:
        for size, hasher in hashers.items():
            data, bounds = text_bytes(contents.filter(classes.to_numpy() == size))
            ends = np.repeat(bounds[1:], np.diff(bounds))
            starts = np.flatnonzero(np.arange(len(data)) + hasher.window <= ends)
            for walk in range(hasher.walks if len(starts) else 0):
                bits = build_partial_sum_filter(
                    hasher, walk, data, starts, sizes[hasher.window, walk]
                )
                yield {
                    "window": [hasher.window],
                    "walk": [walk],
                    "bits": [bits.tobytes()],
                }

    def merge_bitmaps(group: pa.Table) -> pa.Table:
        bits = reduce(np.bitwise_or, map(_decode_bitmap, group["bits"]))
        return group.drop_columns("bits")[:1].append_column("bits", [[bits.tobytes()]])

    if sizes:
        schema = "window long, walk long, bits binary"
        bitmaps = map_texts(
            items.rows.select("content", "size_class").dropna(), build_bitmaps, schema
        )
        merged = (
            bitmaps.groupBy("window", "walk")
            .applyInArrow(merge_bitmaps, schema)
            .toArrow()
        )
        for window, _, bits in zip(*merged.sort_by("walk").columns):
            filters.setdefault(window.as_py(), []).append(_decode_bitmap(bits))
    return filters


def _decode_bitmap(binary: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(binary.as_py(), np.uint8)


def _max_filter_bytes(table: Measured) -> int:
    return max(BROADCAST_BYTES.of(table.rows.sparkSession), _SMALL_FILTER_BYTES)


def _build_bloom_filter(index: Measured) -> np.ndarray:
    """Build a blocked Bloom filter small enough to broadcast. Each key sets two bits in a word."""
    max_bits = _max_filter_bytes(index) * 8
    num_words = 2 ** (
        max(min(index.count * _FILTER_BITS_PER_KEY, max_bits) // 64, 1).bit_length() - 1
    )
    word_idx = shiftright("key", 12).bitwiseAND(num_words - 1).alias("word")
    bit_mask = expr("shiftleft(1L, int(key & 63)) | shiftleft(1L, int(key >> 6 & 63))")
    nonzero_words = (
        index.rows.groupBy(word_idx).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indexes of the keys that pass the filter. Most are rejected on the first bit."""
    words = bloom_filter.take(keys >> 12 & (len(bloom_filter) - 1))
    candidates = np.flatnonzero((words >> (keys & 63) & 1).astype(bool))
    return candidates[
        (words[candidates] >> (keys[candidates] >> 6 & 63) & 1).astype(bool)
    ]


def _verify_candidates(
    text: Column, candidates: Column, accepted_share: float
) -> Column:
    def verify_batch(texts: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        pairs = zip(
            normalise(texts).cast(pa.binary()).to_pylist(), candidate_lists.to_pylist()
        )
        leaks = [
            _find_text_leaks(text, items or [], accepted_share) for text, items in pairs
        ]
        return pa.array(leaks, _LEAKS_TYPE)

    return make_text_udf(verify_batch, "array<struct<item_id long, edits int>>")(
        text, candidates
    )


def _find_text_leaks(
    text: bytes, candidates: list[dict], accepted_share: float
) -> list[tuple]:
    min_edits: dict[int | None, int] = {}
    for candidate in candidates:
        item, item_id = candidate["content"].encode(), candidate["item_id"]
        if len(item) < _SHORTEST_WINDOWED:
            if b" %b " % item in b" %b " % text:
                min_edits[item_id] = 0
            continue
        max_edits = int(accepted_share * len(item))
        for first, last in _group_nearby_starts(sorted(candidate["starts"]), len(item)):
            # Pad the region, since the window itself may be shifted by up to one byte per edit.
            region = text[
                max(first - 2 * max_edits, 0) : last + len(item) + 2 * max_edits
            ]
            lower_bounds = (
                bound_fn(item, region) for bound_fn in (missing_pieces, unmatched_bytes)
            )
            if item not in region and any(bound > max_edits for bound in lower_bounds):
                continue
            if (edits := substring_distance(item, region)) <= max_edits:
                min_edits[item_id] = min(edits, min_edits.get(item_id, edits))
    return sorted(min_edits.items(), key=lambda leak: (leak[0] is None, leak[0]))


def _group_nearby_starts(starts: list[int], max_gap: int) -> Iterator[tuple[int, int]]:
    """Split sorted offsets at gaps over ``max_gap`` and yield each group's first and last."""
    group_start = starts[0]
    for prev_start, start in pairwise(starts):
        if start - prev_start > max_gap:
            yield group_start, prev_start
            group_start = start
    yield group_start, starts[-1]
