"""SimHash near-duplicate detection using a grid range join on per-segment bit counts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments'
popcounts. Flipping a bit moves the point by one step, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints. A range join on the points
therefore finds every matching pair, and the exact distance is checked only for its candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    every,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from corpuslens.llm.batches import make_text_udf
from corpuslens.llm.components import connected_components, spanning_star_edges
from corpuslens.llm.rows import pack_rows, unpack_rows
from corpuslens.operators.joins import lookup_join
from corpuslens.workspace import checkpoint, measure

_BITS = 64
_HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate detection settings. The last two affect performance only, not the result.

    Attributes:
        shingle_words: The number of words per shingle.
        max_distance: The maximum Hamming distance between two matching fingerprints.
        segment_bits: 2, 4 or 8. Popcounts of wide segments concentrate around their mean: unrelated
            fingerprints collide in the join a hundred times as often with 4 as with 2.
        tile_size: The approximate maximum number of a grid cell's fingerprints stored in one row.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segment_bits: int = 2
    tile_size: int = 128

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8)
            or self.max_distance < 0
            or self.shingle_words < 1
        ):
            raise ValueError(f"Not a valid setting: {self}")


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text shorter than a shingle is treated as one shingle, and null or blank text gives zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return make_text_udf(compute_fingerprints, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return one ``doc_id, fingerprint, component_id`` row for each ``doc_id, text`` input row.

    ``component_id`` is the smallest id in the connected component. Null and blank texts have
    fingerprint zero and are matched like any other. Rows with a null id are included; a group
    containing only such rows has a null ``component_id``. Other columns are ignored.
    """
    grouped_df = _with_group_representatives(docs, config)
    component_id = col("leader.doc_id").alias("component_id")
    return grouped_df.select("identity.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_stats_df = (
        _with_group_representatives(docs, config)
        .groupBy("identity")
        .agg(
            F.count("*").alias("rows"),
            every(col("identity") == col("leader")).alias("leads"),
        )
    )
    duplicate_keys_df = key_stats_df.filter(~col("leads") | (col("rows") > 1))
    duplicate_lookup = measure(duplicate_keys_df, repeated=count_if("leads"))
    flagged_df = lookup_join(
        pack_rows(docs, identity=_row_key()),
        duplicate_lookup,
        ["identity"],
        "left",
        load="rows",
    )
    deduplicated_df = flagged_df.filter(col("leads").isNull())
    if duplicate_lookup.figures["repeated"]:
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("leads").dropDuplicates(["identity"])
        )
    return unpack_rows(deduplicated_df)


def fingerprint_links(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(high, low)`` edges between the distinct ``fingerprint`` values.

    The edges give the same connected components as the full set of matching pairs.

    Axes are assigned round-robin to ``max_distance // 2 + 1`` grids of unit cells. Two points
    within the distance are at most one step apart in some grid, so each point only needs to probe
    its own cell and the next one up along each axis. Skewed cells are split into tiles, and each
    batch of verified pairs is reduced to a spanning forest within its task.
    """
    build_df = fingerprints.select("fingerprint", inline(_grid_cells(config)))
    steps_df = build_df.select(
        "fingerprint", "cell", explode("steps").alias("step")
    ).dropna()
    probe_df = steps_df.select("fingerprint", (col("cell") + col("step")).alias("cell"))
    build_df = build_df.drop("steps")

    cell_sizes_df = (
        build_df.groupBy("cell").count().filter(col("count") > config.tile_size)
    )
    skewed_cells = measure(
        cell_sizes_df.withColumn("tiles", ceil(col("count") / config.tile_size))
    )
    build_df, probe_df = (
        lookup_join(df, skewed_cells, ["cell"], "left", load="count").fillna(1, "tiles")
        for df in (build_df, probe_df)
    )
    build_tile = pmod(xxhash64("fingerprint"), "tiles").alias("tile")
    probe_tiles = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    tiles_df = build_df.groupBy("cell", build_tile).agg(
        collect_list("fingerprint").alias("others")
    )
    candidates_df = probe_df.select("fingerprint", "cell", probe_tiles).join(
        tiles_df, ["cell", "tile"]
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = spanning_star_edges(
                *_close_pairs(batch["fingerprint"], batch["others"], config)
            )
            yield pa.record_batch(list(edges), names=["high", "low"])

    return candidates_df.select("fingerprint", "others").mapInArrow(
        verify_candidates, "high long, low long"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, _BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text")
    )


def _with_group_representatives(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``leader`` (its group's minimum identity)."""
    fingerprint_col = fingerprint("text", config.shingle_words).alias("fingerprint")
    fingerprints_df = checkpoint(
        docs.select(_row_key().alias("identity"), fingerprint_col)
    )
    aggregates = F.min("identity").alias("first"), F.count("*").alias("copies")
    distinct_df = checkpoint(fingerprints_df.groupBy("fingerprint").agg(*aggregates))

    components_df = connected_components(fingerprint_links(distinct_df, config))
    with_root_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates_df = with_root_df.filter(col("root").isNotNull() | (col("copies") > 1))
    members_df = checkpoint(
        duplicates_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("size")
    )
    representatives_df = lookup_join(members_df, groups_df, ["root"], load="size")
    representatives_df = representatives_df.select("fingerprint", "leader", "copies")
    joined_df = lookup_join(
        fingerprints_df, representatives_df, ["fingerprint"], "left", load="copies"
    )
    return joined_df.withColumn("leader", coalesce("leader", "identity"))


def _grid_cells(config: SimHashConfig) -> Column:
    """Return, for each grid, the point's ``cell`` id and the offsets (``steps``) of cells to probe.

    An offset that would fall outside the grid is null.
    """
    width = config.segment_bits
    n_grids = config.max_distance // 2 + 1
    segments = [
        shiftrightunsigned("fingerprint", start) for start in range(0, _BITS, width)
    ]
    popcounts = [
        bit_count(segment.bitwiseAND(2**width - 1)).cast("long") for segment in segments
    ]
    cells = []
    for grid in range(n_grids):
        axes = [
            (count, n_grids * (width + 1) ** n)
            for n, count in enumerate(popcounts[grid::n_grids])
        ]
        cell = sum((count * stride for count, stride in axes), lit(grid).cast("long"))
        steps = array(lit(0), *[when(count < width, stride) for count, stride in axes])
        cells.append(
            struct(cell.alias("cell"), steps.cast("array<long>").alias("steps"))
        )
    return array(*cells)


def _close_pairs(
    probes: pa.Array, tiles: pa.Array, config: SimHashConfig
) -> np.ndarray:
    """Return the (probe, tile member) pairs that pass the Manhattan bound and the Hamming check."""
    pairs = np.stack(
        [
            probes.take(pc.list_parent_indices(tiles)).to_numpy(),
            tiles.flatten().to_numpy(),
        ]
    )
    points = _unary_counts(config.segment_bits)[pairs.view(np.uint8)].view(np.uint64)
    pairs = pairs[:, np.bitwise_count(points[0] ^ points[1]) <= config.max_distance]
    distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
    return pairs[:, distances <= config.max_distance]


def _unary_counts(width: int) -> np.ndarray:
    """Map each byte to its segment popcounts in unary, so Manhattan distance is an XOR popcount."""
    starts = np.arange(0, 8, width)
    popcounts = np.bitwise_count(
        np.arange(256)[:, None] >> starts & (2**width - 1)
    ).astype(int)
    return ((2**popcounts - 1) << starts).sum(axis=1).astype(np.uint8)
