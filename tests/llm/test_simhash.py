"""Test SimHash grouping against brute-force pairwise fingerprint comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from corpuslens.llm import jobs
from corpuslens.llm.components import connected_components
from corpuslens.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    generate_text,
    read_table,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + 3]).encode(), 42).intdigest()
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, ids, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.array(ids)
    while True:
        next_labels = np.where(adjacency, labels, labels.max()).min(axis=1)
        if np.array_equal(next_labels, labels):
            return labels.tolist()
        labels = next_labels


def generate_chained_fingerprints(count, max_flips):
    """Generate fingerprints by flipping bits of earlier ones to form chains and near misses."""
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1, 2**63, 0x5555555555555555]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if len(fingerprints) % 40
            else rng.getrandbits(64)
        )
    return sorted({value - 2**64 * (value >> 63) for value in fingerprints})


def test_job_matches_brute_force(spark, odd_corpus):
    docs = read_table(odd_corpus, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    expected = zip(
        ids,
        [f"{value:016x}" for value in fingerprints],
        reference_connected_components(fingerprints, ids, 3),
    )
    rows = collect_sorted_by_id(jobs.simhash_groups(spark, odd_corpus))
    assert list(map(tuple, rows)) == list(expected)
    assert sum(row.doc_id != row.component_id for row in rows) > 10


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(tile_size=3),
        SimHashConfig(max_distance=4, segment_bits=4),
        SimHashConfig(1, 1, segment_bits=8),
    ],
)
def test_grid_join_preserves_connected_components(spark, settings):
    fingerprints = generate_chained_fingerprints(600, settings.max_distance + 2)
    edges = fingerprint_links(
        table(spark, zip(fingerprints), "fingerprint long"), settings
    )
    roots = dict(connected_components(edges).collect())
    expected = reference_connected_components(
        fingerprints, fingerprints, settings.max_distance
    )
    assert [roots.get(value, value) for value in fingerprints] == expected


def test_dense_cluster_produces_few_edges(spark):
    fingerprints = sorted({1 << i | 1 << j for i in range(40) for j in range(40)})
    edges = fingerprint_links(table(spark, zip(fingerprints), "fingerprint long"))
    assert len(fingerprints) - 1 <= edges.count() < 5 * len(fingerprints)


def test_connected_components_on_path_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(9000, leaf) for leaf in range(1000, 1500)] * 2
    roots = dict(
        connected_components(table(spark, edges, "high long, low long")).collect()
    )
    assert roots == dict.fromkeys(chain, 100) | dict.fromkeys(
        [*range(1000, 1500), 9000], 1000
    )


def test_deduplication_keeps_one_row_per_group(spark, either_limits):
    long_text = generate_text(1, 3000)
    duplicate_text = generate_text(2, 80)
    unique_text = generate_text(3, 80)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, unique_text),
    ]
    rows += [(9, None), (8, ""), (None, "no id"), (None, "no id")]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "leads", "fingerprint"
    )
    actual = drop_near_duplicates(docs).collect()
    expected = [
        (3, long_text + " more"),
        (4, duplicate_text),
        (4, unique_text),
        (8, ""),
        (None, "no id"),
    ]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)
    assert_conflicting_columns_preserved(actual)


def test_groups_rows_with_null_or_duplicate_ids(spark):
    rows = [(2, "a b c"), (2, "a b c"), (None, "A  b\nC"), (5, "x"), (None, "y")]
    groups = near_duplicate_groups(table(spark, rows, "doc_id long, text string"))
    actual = [(row.doc_id, row.component_id) for row in groups.collect()]
    assert sorted(actual, key=str) == [(2, 2), (2, 2), (5, 5), (None, 2), (None, None)]
