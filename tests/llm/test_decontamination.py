"""Test leak detection and CGK walks against reference implementations."""

import gc
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from corpuslens.llm import decontamination, jobs
from corpuslens.llm.cgk import (
    WindowHasher,
    draw_walk,
    missing_pieces,
    substring_distance,
    unmatched_bytes,
)
from corpuslens.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks,
)
from corpuslens.llm.screen import NgramScreen, ngram_bitmap
from corpuslens.llm.sieve import WindowPrefilter, build_partial_sum_filter
from corpuslens.operators import joins
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    read_table,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_normalize(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def reference_edit_distance(pattern, text):
    text_bytes = np.frombuffer(text, np.uint8)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for byte in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (text_bytes != byte), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def with_typos(text, edits, chance):
    """Corrupt test text with random character deletions, substitutions and insertions."""
    for _ in range(edits):
        pos = chance.randrange(len(text))
        edit_type = chance.randrange(3)
        text = (
            text[:pos]
            + chance.choice("jqxz") * (edit_type > 0)
            + text[pos + (edit_type < 2) :]
        )
    return text


def with_even_typos(text, edits, chance):
    """Corrupt test text with evenly spaced character substitutions."""
    positions = {int((i + 0.5) * len(text) / edits) for i in range(edits)}
    return "".join(
        chance.choice("jqxz") if n in positions else char for n, char in enumerate(text)
    )


def with_other_words(text, edits, chance):
    """Replace as many words of test text with random letters as the edit budget allows."""
    words = text.split()
    for pos in chance.sample(range(len(words)), len(words)):
        if (size := len(words[pos])) <= edits:
            words[pos], edits = "".join(chance.choices("jqxz", k=size)), edits - size
    return " ".join(words)


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_vector_distance_matches_reference(pattern, text):
    pair = pattern.encode(), text.encode()
    assert substring_distance(*pair) == reference_edit_distance(*pair)
    assert unmatched_bytes(*pair) <= reference_edit_distance(*pair)


@pytest.mark.parametrize("window", [12, 96])
def test_window_keys_match_step_by_step_walk(window):
    data = np.frombuffer(generate_text(1, 60).encode(), np.uint8)
    ((_, keys),) = WindowHasher(window, walks=3).keys(data, np.arange(50))
    for walk, start in np.ndindex(keys.shape):
        pointer, key = start, 0
        for moves, addends in zip(*draw_walk(window, 0, walk)):
            if pointer < start + window:
                symbol = data[pointer] % 16
                pointer = pointer + int(moves[symbol])
                key = key + addends[symbol]
        assert keys[walk, start] == key


def test_higher_recall_requires_more_walks():
    low_recall_walks, high_recall_walks = (
        WindowHasher.for_recall(96, 3, recall).walks for recall in (0.5, 0.99)
    )
    assert (
        WindowHasher.for_recall(96, 0, 0.99).walks == 1
        and low_recall_walks < high_recall_walks
    )
    with pytest.raises(ValueError, match="out of reach"):
        WindowHasher.for_recall(24, 12, 0.99)


def test_edited_copies_meet_target_recall(spark):
    rng = random.Random(3)
    config = DecontaminationConfig()
    items = [generate_text(i, 7 + 2 * i) for i in range(60)]
    max_edit_ratio = config.accepted_share
    copies = [
        with_typos(item, int(max_edit_ratio * len(item)), rng) for item in items * 8
    ]
    texts = [
        f"{generate_text(900 + n, n % 40)} {copy} {generate_text(2000 + n, 20)}"
        for n, copy in enumerate(copies)
    ]
    rows = collect_sorted_by_id(
        find_leaks(
            create_documents_df(spark, texts),
            table(spark, enumerate(items), ITEMS_SCHEMA),
        )
    )
    for row in rows:
        item = items[row.doc_id % 60].encode()
        expected = (
            row.doc_id % 60,
            reference_edit_distance(item, reference_normalize(row.text).encode()),
        )
        assert list(map(tuple, row.leaks)) in ([], [expected])
    assert np.mean([bool(row.leaks) for row in rows]) >= config.target_recall


@pytest.mark.parametrize("edited", [with_typos, with_even_typos, with_other_words])
def test_meets_target_recall_at_max_edit_distance(spark, edited):
    rng = random.Random(7)
    config = DecontaminationConfig()
    sizes = (20, 40, 80, 160)
    items = [
        generate_text(1000 * size + n, 80)[: size - 1] + "a"
        for size in sizes
        for n in range(150)
    ]
    copies = [
        edited(item, int(config.accepted_share * len(item)), rng) for item in items
    ]
    texts = [f"{generate_text(n, n % 5)} {copy}" for n, copy in enumerate(copies)]
    rows = collect_sorted_by_id(
        find_leaks(
            create_documents_df(spark, texts),
            table(spark, enumerate(items), ITEMS_SCHEMA),
        )
    )
    detected = [row.doc_id in [leak.item_id for leak in row.leaks] for row in rows]
    assert (
        np.reshape(detected, (len(sizes), -1)).mean(axis=1).min()
        >= config.target_recall
    )


def test_job_finds_exactly_the_injected_passages(spark, odd_corpus):
    items = [
        (item["item_id"], reference_normalize(item["text"]))
        for item in read_table(odd_corpus, "benchmark")
    ]
    texts = [
        reference_normalize(doc["text"]) for doc in read_table(odd_corpus, "documents")
    ]
    items = [(n, item if len(item) >= 16 else f" {item} ") for n, item in items if item]
    expected = [[n for n, item in items if item in f" {text} "] for text in texts]
    rows = collect_sorted_by_id(jobs.benchmark_leaks(spark, odd_corpus))
    expected_items = [
        ",".join(str(n) for n in item_ids if n is not None) for item_ids in expected
    ]
    assert [row["items"] for row in rows] == expected_items and any(expected_items)
    assert [row.n_items for row in rows] == list(map(len, expected))
    assert [row.contaminated for row in rows] == list(map(bool, expected)) and any(
        expected
    )


def test_handles_edge_case_documents_and_items(spark, either_limits):
    first = generate_text(1, 30)
    second = "Où est l’été, ma chère Zoë ?"
    items = [
        (1, first),
        (1, first),
        (2, first.upper()),
        (None, second),
        (4, None),
        (5, "ba"),
    ]
    texts = [
        first.replace(" ", ",\n "),
        f"«{second.upper()}»",
        first[: len(first) // 2],
        None,
        "",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, f"{generate_text(7, 50_000)} {first} " * 3),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "leaks", "candidates"
    )
    actual = collect_sorted_by_id(find_leaks(docs, table(spark, items, ITEMS_SCHEMA)))
    first_leaks = [(1, 0), (2, 0)]
    expected = [
        first_leaks,
        first_leaks,
        [(None, 0)],
        [],
        [],
        [],
        [*first_leaks, (5, 0)],
    ]
    assert [list(map(tuple, row.leaks)) for row in actual] == expected
    assert_conflicting_columns_preserved(actual)


def test_short_items_match_on_word_boundaries(spark, either_limits):
    benchmark = table(
        spark, [(1, "Who won?"), (2, "?"), (3, "fifteen bytes x")], ITEMS_SCHEMA
    )
    texts = ["WHO  won", "he who won", "who", "!", None, "Fifteen bytes, x."]
    texts += [
        "So: who won, Zoë?",
        "who wonders",
        "anywho won",
        "who win",
        "who w",
        "on",
    ]
    rows = collect_sorted_by_id(
        find_leaks(create_documents_df(spark, texts), benchmark)
    )
    expected = [[(1, 0)], [(1, 0)], [], [], [], [(3, 0)], [(1, 0)], [], [], [], [], []]
    assert [list(map(tuple, row.leaks)) for row in rows] == expected


def test_detects_copies_with_single_word_edits(spark):
    rng = random.Random(5)
    items = [generate_text(i, 45) for i in range(40)]
    texts = []
    for i, words in enumerate(map(str.split, items * 6)):
        pos, edit_type = rng.randrange(len(words)), i % 3
        words[pos : pos + (edit_type < 2)] = ["other"] * (edit_type > 0)
        texts.append(" ".join([generate_text(500 + i, i % 30), *words]))
    rows = collect_sorted_by_id(
        find_leaks(
            create_documents_df(spark, texts),
            table(spark, enumerate(items), ITEMS_SCHEMA),
        )
    )
    detected = [
        [leak.item_id for leak in row.leaks] == [row.doc_id % 40] for row in rows
    ]
    assert np.mean(detected) >= DecontaminationConfig().target_recall


def test_detects_long_repetitive_item_in_repetitive_text(spark):
    docs = create_documents_df(
        spark, ["la " * 50_000, "la " * 3000 + "lo " + "la " * 6999, "la " * 500]
    )
    rows = collect_sorted_by_id(
        find_leaks(docs, table(spark, [(1, "la " * 10_000)], ITEMS_SCHEMA))
    )
    assert [list(map(tuple, row.leaks)) for row in rows] == [[(1, 0)], [(1, 1)], []]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [generate_text(1, 40), generate_text(2, 40), None]),
        "leaks",
    )
    benchmark = table(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    assert (
        collect_sorted_by_id(drop_contaminated(docs, benchmark))
        == collect_sorted_by_id(docs)[1:]
    )
    assert collect_sorted_by_id(
        drop_contaminated(docs, table(spark, [], ITEMS_SCHEMA))
    ) == collect_sorted_by_id(docs)


def test_corpus_candidates_are_not_materialized_or_broadcast(spark, monkeypatch):
    measured_columns = []
    original_measure = joins.measure
    monkeypatch.setattr(
        joins,
        "measure",
        lambda df: measured_columns.extend(df.columns) or original_measure(df),
    )
    benchmark = spark.createDataFrame([(7, "short item")], ITEMS_SCHEMA)
    docs = spark.createDataFrame(
        [(1, "a short item here"), (2, None)], "doc_id long, text string"
    )
    actual = {row.doc_id: row.leaks for row in find_leaks(docs, benchmark).collect()}
    assert actual == {1: [(7, 0)], 2: []} and "candidates" not in measured_columns


@given(st.text("abé", min_size=1, max_size=80), st.text("abé", max_size=120))
def test_missing_pieces_is_lower_bound_on_edit_distance(pattern, text):
    pair = pattern.encode(), text.encode()
    assert missing_pieces(*pair) <= reference_edit_distance(*pair)


@pytest.mark.parametrize("window", sorted(set(decontamination.WINDOWS.values())))
def test_prefilter_has_no_false_negatives(window):
    rng = random.Random(11)
    item = generate_text(1, 40)
    hasher = WindowHasher(window, walks=6)
    text = " ".join(
        f"{generate_text(10 + n, 30)} {with_typos(item, n % 30, rng)}"
        for n in range(400)
    )
    item_bytes, text_bytes = (
        np.frombuffer(value.encode(), np.uint8) for value in (item, text)
    )
    item_starts, text_starts = (
        np.arange(len(data) - window + 1) for data in (item_bytes, text_bytes)
    )
    for walk in range(hasher.walks):
        keys = hasher.keys_of_walk(walk, text_bytes, text_starts)
        hits = np.flatnonzero(
            np.isin(keys, hasher.keys_of_walk(walk, item_bytes, item_starts))
        )
        candidates = WindowPrefilter(hasher, text_bytes).hopeful(
            walk, build_partial_sum_filter(hasher, walk, item_bytes, item_starts, 2**13)
        )
        assert (
            len(hits)
            and np.isin(hits, candidates).all()
            and len(candidates) < len(text_starts)
        )


def test_few_windows_are_fully_hashed(spark, monkeypatch):
    class WindowLimitHasher(WindowHasher):
        def keys(self, data, starts):
            return super().keys(data, self._few(starts))

        def keys_of_walk(self, walk, data, starts):
            return super().keys_of_walk(walk, data, self._few(starts))

        def _few(self, starts):
            if len(starts) > 2000:
                raise TimeoutError(f"{len(starts)} whole walks")
            return starts

    monkeypatch.setattr(
        decontamination, "_hasher", lambda *_: WindowLimitHasher(24, walks=8)
    )
    docs = create_documents_df(
        spark, [f"{generate_text(2, 10_000)} {generate_text(1, 30)}"]
    )
    (row,) = find_leaks(
        docs, table(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA)
    ).collect()
    assert list(map(tuple, row.leaks)) == [(1, 0)]


def test_text_far_from_any_match_never_reaches_prefilter(spark, monkeypatch):
    class PrefilterLimitHasher(WindowHasher):
        def keys_of_walk(self, walk, data, starts):
            num_windows = sum(
                obj._count for obj in gc.get_objects() if type(obj) is WindowPrefilter
            )
            if num_windows > 10_000:
                raise TimeoutError(f"{num_windows} windows sifted")
            return super().keys_of_walk(walk, data, starts)

    monkeypatch.setattr(
        decontamination, "_hasher", lambda *_: PrefilterLimitHasher(24, walks=8)
    )
    docs = create_documents_df(
        spark, [" ".join([*map(str, range(20_000)), generate_text(1, 30)])]
    )
    (row,) = find_leaks(
        docs, table(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA)
    ).collect()
    assert list(map(tuple, row.leaks)) == [(1, 0)]


@pytest.mark.parametrize("removed, added", [(1, b""), (1, b"#"), (0, b"#")])
def test_ngram_screen_keeps_worst_case_copies_and_context(removed, added):
    rng = random.Random(13)
    sizes = np.array([16, 20, 41, 80, 333, 2000, 40_000])
    items = [bytes(rng.choices(range(97, 123), k=size)) for size in sizes]
    edits = (0.15 * sizes).astype(int)
    walks = np.arange(len(sizes), 0, -1)
    bitmaps = np.stack([np.frombuffer(ngram_bitmap(item), np.uint8) for item in items])
    text, expected = bytearray(), []
    for item, max_edits, num_walks in [*zip(items, edits, walks)] * 15:
        # Space the edits so that each one corrupts as many n-grams as possible.
        copy = bytearray(item)
        margin = len(item) + 2 * max_edits
        for pos in range(5 * max_edits - 1, 0, -5):
            copy[pos : pos + removed] = added
        expected.append(
            (
                slice(max(len(text) - margin, 0), len(text) + len(copy) + margin),
                num_walks,
            )
        )
        text += copy + b"." * (3 * len(item) + rng.randrange(15))
    for count in (len(items), len(items) - 1):
        screen = NgramScreen(
            bitmaps[:count], sizes[:count], edits[:count], walks[:count]
        )
        required_walks = screen.walks_needed(np.frombuffer(text, np.uint8))
        assert all(
            required_walks[span].min() >= num_walks
            for span, num_walks in expected
            if num_walks in screen.walks
        )
    assert (required_walks > 0).mean() < 0.5


def test_ngram_screen_does_not_change_results(spark, monkeypatch):
    rng = random.Random(17)
    items = [generate_text(i, 4 + 2 * i) for i in range(31)]
    copies = [
        with_typos(item, rng.randrange(len(item) // 4), rng) for item in items * 10
    ]
    texts = [
        f"{generate_text(900 + n, n % 200)} {copy} {generate_text(n, 3)}"
        for n, copy in enumerate(copies)
    ]
    docs = create_documents_df(spark, texts)
    benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
    screened = collect_sorted_by_id(find_leaks(docs, benchmark))
    monkeypatch.setattr(decontamination, "MOST_ITEMS", 0)
    assert screened == collect_sorted_by_id(find_leaks(docs, benchmark)) and any(
        row.leaks for row in screened
    )
