"""Tests for the BPE tokenizer: parity with tiktoken and encode/decode round trips."""

import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from corpuslens.llm import jobs
from corpuslens.llm.bpe import (
    SPLIT_PATTERN,
    RankQueue,
    Tokenizer,
    merge_bytes,
    read_ranks,
)
from corpuslens.llm.tables import RANK_FILE
from tests.llm.samples import (
    collect_sorted_by_id,
    create_documents_df,
    read_table,
    table,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(str(Path(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def build_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    st.lists(st.tuples(st.integers(0, 2000) | st.integers(250, 260), st.integers(0, 9)))
)
def test_rank_queue_orders_by_rank_then_position(entries):
    queue = RankQueue(last_rank=2000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@pytest.mark.parametrize("seed", range(5))
def test_merge_bytes_matches_tiktoken_with_non_monotonic_ranks(seed):
    rng = random.Random(seed)
    tokens = {bytes(rng.choices(b"ab", k=rng.randint(2, 5))): None for _ in range(40)}
    ranks = SINGLE_BYTE_RANKS | {
        token: 256 + index for index, token in enumerate(tokens)
    }
    encoding = build_tiktoken_encoding(ranks, r"\w+")
    queue = RankQueue(max(ranks.values()))
    for _ in range(200):
        piece = bytes(rng.choices(b"ab", k=rng.randint(1, 40)))
        assert merge_bytes(piece, ranks, queue) == encoding.encode_ordinary(
            piece.decode()
        )


def test_round_trip_job_matches_tiktoken(spark, odd_corpus, ranks):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    encoding = build_tiktoken_encoding(ranks)
    for doc in read_table(odd_corpus, "documents"):
        ids = encoding.encode_ordinary(text := doc["text"] or "")
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(text),
            )
        )
    assert (
        list(map(tuple, collect_sorted_by_id(jobs.bpe_round_trip(spark, odd_corpus))))
        == expected
    )


def test_encode_matches_tiktoken_and_decode_restores_text(spark, ranks):
    alphabet = (
        " \t\n\r\x0b\x1c\x1f\x85\xa0\u2028\u3000\u200b'stIM1²٣é漢😀!<|endoftext|>"
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(500)]
    tokenizer = Tokenizer(spark, ranks)
    encoded = create_documents_df(spark, texts).withColumn(
        "ids", tokenizer.encode("text")
    )
    rows = collect_sorted_by_id(encoded.withColumn("decoded", tokenizer.decode("ids")))
    assert [row.ids for row in rows] == build_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)
    assert [row.decoded.decode() for row in rows] == texts


def test_decode_returns_null_for_invalid_token_ids(spark):
    token_id_lists = [[104, 105], None, [], [104, None], [256], [-1], [301], [300]]
    df = table(spark, enumerate(token_id_lists), "doc_id long, ids array<int>")
    decoded = Tokenizer(spark, SINGLE_BYTE_RANKS | {b"ok": 300}).decode("ids")
    actual = [row[1] for row in collect_sorted_by_id(df.select("doc_id", decoded))]
    assert actual == [b"hi", None, b"", None, None, None, None, b"ok"]


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 5}])
def test_rejects_invalid_vocabulary(spark, ranks):
    with pytest.raises(ValueError):
        Tokenizer(spark, ranks)
