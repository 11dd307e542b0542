"""Tests for BPE encoding against tiktoken and for round-trip decoding."""

from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm.bpe import Vocabulary, decode, encode, merge_bytes
from tallywatch.llm.queries import RANKS_FILE
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text

VOCABULARY = Vocabulary.load(RANKS_FILE)
ENCODING = tiktoken.Encoding(
    "test",
    pat_str=VOCABULARY.pattern,
    mergeable_ranks=VOCABULARY.ranks,
    special_tokens={},
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("aaeinrstßé商", min_size=1, max_size=40))
def test_merge_bytes_matches_tiktoken(word):
    assert merge_bytes(word.encode(), VOCABULARY.ranks) == ENCODING.encode_ordinary(
        word
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_words", [0, 100])
def test_encode_matches_tiktoken_and_round_trips(spark, broadcast_words):
    rng = Random(7)
    characters = "    \n\n\t\r'.!7²é商🙂\0\x1c\x7f\x85\u00a0\u0301\u2028"
    fragments = [*characters, "'s", "'ll", "the", "<|endoftext|>"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ]
    rows = list(enumerate([*fuzzed_texts, *EDGE_CASE_TEXTS, random_text(rng, 30_000)]))
    rows += [rows[1], (1, "same id, other text"), (None, "no id")]

    encoded = encode(documents(spark, rows), VOCABULARY, 4096, broadcast_words)
    assert "Bucketed: true" in get_physical_plan(encoded)
    expected = [
        (doc_id, ENCODING.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted_rows(decode(encoded, VOCABULARY)), expected)


def test_null_and_empty_texts_produce_no_tokens(spark):
    encoded = encode(documents(spark, [(1, None), (2, "")]), VOCABULARY)
    assert collect_sorted_rows(decode(encoded, VOCABULARY)) == [
        (1, [], b""),
        (2, [], b""),
    ]


def test_decode_handles_null_and_unknown_token_ids(spark):
    token_id = VOCABULARY.ranks[b"a"]
    encoded = make_df(
        spark,
        "decoded int, ids array<int>",
        [(1, None), (2, [token_id, None, -1, 10**6, token_id])],
    )
    expected = [(b"",), ("a\ufffd\ufffd\ufffda".encode(),)]
    assert collect_sorted_rows(decode(encoded, VOCABULARY), "decoded") == expected


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_encode_with_decoded_returns_token_ids_and_original_bytes(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    vocabulary = Vocabulary.load(RANKS_FILE)
    actual = encode(
        documents(spark, rows), vocabulary, block_bytes=16, with_decoded=True
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, ENCODING.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_same_rows(collect_sorted_rows(actual), expected)
