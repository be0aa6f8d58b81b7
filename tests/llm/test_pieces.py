"""Test encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import copy
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    table,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    ";\r",
    "the",
    "ing",
    "a",
    "=",
    "1",
    "é",
    "食",
    "😀",
    "𐍈",
    "<s>",
    "<0x41>",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)
).map(str.encode)
TOKEN_IDS = st.lists(
    st.one_of(
        st.integers(0, 270), st.integers(0, 31_999), st.sampled_from([1, 2, 28_705])
    ),
    max_size=8,
)


@cache
def vocabulary() -> pieces.Vocabulary:
    return pieces.Vocabulary(pieces.default_model_path())


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.one_of(TEXTS, st.binary()), min_size=1, max_size=6),
    st.booleans(),
    st.booleans(),
)
def test_encode_matches_sentencepiece(texts, add_bos, add_eos):
    expected = [
        vocabulary().library.encode(text, add_bos=add_bos, add_eos=add_eos)
        for text in texts
    ]
    assert vocabulary().encode(texts, add_bos, add_eos).to_pylist() == expected


@pytest.mark.parametrize("unit", [" ", "a", "=", "ab", "tion", "食品"])
def test_merge_ties_resolve_leftmost_first_in_short_and_long_words(unit):
    texts = [unit * count + suffix for count in range(120) for suffix in ("", "x")]
    encoded = vocabulary().encode([text.encode() for text in texts], False, False)
    assert encoded.to_pylist() == vocabulary().library.encode(texts)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TOKEN_IDS, min_size=1, max_size=5))
def test_decode_matches_sentencepiece(rows):
    expected = [vocabulary().library.decode(ids) if ids else "" for ids in rows]
    assert vocabulary().decode(pa.array(rows, pa.list_(pa.int32()))) == expected


def test_encode_raises_on_mismatch_with_sentencepiece():
    corrupted_vocab = copy.copy(vocabulary())
    corrupted_vocab._merged = corrupted_vocab._merged[::-1]
    with pytest.raises(ValueError, match="encodes a word differently"):
        corrupted_vocab.encode([b"some ordinary words"], False, True)


def test_dataframe_round_trip_preserves_text(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 50_000), "  edges  "]
    model_path = pieces.default_model_path()
    actual = collect_by_doc_id(
        pieces.decode(
            pieces.encode(documents(spark, enumerate(texts)), model_path), model_path
        ),
        "ids",
        "decoded",
    )
    processor = vocabulary().library
    assert actual == {
        n: (processor.encode(text or "", add_eos=True), text or "")
        for n, text in enumerate(texts)
    }


def test_null_lists_and_null_ids_decode_to_empty_string(spark):
    df = table(
        spark,
        enumerate([None, [], [None, 264]]),
        doc_id=pa.int64(),
        ids=pa.list_(pa.int64()),
    )
    assert collect_by_doc_id(
        pieces.decode(df, pieces.default_model_path()), "decoded"
    ) == {0: "", 1: "", 2: "a"}


def test_round_trip_matches_encode_then_decode(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    model_path = pieces.default_model_path()
    expected_df = pieces.decode(pieces.encode(docs, model_path), model_path)
    assert sorted(
        pieces.round_trip(docs, model_path, check_every=1).collect()
    ) == sorted(expected_df.collect())
