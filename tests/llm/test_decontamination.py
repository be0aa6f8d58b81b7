"""Test the FM-index and decontamination against brute-force implementations."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import find_contamination, remove_contamination
from tallyhouse.llm.fm_index import PADDING, FMIndex, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    table,
)
from tests.support import physical_plan

TOKEN_SEQUENCES = st.lists(st.integers(1, 3), min_size=1, max_size=40).flatmap(
    lambda seq: st.sampled_from([seq, seq * 5])
)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_occurrences(pattern: list, sequence: list) -> list[int]:
    return [
        pos
        for pos in range(len(sequence))
        if pattern and sequence[pos : pos + len(pattern)] == pattern
    ]


@settings(database=None, deadline=None)
@given(TOKEN_SEQUENCES, st.sampled_from([1, 2**29]))
def test_suffix_array_is_sorted(symbols, scale):
    text = [symbol * scale for symbol in symbols] + [0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(database=None, deadline=None)
@given(
    TOKEN_SEQUENCES,
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=4), max_size=6),
    st.integers(1, 9),
)
def test_fm_index_finds_all_occurrences(symbols, patterns, sample_every):
    text = [*symbols, 3]
    padded = np.array(
        [[PADDING] * (4 - len(pattern)) + pattern for pattern in patterns], int
    ).reshape(-1, 4)
    expected = [
        (n, pos)
        for n, pattern in enumerate(patterns)
        for pos in find_occurrences(pattern, text)
    ]
    assert sorted(zip(*FMIndex(np.array(text), sample_every).find(padded))) == expected


@pytest.mark.parametrize(
    "limits",
    [{}, {"shard_bytes": 500, "benchmark_bytes": 300}],
    ids=["whole", "in parts"],
)
def test_hit_counts_and_item_ids_match_brute_force(spark, limits):
    rng = random.Random(7)

    def make_text(count: int) -> str:
        return "".join(
            rng.choice(["a", "A", "É"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(count)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randrange(60)) for _ in range(150)),
        random_text(1, 30_000) + " two-words",
    ]
    items = [
        *((n, make_text(rng.randint(7, 14))) for n in range(5, 14)),
        (1, None),
        (2, "?!"),
        (3, "two words"),
    ]
    items += [(None, "one"), (4, "same " * 12), items[0], (99, items[0][1])]
    ngrams = [
        (item_id, split(text)[n : n + 10])
        for item_id, text in items
        for n in range(max(len(split(text)) - 9, 1))
    ]

    expected = {}
    for doc_id, words in enumerate(map(split, texts)):
        hits = [
            (item_id, pos, ngram)
            for item_id, ngram in ngrams
            for pos in find_occurrences(ngram, words)
        ]
        covered = {
            pos + offset for _, pos, ngram in hits for offset in range(len(ngram))
        }
        expected[doc_id] = (
            len(words),
            len(covered),
            sorted({str(item_id) for item_id, _, _ in hits if item_id is not None}),
        )
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items), **limits
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == expected


def test_removes_only_matched_words_and_does_not_match_across_documents(spark):
    texts = ["Été: what IS\nthis? Stays.", "What is this", "what is", "this", None]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    cleaned_df = remove_contamination(docs, benchmark(spark, [(1, "what is this")]))
    assert collect_by_doc_id(cleaned_df, "text") == dict(
        enumerate(["Été: ? Stays.", "", *texts[2:]])
    )


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids", "spans") == {
        1: (2, 0, [], [])
    }


def test_single_python_eval_searches_last_benchmark_chunk_and_removes_all_hits(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_BENCHMARK_BYTES", 8)
    docs = documents(spark, [(1, "one two, three four, five"), (2, None)])
    cleaned_df = remove_contamination(
        docs, benchmark(spark, [(1, "one two"), (2, "three four")])
    )
    assert physical_plan(cleaned_df).count("ArrowEvalPython") == 1
    assert collect_by_doc_id(cleaned_df, "text", "n_removed") == {
        1: (", five", 4),
        2: (None, 0),
    }
