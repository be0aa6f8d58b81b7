"""Test chaining and alignment against brute force, and passage removal on synthetic duplicates."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import seeds, substrings
from tallyhouse.llm.blocks import to_utf8_bytes
from tallyhouse.llm.chaining import (
    ANCHOR_WORDS,
    Match,
    build_collinear_chains,
    edit_distance,
    find_maximal_matches,
)
from tallyhouse.llm.substrings import PassageConfig, remove_repeated_passages
from tallyhouse.llm.words import hash_words, merge_spans, subtract_spans
from tests.llm.support import collect_by_doc_id, documents, random_text, words

GAP_COST = 0.25


def gap_penalty(first: Match, second: Match) -> float:
    gaps = second.start - first.end, second.source_start - first.source_end
    return GAP_COST * sum(gaps) if min(gaps) >= 0 else float("inf")


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
        min_size=1,
        max_size=25,
    )
)
def test_first_chain_is_optimal_and_chains_partition_matches(matches):
    best_scores = {}
    for match in sorted(matches):
        best_scores[match] = match.length + max(
            [
                0,
                *(
                    score - gap_penalty(prev, match)
                    for prev, score in best_scores.items()
                ),
            ]
        )
    chains = build_collinear_chains(matches, GAP_COST)
    score = sum(match.length for match in chains[0]) - sum(
        gap_penalty(*pair) for pair in pairwise(chains[0])
    )
    assert score == max(best_scores.values())
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


@settings(database=None, deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=12)] * 2)
def test_edit_distance_is_exact_up_to_limit(left, right):
    expected = levenshtein(left, right)
    actual = edit_distance(np.array(left, np.uint32), np.array(right, np.uint32), 5)
    assert actual == (expected if expected <= 5 else None)


def wrap_in_random_text(seed: int, *body_words: str) -> str:
    return f"{random_text(f'{seed} before', 30)}\n{' '.join(body_words)}\n{random_text(f'{seed} after', 30)}"


EXACT = words("e", 50)
SHORT = words("s", 49)
FUZZY = words("f", 200)
SCRAPS = words("c", 52)
LONG = words("l", 40_000)
EDITED_PASSAGE = [
    *FUZZY[:30],
    "changed",
    *FUZZY[31:70],
    "two",
    "more",
    *FUZZY[70:115],
    *FUZZY[118:160],
    "x",
    *FUZZY[161:],
]
ROWS = [
    *((doc_id, wrap_in_random_text(doc_id, *EXACT)) for doc_id in range(1, 30)),
    (30, wrap_in_random_text(30, *map(str.upper, EXACT))),
    *((doc_id, wrap_in_random_text(doc_id, *SHORT)) for doc_id in (40, 41)),
    (50, wrap_in_random_text(50, *FUZZY)),
    (51, wrap_in_random_text(51, *EDITED_PASSAGE)),
    (52, wrap_in_random_text(52, *FUZZY[:80], *words("own", 40), *FUZZY[120:])),
    (60, wrap_in_random_text(60, *SCRAPS[:49])),
    (61, wrap_in_random_text(61, *SCRAPS[3:])),
    *((doc_id, wrap_in_random_text(doc_id, *SCRAPS)) for doc_id in (62, 63)),
    *((doc_id, " ".join(LONG)) for doc_id in (70, 71, 71)),
    (80, random_text("twice", 60) + "\n" + random_text("twice", 60)),
    (90, wrap_in_random_text(90, *EXACT)),
    (90, "another text under the same id"),
    (None, wrap_in_random_text(91, *EXACT)),
]


@pytest.fixture(scope="module")
def cleaned(spark) -> dict:
    rows_by_doc_id = {}
    for row in remove_repeated_passages(documents(spark, ROWS)).collect():
        rows_by_doc_id.setdefault(row.doc_id, []).append(row)
    return rows_by_doc_id


def test_keeps_first_occurrence_and_removes_exact_span_from_later_documents(cleaned):
    assert cleaned[1][0].text == wrap_in_random_text(1, *EXACT)
    for doc_id in range(2, 31):
        (row,) = cleaned[doc_id]
        assert (row.text, row.passages) == (
            wrap_in_random_text(doc_id),
            [(30, 80, 1, 30, 80, 0)],
        )


def test_ignores_short_repeats_intra_document_repeats_and_null_ids(cleaned):
    assert all(
        cleaned[doc_id][0].text == dict(ROWS)[doc_id]
        for doc_id in (40, 41, 50, 60, 61, 62, 70, 80, None)
    )


def test_aligns_full_edited_passage_when_exact_matches_are_below_min_length(cleaned):
    assert cleaned[51][0].passages == [
        (30, 30 + len(EDITED_PASSAGE), 50, 30, 230, levenshtein(FUZZY, EDITED_PASSAGE))
    ]


def test_preserves_unique_text_between_duplicate_passages(cleaned):
    assert (
        cleaned[52][0].text.split()
        == wrap_in_random_text(52, *words("own", 40)).split()
    )


def test_detects_passage_when_all_seeds_first_occur_in_earlier_fragments(cleaned):
    assert cleaned[63][0].passages == [(30, 82, 62, 30, 82, 0)]


def test_empties_long_duplicates_and_processes_rows_with_same_id_independently(cleaned):
    assert [(row.text, row.n_removed) for row in cleaned[71]] == [("", len(LONG))] * 2
    assert {row.text for row in cleaned[90]} == {
        wrap_in_random_text(90),
        "another text under the same id",
    }


def test_random_corpus_has_no_duplicate_windows_left_and_no_false_positives(
    spark, as_if_large
):
    rng = random.Random(3)
    config = PassageConfig(min_words=20, seed_words=3, seed_spacing=6)
    fragments = [words(i, rng.randint(1, 25)) for i in range(12)] + [["la"] * 15]
    texts = [
        [
            word
            for fragment in rng.choices(fragments, k=rng.randint(1, 9))
            for word in fragment
        ]
        for _ in range(80)
    ]
    window_counts = Counter()
    for row in remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts))), config
    ).collect():
        doc_words, keep_mask = texts[row.doc_id], np.ones(len(texts[row.doc_id]), bool)
        for start, end, source_id, source_start, source_end, edits in row.passages:
            assert source_id < row.doc_id and end - start >= 20
            max_length = max(end - start, source_end - source_start)
            assert (
                levenshtein(
                    doc_words[start:end], texts[source_id][source_start:source_end]
                )
                <= edits
                <= 0.2 * max_length
            )
            keep_mask[start:end] = False
        assert row.text.split() == [
            word for word, keep in zip(doc_words, keep_mask) if keep
        ]
        window_counts.update(
            {
                tuple(doc_words[i : i + 20])
                for i in range(len(doc_words) - 19)
                if keep_mask[i : i + 20].all()
            }
        )
    assert set(window_counts.values()) == {1}


def changed(passage: list[str], places) -> list[str]:
    # These edits are synthetic test data.
    return [
        f"{word}-changed" if i in places else word for i, word in enumerate(passage)
    ]


def test_detects_passages_at_min_identity_without_shared_five_grams(spark):
    originals = [words(f"original {i}", 54) for i in range(20)]
    copies = [changed(passage, range(4, 54, 5)) for passage in originals]
    rows = [
        (doc_id, wrap_in_random_text(doc_id, *passage))
        for doc_id, passage in enumerate(originals + copies)
    ]
    removed_counts = collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows).repartition(3)), "n_removed"
    )
    assert removed_counts == {doc_id: 54 * (doc_id >= 20) for doc_id in range(40)}


def test_single_source_seed_triggers_alignment(spark):
    texts = SCRAPS[:49], SCRAPS[:50], changed(SCRAPS[:50], [25])
    rows = [
        (doc_id, wrap_in_random_text(doc_id, *text))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows)), "n_removed"
    ) == {0: 0, 1: 0, 2: 50}


def test_detects_edited_copy_despite_earlier_fragments_and_texts_with_all_its_seeds(
    spark,
):
    passage, texts = words("behind", 60), [
        SCRAPS[:49],
        SCRAPS[3:],
        SCRAPS,
        changed(SCRAPS, [26]),
    ]
    texts += [passage[:32], passage[28:]]
    texts += [
        [*passage[:32], *words(f"filler {i}", 20), *passage[28:]] for i in range(3)
    ]
    texts += [passage, changed(passage, [15, 45])]
    rows = [
        (doc_id, wrap_in_random_text(doc_id, *text))
        for doc_id, text in enumerate(texts)
    ]
    result = (
        remove_repeated_passages(documents(spark, rows).repartition(3))
        .filter("n_removed > 0")
        .collect()
    )
    assert {row.doc_id: row.passages for row in result} == {
        3: [(30, 82, 2, 30, 82, 1)],
        10: [(30, 90, 9, 30, 90, 2)],
    }


def test_results_are_independent_of_batch_and_block_sizes(spark, monkeypatch):
    template = words("frame", 64)
    texts = [
        [*template[:32], *words(f"filling {i}", 16), *template[32:]] for i in range(12)
    ]
    texts += [
        template[16:48],
        template,
        changed(template, [15, 45]),
        FUZZY,
        EDITED_PASSAGE,
    ]
    rows = [
        (doc_id, wrap_in_random_text(doc_id, *text))
        for doc_id, text in enumerate(texts)
    ]
    monkeypatch.setattr(substrings, "_LEAST_TURN_BYTES", 1 << 18)
    monkeypatch.setattr(substrings, "_TILE_BYTES", 1 << 13)
    monkeypatch.setattr(substrings, "_BLOCK_REGIONS", 3)
    result = (
        remove_repeated_passages(documents(spark, rows))
        .filter("n_removed > 0")
        .collect()
    )
    assert {row.doc_id: row.passages for row in result} == {
        14: [(30, 94, 13, 30, 94, 2)],
        16: [
            (
                30,
                30 + len(EDITED_PASSAGE),
                15,
                30,
                230,
                levenshtein(FUZZY, EDITED_PASSAGE),
            )
        ],
    }


def test_skips_alignment_of_texts_sharing_only_boilerplate(monkeypatch):
    texts = [
        np.r_[0:32, 100 * i : 100 * i + 30, 32:64].astype(np.uint32)
        for i in range(1, 201)
    ]
    texts += [texts[70]] * 50
    block_rows = [
        {
            "doc_id": doc_id,
            "digest": 0,
            "offset": 0,
            "asks": is_query,
            "words": text.tobytes(),
            "spans": None,
        }
        | dict.fromkeys(substrings._BLOCK_PAIR_KEYS, 0)
        for doc_id, text in enumerate(texts)
        for is_query in (False, True)
    ]
    calls, original_compare = [], substrings._compare
    monkeypatch.setattr(
        substrings, "_compare", lambda *args: calls.append(1) or original_compare(*args)
    )
    doc_ids, _, passages = substrings._compare_block_pair(
        PassageConfig(), pa.Table.from_pylist(block_rows)
    )
    assert dict(zip(doc_ids, passages)) == dict.fromkeys(
        range(200, 250), [(0, 94, 70, 0, 94, 0)]
    )
    assert len(calls) == 50


def test_fetches_no_source_when_each_seed_comes_from_a_different_document(spark):
    phrases = [words(f"phrase {i}", 4) for i in range(20)]
    texts = [wrap_in_random_text(i, *phrase) for i, phrase in enumerate(phrases)]
    texts += [
        " ".join(f"{' '.join(phrase)} own-{i}" for i, phrase in enumerate(phrases))
    ]
    texts += [
        wrap_in_random_text(21, *FUZZY[100:104]),
        wrap_in_random_text(22, *FUZZY),
        wrap_in_random_text(23, *FUZZY),
    ]
    docs_df = documents(spark, enumerate(texts)).select(
        to_utf8_bytes("text").alias("text"), "doc_id"
    )
    candidates = substrings._chain_seeds(
        docs_df, sum(map(len, texts)), PassageConfig()
    ).collect()
    assert {
        (row.doc_id, tile.source_doc_id) for row in candidates for tile in row.wanted
    } == {(23, 22)}


def test_detects_passages_with_fewest_nearby_seeds_each_first_seen_in_a_different_document(
    spark,
):
    edit_positions = (
        range(4, 54, 5),
        [5, 9, 13, 17, 21, 28, 32, 36, 40, 44],
        [7, 11, 15, 19, 23, 27, 31, 35, 39, 43],
    )
    originals = [words(f"sparse {i}", length) for i, length in enumerate((54, 50, 50))]
    texts = [
        passage[start : start + 4]
        for passage in originals
        for start in range(len(passage) - 3)
    ]
    texts += originals + list(map(changed, originals, edit_positions))
    rows = [
        (doc_id, wrap_in_random_text(doc_id, *text))
        for doc_id, text in enumerate(texts)
    ]
    removed_counts = collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows).repartition(5)), "n_removed"
    )
    assert [removed_counts[doc_id] for doc_id, _ in rows] == [0] * (len(rows) - 3) + [
        54,
        50,
        50,
    ]


def test_fully_removes_periodic_text_with_few_passages(spark):
    rows = [
        (1, wrap_in_random_text(1, *["tick", "tock"] * 60)),
        (2, wrap_in_random_text(2, *["tick", "tock"] * 600)),
    ]
    (row,) = (
        remove_repeated_passages(documents(spark, rows))
        .filter("n_removed > 0")
        .collect()
    )
    assert (row.doc_id, row.text, row.n_removed) == (2, wrap_in_random_text(2), 1200)
    assert len(row.passages) <= 2 * 1200 / 120


def test_edited_copy_skips_sources_sharing_only_one_seed(spark):
    texts = [
        wrap_in_random_text(i, *FUZZY[start : start + 4])
        for i, start in enumerate(range(1, 190, 10))
    ]
    texts += [
        wrap_in_random_text(19, *FUZZY),
        wrap_in_random_text(20, *changed(FUZZY, range(10, 200, 20))),
    ]
    docs_df = documents(spark, enumerate(texts)).select(
        to_utf8_bytes("text").alias("text"), "doc_id"
    )
    candidates = substrings._chain_seeds(
        docs_df, sum(map(len, texts)), PassageConfig()
    ).collect()
    assert {
        (row.doc_id, tile.source_doc_id) for row in candidates for tile in row.wanted
    } == {(20, 19)}


def test_fetches_source_with_one_original_seed_regardless_of_section_boundaries(spark):
    texts = []
    for offset in 990, 1090, 1130, 2040:
        passage = words(f"after {offset}", 50)
        texts += [
            passage[:49],
            words(f"filler {offset}", offset - 30) + passage,
            changed(passage, [25]),
        ]
    rows = [
        (doc_id, wrap_in_random_text(doc_id, *text))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows)), "n_removed"
    ) == dict(enumerate([0, 0, 50] * 4))


def test_identical_sources_are_compared_once(monkeypatch):
    texts = [np.r_[0:4, 55:3:-1, 56:60]] * 100 + [np.r_[0:60]] * 3
    block_rows = [
        {
            "doc_id": doc_id,
            "digest": 0,
            "offset": 0,
            "asks": doc_id == 102,
            "spans": None,
        }
        | {"words": text.astype(np.uint32).tobytes()}
        | dict.fromkeys(substrings._BLOCK_PAIR_KEYS, 0)
        for doc_id, text in enumerate(texts)
    ]
    calls, original_compare = [], substrings._compare
    monkeypatch.setattr(
        substrings, "_compare", lambda *args: calls.append(1) or original_compare(*args)
    )
    doc_ids, _, passages = substrings._compare_block_pair(
        PassageConfig(), pa.Table.from_pylist(block_rows)
    )
    assert dict(zip(doc_ids, passages)) == {102: [(0, 60, 100, 0, 60, 0)]}
    assert len(calls) == 2


RUN_LENGTH_PAIRS = st.lists(st.tuples(st.integers(0, 2), st.integers(1, 7)), max_size=8)


@settings(database=None, deadline=None)
@given(RUN_LENGTH_PAIRS, RUN_LENGTH_PAIRS)
def test_finds_all_maximal_matches_and_aligns_word_runs_at_their_boundaries(
    left_runs, right_runs
):
    left, right = (
        [word for word, count in runs for _ in range(count)]
        for runs in (left_runs, right_runs)
    )
    expected = []
    for i, j in product(range(len(left)), range(len(right))):
        length = len(commonprefix([left[i:], right[j:]]))
        prev_words = ([-1, *left][i], [-2, *right][j])
        run_lengths = [
            len(commonprefix([suffix, [left[i]] * len(suffix)]))
            for suffix in (left[i:], right[j:])
        ]
        is_shifted = (
            run_lengths[0] >= ANCHOR_WORDS
            and left[i] in prev_words
            and run_lengths[0] != run_lengths[1]
        )
        if length >= ANCHOR_WORDS and prev_words[0] != prev_words[1] and not is_shifted:
            expected.append((i, j, length))
    assert (
        sorted(
            find_maximal_matches(
                np.array(left, np.uint32), np.array(right, np.uint32), ANCHOR_WORDS, 0
            )
        )
        == expected
    )


def test_word_hashes_distinguish_single_byte_differences_at_any_length():
    distinct_words = [b"a" * length for length in range(1, 40)]
    for word, replacement in product(tuple(distinct_words), (b"b", b"\0")):
        distinct_words += [
            word[:i] + replacement + word[i + 1 :] for i in range(len(word))
        ]
    bounds, hashes = hash_words(
        [b" ".join(distinct_words), b"", b"\t\n".join(distinct_words[::-1]).upper()]
    )
    assert bounds.tolist() == [
        0,
        len(distinct_words),
        len(distinct_words),
        2 * len(distinct_words),
    ]
    assert hashes.tolist() == hashes[::-1].tolist()
    assert len(set(hashes.astype(np.uint32))) == len(distinct_words)


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), max_size=20))
def test_duplicate_hashes_map_to_first_occurrence_despite_low_bit_collisions(key_parts):
    keys = [high << 62 | low for high, low in key_parts]
    expected = [
        (position, keys.index(key))
        for position, key in enumerate(keys)
        if keys.index(key) < position
    ]
    assert list(zip(*seeds.repeated(np.array(keys, np.uint64)))) == expected


@pytest.mark.parametrize(
    "column",
    [[], [7, -3], [2**31 - 1], [2**31], [1, -(2**31)], [2**63 - 1, -(2**63), 0]],
)
def test_delta_encoding_round_trips_full_int64_range(column):
    assert seeds.delta_decode(seeds.delta_encode(column, column[::-1]), 2).tolist() == [
        column,
        column[::-1],
    ]


@settings(database=None, deadline=None)
@given(*[st.sets(st.integers(0, 20))] * 2)
def test_subtract_spans_matches_set_difference(places, excluded):
    spans, excluded_spans, expected = (
        merge_spans((i, i + 1) for i in indices)
        for indices in (places, excluded, places - excluded)
    )
    assert subtract_spans(spans, excluded_spans) == expected
