"""Test the license scan against exact shingle containment."""

from __future__ import annotations

import random

import pytest

from tallyhouse.llm.license_notices import NOTICES
from tallyhouse.llm.licenses import min_lsh_bands, scan_licenses
from tests.llm.support import collect_by_doc_id, documents, random_text, words


def containment(doc_words: list[str], notice_words: list[str]) -> float:
    k = min(5, len(notice_words))
    notice_shingles, doc_shingles = (
        [tuple(seq[n : n + k]) for n in range(len(seq) - k + 1)]
        for seq in (notice_words, doc_words)
    )
    window_size = int(1.25 * len(notice_shingles))
    overlaps = (
        len(set(notice_shingles).intersection(doc_shingles[n : n + window_size]))
        for n in range(len(doc_shingles))
    )
    return max(overlaps, default=0) / len(set(notice_shingles))


@pytest.mark.parametrize(("similarity", "rows"), [(0.2, 2), (0.5, 3), (0.9, 1)])
def test_lsh_band_count_is_minimal_for_target_miss_rate(similarity, rows):
    bands = min_lsh_bands(similarity, rows, 1e-5)
    band_miss_rate = 1 - similarity**rows
    assert band_miss_rate**bands <= 1e-5 < band_miss_rate ** (bands - 1)


def test_detects_each_notice_at_any_offset_without_matching_similar_notices(spark):
    texts = [
        f"{random_text(n, 7 * n)}\n# {text.upper()} {random_text(-n, n % 3 * 20)}"
        for n, (_, text) in enumerate(NOTICES)
    ]
    matches = collect_by_doc_id(
        scan_licenses(documents(spark, enumerate(texts))), "licenses"
    )
    for doc_id, (name, _) in enumerate(NOTICES):
        assert [tuple(notice.values())[:3] for notice in matches[doc_id]] == [
            (name, 1.0, 7 * doc_id)
        ]


def test_finds_all_licenses_in_long_text_and_does_not_match_across_documents(spark):
    long_text = (
        f"All rights reserved. {random_text(1, 100_000)} Released under the MIT License"
    )
    matches = collect_by_doc_id(
        scan_licenses(
            documents(spark, enumerate([long_text, "all rights", "reserved"])).coalesce(
                1
            )
        ),
        "licenses",
    )
    assert [(notice["start"], notice["end"]) for notice in matches[0]] == [
        (100_003, 100_008),
        (0, 3),
    ]
    assert matches[1] == matches[2] == []


def test_edited_notice_detection_matches_brute_force(spark):
    rng = random.Random(9)
    words_by_license = {
        f"L{size}": words(size, size) for size in (2, 6, 9, 14, 30, 55, 130)
    }
    cases = []
    for doc_id in range(280):
        name = rng.choice(list(words_by_license))
        notice = list(words_by_license[name])
        for _ in range(rng.randint(0, 1 + len(notice) // 15)):
            pos = rng.randrange(len(notice))
            notice[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 3)
        cases.append(
            (
                name,
                words(f"a{doc_id}", rng.randrange(70))
                + notice
                + words(f"b{doc_id}", doc_id % 9),
            )
        )

    docs = documents(spark, enumerate(" ".join(doc_words) for _, doc_words in cases))
    notices = [
        *((name, " ".join(tokens)) for name, tokens in words_by_license.items()),
        ("wordless", "..."),
        ("null", None),
    ]
    matches = collect_by_doc_id(scan_licenses(docs, notices), "licenses")
    for doc_id, (name, doc_words) in enumerate(cases):
        score = containment(doc_words, words_by_license[name])
        assert [tuple(notice.values())[:2] for notice in matches[doc_id]] == [
            (name, score)
        ] * (score >= 0.8)
    assert 100 < sum(map(bool, matches.values())) < 250
