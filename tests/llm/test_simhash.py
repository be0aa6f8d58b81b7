"""Test SimHash fingerprints, pigeonring pair search and near-duplicate classes against brute-force implementations."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_near_duplicate_pairs,
    ring_chain_masks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    table,
    words,
)
from tests.support import rows_of


def fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[pos : pos + 3])
        for pos in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_every_bit_difference_pattern_is_within_thresholds_of_some_chain(max_distance):
    chains = ring_chain_masks(0, max_distance)
    for bits in combinations(range(64), max_distance):
        difference = sum(1 << bit for bit in bits)
        assert any(
            all((difference & mask).bit_count() <= n for n, mask in enumerate(chain))
            for chain in chains
        )


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(0, 256), (2, 16), (3, 200)])
def test_pairs_match_brute_force_even_when_oversized_buckets_are_split(
    spark, max_distance, max_bucket
):
    rng = random.Random(5)
    centres = [0] * 40 + [rng.getrandbits(64) for _ in range(40)]
    perturbed = (
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for n in range(1_200)
    )
    fingerprints = sorted({value - 2**63 for value in perturbed})
    pairs_df = find_near_duplicate_pairs(
        table(spark, zip(fingerprints), fingerprint=pa.int64()),
        max_distance,
        max_bucket,
    )
    assert set(rows_of(pairs_df)) == {
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    }


def test_classes_are_connected_components_of_near_duplicate_pairs(spark):
    base_words = words("drift", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        "two\nwords",
        random_text("long", 70_000),
        *(" ".join(base_words[n : n + 400]) for n in range(70)),
    ]
    fingerprints = list(map(fingerprint, texts))
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if distance(fingerprints[a], fingerprints[b]) <= 2:
            merged_ids = component_ids[a], component_ids[b]
            component_ids = [
                min(merged_ids) if root in merged_ids else root
                for root in component_ids
            ]
    assert any(
        distance(fingerprints[doc_id], fingerprints[root]) > 2
        for doc_id, root in enumerate(component_ids)
    )

    actual = collect_by_doc_id(
        near_duplicate_classes(documents(spark, enumerate(texts))),
        "fingerprint",
        "component_id",
    )
    assert [
        (actual[doc_id][0] % 2**64, actual[doc_id][1]) for doc_id in sorted(actual)
    ] == list(zip(fingerprints, component_ids))


def test_deduplication_keeps_exactly_one_row_per_class(spark):
    a, b, c, d = (random_text(seed, 30) for seed in "abcd")
    rows = [
        (2, a),
        (2, a),
        (3, a.upper()),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (7, d),
        (8, None),
        (9, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows).withColumn("component", F.lit("mine"))
    )
    assert set(rows_of(deduplicated_df)) == {
        (*row, "mine") for row in [(2, a), (2, b), (None, c), (7, d), (8, None)]
    }
    assert deduplicated_df.count() == 5
