"""Test the three-phase top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.top_k import quantize_vector, top_inner_products
from tests.llm.support import table
from tests.support import rows_of


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    expected = []
    for query_id, query in sorted(queries.items()):
        scored = (
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in candidates.items()
        )
        top_k = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("slices", "largest"), [(2, 2), (5, 2**28)], ids=["many ties", "beyond doubles"]
)
def test_matches_brute_force_with_ties_duplicates_and_negative_scores(
    spark, as_if_large, slices, largest
):
    rng = random.Random(slices)
    vectors = {
        vec_id: [rng.randint(-largest, largest) for _ in range(9)]
        for vec_id in range(-100, 500)
    }
    vectors |= dict.fromkeys(range(500, 800), [largest] * 9) | {0: [0] * 9}
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    result_df = top_inner_products(
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, vectors.items()),
        slices=slices,
        queries_per_block=12,
    )
    assert rows_of(result_df) == brute_force_top_k(queries, vectors, 10)


def test_skips_null_and_duplicate_rows_and_returns_all_when_fewer_than_k(spark):
    valid_vectors = {1: [1, -2], 2: [-3, 4, 5], 3: [], 4: [7]}
    skipped_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
        (1, [1, -2]),
        (4, [6, 6]),
    ]
    df = make_vectors_df(spark, [*valid_vectors.items(), *skipped_rows]).withColumns(
        {"rank": F.lit(0), "score": F.lit("mine")}
    )
    assert rows_of(top_inner_products(df, df)) == brute_force_top_k(
        valid_vectors, valid_vectors, 10
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(empty_df, vectors_df).isEmpty()
        and top_inner_products(vectors_df, empty_df).isEmpty()
    )


def test_raises_when_scores_could_overflow(spark):
    df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="64 bits"):
        top_inner_products(df, df)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = enumerate(
        [[0.5, -0.0001, 0.0001], None, [1.0, None], [float("nan")], [float("-inf")]]
    )
    embeddings_df = table(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    result = rows_of(embeddings_df.select("vec_id", quantize_vector("embedding")))
    assert [vector for _, vector in result] == [[512, -1, 0], None, None, None, None]
