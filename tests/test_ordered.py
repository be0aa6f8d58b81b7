"""Tests for sliced window functions and the quantile, batching and as-of join operators built on them."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ordered
from tallyhouse.operators.batches import split_by_range, with_batch_numbers
from tallyhouse.operators.joins import as_of_join
from tallyhouse.operators.ordered import SLICE_ROWS_SETTING, with_running_columns
from tallyhouse.operators.quantiles import cumulative_distribution, quantile
from tests.support import physical_plan, rows_of


def make_skewed_rows() -> list[tuple]:
    """Build ``(key, time, id, value)`` rows with a hot key, a null key, tied and null times, and long runs of nulls."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    times = [None, 1, 1, 1, 2, 3]
    values = [None] * 12 + [-4, 0, 7]
    return [
        (rng.choice(keys), rng.choice(times), n, rng.choice(values)) for n in range(400)
    ] + [("c", 1, 400, 5)]


def brute_force_running_values(rows: list[tuple], grouped: bool) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: (row[1] or 0, row[2]))
    results = []
    for row in rows:
        group = [other for other in sorted_rows if not grouped or other[0] == row[0]]
        index = group.index(row)
        before, after = (
            [r[3] for r in side if r[3] is not None]
            for side in (group[:index], group[index + 1 :])
        )
        sums = (sum(before) + (row[3] or 0), sum(before), sum(after))
        results.append(
            (
                row[2],
                index + 1,
                *sums,
                before[-1] if before else None,
                after[0] if after else None,
            )
        )
    return results


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slice_rows", [1, 7, 60, 50_000])
def test_running_values_are_exact_for_any_slice_size(
    spark, configure, keys, slice_rows
):
    configure({SLICE_ROWS_SETTING: str(slice_rows)})
    rows, value = make_skewed_rows(), F.col("value")
    running_columns = {
        "position": ordered.row_number(),
        "up_to": ordered.running_sum(value),
        "earlier": ordered.preceding_sum(value),
        "later": ordered.following_sum(value),
        "before": ordered.previous_non_null(value),
        "after": ordered.next_non_null(value),
    }
    df = spark.createDataFrame(rows, "key string, time int, id int, value int")
    result = with_running_columns(df, keys, ["time", "id"], **running_columns)
    assert rows_of(result, "id", *running_columns) == brute_force_running_values(
        rows, grouped=bool(keys)
    )


@pytest.mark.parametrize(
    "slice_rows", [500, 1], ids=["sampled", "more slices than allowed"]
)
def test_hot_key_with_tied_times_is_spread_across_partitions(
    spark, as_if_large, configure, slice_rows
):
    configure({SLICE_ROWS_SETTING: str(slice_rows)})
    df = spark.range(100_000).selectExpr(
        "if(id < 90000, -1, id) AS key", "0 AS time", "id"
    )
    result = with_running_columns(
        df, ["key"], ["time", "id"], position=ordered.row_number()
    )
    partitions = result.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.expr("every(position = if(key < 0, id + 1, 1))")
    )
    assert all(
        size < 20_000 and is_correct for _, size, is_correct in partitions.collect()
    )


def test_small_groups_use_one_shuffle_and_no_join(spark):
    df = spark.range(200_000).selectExpr("id DIV 10 AS key", "id")
    plan = physical_plan(
        with_running_columns(df, ["key"], ["id"], position=ordered.row_number())
    )
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


def test_quantiles_are_exact(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        key: [rng.randint(-20, 20) for _ in range(size)]
        for key, size in enumerate([1, 2, 4, 100, 301])
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "key int, value int"
    )
    probabilities = [Fraction(1, 4), Fraction(1, 2), Fraction(99, 100), Fraction(1)]
    result = (
        cumulative_distribution(df, ["key"], "value")
        .groupBy("key")
        .agg(*(quantile("value", p) for p in probabilities))
    )
    assert rows_of(result) == [
        (key, *(sorted(values)[math.ceil(p * len(values)) - 1] for p in probabilities))
        for key, values in groups.items()
    ]


def test_as_of_join_picks_latest_state_at_or_before_event_even_with_null_values(
    spark, as_if_large
):
    events = spark.createDataFrame(
        [(1, t, f"e{t}") for t in range(9)] + [(2, 9, "other")],
        "key int, t int, id string",
    )
    states = spark.createDataFrame(
        [
            (1, 2, 1, "outranked"),
            (1, 2, 2, "first"),
            (1, 6, 0, None),
            (1, 8, 5, "last"),
            (3, 0, 0, "unused"),
        ],
        "key int, since int, seq int, label string",
    )
    joined = as_of_join(
        events,
        states,
        ["key"],
        event_order=("t", "id"),
        state_order=("since", "seq"),
        name="state",
    )
    labels = [label for _, label in rows_of(joined.select("id", "state.label"))]
    assert labels == [
        None,
        None,
        "first",
        "first",
        "first",
        "first",
        None,
        None,
        "last",
        None,
    ]


@pytest.mark.parametrize(
    ("size", "batch_sizes"), [(10, [10, 10, 3]), (23, [23]), (0, [23])]
)
def test_batches_are_full_despite_sequence_gaps(spark, as_if_large, size, batch_sizes):
    numbered = with_batch_numbers(
        spark.range(23).selectExpr("id * id - 50 AS seq"), "seq", size
    )
    expected = [
        batch_number
        for batch_number, row_count in enumerate(batch_sizes, 1)
        for _ in range(row_count)
    ]
    assert [batch_number for _, batch_number in rows_of(numbered)] == expected


def test_rejects_negative_batch_size(spark):
    with pytest.raises(ValueError, match="negative"):
        with_batch_numbers(spark.range(1), "id", -1)


@pytest.mark.parametrize("rows", [0, 1, 10])
def test_split_by_range_covers_every_row_once_in_order(spark, rows):
    parts = split_by_range(spark.range(-3, rows - 3), F.col("id"), 3)
    assert [number for part in parts for (number,) in rows_of(part)] == list(
        range(-3, rows - 3)
    )
