"""Test column expressions for timestamps, the flag rule and distances."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.geo import EARTH_RADIUS_KM, distance_km
from tallyhouse.functions.rules import DEFAULT_RULE, FlagRule
from tallyhouse.functions.times import (
    HOUR,
    calendar_attributes,
    floor_time,
    seconds_between,
    timestamp_literal,
)
from tallyhouse.schemas import TRANSACTION
from tests.support import at, frame, rows_of, transaction


def evaluate(spark, *exprs) -> tuple:
    return rows_of(
        spark.range(1).select(*(expr.alias(f"v{i}") for i, expr in enumerate(exprs)))
    )[0]


@pytest.mark.parametrize(
    "text",
    [
        "2021-01-01T00:00:00",
        "2024-12-30T08:00:00",
        "2024-01-05T23:59:59.999999",
        "2025-03-09T02:30:00",
    ],
)
def test_calendar_attributes_match_python_datetime(spark, text):
    ts = at(text)
    weekday = ts.weekday()
    week = ts.isocalendar().week
    quarter = math.ceil(ts.month / 3)
    attributes = evaluate(spark, *calendar_attributes(timestamp_literal(ts)).values())
    assert attributes == (
        ts.hour,
        ts.day,
        ts.month,
        ts.year,
        weekday,
        week,
        weekday in (5, 6),
        quarter,
    )


def test_dst_does_not_affect_durations_or_hour_truncation(spark):
    before_dst = timestamp_literal(at("2025-03-09T01:00:00"))
    in_dst_gap = timestamp_literal(at("2025-03-09T02:30:00.000001"))
    assert evaluate(
        spark, seconds_between(before_dst, in_dst_gap), floor_time(in_dst_gap, HOUR)
    ) == (
        5400.000001,
        at("2025-03-09T02:00:00"),
    )


def test_floor_time_rounds_pre_epoch_timestamps_down(spark):
    floored = floor_time(
        timestamp_literal(at("1969-12-31T23:59:59")), timedelta(minutes=5)
    )
    assert evaluate(spark, floored) == (at("1969-12-31T23:55:00"),)


def test_flag_thresholds_are_exclusive_and_type_is_case_sensitive(spark):
    transactions_df = frame(
        spark,
        "stored_transactions",
        transaction("a", amount="10000"),
        transaction("b", amount="10000.0001", currency="JPY", status="FAILED"),
        transaction("c", amount="5000", transaction_type="INTERNATIONAL"),
        transaction("d", amount="5000.0001", transaction_type="INTERNATIONAL"),
        transaction("e", amount="9000", transaction_type="international"),
        transaction("f", amount="-20000"),
    )
    result = rows_of(
        transactions_df.select(
            "transaction_id", DEFAULT_RULE.reason(), FlagRule(8_000, 1_000).fires()
        )
    )
    assert [reason for _, reason, _ in result] == [
        None,
        "large",
        None,
        "large_international",
        None,
        None,
    ]
    assert [is_flagged for _, _, is_flagged in result] == [
        True,
        True,
        True,
        True,
        True,
        False,
    ]


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    km_per_degree = math.pi * EARTH_RADIUS_KM / 180
    point_pairs = [(0, 179.5, 0, -179.5), (12.3, 45, -12.3, -135), (5, 5, 5, 5)]
    distances = evaluate(
        spark, *(distance_km(*map(F.lit, coords)) for coords in point_pairs)
    )
    assert distances == pytest.approx((km_per_degree, 180 * km_per_degree, 0))


def test_backfill_adds_only_missing_optional_columns(spark):
    df = frame(spark, "stored_transactions", transaction("t1", category="FOOD")).drop(
        "latitude", "status"
    )
    backfilled_df = TRANSACTION.backfill(df)
    assert rows_of(backfilled_df, "category", "latitude") == [("FOOD", None)]
    assert dict(backfilled_df.dtypes)["latitude"] == "decimal(9,6)"
    assert "status" not in backfilled_df.columns
