"""Tests for keyed deduplication and upserts, skew join handling and sessionization."""

from __future__ import annotations

import random
from datetime import timedelta

from pyspark.sql import functions as F

from tallyhouse.operators import keyed
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.sessions import sessionize_by_slot
from tests.support import activity, at, frame, physical_plan, rows_of

VERSIONS_SCHEMA = "key string, seq int, value string"


def test_latest_per_key_keeps_entire_latest_row(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None), ("a", 2, None), ("A", 0, "other")],
        VERSIONS_SCHEMA,
    )
    assert rows_of(keyed.latest_per_key(df, ["key"], ["seq"])) == [
        ("A", 0, "other"),
        ("a", 2, None),
    ]


def test_upserts_only_versions_newer_than_stored(spark):
    stored = spark.createDataFrame(
        [("older", 5, "x"), ("same", 5, "x"), ("later", 5, "x"), ("bare", None, "x")],
        VERSIONS_SCHEMA,
    )
    versions = spark.createDataFrame(
        [
            ("older", 4, "y"),
            ("same", 5, "y"),
            ("later", 6, "y"),
            ("later", 7, "z"),
            ("bare", -9, "y"),
            ("new", 0, "y"),
        ],
        VERSIONS_SCHEMA,
    )
    upserts = keyed.get_rows_to_upsert(versions, stored, ["key"], ["seq"])
    assert rows_of(upserts) == [("bare", -9, "y"), ("later", 7, "z"), ("new", 0, "y")]


def test_batch_is_matched_by_key_and_upserted_into_stored_rows(spark):
    stored = spark.createDataFrame([("a", 1, "kept"), ("b", 1, "old")], VERSIONS_SCHEMA)
    batch = spark.createDataFrame([("b", 2, None), ("c", 2, "new")], VERSIONS_SCHEMA)
    assert rows_of(keyed.filter_by_batch_keys(stored, batch.union(batch), ["key"])) == [
        ("b", 1, "old")
    ]
    assert rows_of(keyed.get_new_records(batch, stored, ["key"])) == [("c", 2, "new")]
    assert rows_of(keyed.apply_upsert(stored, batch, ["key"])) == [
        ("a", 1, "kept"),
        ("b", 2, None),
        ("c", 2, "new"),
    ]


def test_aqe_splits_skewed_key_joined_to_its_own_aggregate(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr("if(id % 10 > 0, 1, id) AS key", "id")
    joined = join_summary(df, df.groupBy("key").count(), ["key"])
    assert joined.toArrow().num_rows == 100_000
    assert "skew=true" in physical_plan(joined)


def test_sessions_split_exactly_where_inactivity_exceeds_gap(spark, as_if_large):
    rng = random.Random(2)
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    times = [at("2025-03-08T23:00:00")]
    expected = [[times[0], times[0], 1]]
    for _ in range(300):
        idle_time = rng.choice(
            [
                timedelta(0),
                epsilon,
                gap / 7,
                gap - epsilon,
                gap,
                gap,
                gap + epsilon,
                3 * gap,
            ]
        )
        times.append(times[-1] + idle_time)
        if idle_time > gap:
            expected.append([times[-1], None, 0])
        expected[-1][1:] = times[-1], expected[-1][2] + 1

    events = frame(
        spark, "user_activities", *(activity("a", time.isoformat()) for time in times)
    )
    slots = sessionize_by_slot(
        events,
        ["user_id"],
        "activity_time",
        "activity_time",
        gap,
        F.count("*").alias("events"),
    )
    sessions = slots.groupBy("session_start").agg(F.max("slot_end"), F.sum("events"))
    assert rows_of(sessions) == list(map(tuple, expected))
