"""Tests for topic publishing and synthetic event generation."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.rules import DEFAULT_RULE
from tallyhouse.plans.ingest.publishing import publish_topics
from tallyhouse.schemas import ACTIVITY, TRANSACTION
from tallyhouse.sources import synthetic
from tallyhouse.sources.synthetic import generate_activities, generate_transactions
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.topics import FolderTopicStore
from tests.support import at, rows_of

NOW = at("2025-03-15T12:00:00")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_each_row_is_published_as_one_message_that_round_trips(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    published = publish_topics(spark, data_dir).toArrow().to_pylist()
    sources = [
        ("transactions", "transaction_feed", TRANSACTION, "transaction_time"),
        ("activities", "user_activities", ACTIVITY, "activity_time"),
    ]
    for topic, table, record_type, time_col in sources:
        parsed_rows = Counter()
        for message in (message for message in published if message["topic"] == topic):
            (line,) = message["payload"].splitlines()
            payload = json.loads(line, parse_float=Decimal)
            payload[time_col] = payload[time_col] and at(payload[time_col])
            assert list(payload) == record_type.names
            summary = [
                payload[record_type.key],
                payload["user_id"],
                payload[time_col],
                payload.get("amount"),
                [*payload.values()].count(None),
            ]
            assert list(message.values())[1:-1] == summary
            parsed_rows[tuple(payload.values())] += 1
        assert parsed_rows == Counter(
            rows_of(read_table(spark, data_dir, table), *record_type.names)
        )


def test_folder_topic_assigns_increasing_sequence_numbers(spark, tmp_path):
    topic_store = FolderTopicStore(spark, str(tmp_path))
    for payload in ("first", "second"):
        assert (
            topic_store.publish(
                "events", spark.range(20).select(F.lit(payload).alias("payload"))
            )
            == 20
        )
    messages = dict(rows_of(topic_store.read("events"), "arrival_seq", "payload"))
    assert list(messages.values()) == ["first"] * 20 + ["second"] * 20


def make_kafka_records(spark, *records: tuple):
    """Build a DataFrame of fake records that mimics Spark's Kafka source."""
    schema = "value binary, headers array<struct<key string, value binary>>, partition int, offset long, hour int"
    return spark.createDataFrame(records, schema).withColumn(
        "timestamp", F.timestamp_seconds(F.col("hour") * 3600)
    )


def assert_plausible(
    events: dict[str, list], ids: list[str], times: list[datetime]
) -> None:
    assert len(set(ids)) == len(ids)
    assert {UUID(event_id).version for event_id in ids} == {4}
    assert set(events["user_id"]) == set(range(1, synthetic.DEFAULT_USER_COUNT + 1))
    assert NOW - synthetic.MAX_AGE <= min(times) <= max(times) <= NOW
    assert all(
        re.fullmatch(r"DEV-[1-9]\d{4}", device) for device in events["device_id"]
    )
    assert {
        int(octet) for address in events["ip_address"] for octet in address.split(".")
    } == set(range(1, 256))


def test_synthetic_transactions_cover_expected_value_ranges(spark):
    count = 30_000
    transactions_df = generate_transactions(spark, count, NOW, seed=1).withColumn(
        "is_flagged", DEFAULT_RULE.fires()
    )
    events = transactions_df.toArrow().to_pydict()
    assert_plausible(events, events["transaction_id"], events["transaction_time"])
    assert (
        len(set(zip(events["transaction_type"], events["currency"], events["status"])))
        == 5 * 5 * 4
    )
    assert set(events["category"]) == {*schemas.CATEGORIES, None}
    ranges = {
        "amount": synthetic.AMOUNT_RANGE,
        "latitude": synthetic.LATITUDE_RANGE,
        "longitude": synthetic.LONGITUDE_RANGE,
    }
    for name, (low, high) in ranges.items():
        assert low <= min(events[name]) <= max(events[name]) <= high
        assert max(events[name]) - min(events[name]) > 0.99 * (high - low)
    observed_counts = [
        events["merchant_id"].count(None),
        events["category"].count(None),
        sum(events["is_flagged"]),
    ]
    assert [observed / count for observed in observed_counts] == pytest.approx(
        [0.3, 0.2, 0.55], abs=0.01
    )


def test_synthetic_activities_cover_expected_value_ranges(spark):
    count = 30_000
    events = generate_activities(spark, count, NOW, seed=1).toArrow().to_pydict()
    assert_plausible(
        events, events["activity_id"] + events["session_id"], events["activity_time"]
    )
    assert len(set(zip(events["activity_type"], events["platform"]))) == 6 * 4
    assert sum(events["success"]) / count == pytest.approx(0.9, abs=0.01)
