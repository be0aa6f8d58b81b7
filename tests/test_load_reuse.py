"""Test that incremental loads read minimal data and stay correct with invalid rows and other writers.

The malformed payloads are synthetic.
"""

from __future__ import annotations

import re

import pytest
from tallyhouse.operators.keyed import get_rows_to_upsert, get_new_records
from tallyhouse.plans.ingest.overlaps import resolve_overlapping_loads
from tallyhouse.schemas import columns
from tests.support import (
    frame,
    make_message,
    rows_of,
    transaction,
    version,
    write_tables,
)

STORED_MINUTES = 40


def timestamp_at_minute(minute: int) -> str:
    return f"2025-03-01T12:{minute:02}:00"


def sent(arrival_seq: int | None, transaction_id: str | None, minute: int) -> dict:
    return make_message(
        arrival_seq,
        transaction(transaction_id, transaction_time=timestamp_at_minute(minute)),
    )


@pytest.fixture
def topic(spark):
    return lambda *messages: frame(spark, "transaction_messages", *messages)


@pytest.fixture
def feed(spark):
    def build(**minute_by_id: int):
        rows = (
            version(1, txn_id, transaction_time=timestamp_at_minute(minute))
            for txn_id, minute in minute_by_id.items()
        )
        return frame(spark, "transaction_feed", *rows)

    return build


def test_overlapping_loads_attribute_timestamp_to_feed_when_topic_adds_none(
    spark, tmp_path
):
    feed_rows = [
        version(1, "t1"),
        version(2, None, transaction_time=timestamp_at_minute(1)),
        version(3, "t2", transaction_time=None),
    ]
    data_dir = write_tables(
        tmp_path,
        transaction_messages=[make_message(1, None)] * 2,
        transaction_feed=feed_rows * 2,
    )
    assert rows_of(
        resolve_overlapping_loads(spark, data_dir), "added_by", "num_transactions"
    ) == [("feed", 1)]


def test_stored_timestamp_with_null_key_is_not_attributed_to_feed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_times=[
            {"event_time": timestamp_at_minute(1)},
            {"time_id": 7, "event_time": timestamp_at_minute(2)},
        ],
    )
    assert rows_of(
        resolve_overlapping_loads(spark, data_dir), "time_id", "added_by"
    ) == [
        (None, "messages"),
        (7, "stored"),
    ]
