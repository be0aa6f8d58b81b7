"""Test batch load output, including when loads are rerun, split or interrupted.

The malformed payloads are synthetic.
"""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.ingest.activities import activity_table, load_activities
from tallyhouse.plans.ingest.refresh import refresh
from tests.support import activity, at, frame, make_message, rows_of, version

FIRST_RUN = at("2025-03-15T00:00:00")
SECOND_RUN = at("2025-03-15T01:00:00")
NOON = at("2025-03-01T12:00:00")
EVENING = at("2025-03-01T18:00:00")


@pytest.fixture
def topic(spark):
    return lambda *messages: frame(spark, "transaction_messages", *messages)


def test_activity_upsert_and_quarantine_are_idempotent(namespace, topic):
    activity_time = NOON.isoformat()
    messages_df = topic(
        make_message(1, activity("a1", activity_time, platform="WEB")),
        make_message(2, activity("a1", activity_time)),
        make_message(3, activity("a1", activity_time, success="yes")),
    )
    assert [load_activities(namespace, messages_df).written for _ in range(2)] == [1, 0]
    assert rows_of(activity_table(namespace).read(), "platform", "arrival_seq") == [
        (None, 2)
    ]
    assert rows_of(namespace.read("quarantined_activities"), "arrival_seq") == [(3,)]
