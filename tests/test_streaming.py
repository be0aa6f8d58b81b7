"""Streaming jobs must produce the same final table regardless of input order or restarts."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Callable
from contextlib import suppress
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.models.fraud_score import FraudModel
from tallyhouse.plans.warehouse.summaries import CATEGORY_REPORT, IncrementalSummary
from tallyhouse.scratch import materialize
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.alerts import compute_hot_user_salt_counts
from tallyhouse.streaming.jobs import MONITORS, MonitorConfig
from tallyhouse.streaming.runner import STATE_STORE_CONF, start_stream
from tallyhouse.streaming.scoring import FraudScoring
from tests.support import (
    activity,
    at,
    frame,
    append_input_file,
    physical_plan,
    rows_of,
    transaction,
    version,
)

STREAMED_TABLES = ("transaction_feed", "user_activities", "transaction_messages")

# Maps each monitor to its output table and the query whose reference SQL defines the expected contents.
MONITOR_OUTPUTS = {
    "flag-alerts": ("flag_alerts", "stream_flag_alerts"),
    "failed-logins": ("failed_login_alerts", "stream_failed_login_windows"),
    "takeovers": ("takeover_alerts", "stream_takeover_alerts"),
    "overdue": ("overdue_alerts", "stream_overdue_pending"),
    "sessions": ("activity_sessions", "stream_activity_sessions"),
    "hourly-volume": ("hourly_volume", "stream_hourly_volume"),
    "user-summary": ("user_summary", "stream_user_summary"),
}


class CrashInjector:
    """Injects a failure right after each table's second commit, for the schemas listed in ``unlucky``."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self.unlucky: set[str] = set()
        self.happened: Counter[str] = Counter()
        commit_counts = Counter()
        original_commit = KeyedTable.commit

        def commit_and_crash(table: KeyedTable, change) -> int:
            row_count = original_commit(table, change)
            schema = table.name.partition(".")[0]
            commit_counts[table.name] += 1
            if schema in self.unlucky and commit_counts[table.name] == 2:
                self.happened[schema] += 1
                raise OSError("made-up crash")
            return row_count

        monkeypatch.setattr(KeyedTable, "commit", commit_and_crash)

    def run_through(
        self, namespace: Namespace, start_query: Callable[[], StreamingQuery]
    ) -> None:
        """Run the streaming query to completion, restarting it after each injected crash."""
        self.unlucky.add(namespace.name)
        while True:
            crashes_before = self.happened[namespace.name]
            query = start_query()
            with suppress(StreamingQueryException):
                query.awaitTermination()
            if self.happened[namespace.name] == crashes_before:
                assert query.exception() is None
                return


@pytest.fixture(scope="module")
def crashes():
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield CrashInjector(monkeypatch)


def test_corrected_amount_is_rescored_against_original_user_baseline(
    spark, namespace, tmp_path
):
    def ingest_and_get_scores(*versions: dict) -> list[tuple]:
        append_input_file(tmp_path, "transaction_feed", list(versions))
        scoring.start(
            stream_table(spark, str(tmp_path), "transaction_feed")
        ).awaitTermination()
        return rows_of(
            scoring.table.read(),
            "transaction_id",
            "fraud_score",
            "latest_amount",
            "latest_score",
        )

    FraudModel({"intercept": 0.0, "above_habit": 1.0}).save(namespace)
    stored_df = frame(
        spark,
        "stored_transactions",
        transaction("stored"),
        transaction("other", user_id=2),
    )
    scoring = FraudScoring(namespace, stored_df)
    # With this single weight, the fraud odds are 1 plus the deviation from the baseline amount of 10.
    odds = 1 + math.log(19_001 / 11) * math.sqrt(2)
    base_score, high_score = (
        pytest.approx(score, abs=1e-3) for score in (0.5, odds / (odds + 1))
    )
    original = (base_score, 10, base_score)
    rescored = (base_score, 19_000, high_score)
    assert ingest_and_get_scores(version(1, "a")) == [("a", *original)]
    assert ingest_and_get_scores(
        version(5, "a", amount=19_000), version(6, "stored", amount=19_000)
    ) == [("a", *rescored)]
    stale = version(3, "a", amount=20)
    same_batch = [version(7, "b", user_id=2), version(8, "b", amount=19_000)]
    assert ingest_and_get_scores(stale, *same_batch) == [
        ("a", *rescored),
        ("b", *rescored),
    ]


def test_overdue_alert_fires_after_deadline_then_is_updated_or_retracted(
    namespace, tmp_path
):
    def ingest_and_get_alerts(*events: tuple[str, str, str]) -> list[tuple]:
        append_input_file(
            tmp_path,
            "transaction_feed",
            [
                version(0, key, status=status, received_at=time)
                for key, status, time in events
            ],
        )
        MONITORS["overdue"](MonitorConfig(namespace, str(tmp_path))).awaitTermination()
        return rows_of(namespace.read("overdue_alerts"), "transaction_id", "settled_at")

    start = "2025-03-01T00:00:00"
    deadline = "2025-03-02T00:00:00"
    late = "2025-03-02T00:00:00.000001"
    assert (
        ingest_and_get_alerts(
            ("a", "PENDING", start),
            ("b", "PENDING", start),
            ("other", "FAILED", deadline),
        )
        == []
    )
    assert ingest_and_get_alerts(("other", "FAILED", late)) == [
        ("a", None),
        ("b", None),
    ]
    assert ingest_and_get_alerts(
        ("a", "COMPLETED", deadline), ("b", "COMPLETED", late)
    ) == [("b", at(late))]


def test_running_stream_merges_sessions_on_late_activity(spark, namespace, tmp_path):
    def ingest_and_get_sessions(*times: str) -> list[tuple]:
        append_input_file(
            tmp_path,
            "user_activities",
            [activity(time, f"2025-03-01T{time}") for time in times],
        )
        query.processAllAvailable()
        return rows_of(namespace.read("activity_sessions"), "activities")

    append_input_file(tmp_path, "user_activities", [])
    query = MONITORS["sessions"](
        MonitorConfig(namespace, str(tmp_path), every="1 second")
    )
    try:
        assert ingest_and_get_sessions("10:00", "11:00") == [(1,), (1,)]
        assert ingest_and_get_sessions("10:30", "11:00") == [(3,)]
    finally:
        query.stop()
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_CONF)


@pytest.mark.parametrize("stateful", [False, True])
def test_micro_batches_run_with_aqe_enabled_for_skew_handling(
    spark, namespace, tmp_path, stateful
):
    def record_aqe_setting(batch_df, batch_id: int) -> None:
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    append_input_file(tmp_path, "user_activities", [activity("a1", None)])
    stream_df = stream_table(spark, str(tmp_path), "user_activities")
    aqe_settings = []
    stream_df = stream_df.dropDuplicates() if stateful else stream_df
    start_stream(
        namespace, "probe", stream_df, record_aqe_setting, stateful=stateful
    ).awaitTermination()
    assert aqe_settings == ["true"]


def test_correction_retracts_min_max_and_removes_empty_groups(spark, namespace):
    stored_rows = [
        transaction(f"t{amount}", amount=amount, category="FOOD")
        for amount in (1, 5, 9)
    ]
    stored_rows.append(transaction("alone", category="TRAVEL"))
    report = IncrementalSummary(namespace, CATEGORY_REPORT).start_from(
        frame(spark, "stored_transactions", *stored_rows)
    )
    corrections = [
        version(1, "t9", amount=6, category="FOOD"),
        version(2, "t1", status="REVERSED"),
    ]
    batch_df = frame(
        spark, "transaction_feed", *corrections, version(3, "alone", status="FAILED")
    )
    for batch_id in (0, 0, 1):
        report.apply(batch_df, batch_id)
        assert rows_of(report.read()) == [(2025, 3, "FOOD", 2, 11, 5, 6)]


def test_retracted_min_max_is_recomputed_only_when_reserve_is_exhausted(
    spark, namespace, monkeypatch
):
    amounts = dict(enumerate([1, 2, 2, 4, 5, 6, 7, 9]))
    stored_df = frame(
        spark,
        "stored_transactions",
        *(transaction(f"t{n}", amount=amount) for n, amount in amounts.items()),
    )
    report = IncrementalSummary(namespace, CATEGORY_REPORT, reserve=2).start_from(
        stored_df
    )
    monkeypatch.setattr(
        report, "_recompute", recompute_spy := Mock(wraps=report._recompute)
    )
    batches = [({0: 3, 7: 6}, 0), ({8: 8}, 0), ({1: 5}, 1), ({2: 5, 8: 5}, 1)]
    for batch_id, (corrections, expected_recomputes) in enumerate(batches):
        versions = (
            version(batch_id, f"t{n}", amount=amount)
            for n, amount in corrections.items()
        )
        report.apply(frame(spark, "transaction_feed", *versions), batch_id)
        amounts |= corrections
        values = amounts.values()
        assert rows_of(report.read())[0][3:] == (
            len(values),
            sum(values),
            min(values),
            max(values),
        )
        assert recompute_spy.call_count == expected_recomputes


def test_monitor_with_missing_checkpoint_fails_instead_of_skipping_rows(
    namespace, tmp_path, monkeypatch
):
    append_input_file(tmp_path, "transaction_feed", [version(1, "t1")])
    MONITORS["hourly-volume"](
        MonitorConfig(namespace, str(tmp_path))
    ).awaitTermination()
    append_input_file(tmp_path, "transaction_feed", [version(2, "t2")])
    monkeypatch.setattr(namespace, "location", str(tmp_path / "elsewhere"))
    with pytest.raises(StreamingQueryException, match="progress is gone"):
        MONITORS["hourly-volume"](
            MonitorConfig(namespace, str(tmp_path))
        ).awaitTermination()


def test_only_hot_users_are_salted_and_salt_count_scales_with_parallelism(spark):
    events_df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS user_id")
    assert [
        rows_of(compute_hot_user_salt_counts(events_df, num_tasks))
        for num_tasks in (2, 8, 3_000)
    ] == [[], [(-1, 3)], [(-1, 1_000)]]


def test_batch_scoring_does_not_shuffle_stored_history(
    spark, namespace, configure, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "tallyhouse.streaming.scoring.materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    FraudModel({"intercept": 0.0}).save(namespace)
    scoring = FraudScoring(
        namespace, frame(spark, "stored_transactions", transaction("stored"))
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    for batch_rows in [version(1, "a")], [version(2, "b"), version(3, "stored")]:
        append_input_file(tmp_path, "transaction_feed", batch_rows)
        scoring.start(
            stream_table(spark, str(tmp_path), "transaction_feed")
        ).awaitTermination()
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "unscored_history" in line
    ]
    assert scans and all("Bucketed: true" in scan for scan in scans)
    assert rows_of(scoring.table.read(), "transaction_id") == [("a",), ("b",)]
