"""Sessionization by inactivity gap, since client-provided session IDs do not group related activities."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import interval_literal
from tallyhouse.operators.sessions import sessionize_by_slot
from tallyhouse.registry import query
from tallyhouse.schemas import INTEGER, TIME, columns
from tallyhouse.scratch import materialize
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.copies import deduplicate_stream
from tallyhouse.streaming.runner import replay, start_stream

SESSIONS_SCHEMA = columns(
    user_id=INTEGER,
    session_start=TIME,
    session_end=TIME,
    activities=INTEGER,
    failed=INTEGER,
)


class ActivitySessions:
    """Maintains ``activity_sessions``: user activities grouped into sessions, split on inactivity longer than ``gap``.

    Spark's built-in session windows require a watermark to emit results, which drops late data. This job uses the
    output table as its state instead: each micro-batch is merged with the stored sessions near its activities, so an
    arbitrarily late activity can extend a session or merge two.
    """

    def __init__(self, namespace: Namespace, gap: timedelta = timedelta(minutes=30)):
        self._namespace, self._gap = namespace, gap
        self.table = KeyedTable(
            namespace,
            "activity_sessions",
            SESSIONS_SCHEMA,
            ["user_id", "session_start"],
        )

    def start(self, activities: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query on user activities."""
        valid_activities = activities.dropna(subset=["user_id", "activity_time"])
        single_event_sessions = deduplicate_stream(
            valid_activities.select(
                "activity_id", "user_id", "activity_time", "success"
            )
        ).selectExpr(
            "user_id",
            "activity_time AS session_start",
            "activity_time AS session_end",
            "1 AS activities",
            "int(success IS FALSE) AS failed",
        )
        return start_stream(
            self._namespace,
            "activity_sessions",
            single_event_sessions,
            self._merge,
            every,
        )

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        gap = interval_literal(self._gap)
        user_bounds = batch.groupBy(F.col("user_id").alias("visitor")).agg(
            (F.min("session_start") - gap).alias("earliest"),
            (F.max("session_end") + gap).alias("latest"),
        )
        overlaps_bounds = F.expr(
            "user_id = visitor AND session_end >= earliest AND session_start <= latest"
        )
        # Nearly all stored sessions end before the batch starts, so filter them out to avoid shuffling them.
        recent_sessions = self.table.read().filter(
            F.col("session_end") >= batch.agg(F.min("session_start") - gap).scalar()
        )
        affected_sessions = materialize(
            recent_sessions.join(user_bounds, overlaps_bounds, "left_semi")
        )

        sum_exprs = [F.sum(name).alias(name) for name in ("activities", "failed")]
        intervals = batch.unionByName(affected_sessions)
        sessions = (
            sessionize_by_slot(
                intervals,
                ["user_id"],
                "session_start",
                "session_end",
                self._gap,
                *sum_exprs,
            )
            .groupBy(*self.table.key)
            .agg(F.max("slot_end").alias("session_end"), *sum_exprs)
        )
        self.table.upsert(sessions, delete=affected_sessions, batch_id=batch_id)


@query
def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the user activity stream by inactivity gap."""
    sessions = ActivitySessions(Namespace.scratch(spark))
    replay(sessions.start, read_table(spark, data_dir, "user_activities"))
    return sessions.table.read()
