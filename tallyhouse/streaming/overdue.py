"""Alerts for transactions that stay pending too long, including those that receive no further events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import interval_literal
from tallyhouse.operators.keyed import apply_upsert
from tallyhouse.parallel import run_in_parallel
from tallyhouse.registry import query
from tallyhouse.schemas import TEXT, TIME, columns
from tallyhouse.scratch import materialize
from tallyhouse.sources.catalog import Namespace, Table
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.runner import replay, start_stream

PENDING = columns(
    transaction_id=TEXT, pending_since=TIME, deadline=TIME, settled_at=TIME
)


class OverdueAlerts:
    """Maintains ``overdue_alerts``: transactions not settled within ``timeout`` of their first pending event.

    Deadlines are checked against stream time (the maximum ``received_at`` so far), so a backfill produces the same
    alerts as a live run. Unsettled transactions stay in ``overdue_watchlist`` until stream time passes their deadline.
    A late-arriving settlement updates the alert, or retracts it if the settlement met the deadline.
    """

    def __init__(self, namespace: Namespace, timeout: timedelta = timedelta(hours=24)):
        self._namespace = namespace
        self._allowed = timeout
        self.table = KeyedTable(
            namespace, "overdue_alerts", PENDING, ["transaction_id"]
        )
        self._watchlist = KeyedTable(
            namespace, "overdue_watchlist", PENDING, ["transaction_id"]
        )
        self._clock = Table(namespace, "overdue_clock", columns(last_received=TIME))

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query on the transaction feed."""
        transaction_states = (
            feed.dropna(subset=["transaction_id", "status"])
            .groupBy("transaction_id")
            .agg(
                F.expr("min(if(status = 'PENDING', received_at, NULL))").alias(
                    "pending_since"
                ),
                F.expr("min(if(status <> 'PENDING', received_at, NULL))").alias(
                    "settled_at"
                ),
                F.max("received_at").alias("last_received"),
            )
            .withColumn(
                "deadline", F.col("pending_since") + interval_literal(self._allowed)
            )
        )
        return start_stream(
            self._namespace,
            "overdue_alerts",
            transaction_states,
            self._update,
            every,
            "update",
        )

    def _update(self, updates: DataFrame, batch_id: int) -> None:
        received_times = self._clock.read().union(updates.select("last_received"))
        self._clock.replace(
            received_times.agg(F.max("last_received").alias("last_received"))
        )
        is_due = F.col("deadline") < self._clock.read().scalar()

        expired = self._watchlist.read().filter(is_due)
        candidates = apply_upsert(
            expired, updates.filter("deadline IS NOT NULL"), self.table.key
        )
        candidates = materialize(candidates.withColumn("is_due", is_due))
        past_due = candidates.filter("is_due")
        is_on_time = F.expr("(settled_at <= deadline) IS TRUE")
        is_waiting = F.expr("NOT is_due AND settled_at IS NULL")
        alert_changes, watchlist_changes = run_in_parallel(
            self._namespace.spark,
            lambda: self.table.prepare(
                past_due.filter(~is_on_time),
                delete=past_due.filter(is_on_time),
                batch_id=batch_id,
            ),
            lambda: self._watchlist.prepare(
                candidates.filter(is_waiting),
                delete=candidates.filter(~is_waiting),
                batch_id=batch_id,
            ),
        )
        # Commit alerts first so a transaction is removed from the watchlist only after its alert is persisted.
        self.table.commit(alert_changes)
        self._watchlist.commit(watchlist_changes)


@query
def stream_overdue_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transactions pending for more than a day, including those that receive no further events."""
    alerts = OverdueAlerts(Namespace.scratch(spark))
    replay(alerts.start, read_table(spark, data_dir, "transaction_feed"))
    return alerts.table.read()
