"""Entry points for the streaming reports and alerts, which read event files as they land in an input directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.rules import DEFAULT_RULE, FlagRule
from tallyhouse.plans.warehouse.summaries import IncrementalSummary
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming.alerts import FailedLoginAlerts, FlagAlerts, TakeoverAlerts
from tallyhouse.streaming.live_reports import HOURLY_VOLUME, start_summary, user_summary
from tallyhouse.streaming.overdue import OverdueAlerts
from tallyhouse.streaming.scoring import FraudScoring, ensure_model
from tallyhouse.streaming.sessions import ActivitySessions


@dataclass(frozen=True)
class MonitorConfig:
    """A monitor's output namespace, input directory, flag rule and optional trigger interval (``every``)."""

    namespace: Namespace
    data_dir: str
    rule: FlagRule = DEFAULT_RULE
    every: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.namespace.spark, self.data_dir, name)

    def feed(self) -> DataFrame:
        return stream_table(self.namespace.spark, self.data_dir, "transaction_feed")

    def activities(self) -> DataFrame:
        return stream_table(self.namespace.spark, self.data_dir, "user_activities")


def _start_flag_alerts(setup: MonitorConfig) -> StreamingQuery:
    """Write deduplicated suspicious transactions to flag_alerts, enriched with the user's profile."""
    return FlagAlerts(setup.namespace, setup.table("stored_users"), setup.rule).start(
        setup.feed(), setup.every
    )


def _start_failed_login_alerts(setup: MonitorConfig) -> StreamingQuery:
    """Update failed_login_alerts with IP addresses that have many failed logins in a sliding window."""
    return FailedLoginAlerts(setup.namespace).start(setup.activities(), setup.every)


def _start_takeover_alerts(setup: MonitorConfig) -> StreamingQuery:
    """Write outflows that occur shortly after a password or card change to takeover_alerts."""
    alerts = TakeoverAlerts(setup.namespace, setup.table("stored_transactions"))
    return alerts.start(setup.feed(), setup.activities(), setup.every)


def _start_overdue_alerts(setup: MonitorConfig) -> StreamingQuery:
    """Update overdue_alerts with transactions that were pending for more than a day."""
    return OverdueAlerts(setup.namespace).start(setup.feed(), setup.every)


def _start_activity_sessions(setup: MonitorConfig) -> StreamingQuery:
    """Update activity_sessions with each user's sessions, split by inactivity gap."""
    return ActivitySessions(setup.namespace).start(setup.activities(), setup.every)


def _start_hourly_volume(setup: MonitorConfig) -> StreamingQuery:
    """Update hourly_volume with completed transaction volume per hour and currency."""
    return start_summary(
        IncrementalSummary(setup.namespace, HOURLY_VOLUME), setup.feed(), setup.every
    )


def _start_user_summary(setup: MonitorConfig) -> StreamingQuery:
    """Update user_summary with per-user totals, initialized from the stored transactions."""
    summary = IncrementalSummary(setup.namespace, user_summary(setup.rule)).start_from(
        setup.table("stored_transactions")
    )
    return start_summary(summary, setup.feed(), setup.every)


def _start_fraud_scoring(setup: MonitorConfig) -> StreamingQuery:
    """Write scores for new and corrected transactions to fraud_scores, training a model first if none exists."""
    history = setup.table("stored_transactions")
    ensure_model(setup.namespace, history, setup.table("fraud_reviews"))
    return FraudScoring(setup.namespace, history).start(setup.feed(), setup.every)


MONITORS = {
    "flag-alerts": _start_flag_alerts,
    "failed-logins": _start_failed_login_alerts,
    "takeovers": _start_takeover_alerts,
    "overdue": _start_overdue_alerts,
    "sessions": _start_activity_sessions,
    "hourly-volume": _start_hourly_volume,
    "user-summary": _start_user_summary,
    "fraud-scores": _start_fraud_scoring,
}
