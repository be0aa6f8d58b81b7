"""Streaming security alerts.

Each alert is a streaming transformation that uses Spark's state store to track which alerts have been emitted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.rules import DEFAULT_RULE, FlagRule, is_outflow, is_successful
from tallyhouse.functions.times import floor_time, interval_literal
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.keyed import filter_by_batch_keys, get_new_records
from tallyhouse.registry import query
from tallyhouse.schemas import AMOUNT, INTEGER, TEXT, TIME, TRANSACTION, columns
from tallyhouse.session import static_partition_count
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.streaming.copies import deduplicate_stream
from tallyhouse.streaming.runner import replay, start_stream

TAKEOVER_ACTIVITIES = ("CHANGE_PASSWORD", "ADD_CARD")


class FlagAlerts:
    """Maintains ``flag_alerts``: one alert per suspicious transaction, enriched with the user's profile.

    Redeliveries and status updates are deduplicated no matter how late they arrive. A corrected amount that is
    still suspicious raises a new alert. Alerts are never retracted.
    """

    _IDENTITY = {
        "transaction_id": TEXT,
        "user_id": INTEGER,
        "transaction_type": TEXT,
        "amount": AMOUNT,
        "currency": TEXT,
        "transaction_time": TIME,
    }

    def __init__(
        self, namespace: Namespace, users: DataFrame, rule: FlagRule = DEFAULT_RULE
    ):
        self._namespace, self._rule = namespace, rule
        self._profiles = users.select("user_id", "country", "account_status")
        schema = columns(**self._IDENTITY, country=TEXT, account_status=TEXT)
        self.table = KeyedTable(namespace, "flag_alerts", schema, list(self._IDENTITY))

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query on the transaction feed."""
        suspicious = feed.filter(TRANSACTION.is_complete() & self._rule.fires()).select(
            *self._IDENTITY
        )
        return start_stream(
            self._namespace,
            "flag_alerts",
            deduplicate_stream(suspicious),
            self._add,
            every,
        )

    def _add(self, alerts: DataFrame, batch_id: int) -> None:
        profiles = filter_by_batch_keys(self._profiles, alerts, ["user_id"])
        self.table.upsert(
            join_summary(alerts, profiles, ["user_id"], "left"), batch_id=batch_id
        )


class FailedLoginAlerts:
    """Maintains ``failed_login_alerts``: IPs with at least ``min_failures`` failed logins in a sliding window."""

    _KEY = ("ip_address", "window_start")

    def __init__(
        self,
        namespace: Namespace,
        min_failures: int = 5,
        window: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        self._namespace = namespace
        self._min_failures = min_failures
        self._window = F.window("activity_time", window, slide)
        schema = columns(
            ip_address=TEXT, window_start=TIME, failures=INTEGER, users=INTEGER
        )
        self.table = KeyedTable(namespace, "failed_login_alerts", schema, self._KEY)

    def start(self, activities: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query on user activities."""
        failures = activities.filter(
            "activity_type = 'LOGIN' AND NOT success AND ip_address IS NOT NULL"
        )
        # Streaming aggregations do not support countDistinct. Stack each failure into an activity_id row and a
        # user_id row, then deduplicate and count, so no state row has to hold an IP's full set of users.
        stacked_ids = failures.withColumn(
            "window_start", self._window["start"]
        ).selectExpr(
            *self._KEY,
            "stack(2, activity_id, NULL, NULL, user_id) AS (activity_id, user_id)",
        )
        alerts = (
            deduplicate_stream(stacked_ids)
            .groupBy(*self._KEY)
            .agg(
                F.count("activity_id").alias("failures"),
                F.count("user_id").alias("users"),
            )
            .filter(F.col("failures") >= self._min_failures)
        )
        return start_stream(
            self._namespace,
            "failed_login_alerts",
            alerts,
            self._update,
            every,
            "update",
        )

    def _update(self, alerts: DataFrame, batch_id: int) -> None:
        self.table.upsert(alerts, batch_id=batch_id)


class TakeoverAlerts:
    """Maintains ``takeover_alerts``: outflows within ``max_delay`` after a password or card change.

    The stream-stream join key is the user, a time bucket (``period``) and a salt (``lane``). Time buckets avoid
    comparing each event with the user's entire history. Most users have a single salt value, but a hot user with more
    than one task's share of ``history`` gets enough to spread the load across the cluster. The join state depends on
    both the bucket size and the salt counts, so ``max_delay`` must not change after the first run, and the salt counts
    are persisted in ``takeover_lanes`` on first start.
    """

    def __init__(
        self,
        namespace: Namespace,
        history: DataFrame,
        max_delay: timedelta = timedelta(hours=1),
    ):
        self._namespace = namespace
        self._within = max_delay
        salt_table = KeyedTable(
            namespace,
            "takeover_lanes",
            columns(user_id=INTEGER, lanes=INTEGER),
            ["user_id"],
        )
        if salt_table.is_new():
            salt_table.seed(
                compute_hot_user_salt_counts(
                    history, static_partition_count(namespace.spark)
                )
            )
        map_entries = ", ".join(
            f"{user_id}L, {salt_count}"
            for user_id, salt_count in salt_table.read().collect()
        )
        self._lanes = F.expr(
            f"coalesce(map({map_entries})[user_id], 1)" if map_entries else "1"
        )
        schema = columns(
            transaction_id=TEXT,
            activity_id=TEXT,
            user_id=INTEGER,
            activity_type=TEXT,
            activity_time=TIME,
        )
        self.table = KeyedTable(
            namespace, "takeover_alerts", schema, ["transaction_id", "activity_id"]
        )

    def start(
        self, feed: DataFrame, activities: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query on the transaction feed and user activities."""
        window_start = F.col("activity_time")
        window_end = F.col("activity_time") + interval_literal(self._within)
        account_changes = activities.filter(is_successful(*TAKEOVER_ACTIVITIES))
        outflows = feed.filter(TRANSACTION.is_complete() & is_outflow())
        salted_changes = (
            deduplicate_stream(
                account_changes.select(
                    "activity_id", "user_id", "activity_type", "activity_time"
                )
            )
            .withColumn(
                "period",
                F.explode(
                    F.array(
                        *(
                            floor_time(bound, self._within)
                            for bound in (window_start, window_end)
                        )
                    )
                ),
            )
            .withColumn("lane", F.explode(F.sequence(F.lit(0), self._lanes - 1)))
        )
        salted_outflows = (
            deduplicate_stream(
                outflows.select("transaction_id", "user_id", "transaction_time")
            )
            .withColumn("period", floor_time(F.col("transaction_time"), self._within))
            .withColumn("lane", F.pmod(F.hash("transaction_id"), self._lanes))
        )
        alerts = (
            salted_outflows.join(salted_changes, ["user_id", "period", "lane"])
            .filter(F.col("transaction_time").between(window_start, window_end))
            .select(*self.table.schema.names)
        )
        return start_stream(
            self._namespace, "takeover_alerts", alerts, self._add, every
        )

    def _add(self, alerts: DataFrame, batch_id: int) -> None:
        # Deduplicate, since a transaction version with a corrected timestamp can match the same account change again.
        self.table.upsert(
            get_new_records(alerts.distinct(), self.table.read(), self.table.key),
            batch_id=batch_id,
        )


def compute_hot_user_salt_counts(events: DataFrame, num_tasks: int) -> DataFrame:
    """Return salt counts for users with more than one task's share of events (fewer than ``num_tasks`` rows)."""
    counts = events.filter("user_id IS NOT NULL").groupBy("user_id").count()
    salt_count = F.ceil(
        F.col("count") * num_tasks / counts.agg(F.sum("count")).scalar()
    )
    return counts.select("user_id", salt_count.alias("lanes")).filter("lanes > 1")


@query
def stream_flag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated alerts for suspicious transactions, enriched with the user's profile."""
    feed, users = read_tables(spark, data_dir, "transaction_feed", "stored_users")
    alerts = FlagAlerts(Namespace.scratch(spark), users)
    replay(alerts.start, feed)
    return alerts.table.read()


@query
def stream_failed_login_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses with many failed logins in a sliding window over the activity stream."""
    alerts = FailedLoginAlerts(Namespace.scratch(spark))
    replay(alerts.start, read_table(spark, data_dir, "user_activities"))
    return alerts.table.read()


@query
def stream_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outflows shortly after a password or card change using a stream-stream join."""
    feed, activities = read_tables(
        spark, data_dir, "transaction_feed", "user_activities"
    )
    alerts = TakeoverAlerts(Namespace.scratch(spark), feed)
    replay(alerts.start, feed, activities)
    return alerts.table.read()
