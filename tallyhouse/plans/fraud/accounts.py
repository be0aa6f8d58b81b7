"""Point-in-time account status and login history for fraud detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import is_completed, is_successful
from tallyhouse.operators.joins import as_of_join
from tallyhouse.operators.ordered import next_non_null, with_running_columns
from tallyhouse.plans.warehouse.upserts import current_versions
from tallyhouse.plans.warehouse.user_dimension import filter_valid_changes
from tallyhouse.registry import query
from tallyhouse.schemas import TRANSACTION_ORDER
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table, read_tables

BLOCKED_STATUSES = ("SUSPENDED", "CLOSED")

_LOGIN_ORDER = ("activity_time", "activity_id")


def with_account_status(
    transactions: DataFrame, changes: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the account status as of each transaction, its ``origin`` and a ``breach`` flag.

    A breach is a completed transaction on a blocked account.
    """
    status_changes = filter_valid_changes(changes).selectExpr(
        "user_id", "changed_at", "arrival_seq", "account_status", "'change' AS origin"
    )
    # The stored profile has a null timestamp, so it sorts before every change.
    stored_statuses = users.selectExpr(
        "user_id", "account_status", "'stored' AS origin"
    )
    joined = as_of_join(
        materialize(
            transactions.select(
                "transaction_id", "user_id", "transaction_time", "status"
            )
        ),
        status_changes.distinct().unionByName(
            stored_statuses, allowMissingColumns=True
        ),
        ["user_id"],
        event_order=TRANSACTION_ORDER,
        state_order=("changed_at", "arrival_seq"),
        name="account",
    )
    is_breach = is_completed() & F.col("account.account_status").isin(*BLOCKED_STATUSES)
    return joined.select(
        "*",
        "account.account_status",
        F.coalesce("account.origin", F.lit("none")).alias("origin"),
        F.coalesce(is_breach, F.lit(False)).alias("breach"),
    ).drop("account")


def with_last_login(transactions: DataFrame, activities: DataFrame) -> DataFrame:
    """Join each transaction to the user's latest successful login at or before it, with no lookback limit."""
    logins = activities.filter(is_successful("LOGIN")).select(
        "user_id", *_LOGIN_ORDER, "platform", "device_id"
    )
    joined = as_of_join(
        transactions.select("user_id", *TRANSACTION_ORDER, "device_id"),
        logins.distinct(),
        ["user_id"],
        event_order=TRANSACTION_ORDER,
        state_order=_LOGIN_ORDER,
        name="login",
    )
    return joined.selectExpr(
        "transaction_id",
        "user_id",
        "login.activity_id AS login_id",
        "login.activity_time AS login_time",
        "login.platform",
        "login.device_id = device_id AS same_device",
    )


def find_failure_streaks(activities: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find successful logins preceded by at least ``min_failures`` consecutive failures, over any length of time."""
    logins = (
        activities.filter("activity_type = 'LOGIN'")
        .dropna(subset=["user_id", "activity_time", "success"])
        .select("user_id", *_LOGIN_ORDER, "success", "ip_address")
        .distinct()
    )
    successful_login = F.when(F.col("success"), F.struct(*_LOGIN_ORDER))
    failures = with_running_columns(
        logins, ["user_id"], _LOGIN_ORDER, ended_by=next_non_null(successful_login)
    ).filter("NOT success AND ended_by IS NOT NULL")
    streaks = failures.groupBy("user_id", "ended_by").agg(
        F.count("*").alias("failures"),
        F.min("activity_time").alias("first_failure"),
        F.count_distinct("ip_address").alias("failure_addresses"),
    )
    return streaks.filter(F.col("failures") >= min_failures).select(
        "ended_by.activity_id",
        "user_id",
        "ended_by.activity_time",
        "failures",
        "first_failure",
        "failure_addresses",
    )


@query
def account_status_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account status as of each incoming transaction, flagging those completed on blocked accounts."""
    feed, changes, users = read_tables(
        spark, data_dir, "transaction_feed", "user_changes", "stored_users"
    )
    return with_account_status(
        current_versions(feed, "user_id", "transaction_time", "status"), changes, users
    )


@query
def last_login_before_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the user's latest successful login and whether it used the same device."""
    return with_last_login(
        *read_tables(spark, data_dir, "stored_transactions", "user_activities")
    )


@query
def logins_after_failure_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins that follow consecutive failures, a sign of a brute-force attack."""
    return find_failure_streaks(read_table(spark, data_dir, "user_activities"))
