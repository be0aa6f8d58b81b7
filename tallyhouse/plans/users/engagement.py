"""User engagement metrics: active users, cohort retention and the onboarding funnel."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import is_completed, is_successful, coalesce_unknown
from tallyhouse.functions.times import interval_literal, period_start
from tallyhouse.operators.joins import join_summary
from tallyhouse.registry import query
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.tables import read_table, read_tables


def summarize_activity(activities: DataFrame) -> DataFrame:
    """Return deduplicated activity counts, distinct users and success rate by day, platform and type."""
    events = activities.filter("activity_time IS NOT NULL").select(
        "activity_id",
        "user_id",
        "success",
        F.to_date("activity_time").alias("event_date"),
        *(coalesce_unknown(name).alias(name) for name in ("platform", "activity_type")),
    )
    summary = (
        events.distinct()
        .groupBy("event_date", "platform", "activity_type")
        .agg(
            F.count("*").alias("activities"),
            F.count_distinct("user_id").alias("users"),
            F.count_if("success").alias("succeeded"),
            F.count_if(~F.col("success")).alias("failed"),
        )
    )
    return summary.withColumn(
        "success_rate", F.expr("try_divide(succeeded, succeeded + failed)")
    )


def count_active_users(
    visits: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact rolling active user counts for each length in ``window_days``, plus new users per day.

    ``visits`` holds ``user_id, event_date`` rows. Each visit adds +1 on its date and -1 when the window expires
    or the user visits again. A running sum of these deltas avoids exploding each visit into every window that
    contains it.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    user_days = (
        visits.dropna()
        .distinct()
        .select(
            "event_date",
            F.least(
                F.datediff(F.lead("event_date").over(user_window), "event_date"),
                F.lit(max(window_days)),
            ).alias("pause"),
            F.isnull(F.lag("event_date").over(user_window)).alias("is_new"),
        )
    )
    cohorts = user_days.groupBy("event_date", "pause").agg(
        F.count("*").alias("users"), F.count_if("is_new").alias("new")
    )
    deltas = (
        cohorts.withColumn("span", F.explode(F.lit(list(window_days))))
        .withColumn("stop_date", F.col("event_date") + F.least("pause", "span"))
        .selectExpr(
            "span",
            "stack(2, event_date, users, new, stop_date, -users, NULL) AS (event_date, step, new)",
        )
        .groupBy("span", "event_date")
        .agg(F.sum("step").alias("step"), F.sum("new").alias("new"))
    )
    active_counts = deltas.withColumn(
        "users", F.sum("step").over(Window.partitionBy("span").orderBy("event_date"))
    )
    # Drop dates that have only window expirations and no visits.
    return (
        active_counts.filter("new IS NOT NULL")
        .groupBy("event_date")
        .agg(
            *(
                F.expr(f"max(users) FILTER (WHERE span = {span})").alias(
                    f"users_{span}d"
                )
                for span in window_days
            ),
            F.max("new").alias("new_users"),
        )
    )


def cohort_retention(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the share of each monthly cohort that completes a transaction in each calendar month since registering."""
    cohort_users = users.filter("registration_date IS NOT NULL").select(
        "user_id",
        "registration_date",
        period_start("registration_date", "month").alias("cohort_month"),
    )
    cohort_sizes = cohort_users.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    user_months = (
        transactions.filter(is_completed())
        .groupBy("user_id", period_start("transaction_time", "month").alias("month"))
        .agg(F.max("transaction_time").alias("latest"))
    )
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    active_counts = (
        user_months.join(cohort_users, "user_id")
        .filter("latest >= registration_date")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_users"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention",
    )


def onboarding_funnel(
    activities: DataFrame,
    transactions: DataFrame,
    conversion_window: timedelta = timedelta(days=30),
) -> DataFrame:
    """Count users who log in, then add a card, then pay, all within ``conversion_window`` of their first login."""
    first_logins = checkpoint(
        activities.filter(is_successful("LOGIN"))
        .groupBy("user_id")
        .agg(F.min(F.struct("activity_time", "activity_id", "platform")).alias("first"))
        .selectExpr("user_id", "first.activity_time AS login_time", "first.platform")
        .withColumn(
            "deadline", F.col("login_time") + interval_literal(conversion_window)
        )
    )
    card_events = activities.filter(is_successful("ADD_CARD")).select(
        "user_id", "activity_time"
    )
    card_users = (
        join_summary(card_events, first_logins, ["user_id"])
        .filter("activity_time > login_time AND activity_time <= deadline")
        .groupBy(*first_logins.columns)
        .agg(F.min("activity_time").alias("card_time"))
    )
    card_users = checkpoint(card_users)
    payments = transactions.filter(
        is_completed() & (F.col("transaction_type") == "PAYMENT")
    )
    paying_users = (
        join_summary(
            payments.select("user_id", "transaction_time"), card_users, ["user_id"]
        )
        .filter("transaction_time > card_time AND transaction_time <= deadline")
        .select(*first_logins.columns)
        .distinct()
    )

    stages = {"logged_in": first_logins, "added_card": card_users, "paid": paying_users}
    stage_dfs = (
        users.select("login_time", "platform", F.lit(stage).alias("stage"))
        for stage, users in stages.items()
    )
    return (
        reduce(DataFrame.union, stage_dfs)
        .groupBy(
            period_start("login_time", "week").alias("week_start"),
            coalesce_unknown("platform").alias("platform"),
        )
        .agg(*(F.count_if(F.col("stage") == stage).alias(stage) for stage in stages))
    )


@query
def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user activity by day, platform and type, with distinct users and success rate."""
    return summarize_activity(read_table(spark, data_dir, "user_activities"))


@query
def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily, weekly and monthly active users across activities and transactions."""
    activities, transactions = read_tables(
        spark, data_dir, "user_activities", "stored_transactions"
    )
    visits = activities.selectExpr("user_id", "date(activity_time) AS event_date")
    return count_active_users(
        visits.union(transactions.selectExpr("user_id", "date(transaction_time)"))
    )


@query
def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention by registration cohort, based on completed transactions."""
    return cohort_retention(
        *read_tables(spark, data_dir, "stored_users", "stored_transactions")
    )


@query
def card_to_payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each funnel stage (first login, card added, payment) by week and platform."""
    return onboarding_funnel(
        *read_tables(spark, data_dir, "user_activities", "stored_transactions")
    )
