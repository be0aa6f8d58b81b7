"""Transaction status transitions and daily snapshots. Only the feed retains status history."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.operators.ordered import previous_non_null, with_running_columns
from tallyhouse.operators.quantiles import cumulative_distribution, quantile
from tallyhouse.registry import query
from tallyhouse.schemas import TOTAL, TRANSACTION
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table


def find_status_transitions(feed: DataFrame) -> DataFrame:
    """Return every status transition, with the ``seconds`` since the previous status was first received."""
    key_cols = ["transaction_id"]
    order_cols = ["arrival_seq"]
    versions_df = (
        feed.select(*key_cols, *order_cols, "status", "received_at").dropna().distinct()
    )
    lagged_df = with_running_columns(
        versions_df,
        key_cols,
        order_cols,
        from_status=previous_non_null(F.col("status")),
    )
    changes_df = materialize(lagged_df.filter("from_status IS DISTINCT FROM status"))
    intervals_df = with_running_columns(
        changes_df, key_cols, order_cols, since=previous_non_null(F.col("received_at"))
    )
    return intervals_df.filter("from_status IS NOT NULL").select(
        "transaction_id",
        "from_status",
        F.col("status").alias("to_status"),
        seconds_between(F.col("since"), F.col("received_at")).alias("seconds"),
    )


def summarize_transitions(transitions: DataFrame) -> DataFrame:
    """Compute the transition count, distinct transactions, and median and max duration per status pair."""
    group_cols = ["from_status", "to_status"]
    transitions = materialize(transitions)
    counts_df = transitions.groupBy(*group_cols).agg(
        F.count("*").alias("moves"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
    durations_df = (
        cumulative_distribution(transitions, group_cols, "seconds")
        .groupBy(*group_cols)
        .agg(
            quantile("seconds", Fraction(1, 2)).alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
    return counts_df.join(durations_df, group_cols)


def closing_positions(feed: DataFrame) -> DataFrame:
    """Compute the transaction count and total amount per status and currency, as of the end of each day with events.

    Each version contributes a positive delta on the day it is received and a negative delta on the day it is
    superseded. Only the running totals are exploded across dates, never the individual transactions.
    """
    group_cols = ["status", "currency"]
    versions_df = feed.filter(TRANSACTION.is_complete()).select(
        "transaction_id",
        F.to_date("received_at").alias("date"),
        "arrival_seq",
        *group_cols,
        "amount",
    )
    transaction_window = Window.partitionBy("transaction_id").orderBy("date")
    # Receive timestamps can disagree with arrival order, so a later date may contain a stale version.
    daily_versions_df = (
        latest_per_key(versions_df, ["transaction_id", "date"], ["arrival_seq"])
        .withColumn("newest", F.max("arrival_seq").over(transaction_window))
        .filter("arrival_seq = newest")
        .withColumn("replaced_on", F.lead("date").over(transaction_window))
    )
    deltas_df = (
        daily_versions_df.selectExpr(
            *group_cols, "amount", "stack(2, date, 1, replaced_on, -1) AS (date, sign)"
        )
        .filter("date IS NOT NULL")
        .groupBy(*group_cols, "date")
        .agg(
            F.sum("sign").alias("transactions"),
            F.expr("sum(if(sign > 0, amount, -amount))").alias("amount"),
        )
    )

    closing_dates_df = versions_df.select(F.col("date").alias("close_date")).distinct()
    last_close_date = closing_dates_df.agg(F.max("close_date")).scalar()
    balance_window = Window.partitionBy(*group_cols).orderBy("date")
    balances_df = deltas_df.select(
        *group_cols,
        "date",
        (F.lead("date").over(balance_window) - 1).alias("until"),
        F.sum("transactions").over(balance_window).alias("num_transactions"),
        F.sum("amount").over(balance_window).cast(TOTAL).alias("total_amount"),
    )
    return (
        balances_df.filter("num_transactions > 0")
        .withColumn("until", F.coalesce("until", last_close_date))
        .withColumn("close_date", F.explode(F.sequence("date", "until")))
        .join(closing_dates_df, "close_date", "left_semi")
        .drop("date", "until")
    )


@query
def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of each status transition."""
    return summarize_transitions(
        find_status_transitions(read_table(spark, data_dir, "transaction_feed"))
    )


@query
def daily_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day transaction counts and total amounts by status."""
    return closing_positions(read_table(spark, data_dir, "transaction_feed"))
