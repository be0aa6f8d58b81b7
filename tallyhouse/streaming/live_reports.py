"""Incrementally maintained summaries of the transaction feed.

A native streaming aggregation would count every version of a transaction. These summaries count only the latest.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.rules import DEFAULT_RULE, FlagRule, is_completed
from tallyhouse.functions.times import HOUR, floor_time
from tallyhouse.plans.warehouse.summaries import IncrementalSummary, SummarySpec
from tallyhouse.registry import query
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.streaming.runner import replay, start_stream


def _hourly_contributions(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_completed()).select(
        floor_time(F.col("transaction_time"), HOUR).alias("hour_start"),
        "currency",
        F.col("amount").alias("total_amount"),
    )


def _user_contributions(rule: FlagRule, transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("is_flagged", rule.fires()).selectExpr(
        "user_id",
        "int(status = 'COMPLETED') AS successful_transactions",
        "int(status = 'FAILED') AS failed_transactions",
        "int(is_flagged) AS flagged_transactions",
        "amount AS total_amount",
        "transaction_time AS latest_transaction",
        "transaction_time AS first_transaction",
    )


HOURLY_VOLUME = SummarySpec(
    "hourly_volume",
    fields=("status", "transaction_time", "currency", "amount"),
    contributions=_hourly_contributions,
    keys=("hour_start", "currency"),
    count="num_transactions",
    sums=("total_amount",),
)


def user_summary(rule: FlagRule = DEFAULT_RULE) -> SummarySpec:
    """Return the spec for per-user transaction counts by outcome, total amount, and first and latest timestamps."""
    return SummarySpec(
        "user_summary",
        fields=("user_id", "status", "transaction_type", "amount", "transaction_time"),
        contributions=partial(_user_contributions, rule),
        keys=("user_id",),
        count="total_transactions",
        sums=(
            "successful_transactions",
            "failed_transactions",
            "flagged_transactions",
            "total_amount",
        ),
        least=("first_transaction",),
        greatest=("latest_transaction",),
    )


def start_summary(
    summary: IncrementalSummary, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the summary table for each micro-batch of the feed."""
    return start_stream(
        summary.namespace,
        summary.definition.name,
        feed,
        summary.apply,
        every,
        stateful=False,
    )


@query
def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed volume per hour and currency, retracting corrected or reversed transactions."""
    volume = IncrementalSummary(Namespace.scratch(spark), HOURLY_VOLUME)
    replay(
        partial(start_summary, volume), read_table(spark, data_dir, "transaction_feed")
    )
    return volume.read()


@query
def stream_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the per-user summary from the warehouse, then update it with new and corrected transactions."""
    history, feed = read_tables(
        spark, data_dir, "stored_transactions", "transaction_feed"
    )
    summary = IncrementalSummary(Namespace.scratch(spark), user_summary()).start_from(
        history
    )
    replay(partial(start_summary, summary), feed)
    return summary.read()
