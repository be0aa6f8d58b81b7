"""Hourly data quality metrics for each message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, floor_time
from tallyhouse.registry import query
from tallyhouse.schemas import ACTIVITY, TRANSACTION, RecordSchema
from tallyhouse.sources.messages import decode, distinct_messages
from tallyhouse.sources.tables import read_tables


def summarize_topic_health(
    messages: DataFrame, topic: str, schema: RecordSchema
) -> DataFrame:
    """Count distinct messages, duplicates and messages that a load would reject, per hour received.

    The ``rejected`` count includes ``unreadable`` messages.
    """
    hourly_df = (
        decode(distinct_messages(messages), schema)
        .groupBy(
            F.lit(topic).alias("topic"),
            floor_time(F.col("received_at"), HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum("copies").alias("copies"),
            F.count_if(~F.col("readable")).alias("unreadable"),
            F.count_if(~F.col("valid")).alias("rejected"),
        )
    )
    return hourly_df.withColumn("rejection_rate", F.col("rejected") / F.col("messages"))


@query
def hourly_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, duplicates and rejections per topic and hour, to show when a producer began sending bad data."""
    transactions, activities = read_tables(
        spark, data_dir, "transaction_messages", "activity_messages"
    )
    return summarize_topic_health(transactions, "transactions", TRANSACTION).union(
        summarize_topic_health(activities, "activities", ACTIVITY)
    )
