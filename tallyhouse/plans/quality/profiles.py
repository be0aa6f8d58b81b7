"""Source data profiling: schema drift, field statistics and arrival delays."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.quantiles import cumulative_distribution, quantile
from tallyhouse.registry import query
from tallyhouse.schemas import ACTIVITY, TEXT, TRANSACTION, RecordSchema
from tallyhouse.sources.tables import read_table, read_tables


def profile_json_keys(
    messages: DataFrame, topic: str, schema: RecordSchema
) -> DataFrame:
    """Count parseable messages by top-level key and JSON type, and flag whether each key is in the schema."""
    # Producers use few distinct payload structures, so grouping by skeleton first minimizes JSON parsing.
    skeletons_df = (
        messages.select(
            "arrival_seq",
            "received_at",
            strict_json.skeleton("payload").alias("skeleton"),
        )
        .distinct()
        .groupBy("skeleton")
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    # For duplicate keys, keep only the last occurrence.
    json_keys = F.expr(f"""transform(
            if(size(array_distinct(members.key)) = size(members), members,
               filter(members, (member, i) -> array_position(reverse(members.key), member.key) = size(members) - i)),
            member -> struct({strict_json.string_of("member.key")} AS json_key,
                             {strict_json.kind_of("member.value")} AS json_kind))""")
    return (
        strict_json.with_members(skeletons_df, "skeleton", "members")
        .select("*", F.inline(json_keys), F.lit(topic).alias("topic"))
        .groupBy(
            "topic",
            "json_key",
            "json_kind",
            F.col("json_key").isin(schema.names).alias("known"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def profile_fields(feed: DataFrame) -> DataFrame:
    """Compute null count, cardinality, top value frequency and max length per received date and transaction field."""
    events_df = feed.distinct().select(
        F.to_date("received_at").alias("received_date"),
        *(F.col(name).cast(TEXT) for name in TRANSACTION.names),
    )
    unpivoted_df = events_df.unpivot(
        "received_date", TRANSACTION.names, "field", "value"
    )
    is_null = F.isnull("value")
    is_text = F.col("field").isin(
        [field.name for field in TRANSACTION.fields if field.type == TEXT]
    )
    return (
        unpivoted_df.groupBy("received_date", "field", "value")
        .agg(F.count("*").alias("occurrences"))
        .groupBy("received_date", "field")
        .agg(
            F.sum("occurrences").alias("events"),
            _sum_occurrences_if(is_null).alias("null_values"),
            F.count("value").alias("distinct_values"),
            F.max(F.when(is_null, 0).otherwise(F.col("occurrences"))).alias(
                "top_value_rows"
            ),
            F.max(F.when(is_text, F.length("value"))).alias("max_length"),
        )
    )


def compute_event_delays(
    events: DataFrame, topic: str, id_col: str, event_time_col: str
) -> DataFrame:
    """Compute each distinct event's ``delay``: the seconds from ``event_time_col`` to ``received_at``."""
    deduplicated_df = (
        events.filter(F.isnotnull(event_time_col))
        .select(id_col, event_time_col, "received_at")
        .distinct()
    )
    return deduplicated_df.select(
        F.lit(topic).alias("topic"),
        F.to_date("received_at").alias("received_date"),
        seconds_between(F.col(event_time_col), F.col("received_at")).alias("delay"),
    )


def summarize_delays(event_delays: DataFrame) -> DataFrame:
    """Compute late event counts and exact delay quantiles per topic and received date."""
    group_cols = ["topic", "received_date"]
    delay = F.col("delay")
    return (
        cumulative_distribution(event_delays, group_cols, "delay")
        .groupBy(*group_cols)
        .agg(
            F.sum("occurrences").alias("events"),
            _sum_occurrences_if(delay < 0).alias("from_future"),
            _sum_occurrences_if(delay > 3_600).alias("over_hour"),
            _sum_occurrences_if(delay > 86_400).alias("over_day"),
            quantile("delay", Fraction(1, 2)).alias("median_seconds"),
            quantile("delay", Fraction(99, 100)).alias("p99_seconds"),
            F.max(delay).alias("max_seconds"),
        )
    )


def _sum_occurrences_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))


@query
def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types observed on both topics, including keys missing from the warehouse schema."""
    transactions, activities = read_tables(
        spark, data_dir, "transaction_messages", "activity_messages"
    )
    return profile_json_keys(transactions, "transactions", TRANSACTION).union(
        profile_json_keys(activities, "activities", ACTIVITY)
    )


@query
def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and text length for every incoming transaction field, per day."""
    return profile_fields(read_table(spark, data_dir, "transaction_feed"))


@query
def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction and activity arrival delays, which determine how long daily reports keep changing."""
    feed, activities = read_tables(
        spark, data_dir, "transaction_feed", "user_activities"
    )
    transaction_delays = compute_event_delays(
        feed, "transactions", "arrival_seq", "transaction_time"
    )
    activity_delays = compute_event_delays(
        activities, "activities", "activity_id", "activity_time"
    )
    return summarize_delays(transaction_delays.union(activity_delays))
