"""Read input tables from ``<name>.parquet`` files or folders, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import (
    ACTIVITY,
    BOOLEAN,
    INTEGER,
    MESSAGE_SCHEMA,
    PROFILE,
    TEXT,
    TIME,
    TRANSACTION,
    columns,
)

SCHEMAS = {
    "transaction_messages": MESSAGE_SCHEMA,
    "activity_messages": MESSAGE_SCHEMA,
    "repaired_messages": columns(
        repair_seq=INTEGER, received_at=TIME, arrival_seq=INTEGER, payload=TEXT
    ),
    "transaction_feed": TRANSACTION.schema(arrival_seq=INTEGER, received_at=TIME),
    "user_activities": ACTIVITY.schema(received_at=TIME),
    "user_changes": PROFILE.schema(
        changed_at=TIME, arrival_seq=INTEGER, received_at=TIME
    ),
    "stored_transactions": TRANSACTION.schema(etl_updated_at=TIME),
    "stored_times": columns(time_id=INTEGER, event_time=TIME),
    "stored_users": PROFILE.schema(etl_updated_at=TIME),
    "fraud_reviews": columns(transaction_id=TEXT, reviewed_at=TIME, is_fraud=BOOLEAN),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source. The table must be a folder."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
