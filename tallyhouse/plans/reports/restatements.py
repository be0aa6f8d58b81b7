"""Restatements of previously reported days caused by late-arriving and corrected transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import is_completed
from tallyhouse.plans.warehouse.upserts import current_versions
from tallyhouse.registry import query
from tallyhouse.sources.tables import read_tables


def find_restatements(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the dates and currencies whose completed volume changes when ``updates`` (one row per ID) is upserted.

    A date counts as reported if it is on or before the latest date in ``facts``.
    """
    fields = [
        "transaction_id",
        "currency",
        "status",
        "amount",
        F.to_date("transaction_time").alias("event_date"),
    ]
    updated_ids_df = updates.select("transaction_id", F.lit(False).alias("restated"))
    existing_df = facts.select(*fields, F.lit(True).alias("reported")).join(
        updated_ids_df, "transaction_id", "left"
    )
    incoming_df = updates.select(
        *fields, F.lit(False).alias("reported"), F.lit(True).alias("restated")
    )
    last_reported_date = facts.agg(F.to_date(F.max("transaction_time"))).scalar()

    flag_cols = ("reported", "restated")
    daily_df = (
        existing_df.fillna({"restated": True})
        .unionByName(incoming_df)
        .filter(is_completed())
        .groupBy("event_date", "currency")
        .agg(
            *(F.count_if(flag).alias(f"{flag}_transactions") for flag in flag_cols),
            *(
                F.expr(f"sum(if({flag}, amount, 0))").alias(f"{flag}_amount")
                for flag in flag_cols
            ),
        )
    )
    has_changed = F.expr(
        "reported_transactions <> restated_transactions OR reported_amount <> restated_amount"
    )
    return daily_df.filter(has_changed & (F.col("event_date") <= last_reported_date))


@query
def restated_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported days whose completed volume is changed by the feed, with original and restated totals."""
    facts, feed = read_tables(
        spark, data_dir, "stored_transactions", "transaction_feed"
    )
    return find_restatements(
        facts,
        current_versions(feed, "currency", "status", "amount", "transaction_time"),
    )
