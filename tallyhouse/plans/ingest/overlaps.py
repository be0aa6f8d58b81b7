"""Demonstrate on real data that two concurrent loads create no duplicate facts or time dimension rows."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import is_completed
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.arrivals import FEED, MESSAGES
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.ingest.staging import stage
from tallyhouse.plans.warehouse.star import Warehouse
from tallyhouse.registry import query
from tallyhouse.schemas import TOTAL, TRANSACTION
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_tables


@query
def resolve_overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the topic and feed loads concurrently, commit both, and return fact totals per time dimension row."""
    messages, feed, facts, times = read_tables(
        spark,
        data_dir,
        "transaction_messages",
        "transaction_feed",
        "stored_transactions",
        "stored_times",
    )
    warehouse = Warehouse(Namespace.scratch(spark)).adopt(facts, times)
    now = timestamp_literal(datetime.now())
    batches = stage(messages, TRANSACTION).valid, feed.filter(TRANSACTION.is_storable())
    topic_load, feed_load = run_in_parallel(
        spark, *(partial(warehouse.prepare, batch, now) for batch in batches)
    )
    baseline_load = warehouse.times.last_load()
    warehouse.commit(topic_load)
    times_added_by_topic = warehouse.times.added_since(baseline_load).select(
        "event_time"
    )
    warehouse.commit(feed_load)

    existing_times = times.withColumnRenamed("time_id", "stored_time_id")
    times_before_feed = existing_times.unionByName(
        times_added_by_topic, allowMissingColumns=True
    ).withColumn("added_by", F.lit(MESSAGES))
    volumes = (
        warehouse.facts.read()
        .groupBy(F.col("transaction_time").alias("event_time"))
        .agg(
            F.count("*").alias("transactions"),
            F.sum(F.when(is_completed(), F.col("amount"))).alias("amount"),
        )
    )
    return (
        warehouse.times.read()
        .join(times_before_feed, "event_time", "left")
        .join(volumes, "event_time", "left")
        .select(
            "event_time",
            "time_id",
            "stored_time_id",
            F.coalesce(
                F.when(F.isnotnull("stored_time_id"), "stored"), "added_by", F.lit(FEED)
            ).alias("added_by"),
            F.zeroifnull("transactions").alias("num_transactions"),
            F.zeroifnull("amount").cast(TOTAL).alias("completed_amount"),
        )
    )
