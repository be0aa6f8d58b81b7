"""Load a topic's backlog in size-limited batches and track which messages have been processed."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.arrivals import ARRIVAL
from tallyhouse.operators.batches import with_batch_numbers
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.keyed import get_new_records
from tallyhouse.plans.ingest.staging import StagedBatch, TakenMessages, stage
from tallyhouse.plans.ingest.transactions import load_staged, load_transactions
from tallyhouse.plans.warehouse.star import Warehouse
from tallyhouse.plans.warehouse.time_dimension import UnseenTimes
from tallyhouse.registry import query
from tallyhouse.schemas import BOOLEAN, FACT, INTEGER, TEXT, TRANSACTION
from tallyhouse.scratch import materialize_partitioned, scratch_scope
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_tables

DEFAULT_BATCH_SIZE = 1000


def load_backlog(
    warehouse: Warehouse,
    messages: DataFrame,
    cap: int = DEFAULT_BATCH_SIZE,
    run_time: datetime | None = None,
    strict: bool = False,
) -> None:
    """Load unprocessed messages in arrival order, at most ``cap`` per batch (0 means no limit).

    Decoding and the time dimension lookup run once for the whole backlog. Each batch is recorded in
    ``batched_messages`` after its facts are committed. Batch numbers continue from previous runs.
    """
    processed = batched_messages(warehouse.namespace)
    batch_offset = processed.read().agg(F.zeroifnull(F.max("batch_no"))).first()[0]
    with scratch_scope():
        pending = stage(messages, TRANSACTION, processed)
        observation = Observation()
        numbered = with_batch_numbers(pending.rows, list(ARRIVAL), cap).observe(
            observation,
            F.max("batch_no").alias("last"),
            F.collect_set(F.to_date("transaction_time")).alias("days"),
        )
        backlog = materialize_partitioned(numbered, "batch_no", "valid")
        if not pending.extracted:
            return
        num_batches = observation.get["last"]
        last_time_load = warehouse.times.last_load()
        missing_times = _missing_times_by_batch(
            backlog.filter("valid"), warehouse.times.on_days(observation.get["days"])
        )
        rejected_counts = dict(
            backlog.filter("NOT valid").groupBy("batch_no").count().collect()
        )

        for batch_no in range(1, num_batches + 1):
            in_batch = F.col("batch_no") == batch_no
            batch_size = (
                cap
                if batch_no < num_batches
                else pending.extracted - cap * (num_batches - 1)
            )
            batch = StagedBatch(
                backlog.filter(in_batch), batch_size, rejected_counts.get(batch_no, 0)
            )
            unseen_times = UnseenTimes(missing_times.filter(in_batch), last_time_load)
            load_staged(warehouse, batch, run_time, strict, unseen_times=unseen_times)
            processed.append(
                batch.rows.withColumn("batch_no", F.lit(batch_offset + batch_no))
            )


def _missing_times_by_batch(transactions: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Return each ``transaction_time`` missing from the time dimension, with the first batch that contains it."""
    first_batches = transactions.groupBy("transaction_time").agg(
        F.min("batch_no").alias("batch_no")
    )
    missing = get_new_records(
        first_batches,
        time_dim.withColumnRenamed("event_time", "transaction_time"),
        ["transaction_time"],
    )
    return materialize_partitioned(missing.hint("rebalance", "batch_no"), "batch_no")


def load_with_batch_limit(
    warehouse: Warehouse,
    messages: DataFrame,
    cap: int,
    run_time: datetime | None = None,
    strict: bool = False,
) -> None:
    """Call :func:`load_backlog` if ``cap`` is nonzero; otherwise run a single load, which needs no progress tracking."""
    if cap:
        load_backlog(warehouse, messages, cap, run_time, strict)
    else:
        load_transactions(warehouse, messages, run_time, strict)


def batched_messages(namespace: Namespace) -> TakenMessages:
    """Return the table that tracks the messages processed by batched loads and their batch numbers."""
    return TakenMessages(
        namespace,
        "batched_messages",
        batch_no=INTEGER,
        valid=BOOLEAN,
        transaction_id=TEXT,
    )


def read_batch_reports(namespace: Namespace) -> DataFrame:
    """Return the extracted, rejected and loaded message counts per batch."""
    conditions = {"extracted": "true", "rejected": "NOT valid", "loaded": "valid"}
    by_batch = batched_messages(namespace).read().groupBy("batch_no")
    return by_batch.agg(
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in conditions.items()
        )
    )


@query
def load_in_batches(
    spark: SparkSession,
    data_dir: str,
    cap: int | None = None,
    run_time: datetime = datetime(2025, 3, 15),
) -> DataFrame:
    """Load the backlog in batches (at most four by default) and return each fact with its first and last batch."""
    messages, facts, times = read_tables(
        spark, data_dir, "transaction_messages", "stored_transactions", "stored_times"
    )
    if cap is None:
        cap = max(
            DEFAULT_BATCH_SIZE,
            math.ceil(messages.select("arrival_seq").distinct().count() / 4),
        )
    warehouse = Warehouse(Namespace.scratch(spark)).adopt(facts, times)
    load_backlog(warehouse, messages, cap, run_time)

    loaded_by_key = (
        batched_messages(warehouse.namespace).read().filter("valid").groupBy(FACT.key)
    )
    batch_ranges = loaded_by_key.agg(
        F.min("batch_no").alias("first_batch"), F.max("batch_no").alias("last_batch")
    )
    time_row_counts = (
        warehouse.times.read()
        .groupBy(F.col("event_time").alias("transaction_time"))
        .count()
    )
    with_batches = (
        warehouse.facts.read().select(*FACT.names).join(batch_ranges, FACT.key, "left")
    )
    with_time_counts = join_summary(
        with_batches, time_row_counts, ["transaction_time"], "left"
    )
    return with_time_counts.withColumn("time_rows", F.zeroifnull("count")).drop("count")
