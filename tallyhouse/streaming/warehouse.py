"""Streaming ingestion from the transaction topic into the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.ingest.backlog import load_with_batch_limit
from tallyhouse.plans.warehouse.star import Warehouse
from tallyhouse.registry import query
from tallyhouse.schemas import TRANSACTION
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.runner import replay, start_stream


def start_warehouse_load(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None, cap: int = 0
) -> StreamingQuery:
    """Run the batch load on each micro-batch, processing at most ``cap`` messages at a time (0 for no limit).

    The load is idempotent, so it is safe to replay a batch or restart without a checkpoint.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_with_batch_limit(warehouse, batch, cap)

    return start_stream(
        warehouse.namespace,
        "warehouse_load",
        messages,
        load_batch,
        every,
        stateful=False,
        may_restart=True,
    )


def dated_facts(warehouse: Warehouse) -> DataFrame:
    """Return all facts with the day of week and week of year from the time dimension."""
    time_dim = warehouse.times.read().withColumnRenamed(
        "event_time", "transaction_time"
    )
    enriched_facts = warehouse.facts.read().join(time_dim, "transaction_time", "left")
    return enriched_facts.select(
        *TRANSACTION.names, "is_flagged", "day_of_week", "week_of_year"
    )


@query
def load_warehouse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction topic into an empty warehouse across restarts and return facts with date attributes."""
    warehouse = Warehouse(Namespace.scratch(spark))
    replay(
        partial(start_warehouse_load, warehouse),
        read_table(spark, data_dir, "transaction_messages"),
        deliveries=3,
    )
    return dated_facts(warehouse)
