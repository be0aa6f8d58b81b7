"""Scheduled refresh: publish events, incrementally load the transaction topic, and publish the report views."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.ingest.publishing import EventTopics
from tallyhouse.plans.reports.views import DAILY_VOLUME, publish_views, read_view
from tallyhouse.plans.warehouse.star import Warehouse
from tallyhouse.registry import query
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.topics import FolderTopicStore
from tallyhouse.streaming.warehouse import start_warehouse_load

logger = logging.getLogger(__name__)


def refresh(
    event_topics: EventTopics,
    warehouse: Warehouse,
    transactions: DataFrame,
    activities: DataFrame,
    join_times: bool = True,
    max_batch_size: int = 0,
) -> None:
    """Run the three stages in order. A failed stage is retried once; a second failure aborts the refresh.

    Activities are published for other consumers but not loaded. A nonzero ``max_batch_size`` limits messages per load.
    """

    def load_warehouse() -> None:
        start_warehouse_load(
            warehouse,
            event_topics.topics.read_stream(event_topics.transactions),
            cap=max_batch_size,
        ).awaitTermination()

    _run_stage_with_retry(
        "publish events", lambda: event_topics.publish(transactions, activities)
    )
    _run_stage_with_retry("load warehouse", load_warehouse)
    _run_stage_with_retry("publish views", lambda: publish_views(warehouse, join_times))


def _run_stage_with_retry(name: str, stage_fn: Callable[[], object]) -> None:
    try:
        stage_fn()
    except Exception:
        logger.warning("Stage '%s' failed and is retried", name, exc_info=True)
        stage_fn()


@query
def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events, load them into an empty warehouse and return its daily volume view."""
    namespace = Namespace.scratch(spark)
    warehouse = Warehouse(namespace)
    event_topics = EventTopics(FolderTopicStore(spark, namespace.folder("topics")))
    refresh(
        event_topics,
        warehouse,
        *read_tables(spark, data_dir, "transaction_feed", "user_activities"),
    )
    return read_view(warehouse, DAILY_VOLUME)
