"""Load raw user-activity messages into a keyed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.arrivals import ARRIVAL, later_arrivals
from tallyhouse.plans.ingest.staging import LoadReport, Quarantine, stage
from tallyhouse.registry import query
from tallyhouse.schemas import ACTIVITY
from tallyhouse.scratch import scratch_scope
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import read_table

logger = logging.getLogger(__name__)


def activity_table(namespace: Namespace) -> KeyedTable:
    """Return the ``fact_activities`` table, creating it if it does not exist."""
    return KeyedTable(
        namespace,
        "fact_activities",
        ACTIVITY.schema(**ARRIVAL),
        [ACTIVITY.key],
        bucketed=True,
    )


def load_activities(namespace: Namespace, messages: DataFrame) -> LoadReport:
    """Upsert the latest valid version of each activity by arrival order and quarantine invalid messages."""
    table = activity_table(namespace)

    def upsert_activities(activities: DataFrame) -> int:
        return table.upsert(later_arrivals(activities, table.read(), table.key))

    with scratch_scope():
        report = stage(messages, ACTIVITY).deliver(
            upsert_activities, Quarantine(namespace, "quarantined_activities")
        )
    logger.info("%s: %s", table.name, report)
    return report


@query
def load_activity_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw user-activity topic into a keyed table and return that table."""
    namespace = Namespace.scratch(spark)
    load_activities(namespace, read_table(spark, data_dir, "activity_messages"))
    return activity_table(namespace).read().select(*ACTIVITY.names)
