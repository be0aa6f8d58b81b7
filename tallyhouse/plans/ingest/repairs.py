"""Replay quarantined messages after their producers have repaired them."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.arrivals import ARRIVAL, MESSAGES
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.plans.ingest.staging import Quarantine, stage
from tallyhouse.plans.ingest.transactions import load_staged
from tallyhouse.plans.warehouse.star import Warehouse
from tallyhouse.registry import query
from tallyhouse.schemas import TRANSACTION
from tallyhouse.scratch import materialize_with_metrics
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.messages import decode
from tallyhouse.sources.tables import read_tables

logger = logging.getLogger(__name__)


def replay_repairs(
    warehouse: Warehouse, repairs: DataFrame, run_time: datetime, source: str = MESSAGES
) -> DataFrame:
    """Load the latest valid repair of each quarantined ``source`` message; return their sequence numbers and IDs.

    A repair keeps the original message's position in the arrival order, so it never overwrites a later version.
    Messages are removed from quarantine only after the facts are committed, so an interrupted replay is safe to retry.
    """
    quarantine = Quarantine(warehouse.namespace)
    quarantined = (
        quarantine.read().filter(F.col("source") == source).select(*ARRIVAL).distinct()
    )
    valid_repairs = decode(repairs, TRANSACTION).filter("valid")
    candidates = valid_repairs.select(
        "arrival_seq", "repair_seq", *TRANSACTION.names, "unrounded_amount"
    )
    repaired, metrics = materialize_with_metrics(
        latest_per_key(candidates, ["arrival_seq"], ["repair_seq"]).join(
            quarantined, "arrival_seq"
        ),
        messages=F.count("*"),
    )
    if metrics["messages"]:
        warehouse.store(repaired, timestamp_literal(run_time))
        quarantine.replace(
            quarantine.read().join(repaired, ["source", "arrival_seq"], "left_anti")
        )
    logger.info(
        "%s: replayed %d, remaining %d",
        quarantine.name,
        metrics["messages"],
        quarantine.read().count(),
    )
    return repaired.select("arrival_seq", "repair_seq", TRANSACTION.key)


@query
def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic, replay quarantined messages using the producers' repairs, and return each message's outcome."""
    messages, repairs, facts, times = read_tables(
        spark,
        data_dir,
        "transaction_messages",
        "repaired_messages",
        "stored_transactions",
        "stored_times",
    )
    warehouse = Warehouse(Namespace.scratch(spark)).adopt(facts, times)
    batch = stage(messages, TRANSACTION)
    load_staged(warehouse, batch)
    replayed = replay_repairs(warehouse, repairs, datetime.now())

    loaded = batch.valid.select(
        "arrival_seq", TRANSACTION.key, F.lit("loaded").alias("outcome")
    )
    accepted = loaded.unionByName(
        replayed.withColumn("outcome", F.lit("replayed")), allowMissingColumns=True
    )
    current_facts = warehouse.facts.read().select(
        *TRANSACTION.names, "is_flagged", F.col("arrival_seq").alias("winner")
    )
    quarantined = (
        Quarantine(warehouse.namespace)
        .read()
        .selectExpr("arrival_seq", "'quarantined' AS outcome")
    )
    outcomes = join_summary(accepted, current_facts, [TRANSACTION.key]).unionByName(
        quarantined, allowMissingColumns=True
    )
    return outcomes.selectExpr(
        "arrival_seq",
        "outcome",
        "repair_seq",
        "arrival_seq <=> winner AS is_current",
        *TRANSACTION.names,
        "is_flagged",
    )
