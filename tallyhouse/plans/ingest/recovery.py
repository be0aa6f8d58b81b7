"""Recovery drill: verify on real data that a load which fails between its two commits can be retried safely."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.ingest.staging import stage
from tallyhouse.plans.ingest.transactions import load_transactions
from tallyhouse.plans.quality.integrity import daily_coverage
from tallyhouse.plans.warehouse.star import Warehouse
from tallyhouse.registry import query
from tallyhouse.schemas import TRANSACTION
from tallyhouse.scratch import scratch_scope
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_tables


class _InjectedFailure(Exception):
    """Raised to abort the first load of the recovery drill."""


def run_recovery_drill(warehouse: Warehouse, messages: DataFrame) -> None:
    """Abort a load after its time dimension commit, retry it, then replay it to check idempotency.

    The final state matches a single successful load. Messages are decoded once, but each load compares all of
    them with the current warehouse state. Raises ``RuntimeError`` if the aborted load or the replay changes any facts.
    """
    initial_checksum = _checksum(warehouse.facts.read())
    with scratch_scope():
        batch = stage(messages, TRANSACTION)
        with suppress(_InjectedFailure):
            load_transactions(warehouse, batch, before_commit=_inject_failure)
        if _checksum(warehouse.facts.read()) != initial_checksum:
            raise RuntimeError("The interrupted load changed the facts")

        load_transactions(warehouse, batch)
        if load_transactions(warehouse, batch).written:
            raise RuntimeError("Replaying a finished load changed the facts")


def _inject_failure() -> None:
    raise _InjectedFailure


def _checksum(df: DataFrame) -> Row:
    return df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first()


@query
def recover_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt, retry and replay a load, then reconcile the facts with the time dimension by date."""
    messages, facts, times = read_tables(
        spark, data_dir, "transaction_messages", "stored_transactions", "stored_times"
    )
    warehouse = Warehouse(Namespace.scratch(spark)).adopt(facts, times)
    run_recovery_drill(warehouse, messages)
    return daily_coverage(warehouse.facts.read(), warehouse.times.read())
