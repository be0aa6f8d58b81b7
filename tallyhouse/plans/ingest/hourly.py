"""Strict hourly load: each hour's messages are loaded as an all-or-nothing batch.

A multi-hour backlog is processed in a single pass rather than run by run. A run's success depends only on its
own messages, and each fact takes its final value from the last successful run that contains it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, epoch_micros, floor_time, timestamp_literal
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.keyed import get_new_records, apply_upsert
from tallyhouse.operators.ordered import running_sum, with_running_columns
from tallyhouse.plans.ingest.staging import StagedBatch, TakenMessages, stage
from tallyhouse.plans.warehouse.star import Warehouse
from tallyhouse.registry import query
from tallyhouse.schemas import BOOLEAN, INTEGER, TEXT, TIME, TRANSACTION, columns
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import read_table

RUN_LOG_SCHEMA = columns(
    run_start=TIME,
    extracted=INTEGER,
    invalid=INTEGER,
    succeeded=BOOLEAN,
    loaded=INTEGER,
    inserted=INTEGER,
    fact_rows=INTEGER,
    failure_reason=TEXT,
    run_no=INTEGER,
)
_RUN_KEY = ["run_start", "run_no"]


def load_hourly_batches(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Load the messages in one run per clock hour of ``received_at``, and return the run log.

    Messages already processed by a successful run are skipped. Any other messages in that hour form a new run,
    regardless of their sequence numbers. Failed runs are retried, so they load once their messages are repaired,
    without overwriting later hours. ``fact_rows`` is the running total of rows inserted by the logged runs.
    """
    run_log = KeyedTable(warehouse.namespace, "load_runs", RUN_LOG_SCHEMA, _RUN_KEY)
    processed = TakenMessages(
        warehouse.namespace, "hourly_messages", run_start=TIME, run_no=INTEGER
    )
    # A message counts as processed only once its run is logged, which is the last step.
    successful_runs = run_log.read().filter("succeeded").select(*_RUN_KEY)
    with scratch_scope():
        batch = stage(
            processed.others(
                messages, processed.read().join(successful_runs, _RUN_KEY, "left_semi")
            ),
            TRANSACTION,
        )
        previous_runs = successful_runs.groupBy("run_start").agg(
            F.max("run_no").alias("run_no")
        )
        validated_runs = _validate_runs(batch).join(previous_runs, "run_start", "left")
        runs = materialize(
            validated_runs.withColumn("run_no", F.zeroifnull("run_no") + 1)
        )
        valid_rows = batch.valid.withColumn(
            "run_start", floor_time(F.col("received_at"), HOUR)
        )
        rows_to_load = join_summary(
            valid_rows, runs.filter("succeeded").select(*_RUN_KEY), ["run_start"]
        )
        log_entries = _build_run_log_entries(runs, rows_to_load, warehouse.facts.read())
        # Across hourly runs, the later hour takes precedence regardless of message sequence numbers.
        arrival_rank = F.coalesce("arrival_rank", epoch_micros(F.col("run_start")))
        warehouse.store(
            rows_to_load.withColumn("arrival_rank", arrival_rank),
            timestamp_literal(datetime.now()),
        )
        processed.append(rows_to_load)
        merged_log = apply_upsert(
            run_log.read().drop("fact_rows"), log_entries, _RUN_KEY
        )
        run_log.upsert(
            with_running_columns(
                merged_log, [], _RUN_KEY, fact_rows=running_sum(F.col("inserted"))
            )
        )
    return run_log.read()


def _validate_runs(batch: StagedBatch) -> DataFrame:
    failure_reason = F.expr(
        "concat('message ', arrival_seq, ': ', get(violations, 0).field, ' ', get(violations, 0).violation)"
    )
    return batch.rows.groupBy(
        floor_time(F.col("received_at"), HOUR).alias("run_start")
    ).agg(
        F.count("*").alias("extracted"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.every("valid").alias("succeeded"),
        F.min_by(failure_reason, F.when(~F.col("valid"), F.col("arrival_seq"))).alias(
            "failure_reason"
        ),
    )


def _build_run_log_entries(
    runs: DataFrame, rows_to_load: DataFrame, existing_facts: DataFrame
) -> DataFrame:
    """Add loaded and inserted counts to each run. Materialized eagerly, before the fact table changes."""
    first_loads = rows_to_load.groupBy(TRANSACTION.key).agg(
        F.min("run_start").alias("run_start")
    )
    insert_counts = (
        get_new_records(first_loads, existing_facts, [TRANSACTION.key])
        .groupBy("run_start")
        .count()
    )
    log_entries = runs.join(insert_counts, "run_start", "left").withColumns(
        {
            "inserted": F.zeroifnull("count"),
            "loaded": F.expr("if(succeeded, extracted, 0)"),
        }
    )
    return materialize(log_entries)


@query
def load_hourly_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction topic hourly, failing any hour with an invalid message, and return the run log."""
    messages = read_table(spark, data_dir, "transaction_messages")
    return load_hourly_batches(Warehouse(Namespace.scratch(spark)), messages).drop(
        "failure_reason", "run_no"
    )
