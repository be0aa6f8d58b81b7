"""Helpers for starting streaming queries and replaying tables through them.

Each job takes ``every``: a trigger interval such as ``"1 minute"`` to run continuously, or None to process the
available data and stop. Checkpoints are stored alongside the job's tables, so both modes resume where they left off.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.batches import split_by_range
from tallyhouse.parallel import run_in_parallel
from tallyhouse.scratch import materialize, create_scratch_folder, scratch_scope
from tallyhouse.session import SHUFFLE_PARTITIONS, static_partition_count
from tallyhouse.sources.catalog import Namespace

_QUERY_ID_KEY = "sql.streaming.queryId"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# State grows unbounded without watermarks, so keep it on disk with RocksDB.
STATE_STORE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    namespace: Namespace,
    name: str,
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    output_mode: str = "append",
    stateful: bool = True,
    may_restart: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``on_batch(df, batch_id)`` per micro-batch. A batch may be retried after a failure.

    If ``stateful`` is set, each batch is materialized first. This runs the stateful operators exactly once and moves
    the data out of the stream's session, where Spark disables adaptive query execution and thus skew handling.

    Batch IDs reset when a checkpoint is lost, so the output tables would skip new batches as already committed. Unless
    ``may_restart`` is set, the query ID is recorded in the ``<name>_stream`` view and a query with another ID fails.
    """

    @cache
    def validate_query_id(query_id: str) -> None:
        view_name = f"{name}_stream"
        namespace.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {namespace.qualify(view_name)} AS SELECT '{query_id}' AS id"
        )
        if namespace.read(view_name).first().id != query_id:
            raise RuntimeError(
                f"The tables of {namespace.qualify(name)} were written by a stream whose progress is gone. Restore its"
                f" progress folder, or start over without the tables and the view {view_name}."
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not may_restart:
            validate_query_id(
                namespace.spark.sparkContext.getLocalProperty(_QUERY_ID_KEY)
            )
        with scratch_scope():
            on_batch(
                materialize(batch, namespace.spark) if stateful else batch, batch_id
            )

    writer = (
        stream.writeStream.queryName(namespace.qualify(name))
        .outputMode(output_mode)
        .option("checkpointLocation", namespace.folder(f"{name}_progress"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    return _start_with_state_store(namespace.spark, writer)


def replay(
    start_query: Callable[..., StreamingQuery], *tables: DataFrame, deliveries: int = 2
) -> None:
    """Replay historical tables through a streaming job in arrival order, for backfills and testing.

    Each table is split into ``deliveries`` chunks. ``start_query`` is called once per chunk with one stream per table,
    and its query must terminate after processing the available data, like a scheduled job.
    """
    spark = tables[0].sparkSession
    input_dirs = [create_scratch_folder(spark, "inbox") for _ in tables]
    for chunks in zip(
        *(split_by_range(table, _arrival_order(table), deliveries) for table in tables)
    ):
        inputs = list(zip(chunks, input_dirs))
        run_in_parallel(
            spark,
            *(
                partial(df.write.mode("append").parquet, input_dir.path)
                for df, input_dir in inputs
            ),
        )
        streams = [
            spark.readStream.schema(df.schema).parquet(input_dir.path)
            for df, input_dir in inputs
        ]
        start_query(*streams).awaitTermination()
    for input_dir in input_dirs:
        input_dir.remove()


def _arrival_order(table: DataFrame) -> Column:
    return (
        F.col("arrival_seq")
        if "arrival_seq" in table.columns
        else epoch_micros(F.col("received_at"))
    )


def _start_with_state_store(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start the query with state store and shuffle defaults where unset, then restore the session config."""
    state_store_conf = (
        {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else STATE_STORE_CONF
    )
    defaults = {
        **state_store_conf,
        SHUFFLE_PARTITIONS: str(static_partition_count(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
