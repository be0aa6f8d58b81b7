"""Checkpoint and materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import is_local_mode
from tallyhouse.sources.folders import ManagedFolder

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets a folder in its warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        fallback = ManagedFolder(
            spark, spark.conf.get("spark.sql.warehouse.dir"), "scratch"
        )
        fallback.remove_on_exit()
        checkpoint_dir = fallback.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new scratch folder, deleted when the enclosing :func:`scratch_scope` (or else the application) exits."""
    folder = ManagedFolder(spark, get_scratch_root(spark), prefix)
    scope = _scope.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving the contents of each partition."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`checkpoint` and count the rows in the same pass."""
    rows, observation = observe_row_count(rows)
    return checkpoint(rows), observation.get["rows"]


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that reports the row count as the ``"rows"`` metric on the next action."""
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using the ``spark`` session if given.

    Unlike a checkpoint, the table gives the planner accurate size statistics, so Spark broadcasts it only when
    it is small, and size estimates don't compound across loop iterations.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_partitioned(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Like :func:`materialize`, but partitioned by ``partition_cols`` to enable partition pruning."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.mode("append").partitionBy(*partition_cols).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so that long-running jobs don't fill storage."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()
