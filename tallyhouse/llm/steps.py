"""Run pipeline steps and clean up their intermediate files, so a long job needs scratch space for one step at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scratch import create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Session config is shared across threads, so track each session's active step count and the original value to restore.
_active_steps: dict[SparkSession, tuple[int, str]] = {}
_lock = Lock()


def run_step(
    spark: SparkSession, step: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Write the result of ``step`` to shared storage, clean up its intermediate files, and read the result back."""
    output_dir = create_scratch_folder(spark, "rows")
    with tidying_up(spark):
        result_df = step(*args)
        result_df.write.mode("append").parquet(output_dir.path)
    return spark.read.schema(result_df.schema).parquet(output_dir.path)


@contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, and each query's shuffle files as soon as the query completes.

    Spark would otherwise retain the shuffle files until garbage collection runs.
    """
    with _lock:
        active_count, original_value = _active_steps.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
        _active_steps[spark] = active_count + 1, original_value
    try:
        with scratch_scope():
            yield
    finally:
        with _lock:
            active_count, _ = _active_steps.pop(spark)
            if active_count > 1:
                _active_steps[spark] = active_count - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)
