"""SparkSession setup and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use the sort order of bucket files, so that joins don't re-sort the stored facts.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # A streaming query reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
    metastore: bool = False,
) -> SparkSession:
    """Create a SparkSession, or return the active one.

    ``master`` is normally set by ``spark-submit``. Enable ``metastore`` if the warehouse must outlive the
    process, because Spark's default in-memory catalog loses its table definitions on exit.
    """
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where executors share this machine's cores and file system."""
    return spark.sparkContext.master.startswith("local")


def static_partition_count(spark: SparkSession) -> int:
    """Return the partition count for table buckets and streaming state, which adaptive execution cannot resize."""
    partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    cores = spark.sparkContext.defaultParallelism
    # Local mode gains nothing from more partitions than cores, whereas a cluster may not have all its executors yet.
    return min(partitions, cores) if is_local_mode(spark) else max(partitions, cores)
