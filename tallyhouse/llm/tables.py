"""Read corpus tables from a directory and assign documents to folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, where ``name`` is documents, labels, benchmark, embeddings or pages."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo 5, equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(fold)
