"""Deduplication and upsert helpers for keyed, versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any ``extra_aggs`` over all its versions.

    Uses an aggregation instead of a window, so a key with many versions is reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest"),
        *extra_aggs,
    )
    return latest.select(*keys, "_latest.*", *latest.columns[len(keys) + 1 :])


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in the batch. The batch may contain duplicate keys."""
    return _semi_join_batch(stored, batch.select(*keys).distinct(), keys)


def get_new_records(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not yet stored. Expects one batch row per key."""
    return batch.join(
        _semi_join_batch(stored.select(*keys), batch, keys), list(keys), "left_anti"
    )


def with_stored_record(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``stored`` struct column with the matching stored row, or null. Expects one batch row per key."""
    matches = _semi_join_batch(stored, batch, keys).select(
        *keys, F.struct(*stored.columns).alias("stored")
    )
    return batch.join(matches, list(keys), "left")


def is_newer(order_by: Sequence[str]) -> Column:
    """Return true where the row is new or sorts after the stored row by ``order_by`` (nulls first).

    Requires the ``stored`` column added by :func:`with_stored_record`.
    """
    stored_version = F.struct(*(f"stored.{name}" for name in order_by))
    return F.col("stored").isNull() | (F.struct(*order_by) > stored_version)


def get_rows_to_upsert(
    updates: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Return the latest update per key, if it satisfies ``condition`` (by default, :func:`is_newer`)."""
    latest = latest_per_key(updates.select(*stored.columns), keys, order_by)
    stored_versions = filter_by_batch_keys(stored, updates, keys).select(
        *keys, F.struct(*order_by).alias("stored")
    )
    return (
        latest.join(stored_versions, list(keys), "left")
        .filter(is_newer(order_by) if condition is None else condition)
        .drop("stored")
    )


def apply_upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored rows with the batch upserted. Matched rows are fully replaced, even by null values."""
    return stored.join(batch.select(*keys), list(keys), "left_anti").unionByName(
        batch.select(*stored.columns)
    )


def _semi_join_batch(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Spark can broadcast a small batch for this semi join, but not for the outer or anti join that follows.
    # The stored table is then scanned without being shuffled or sorted.
    return stored.join(batch.select(*keys), list(keys), "left_semi")
