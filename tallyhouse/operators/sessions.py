"""Sessionization of events by inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import floor_time, interval_literal


def sessionize_by_slot(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Group each key's time intervals into sessions, splitting on inactivity longer than ``gap``.

    Intervals that start in the same fixed time slot of length ``gap`` always share a session, so they are
    pre-aggregated to one row with the given ``aggregates``. The subsequent window therefore processes at most
    one row per slot, even for a hot key.

    Returns one row per key and slot, with the keys, ``slot``, ``slot_end``, the aggregates and
    ``session_start``. For point events, pass the same column as ``start_col`` and ``end_col``.
    """
    slots = intervals.groupBy(*keys, time_slot(start_col, gap)).agg(
        F.min(start_col).alias("_first"), F.max(end_col).alias("slot_end"), *aggregates
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    session_expiry = F.max("slot_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval_literal(gap)
    marked_slots = slots.withColumn(
        "_opening",
        F.when(F.col("_first") <= session_expiry, None).otherwise(F.col("_first")),
    )
    return marked_slots.withColumn(
        "session_start", F.max("_opening").over(window)
    ).drop("_first", "_opening")


def time_slot(time_col: str, gap: timedelta) -> Column:
    """Return a timestamp's slot, the join key for matching :func:`sessionize_by_slot` output back to events."""
    return floor_time(F.col(time_col), gap).alias("slot")
