"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import previous_non_null, with_running_columns


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if the join shuffles both sides itself and no
    downstream operator relies on that partitioning. An aggregation on the same columns, before or after the
    join, would share the shuffle and prevent the split. Adding the keys' hash to the join keys gives the join
    its own shuffle, as well as a cheap leading sort key.
    """
    hashed_df, hashed_summary = (
        side.withColumn("_hash", F.hash(*keys)) for side in (df, summary)
    )
    summary_cols = [name for name in summary.columns if name not in keys]
    return hashed_df.join(hashed_summary, ["_hash", *keys], how).select(
        *df.columns, *summary_cols
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    *,
    event_order: tuple[str, str],
    state_order: tuple[str, str],
    name: str,
) -> DataFrame:
    """Add a struct column ``name`` with the key's latest state at or before each event, or null if there is none.

    Each order is a (timestamp, tiebreaker) pair of columns; among tied states, the highest tiebreaker is used.
    The two tables are unioned into one timeline, so an event never matches more than one state.
    """
    (event_time, event_id), (state_time, state_id) = event_order, state_order
    state_struct = F.struct(
        *(column for column in states.columns if column not in keys)
    )
    state_rows = states.select(
        *keys,
        F.col(state_time).alias(event_time),
        F.col(state_id).alias("_state_id"),
        state_struct.alias("_state"),
    )
    timeline = events.withColumn("_is_event", F.lit(True)).unionByName(
        state_rows.withColumn("_is_event", F.lit(False)), allowMissingColumns=True
    )
    order_by = [event_time, "_is_event", "_state_id", event_id]
    forward_filled = with_running_columns(
        timeline, keys, order_by, **{name: previous_non_null(F.col("_state"))}
    )
    return forward_filled.filter("_is_event").select(*events.columns, name)
