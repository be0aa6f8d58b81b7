"""Rolling sums over a time range around each row, without a self-join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import interval_literal
from tallyhouse.operators.ordered import running_sum, with_running_columns

_ENTERS, _ASKS, _LEAVES = -1, 0, 1


def sum_over_time_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: tuple[str, str],
    output_struct: Column,
    *,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    **values: Column,
) -> DataFrame:
    """Sum ``values`` per key over the inclusive range ``[time - before, time + after]`` around each row.

    ``order_by`` names the timestamp column and a unique ID column. Each row with a non-null ``output_struct`` produces
    one result row containing its keys, its timestamp, the struct's fields and the sums.

    Uses a sweep line: a value is added to a running total when its row enters the range and subtracted when it leaves.
    This takes one shuffle and the same work however many rows are in range, whereas a sliding window frame recomputes
    the sum for every row.
    """
    time_col, id_col = order_by
    step_times = {
        _ENTERS: F.col(time_col) - interval_literal(after),
        _ASKS: F.col(time_col),
        _LEAVES: F.col(time_col) + interval_literal(before),
    }
    steps = F.array(
        *(
            F.struct(ts.alias(time_col), F.lit(step).alias("_step"))
            for step, ts in step_times.items()
        )
    )
    value_cols = [value.alias(name) for name, value in values.items()]
    timeline = df.select(
        *keys,
        F.inline(steps),
        F.xxhash64(id_col).alias("_tie"),
        output_struct.alias("_asker"),
        *value_cols,
    )
    step = F.col("_step")
    deltas = {
        name: F.when(step == _ENTERS, F.col(name)).when(step == _LEAVES, -F.col(name))
        for name in values
    }
    timeline = timeline.withColumns(
        {"_asker": F.when(step == _ASKS, F.col("_asker")), **deltas}
    )
    running_sums = {name: running_sum(F.col(name)) for name in values}
    totals = with_running_columns(
        timeline.dropna("all", subset=["_asker", *values]),
        keys,
        [time_col, "_step", "_tie"],
        **running_sums,
    )
    return totals.filter(step == _ASKS).select(*keys, time_col, "_asker.*", *values)
