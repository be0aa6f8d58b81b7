"""Skew-tolerant running totals and lag/lead values over ordered groups of any size.

A window partitioned by user sorts all of that user's rows in one task. This module range-partitions large groups
into *slices* instead. Windows run within each slice, and the results are combined with an *offset* (the ``_carry``
column) computed from the group's other slices. The table is shuffled once, as with a regular window.

Slice boundaries are chosen by sampling. They affect only load balancing: the result is exact for any boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.basics import evaluate_once, uniform_hash
from tallyhouse.scratch import checkpoint_with_count
from tallyhouse.session import SHUFFLE_PARTITIONS

# Session config key for the approximate number of rows per slice.
SLICE_ROWS_SETTING = "spark.tallyhouse.sliceRows"
_DEFAULT_SLICE_ROWS = 50_000
# Past this limit, slices grow in size instead of number. This caps the boundaries and offsets broadcast to each task.
_MAX_SLICES = 2**16
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row: their sum, or the nearest non-null value."""

    value: Column
    additive: bool
    includes_row: bool = False
    looks_ahead: bool = False

    def gather(self, name: str, window: WindowSpec) -> Column:
        """Return the window expression over the preceding or following rows, excluding the current row."""
        if not self.additive:
            return F.expr(
                f"{'lead' if self.looks_ahead else 'lag'}({name}) IGNORE NULLS"
            ).over(window)

        def sum_up_to(frame_end: int) -> Column:
            return F.zeroifnull(
                F.sum(name).over(
                    window.rowsBetween(Window.unboundedPreceding, frame_end)
                )
            )

        return (
            sum_up_to(Window.unboundedFollowing) - sum_up_to(0)
            if self.looks_ahead
            else sum_up_to(-1)
        )

    def summarize(self, name: str, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate of one slice, used to compute the offsets of the other slices."""
        if self.additive:
            return F.sum(name)
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(name, F.when(F.isnotnull(name), F.struct(*order_by)))

    def combine(self, nearer: Column, farther: Column) -> Column:
        """Merge two partial results by summing them or, if not additive, taking the nearest non-null one."""
        return (
            F.zeroifnull(nearer) + F.zeroifnull(farther)
            if self.additive
            else F.coalesce(nearer, farther)
        )


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(value, additive=True, includes_row=True)


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def preceding_sum(value: Column) -> RunningAggregate:
    """Return the sum of the preceding rows, or 0 for the first row."""
    return RunningAggregate(value, additive=True)


def following_sum(value: Column) -> RunningAggregate:
    """Return the sum of the following rows, or 0 for the last row."""
    return RunningAggregate(value, additive=True, looks_ahead=True)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the nearest non-null value before the current row. Wrap the value in a struct to preserve nulls."""
    return RunningAggregate(value, additive=False)


def next_non_null(value: Column) -> RunningAggregate:
    """Return the nearest non-null value after the current row."""
    return RunningAggregate(value, additive=False, looks_ahead=True)


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, partitioned by ``keys`` and sorted by ``order_by`` (ascending, nulls first).

    ``order_by`` must break all ties within a group. With no keys, the whole table is one group. ``df`` is also
    scanned for the sample and the slice offsets, so materialize it first if it is expensive to compute.
    """
    sort_key = F.struct(*keys, *order_by)
    boundaries, num_boundaries = _compute_slice_boundaries(df, keys, order_by)
    values_df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    sliced_df = _with_slice_index(values_df, sort_key, boundaries, num_boundaries)

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    exclusive_cols = {
        name: agg.gather(name, slice_window) for name, agg in aggregates.items()
    }
    inclusive_cols = {
        name: agg.combine(F.col(name), exclusive_cols[name])
        for name, agg in aggregates.items()
        if agg.includes_row
    }
    result = sliced_df.withColumns(exclusive_cols | inclusive_cols)

    if num_boundaries:
        sliced_groups = _with_slice_index(
            _filter_to_sliced_groups(values_df, keys, boundaries),
            sort_key,
            boundaries,
            num_boundaries,
        )
        offsets = F.broadcast(
            _compute_slice_offsets(sliced_groups, keys, order_by, aggregates)
        )
        result = result.join(
            offsets, F.struct(*keys, "_slice") == F.col("_owner"), "left"
        ).withColumns(
            {
                name: agg.combine(F.col(name), F.col("_carry")[name])
                for name, agg in aggregates.items()
            }
        )
    return result.select(*df.columns, *aggregates)


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the sort keys at which slices start, and their count.

    Groups no larger than an average shuffle partition are not sliced.
    """
    conf = df.sparkSession.conf
    rows_per_slice = int(conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_rate = stride / rows_per_slice
    row_hash = uniform_hash(*keys, *order_by)
    sample, sample_size = checkpoint_with_count(
        df.select(*keys, *order_by).filter(row_hash < sample_rate).hint("rebalance")
    )
    if sample_size <= stride:
        return sample.limit(0), 0

    capped_size = min(sample_size, stride * _MAX_SLICES)
    samples_per_partition = capped_size / int(conf.get(SHUFFLE_PARTITIONS))
    group_window = _unsliced_window(keys)
    ranked = sample.filter(
        row_hash < sample_rate * capped_size / sample_size
    ).withColumns(
        {
            "_rank": F.row_number().over(group_window.orderBy(*order_by)) - 1,
            "_size": F.count("*").over(group_window),
        }
    )
    return checkpoint_with_count(
        ranked.filter(
            f"_size > {samples_per_partition} AND _rank > 0 AND _rank % {stride} = 0"
        )
    )


def _with_slice_index(
    df: DataFrame, sort_key: Column, boundaries: DataFrame, num_boundaries: int
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row's sort key, using binary search."""
    if not num_boundaries:
        return df.withColumn("_slice", F.lit(0))
    sorted_boundaries = boundaries.agg(F.sort_array(F.collect_list(sort_key))).scalar()
    slice_index = F.col("_slice")
    df = df.withColumns({"_slice": F.lit(0), "_position": sort_key})
    for bit in reversed(range(num_boundaries.bit_length())):
        reached_boundary = F.get(
            sorted_boundaries, slice_index + (2**bit - 1)
        ) <= F.col("_position")
        df = df.withColumn(
            "_slice", slice_index + F.when(reached_boundary, 2**bit).otherwise(0)
        )
    return df.withColumn("_slice", evaluate_once(slice_index)).drop("_position")


def _filter_to_sliced_groups(
    df: DataFrame, keys: Sequence[str], boundaries: DataFrame
) -> DataFrame:
    if not keys:
        return df
    group_keys = F.broadcast(boundaries.select(F.struct(*keys).alias("_group")))
    return df.join(group_keys, F.struct(*keys) == F.col("_group"), "left_semi")


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute each slice's offset from the partial aggregates of the other slices in its group."""
    partial_aggs = sliced_df.groupBy(*keys, "_slice").agg(
        *(agg.summarize(name, order_by).alias(name) for name, agg in aggregates.items())
    )
    group_window = _unsliced_window(keys).orderBy("_slice")
    offset_cols = [
        agg.gather(name, group_window).alias(name) for name, agg in aggregates.items()
    ]
    return partial_aggs.select(
        F.struct(*keys, "_slice").alias("_owner"),
        F.struct(*offset_cols).alias("_carry"),
    )


def _unsliced_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over whole groups, for inputs of bounded size: the sample and the per-slice aggregates."""
    return Window.partitionBy(*keys or [F.lit(0)])
