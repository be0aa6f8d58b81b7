"""Split a backlog into consecutive batches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import row_number, with_running_columns


def split_by_range(df: DataFrame, position: Column, num_splits: int) -> list[DataFrame]:
    """Return ``num_splits`` DataFrames covering consecutive, equal-width ranges of a non-null integer ``position``."""
    min_position, max_position = (
        bound or 0 for bound in df.agg(F.min(position), F.max(position)).first()
    )
    boundaries = [
        min_position + (max_position - min_position + 1) * i // num_splits
        for i in range(num_splits + 1)
    ]
    return [
        df.filter(position.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def with_batch_numbers(
    df: DataFrame, order_by: str | Sequence[str], batch_size: int
) -> DataFrame:
    """Add a 1-based ``batch_no`` that groups rows into batches of ``batch_size``, or a single batch if it is 0.

    ``order_by`` must define a unique ordering.
    """
    if batch_size < 0:
        raise ValueError("The batch size cannot be negative")
    if batch_size == 0:
        return df.withColumn("batch_no", F.lit(1).cast("bigint"))
    numbered_df = with_running_columns(
        df,
        [],
        [order_by] if isinstance(order_by, str) else order_by,
        batch_no=row_number(),
    )
    return numbered_df.withColumn(
        "batch_no", F.expr(f"(batch_no - 1) DIV {batch_size} + 1")
    )
