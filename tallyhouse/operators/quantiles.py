"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module keeps them as rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import (
    following_sum,
    running_sum,
    with_running_columns,
)
from tallyhouse.scratch import materialize


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, ready to group by ``keys`` and aggregate with :func:`quantile`.

    Within each group, ``occurrences`` counts the rows equal to the value, ``at_most`` the rows less than or
    equal to it, and ``above`` the rows greater than it.
    """
    counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    )
    occurrences = F.col("occurrences")
    return with_running_columns(
        counts,
        keys,
        [value_col],
        at_most=running_sum(occurrences),
        above=following_sum(occurrences),
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate a :func:`cumulative_distribution` of ``n`` values to the one at rank ``ceil(probability * n)``."""
    reaches_rank = F.expr(
        f"at_most * {probability.denominator} >= (at_most + above) * {probability.numerator}"
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))
