"""General-purpose column expressions with no payments-specific logic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so that Spark does not inline it into every downstream filter."""
    return F.explode(F.array(expr))


def uniform_hash(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1). Unlike ``rand``, the result does not depend on partitioning."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / 2**53
