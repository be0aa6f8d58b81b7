"""Helpers for applying NumPy functions to a DataFrame in size-bounded blocks and adding the results as columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20
_BYTES_PER_ELEMENT = 8

# Takes one Arrow array per input column. Returns one Arrow array, NumPy array or list per result column.
ComputeFn = Callable[..., Sequence]


def to_utf8_bytes(column: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute_fn: ComputeFn,
    *input_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to ``input_cols``, without a shuffle.

    ``compute_fn`` must return one row per input row. The first input column, which must be binary or an array,
    determines the block boundaries. Rows are never split, so a block exceeds ``block_bytes`` by at most its last row.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _blocks(batch.flatten(), block_bytes):
                yield to_record_batch(
                    compute_fn(*block), arrow_schema
                ).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic, or the optimizer inlines it into every filter and projection that uses its result.
    compute_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    struct_col = temp_column_name()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    return _expand_struct(
        df.withColumn(struct_col, compute_udf(input_struct)),
        struct_col,
        result_type.names,
    )


def map_blocks(
    df: DataFrame, schema: str, compute_fn: ComputeFn, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Map each block of ``df`` to new rows with ``compute_fn``. Blocks are split as in :func:`with_computed_columns`."""
    arrow_schema = arrow_layout(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.columns, block_bytes):
                yield to_record_batch(compute_fn(*block), arrow_schema)
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    compute_fn: Callable[[pa.Table], Sequence],
) -> DataFrame:
    """Group ``df`` by ``keys`` and apply ``compute_fn`` to each group. Each group must fit in memory."""
    arrow_schema = arrow_layout(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(to_record_batch(compute_fn(group), arrow_schema)), schema
    )


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: Column, how: str = "left"
) -> DataFrame:
    """Null-safe join ``join_keys`` to the leading columns of ``lookup_df``, adding its other columns to ``df``."""
    struct_col = temp_column_name()
    conditions = [
        key.eqNullSafe(F.col(struct_col)[name])
        for key, name in zip(join_keys, lookup_df.columns)
    ]
    joined_df = df.join(
        lookup_df.select(F.struct("*").alias(struct_col)), conditions, how
    )
    return _expand_struct(joined_df, struct_col, lookup_df.columns[len(join_keys) :])


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def arrow_layout(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, casting them to ``arrow_schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return the start offset of each list in ``column.flatten()``, followed by the end offset of the last list."""
    return lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())


def plain_values(column: pa.Array) -> list:
    """Convert a nested column to a list, faster than ``to_pylist``. Structs become tuples and null lists become ``[]``."""
    if pa.types.is_list(column.type):
        values = plain_values(column.flatten())
        return [
            values[start:end] for start, end in pairwise(list_offsets(column).tolist())
        ]
    if pa.types.is_struct(column.type):
        return list(zip(*map(plain_values, column.flatten())))
    return column.to_numpy(zero_copy_only=False).tolist()


def _blocks(columns: Sequence[pa.Array], block_bytes: int) -> Iterator[list[pa.Array]]:
    if pa.types.is_list(columns[0].type):
        byte_offsets = list_offsets(columns[0])[:-1] * _BYTES_PER_ELEMENT
    else:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(columns[0]).fill_null(0).to_numpy()
        )[:-1]
    block_starts = np.flatnonzero(np.diff(byte_offsets // block_bytes, prepend=-1))
    for start, end in pairwise([*block_starts, len(byte_offsets)]):
        yield [column[start:end] for column in columns]


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused, and would otherwise hold peak memory between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _expand_struct(
    df: DataFrame, struct_col: str, field_names: Sequence[str]
) -> DataFrame:
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
