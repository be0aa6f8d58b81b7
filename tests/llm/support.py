"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "ÉTÉ été x 食品 😀",
    "a\x00b\x1cc",
    "same " * 200,
]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with at most three partitions."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string()).coalesce(3)


def words(seed: int | str, count: int) -> list[str]:
    """Generate random words. Different seeds rarely produce the same word."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abdefgiklmnoprstu", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def random_text(seed: int | str, count: int) -> str:
    return " ".join(words(seed, count))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its value in the given column, or to a tuple of values for multiple columns."""
    entries = (
        (row["doc_id"], tuple(row[column] for column in columns))
        for row in df.toArrow().to_pylist()
    )
    return {
        doc_id: values if len(columns) > 1 else values[0] for doc_id, values in entries
    }
