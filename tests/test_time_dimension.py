"""Check the time dimension in plain Python, since SQL cannot specify the arbitrary surrogate keys of new rows."""

from __future__ import annotations

import math
import re
from datetime import date, datetime

import pytest

from tallyhouse.plans.ingest.overlaps import resolve_overlapping_loads
from tallyhouse.registry import load_reference_sql
from tests.support import assert_same_table, frame, rows_of, run_duckdb_sql, transaction


def expected_time_attributes(time: datetime) -> tuple:
    weekday = time.weekday()
    week = time.isocalendar().week
    return (
        time.hour,
        time.day,
        time.month,
        time.year,
        weekday,
        week,
        weekday in (5, 6),
        math.ceil(time.month / 3),
    )


def transactions_at(spark, *times: str):
    return frame(
        spark,
        "stored_transactions",
        *(transaction("t", transaction_time=time) for time in times),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_overlapping_loads_match_sequential_loads(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    actual = resolve_overlapping_loads(spark, data_dir).toArrow()
    assert_same_table(
        actual.drop("time_id"),
        run_duckdb_sql(load_reference_sql("overlapped_time_rows"), data_dir),
    )
    key_pairs = rows_of(actual, "time_id", "stored_time_id")
    assert len(dict(key_pairs).keys() - {None}) == len(key_pairs) and all(
        stored_key in (None, key) for key, stored_key in key_pairs
    )
