"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.ordered import SLICE_ROWS_SETTING
from tallyhouse.sources.tables import SCHEMAS

# Force tiny tables through the large-data code paths: many partitions, shuffle joins and sliced groups.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SLICE_ROWS_SETTING: "5",
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def transaction(transaction_id: str | None, **fields) -> dict:
    """Build a completed payment with the given field overrides. Amounts and timestamps may be strings."""
    defaults = {
        "transaction_id": transaction_id,
        "user_id": 1,
        "transaction_type": "PAYMENT",
        "amount": 10,
        "currency": "USD",
        "status": "COMPLETED",
        "transaction_time": "2025-03-01T12:00:00",
    }
    return defaults | fields


def version(arrival_seq: int, transaction_id: str | None, **fields) -> dict:
    """Build a transaction feed row."""
    return (
        transaction(
            transaction_id, arrival_seq=arrival_seq, received_at="2025-03-01T12:00:00"
        )
        | fields
    )


def activity(activity_id: str, time: str | None, **fields) -> dict:
    """Build a successful login activity with the given field overrides."""
    defaults = {
        "user_id": 1,
        "activity_type": "LOGIN",
        "success": True,
        "received_at": "2025-03-01T12:00:00",
    }
    return {"activity_id": activity_id, "activity_time": time} | defaults | fields


def make_message(
    arrival_seq: int,
    payload: Mapping | str | None,
    received_at: str = "2025-03-01T12:00:00",
) -> dict:
    serialized = json.dumps(payload) if isinstance(payload, Mapping) else payload
    return {
        "arrival_seq": arrival_seq,
        "received_at": received_at,
        "payload": serialized,
    }


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table. Missing fields are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])

    def coerce(value, field: pa.Field):
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        return (
            at(value)
            if isinstance(value, str) and pa.types.is_timestamp(field.type)
            else value
        )

    return pa.Table.from_pylist(
        [{f.name: coerce(row.get(f.name), f) for f in schema} for row in rows], schema
    )


def frame(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Tables not provided are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_input_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table stored as a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    # Streaming sources ignore hidden files, so write to one and rename it to avoid partial reads.
    pq.write_table(arrow_table(table_name, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def local_path(uri: str) -> Path:
    """Convert a ``file:`` URI to a local path."""
    return Path(urlparse(uri).path)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def new_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def run_cases_in_parallel(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[str, Future]:
    """Call ``run_case`` with the parameters of each selected test that uses the requesting fixture.

    Return the futures keyed by test ID. Cases run concurrently because jobs on tiny tables leave most cores idle.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as executor:
        return {
            test.nodeid: executor.submit(run_case, **test.callspec.params)
            for test in tests
        }


def physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output. After an action on the same DataFrame, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def spy_on_results(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, measure: Callable
) -> list:
    """Patch the named function on ``target`` and return a list that records ``measure(result)`` for each call."""
    original, measurements = getattr(target, name), []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        measurements.append(measure(result))
        return result

    monkeypatch.setattr(target, name, wrapper)
    return measurements


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*table.to_pydict().values()), key=_sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def roc_auc(labeled_scores: list[tuple[bool | None, float]]) -> float:
    """Compute ROC AUC from ``(label, score)`` pairs, with fraud as the positive class. Ties count as half."""
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label is is_fraud])
        for is_fraud in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)
