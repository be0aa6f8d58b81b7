"""Tests for plain, keyed and date-partitioned catalog tables."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.operators.keyed import get_rows_to_upsert
from tallyhouse.schemas import INTEGER, TRANSACTION, columns
from tallyhouse.sources.catalog import Namespace, Table, list_partition_values
from tallyhouse.sources.day_folders import DatePartitionedTable
from tallyhouse.sources.keyed_table import KeyedTable
from tests.support import frame, local_path, physical_plan, rows_of, transaction

KEY_VALUE_SCHEMA = columns(key=INTEGER, value=INTEGER)


@pytest.fixture
def pairs(spark):
    def make_pairs_df(keys: range, value: int | str):
        return spark.range(keys.start, keys.stop, numPartitions=1).selectExpr(
            "id AS key", f"bigint({value}) AS value"
        )

    return make_pairs_df


@pytest.fixture(params=[False, True], ids=["plain", "bucketed"])
def table(request, namespace) -> KeyedTable:
    return KeyedTable(
        namespace,
        "pairs",
        KEY_VALUE_SCHEMA,
        ["key"],
        bucketed=request.param,
        compact_after=3,
    )


def content(table) -> dict:
    rows = rows_of(table.read())
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@pytest.mark.parametrize("name", ["dw; DROP TABLE x", "a.b", "", "1st"])
def test_namespace_rejects_unsafe_sql_identifiers(spark, name):
    with pytest.raises(ValueError, match="identifier"):
        Namespace(spark, name)


def test_table_creation_fails_over_files_missing_from_metastore(
    spark, namespace, pairs
):
    Table(namespace, "pairs", KEY_VALUE_SCHEMA).append(pairs(range(2), 0))
    spark.sql(f"DROP TABLE {namespace.qualify('pairs')}")
    with pytest.raises(RuntimeError, match="metastore"):
        Table(namespace, "pairs", KEY_VALUE_SCHEMA)


def test_replacing_table_from_itself_cleans_up_old_versions(namespace, pairs):
    table = Table(namespace, "pairs", KEY_VALUE_SCHEMA)
    assert table.append(pairs(range(2), 0)) == 2
    for _ in range(3):
        table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    assert content(table) == {0: 3, 1: 3}
    assert len(list(local_path(namespace.folder("pairs_versions")).iterdir())) == 2


def test_upsert_inserts_updates_and_deletes(table, pairs):
    table.seed(pairs(range(4), 0))
    table.seed(pairs(range(9), 9))
    table.upsert(pairs(range(3, 5), "NULL"), delete=pairs(range(1, 4), 0))
    assert content(table) == {0: 0, 3: None, 4: None}
    table.upsert(pairs(range(1, 2), 7))
    assert content(table) == {0: 0, 1: 7, 3: None, 4: None}


def test_change_is_visible_only_after_commit(table, pairs):
    table.seed(pairs(range(2), 0))
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(pairs(range(2), "if(id = 1, raise_error('made-up failure'), 5)"))
    change = table.prepare(pairs(range(1), 1))
    assert content(table) == {0: 0, 1: 0}
    assert table.commit(change) == 1
    assert content(table) == {0: 1, 1: 0}


def test_second_concurrent_writer_fails_to_commit(table, pairs):
    first = table.prepare(pairs(range(1), 1))
    second = table.prepare(pairs(range(1), 2))
    table.commit(first)
    with pytest.raises(Exception, match="PARTITIONS_ALREADY_EXIST"):
        table.commit(second)
    assert table.unused_folders() == [second.folder.path]


def test_replayed_batch_is_skipped_even_after_compaction(table, pairs):
    assert table.upsert(pairs(range(2), 1), batch_id=4) == 2
    table.compact()
    assert table.upsert(pairs(range(2), 2), batch_id=4) == 0
    assert content(table) == {0: 1, 1: 1}


def test_stale_batch_id_raises_instead_of_dropping_rows(table, pairs):
    table.upsert(pairs(range(2), 1), batch_id=5)
    with pytest.raises(ValueError, match="cannot take batch 0"):
        table.upsert(pairs(range(3), 2), batch_id=0)
    assert table.upsert(pairs(range(0), 2), batch_id=0) == 0
    assert content(table) == {0: 1, 1: 1}


def test_small_changes_are_compacted_without_rewriting_base_files(spark, table, pairs):
    table.seed(pairs(range(200), 0))
    base_files = set(table.read().inputFiles())
    for n in range(1, 6):
        table.upsert(
            pairs(range(n, n + 1), n), delete=pairs(range(100 + n, 101 + n), 0)
        )
    assert content(table) == {
        key: key if key < 6 else 0 for key in range(200) if not 100 < key < 106
    }
    assert base_files < set(table.read().inputFiles())
    assert list_partition_values(spark, f"{table.name}_log") == ["0", "5"]
    assert len(table.unused_folders()) == 3


@pytest.mark.parametrize("base_rows", [4, 100], ids=["folded into the base", "merged"])
def test_table_stays_consistent_at_every_compaction_step(
    spark, namespace, pairs, monkeypatch, base_rows
):
    table = KeyedTable(namespace, "pairs", KEY_VALUE_SCHEMA, ["key"])
    table.seed(pairs(range(base_rows), 0))
    table.upsert(pairs(range(2), 1), delete=pairs(range(2, 3), 0))
    table.upsert(pairs(range(2, 3), 2), delete=pairs(range(1), 0))
    expected = content(table)
    original_sql = spark.sql
    snapshots = []

    def run_sql_and_snapshot(statement: str):
        result = original_sql(statement)
        if statement.startswith("ALTER"):
            snapshots.append(content(table))
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_snapshot)
    table.compact()
    assert len(snapshots) >= 2
    assert all(snapshot == expected for snapshot in snapshots)


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(namespace, pairs):
    KeyedTable(namespace, "pairs", KEY_VALUE_SCHEMA, ["key"]).upsert(pairs(range(2), 1))
    reopened = KeyedTable(namespace, "pairs", KEY_VALUE_SCHEMA, ["key"])
    reopened.compact()
    (previous_run_folder,) = reopened.unused_folders()
    reopened.compact()
    assert previous_run_folder in reopened.unused_folders()


def test_bucketed_table_is_not_shuffled_on_read_or_upsert(
    spark, namespace, pairs, as_if_large
):
    KeyedTable(namespace, "pairs", KEY_VALUE_SCHEMA, ["key"], bucketed=True).seed(
        pairs(range(100), 0)
    )
    three_bucket_namespace = Namespace(spark, namespace.name, buckets=3)
    table = KeyedTable(
        three_bucket_namespace, "pairs", KEY_VALUE_SCHEMA, ["key"], bucketed=True
    )
    table.upsert(pairs(range(50, 150), 2))
    assert content(table) == {key: 0 if key < 50 else 2 for key in range(150)}
    assert "Exchange" not in physical_plan(table.read())

    upserts_df = get_rows_to_upsert(
        pairs(range(200), 1).repartition(2), table.read(), ["key"], ["value"]
    )
    bucketed_flags = re.findall(r"Bucketed: (\w+)", physical_plan(upserts_df))
    assert set(bucketed_flags) == {"true"}
    assert [key for key, _ in rows_of(upserts_df)] == [*range(50), *range(150, 200)]


def test_upsert_moves_rows_across_date_partitions_and_leaves_others_untouched(
    spark, namespace
):
    def make_transactions_df(**day_by_key: int):
        rows = (
            transaction(key, transaction_time=f"2025-01-0{day}T12:00:00")
            for key, day in day_by_key.items()
        )
        return frame(spark, "stored_transactions", *rows)

    def list_partition_files(day: int) -> set[tuple[Path, int]]:
        files = local_path(namespace.folder("by_day")).rglob(
            f"event_date=2025-01-0{day}/*.parquet"
        )
        return {(file, file.stat().st_mtime_ns) for file in files}

    table = DatePartitionedTable(
        namespace, "by_day", TRANSACTION.schema(), TRANSACTION.key, "transaction_time"
    )
    table.seed(make_transactions_df(stays=1, moves=2, neighbour=3))
    original_files = list_partition_files(1)
    partition_moves = table.upsert(make_transactions_df(moves=3, new=4))
    assert rows_of(partition_moves) == [
        (None, date(2025, 1, 4), 1),
        (date(2025, 1, 2), date(2025, 1, 3), 1),
    ]

    table.upsert(make_transactions_df(moves=3, new=4))
    days = [
        (key, event_date.day)
        for key, event_date in rows_of(table.read(), "transaction_id", "event_date")
    ]
    assert days == [("moves", 3), ("neighbour", 3), ("new", 4), ("stays", 1)]
    assert original_files and list_partition_files(1) == original_files
    assert not list_partition_files(2)
