"""Merge-on-read upserts for Parquet tables, which don't support ``MERGE``.

Corrections can affect rows of any age, so rewriting the affected partitions would rewrite nearly the whole table
on every load. Instead, each upsert is written as one partition of the change log ``<name>_log``, and the view
``<name>`` merges those changes with the base rows in partition 0.

Files are never overwritten. New rows are staged in a new folder and committed with a single catalog statement,
so a job that fails mid-write leaves the table unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.scratch import observe_row_count
from tallyhouse.sources.catalog import (
    Namespace,
    add_partitions,
    schema_to_ddl,
    conform_to_schema,
    describe_table,
    list_partition_values,
    sql_text,
)
from tallyhouse.sources.folders import ManagedFolder, list_folder, make_folder

_BASE_CHANGE_NO = 0
# Compaction rewrites the base partition once the ratio of change rows to base rows reaches this value.
_COMPACTION_THRESHOLD = 0.1


class StagedChange(NamedTuple):
    """A change that has been written to storage but not yet committed to its table."""

    number: int
    folder: ManagedFolder
    rows: int


class KeyedTable:
    """A table with one current row per key. Keys must not be null. The table is created if it doesn't exist.

    If ``bucketed``, the table is bucketed by its key, so that neither upserts nor reads shuffle the stored rows.
    This costs one file per bucket per change, so it is only worthwhile for tables as large as the fact table.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType,
        key: Sequence[str],
        bucketed: bool = False,
        compact_after: int = 24,
    ):
        self.spark = namespace.spark
        self.name = namespace.qualify(name)
        self.schema = schema
        self.key = list(key)
        self._compact_after = compact_after
        self._log = f"{self.name}_log"
        self._folder = namespace.folder(f"{name}_log")
        self._committed: list[ManagedFolder] = []
        if not namespace.has(name):
            self._create(namespace, name, bucketed)
        self._buckets = (
            describe_table(self.spark, self._log).get("num_buckets")
            if bucketed
            else None
        )

    def read(self) -> DataFrame:
        """Return the current rows. Call this again after a write instead of reusing the DataFrame."""
        change_nos = self._change_numbers()
        if max(change_nos, default=_BASE_CHANGE_NO) > _BASE_CHANGE_NO:
            return self.spark.table(self.name)
        # With no changes to merge, bypass the view so the planner can skip its join, or the scan if the table is empty.
        base_filter = (
            F.col("change_no") == _BASE_CHANGE_NO if change_nos else F.lit(False)
        )
        return (
            self.spark.table(self._log).filter(base_filter).select(*self.schema.names)
        )

    def is_new(self) -> bool:
        """Return whether nothing has been committed to the table yet."""
        return not self._change_numbers()

    def seed(self, df: DataFrame) -> None:
        """Load ``df`` (one row per key) as the initial data. Does nothing if the table has already been written to."""
        if self.is_new():
            self._add(self._write(_BASE_CHANGE_NO, self._log_rows(df)))

    def upsert(
        self,
        df: DataFrame,
        delete: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> int:
        """Atomically delete the keys in ``delete``, then upsert ``df`` (one row per key).

        For idempotent writes, pass a ``batch_id`` that increases from 0. A replay of the latest batch is then skipped,
        and a non-empty earlier batch raises ``ValueError``. Returns the number of rows and tombstones written.
        """
        return self.commit(self.prepare(df, delete, batch_id))

    def prepare(
        self,
        df: DataFrame,
        delete: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> StagedChange | None:
        """Stage an :meth:`upsert` (the slow phase) without exposing it to readers. Returns None if nothing changes."""
        latest_change_no = max(self._change_numbers(), default=_BASE_CHANGE_NO)
        change_no = latest_change_no + 1 if batch_id is None else batch_id + 1
        if change_no == latest_change_no:
            return None
        log_df = self._log_rows(df)
        if delete is not None:
            tombstones_df = delete.select(*self.key, F.lit(True).alias("is_deleted"))
            log_df = log_df.unionByName(tombstones_df, allowMissingColumns=True)
        if change_no < latest_change_no and not log_df.isEmpty():
            raise ValueError(
                f"{self.name} has taken batch {latest_change_no - 1}, so it cannot take batch {batch_id}"
            )
        change = self._write(change_no, log_df)
        if not change.rows:
            change.folder.remove()
            return None
        return change

    def commit(self, change: StagedChange | None) -> int:
        """Atomically commit a staged change and return its row count."""
        if change is None:
            return 0
        self._add(change)
        if (
            change.number >= self._compact_after
            and len(self._change_numbers()) > self._compact_after
        ):
            self.compact()
        return change.rows

    def compact(self, fold: bool = False) -> None:
        """Merge the change partitions into one, or into the base if ``fold`` is set or they reach the size threshold.

        Reapplying the latest changes is idempotent, so the table is consistent after every step.
        The last change keeps its number to track which batches have been committed. Replaced folders are retained
        for in-flight readers until the next compaction.
        """
        change_nos = [
            change_no
            for change_no in self._change_numbers()
            if change_no != _BASE_CHANGE_NO
        ]
        if not change_nos:
            return
        self._remove_own_unused_folders()
        threshold_expr = f"count_if(change_no > 0) >= {_COMPACTION_THRESHOLD} * count_if(change_no = 0)"
        fold = fold or self.spark.table(self._log).selectExpr(threshold_expr).first()[0]
        if fold:
            self._replace(self._write(_BASE_CHANGE_NO, self._log_rows(self.read())))
        else:
            self._replace(
                self._write(change_nos[-1], self.spark.sql(self._latest_changes()))
            )
        for change_no in change_nos[:-1]:
            self.spark.sql(f"ALTER TABLE {self._log} DROP {_partition_spec(change_no)}")
        if fold:
            empty_change = StagedChange(
                change_nos[-1], ManagedFolder(self.spark, self._folder, "change"), 0
            )
            make_folder(self.spark, empty_change.folder.path)
            self._replace(empty_change)

    def purge(self) -> None:
        """Compact away all superseded rows, and immediately delete the replaced folders that this run wrote."""
        self.compact(fold=True)
        self._remove_own_unused_folders()

    def unused_folders(self) -> list[str]:
        """List the folders orphaned by compactions and interrupted writes, for a retention job to delete."""
        partitions = (
            describe_table(self.spark, f"{self._log} {_partition_spec(n)}")
            for n in self._change_numbers()
        )
        referenced = {
            partition["location"].rpartition("/")[2] for partition in partitions
        }
        return [
            f"{self._folder}/{name}"
            for name in sorted(set(list_folder(self.spark, self._folder)) - referenced)
        ]

    def _create(self, namespace: Namespace, name: str, bucketed: bool) -> None:
        key_cols = ", ".join(self.key)
        all_cols = ", ".join(self.schema.names)
        layout_ddl = "PARTITIONED BY (change_no)"
        if bucketed:
            layout_ddl += f" CLUSTERED BY ({key_cols}) SORTED BY ({key_cols}) INTO {namespace.buckets} BUCKETS"
        columns_ddl = (
            f"{schema_to_ddl(self.schema)}, is_deleted boolean, change_no bigint"
        )
        namespace.create_table(f"{name}_log", columns_ddl, layout_ddl)
        self.spark.sql(f"""CREATE VIEW {self.name} AS
            SELECT {all_cols}
            FROM {self._log} LEFT ANTI JOIN (SELECT {key_cols} FROM {self._log} WHERE change_no > 0) USING ({key_cols})
            WHERE change_no = 0
            UNION ALL
            SELECT {all_cols} FROM ({self._latest_changes()}) WHERE NOT is_deleted""")

    def _latest_changes(self) -> str:
        """Return SQL for the latest log entry per changed key. Within a change, an upsert overrides a tombstone."""
        window_spec = (
            f"PARTITION BY {', '.join(self.key)} ORDER BY change_no DESC, is_deleted"
        )
        return f"""
            SELECT {", ".join(self.schema.names)}, is_deleted
            FROM (SELECT *, row_number() OVER ({window_spec}) AS _age FROM {self._log} WHERE change_no > 0)
            WHERE _age = 1"""

    def _change_numbers(self) -> list[int]:
        return sorted(map(int, list_partition_values(self.spark, self._log)))

    def _log_rows(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema).withColumn("is_deleted", F.lit(False))

    def _write(self, change_no: int, df: DataFrame) -> StagedChange:
        folder = ManagedFolder(self.spark, self._folder, "change")
        if self._buckets:
            # Spark only writes bucketed files to a table, so use an external one: dropping it keeps the files.
            staging_table = f"{self._log}_{uuid.uuid4().hex}"
            df, observation = observe_row_count(
                df.repartition(self._buckets, *self.key)
            )
            writer = df.write.bucketBy(self._buckets, self.key).sortBy(self.key)
            writer.saveAsTable(staging_table, "parquet", path=folder.path)
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            df, observation = observe_row_count(df)
            df.write.parquet(folder.path)
        return StagedChange(change_no, folder, observation.get["rows"])

    def _add(self, change: StagedChange) -> None:
        add_partitions(
            self.spark, self._log, {_partition_spec(change.number): change.folder.path}
        )
        self._committed.append(change.folder)

    def _replace(self, change: StagedChange) -> None:
        if change.number not in self._change_numbers():
            self._add(change)
            return
        location = sql_text(change.folder.path)
        self.spark.sql(
            f"ALTER TABLE {self._log} {_partition_spec(change.number)} SET LOCATION {location}"
        )
        self._committed.append(change.folder)

    def _remove_own_unused_folders(self) -> None:
        unused_paths = set(self.unused_folders())
        for folder in self._committed:
            if folder.path in unused_paths:
                folder.remove()
        self._committed = [
            folder for folder in self._committed if folder.path not in unused_paths
        ]


def _partition_spec(change_no: int) -> str:
    return f"PARTITION (change_no = {change_no})"
