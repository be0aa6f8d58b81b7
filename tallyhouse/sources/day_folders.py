"""A date-partitioned table with upsert support, for consumers that read or archive by date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.keyed import apply_upsert, with_stored_record
from tallyhouse.parallel import run_in_parallel
from tallyhouse.scratch import materialize
from tallyhouse.sources.catalog import (
    Namespace,
    schema_to_ddl,
    conform_to_schema,
    list_partition_values,
    sql_text,
)
from tallyhouse.sources.folders import ManagedFolder, list_folder

_PARTITION_PREFIX = "event_date="


class DatePartitionedTable:
    """A table partitioned by ``event_date``, which is derived from its ``time`` column.

    Upserts are copy-on-write: each affected partition is written to a new folder before its catalog location is
    updated, so no partition is ever missing or partially written, and retrying an interrupted upsert completes it.
    A replaced folder is deleted if this run wrote it; older ones are left to the storage retention policy.
    """

    def __init__(
        self, namespace: Namespace, name: str, schema: StructType, key: str, time: str
    ):
        self.spark = namespace.spark
        self.name = namespace.qualify(name)
        self._schema = schema
        self._key = key
        self._time = time
        self._folder = namespace.folder(name)
        self._written: dict[str, ManagedFolder] = {}
        namespace.create_table(
            name,
            f"{schema_to_ddl(schema)}, event_date date",
            "PARTITIONED BY (event_date)",
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def seed(self, df: DataFrame) -> None:
        """Load ``df`` (one row per key) as the initial data. Does nothing if the table is not empty."""
        if not list_partition_values(self.spark, self.name):
            self._replace_days(self._dated(df), set())

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` (one row per key), moving a row to another partition if its date changed.

        Returns the row count (``rows``) for each pair of ``old_date`` (null for new keys) and ``new_date``.
        """
        incoming_df = materialize(self._dated(df))
        lookup_cols = [self._key, "event_date"]
        move_counts_df = materialize(
            with_stored_record(
                incoming_df.select(*lookup_cols),
                self.read().select(*lookup_cols),
                [self._key],
            )
            .groupBy(
                F.col("stored.event_date").alias("old_date"),
                F.col("event_date").alias("new_date"),
            )
            .agg(F.count("*").alias("rows"))
        )
        days_df = move_counts_df.select(
            F.explode(F.array("old_date", "new_date").cast("array<string>"))
        ).distinct()
        affected_days = {day for (day,) in days_df.collect()} & set(
            list_partition_values(self.spark, self.name)
        )
        stored_df = self.read().filter(
            F.col("event_date").isin([F.expr(f"DATE '{day}'") for day in affected_days])
        )
        self._replace_days(
            apply_upsert(stored_df, incoming_df, [self._key]), affected_days
        )
        return move_counts_df

    def _dated(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self._schema).withColumn(
            "event_date", F.to_date(self._time)
        )

    def _replace_days(self, df: DataFrame, old_days: set[str]) -> None:
        folder = ManagedFolder(self.spark, self._folder, "days")
        # Rebalance so that small partitions get a single file and skewed ones are split across tasks.
        df.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(
            folder.path
        )
        names = list_folder(self.spark, folder.path)
        new_days = {
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        }

        def location_clause(day: str) -> str:
            return f"LOCATION {sql_text(f'{folder.path}/{_PARTITION_PREFIX}{day}')}"

        clauses = [
            f"{_partition_spec(day)} SET {location_clause(day)}"
            for day in new_days & old_days
        ]
        if added_days := new_days - old_days:
            clauses.append(
                "ADD "
                + " ".join(
                    f"{_partition_spec(day)} {location_clause(day)}"
                    for day in added_days
                )
            )
        if dropped_days := old_days - new_days:
            clauses.append("DROP " + ", ".join(map(_partition_spec, dropped_days)))
        run_in_parallel(
            self.spark,
            *(
                partial(self.spark.sql, f"ALTER TABLE {self.name} {clause}")
                for clause in clauses
            ),
        )

        for day in old_days & self._written.keys():
            self._written.pop(day).remove(f"{_PARTITION_PREFIX}{day}")
        self._written.update(dict.fromkeys(new_days, folder))


def _partition_spec(day: str) -> str:
    return f"PARTITION (event_date = '{day}')"
