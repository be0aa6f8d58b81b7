"""Schemas and plain Parquet tables in Spark's catalog. Each table must have a single writer at a time."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.scratch import observe_row_count, create_scratch_folder
from tallyhouse.session import static_partition_count
from tallyhouse.sources.folders import (
    ManagedFolder,
    qualify_path,
    list_folder,
    make_folder,
)


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer modified the table after it was read. The failed write commits nothing."""


class Namespace:
    """A catalog schema, created if it doesn't exist. ``location`` defaults to Spark's warehouse directory.

    ``buckets`` is the bucket count for new fact tables, and defaults to :func:`static_partition_count`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.name = identifier(name)
        self.buckets = buckets or static_partition_count(spark)
        location_clause = (
            f"LOCATION {sql_text(qualify_path(spark, location))}" if location else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} {location_clause}")
        self.location = spark.catalog.getDatabase(name).locationUri

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Create an empty schema in a scratch folder. See :func:`create_scratch_folder` for its files' lifetime."""
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex}",
            create_scratch_folder(spark, "schema").path,
        )

    def qualify(self, name: str) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"{self.name}.{identifier(name)}"

    def folder(self, name: str) -> str:
        """Return the storage path for a table, model or streaming checkpoint in the schema."""
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named table or view exists in the schema."""
        return self.spark.catalog.tableExists(self.qualify(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view in the schema."""
        return self.spark.table(self.qualify(name))

    def create_table(self, name: str, columns_ddl: str, layout_ddl: str = "") -> None:
        """Create an external Parquet table if it doesn't exist."""
        if self.has(name):
            return
        folder = self.folder(name)
        if list_folder(self.spark, folder):
            raise RuntimeError(
                f"{folder} holds data, but the catalog has no table {self.qualify(name)}."
                " Use the metastore that the table was created in."
            )
        make_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE {self.qualify(name)} ({columns_ddl}) USING parquet {layout_ddl} LOCATION {sql_text(folder)}"
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the named table with ``df`` and read it back."""
        table = Table(self, name, df.schema)
        table.replace(df)
        return table.read()


class Table:
    """A table that supports only appends and full overwrites. It is created if it doesn't exist."""

    def __init__(self, namespace: Namespace, name: str, schema: StructType):
        self.spark = namespace.spark
        self.name = namespace.qualify(name)
        self.schema = schema
        self._folder = namespace.folder(name)
        self._versions: list[ManagedFolder] = []
        namespace.create_table(name, schema_to_ddl(schema))

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        df, observation = observe_row_count(conform_to_schema(df, self.schema))
        df.write.insertInto(self.name)
        # A streaming query writes through its own session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name)
        return observation.get["rows"]

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from the table itself.

        The previous version is retained for in-flight readers. Older versions are deleted if this run wrote them.
        """
        version = ManagedFolder(self.spark, f"{self._folder}_versions", "version")
        conform_to_schema(df, self.schema).write.parquet(version.path)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {sql_text(version.path)}")
        self._versions.append(version)
        if len(self._versions) > 2:
            self._versions.pop(0).remove()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` in order, cast to their declared types."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def describe_table(spark: SparkSession, table_or_partition: str) -> dict[str, Any]:
    """Return the catalog metadata for a table or one of its partitions."""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {table_or_partition} AS JSON").collect()[0][0]
    )


def list_partition_values(spark: SparkSession, table: str) -> list[str]:
    """List the partition values in the catalog for a table with a single partition column."""
    return [
        row.partition.partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    ]


def add_partitions(
    spark: SparkSession, table: str, locations: Mapping[str, str]
) -> None:
    """Register folders as partitions in a single statement. If any partition already exists, none are added."""
    clauses = " ".join(
        f"{spec} LOCATION {sql_text(folder)}" for spec, folder in locations.items()
    )
    try:
        spark.sql(f"ALTER TABLE {table} ADD {clauses}")
    except AnalysisException as error:
        if error.getCondition() == "PARTITIONS_ALREADY_EXIST":
            raise WriteConflictError(
                f"Another writer got to {table} first: {error}"
            ) from error
        raise


def schema_to_ddl(schema: StructType) -> str:
    """Format ``schema`` as the column list of a ``CREATE TABLE`` statement."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def identifier(name: str) -> str:
    """Validate that ``name`` is safe to interpolate into SQL as an identifier, and return it."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL identifier")
    return name


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
