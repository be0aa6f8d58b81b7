"""Erase users' PII from stored tables while preserving all rows and amounts for accounting."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.arrivals import unversioned
from tallyhouse.operators.keyed import filter_by_batch_keys
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.ingest.activities import activity_table
from tallyhouse.plans.warehouse.star import Warehouse
from tallyhouse.registry import query
from tallyhouse.schemas import ACTIVITY, TEXT
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import read_tables

logger = logging.getLogger(__name__)

PII_COLUMNS = (
    "username",
    "email",
    "latitude",
    "longitude",
    "device_id",
    "ip_address",
    "session_id",
)


def get_pii_tables(warehouse: Warehouse) -> dict[str, KeyedTable]:
    """Return the tables that contain PII: users, facts and activities."""
    return {
        "users": warehouse.users,
        "facts": warehouse.facts,
        "activities": activity_table(warehouse.namespace),
    }


def closed_account_ids(users: DataFrame) -> DataFrame:
    """Return the IDs of users whose account is closed."""
    return users.filter("account_status = 'CLOSED'").select("user_id")


def erase_users(tables: Mapping[str, KeyedTable], users: DataFrame) -> dict[str, int]:
    """Null out the PII columns in all rows belonging to ``users``, and return the affected row count per table.

    Each table is rewritten so that none of its files retains an older row version. Superseded directories written
    by this run are deleted. Those from earlier runs are no longer part of the table, and its ``unused_folders``
    lists them for deletion.
    """
    with scratch_scope():
        users = materialize(users.select("user_id"))
        counts = run_in_parallel(
            users.sparkSession,
            *(partial(_erase_from_table, table, users) for table in tables.values()),
        )
    counts_by_table = dict(zip(tables, counts))
    logger.info("Rows of the erased users: %s", counts_by_table)
    return counts_by_table


def _erase_from_table(table: KeyedTable, users: DataFrame) -> int:
    null_columns = {
        name: F.lit(None) for name in PII_COLUMNS if name in table.schema.names
    }
    row_count = table.upsert(
        filter_by_batch_keys(table.read(), users, ["user_id"]).withColumns(null_columns)
    )
    table.purge()
    return row_count


@query
def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the PII of closed accounts from the stored profiles, facts and activities."""
    users, facts, activities = read_tables(
        spark, data_dir, "stored_users", "stored_transactions", "user_activities"
    )
    warehouse = Warehouse(Namespace.scratch(spark))
    tables = get_pii_tables(warehouse)
    closed_ids = closed_account_ids(users)
    run_in_parallel(
        spark,
        lambda: warehouse.adopt(facts),
        lambda: warehouse.users.adopt(users),
        lambda: tables["activities"].seed(
            unversioned(activities.select(*ACTIVITY.names).distinct())
        ),
    )
    erase_users(tables, closed_ids)

    table_dfs = (
        table.read().withColumns(
            {"table_name": F.lit(name), "row_key": F.col(table.key[0]).cast(TEXT)}
        )
        for name, table in tables.items()
    )
    all_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    return all_rows.join(
        closed_ids.withColumn("erased", F.lit(True)), "user_id", "left"
    ).select(
        "table_name",
        "row_key",
        "user_id",
        F.isnotnull("erased").alias("erased"),
        "amount",
        *PII_COLUMNS,
    )
