"""The six standard reports.

Each report is defined once in SQL and can be published as a view or run directly on DataFrames. Amounts in
different currencies are summed without conversion unless the report groups by currency.

Calendar reports include only facts with a matching row in the time dimension. The dimension is as large as the
fact table, so they join on the timestamp alone and derive its attributes afterwards instead of shuffling them. If
every fact is known to have a matching row, the join can be skipped, which removes the only large shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import DEFAULT_RULE
from tallyhouse.plans.warehouse.star import Warehouse
from tallyhouse.registry import query
from tallyhouse.schemas import TOTAL, TRANSACTION
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_table, read_tables


class Report(NamedTuple):
    """A SQL template over ``{facts}`` or ``{dated_facts}``, with the names of its count and amount columns."""

    name: str
    sql: str
    count_column: str = "num_transactions"
    amount_column: str = "total_amount"

    @property
    def view_name(self) -> str:
        return f"vw_{self.name}"

    def statement(self, fact_table: str, time_table: str | None) -> str:
        """Render the report's SQL for the given tables. Without ``time_table``, the semi join is skipped."""
        dated_facts = (
            f"{fact_table} LEFT SEMI JOIN {time_table} ON transaction_time = event_time"
            if time_table
            else fact_table
        )
        return self.sql.format(facts=fact_table, dated_facts=dated_facts)

    def over(self, facts: DataFrame, time_dim: DataFrame | None = None) -> DataFrame:
        """Run the report on DataFrames. A missing ``is_flagged`` column is derived from the default rule."""
        if "is_flagged" not in facts.columns:
            facts = facts.withColumn("is_flagged", DEFAULT_RULE.fires())
        statement = self.statement("{facts}", None if time_dim is None else "{times}")
        return facts.sparkSession.sql(statement, facts=facts, times=time_dim)


DAILY_VOLUME = Report(
    "daily_transaction_volume",
    """
    SELECT year(transaction_time) AS year, month(transaction_time) AS month, day(transaction_time) AS day,
           count(*) AS num_transactions, sum(amount) AS total_amount, currency, transaction_type
    FROM {dated_facts}
    WHERE status = 'COMPLETED'
    GROUP BY ALL
    ORDER BY year, month, day, currency, transaction_type
    """,
)

USER_SUMMARY = Report(
    "user_transaction_summary",
    """
    SELECT user_id, count(*) AS total_transactions,
           count_if(status = 'COMPLETED') AS successful_transactions,
           count_if(status = 'FAILED') AS failed_transactions,
           count_if(is_flagged) AS flagged_transactions,
           sum(amount) AS total_amount,
           max(transaction_time) AS latest_transaction, min(transaction_time) AS first_transaction
    FROM {facts}
    GROUP BY ALL
    """,
    count_column="total_transactions",
)

CATEGORY_ANALYSIS = Report(
    "category_analysis",
    """
    SELECT coalesce(category, 'UNCATEGORIZED') AS category, count(*) AS num_transactions,
           sum(amount) AS total_amount, double(sum(amount)) / count(*) AS avg_amount,
           min(amount) AS min_amount, max(amount) AS max_amount,
           year(transaction_time) AS year, month(transaction_time) AS month
    FROM {dated_facts}
    WHERE status = 'COMPLETED'
    GROUP BY ALL
    ORDER BY year, month, total_amount DESC, category
    """,
)

HOURLY_PATTERNS = Report(
    "hourly_patterns",
    """
    SELECT hour(transaction_time) AS hour, count(*) AS num_transactions, sum(amount) AS total_amount,
           double(sum(amount)) / count(*) AS avg_transaction_size, weekday(transaction_time) >= 5 AS is_weekend
    FROM {dated_facts}
    WHERE status = 'COMPLETED'
    GROUP BY ALL
    ORDER BY hour, is_weekend
    """,
)

GEOGRAPHIC_DISTRIBUTION = Report(
    "geographic_distribution",
    """
    SELECT CAST(latitude AS decimal(5, 1)) AS lat_rounded, CAST(longitude AS decimal(5, 1)) AS lng_rounded,
           count(*) AS num_transactions, sum(amount) AS total_amount,
           double(sum(amount)) / count(*) AS avg_amount
    FROM {facts}
    WHERE status = 'COMPLETED' AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
    ORDER BY num_transactions DESC, lat_rounded, lng_rounded
    """,
)

FLAGGED_VOLUME = Report(
    "flagged_transactions",
    """
    SELECT year(transaction_time) AS year, month(transaction_time) AS month, day(transaction_time) AS day,
           count(*) AS flagged_count, sum(amount) AS flagged_amount, transaction_type
    FROM {dated_facts}
    WHERE is_flagged
    GROUP BY ALL
    ORDER BY year, month, day, transaction_type
    """,
    count_column="flagged_count",
    amount_column="flagged_amount",
)

REPORTS = (
    DAILY_VOLUME,
    USER_SUMMARY,
    CATEGORY_ANALYSIS,
    HOURLY_PATTERNS,
    GEOGRAPHIC_DISTRIBUTION,
    FLAGGED_VOLUME,
)


def publish_views(warehouse: Warehouse, join_time_dim: bool = True) -> list[str]:
    """Create or replace the six views in the warehouse's schema, and return their names.

    The views reference the tables by name, so they reflect later loads without being republished. Loads add a
    time dimension row for every fact, so ``join_time_dim`` is only needed if the warehouse was initialized
    with facts that lack one.
    """
    view_names = [warehouse.namespace.qualify(report.view_name) for report in REPORTS]
    for name, report in zip(view_names, REPORTS):
        statement = report.statement(
            warehouse.facts.name, warehouse.times.name if join_time_dim else None
        )
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")
    return view_names


def read_view(warehouse: Warehouse, report: Report) -> DataFrame:
    """Read a report's published view."""
    return warehouse.namespace.read(report.view_name)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each published view's row count, transaction count and total amount for post-load reconciliation."""
    totals = (
        read_view(warehouse, report).select(
            F.lit(report.view_name).alias("view_name"),
            F.count("*").alias("report_rows"),
            F.zeroifnull(F.sum(report.count_column)).alias("num_transactions"),
            F.zeroifnull(F.sum(report.amount_column)).cast(TOTAL).alias("total_amount"),
        )
        for report in REPORTS
    )
    return reduce(DataFrame.union, totals)


def _read_star_schema(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "stored_transactions", "stored_times")


@query
def daily_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of completed transactions by day, currency and type."""
    return DAILY_VOLUME.over(*_read_star_schema(spark, data_dir))


@query
def user_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's transaction counts by outcome, total amount, and first and latest transaction time."""
    return USER_SUMMARY.over(read_table(spark, data_dir, "stored_transactions"))


@query
def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and the total, average, min and max amount of completed transactions by category and month."""
    return CATEGORY_ANALYSIS.over(*_read_star_schema(spark, data_dir))


@query
def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed volume by hour of day, split into weekdays and weekends."""
    return HOURLY_PATTERNS.over(*_read_star_schema(spark, data_dir))


@query
def geographic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed volume per 0.1-degree grid cell, ordered by descending transaction count."""
    return GEOGRAPHIC_DISTRIBUTION.over(
        read_table(spark, data_dir, "stored_transactions")
    )


@query
def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of flagged transactions of any status, by day and type."""
    return FLAGGED_VOLUME.over(*_read_star_schema(spark, data_dir))


@query
def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six views and return their control totals before and after loading the feed."""
    warehouse = Warehouse(Namespace.scratch(spark)).adopt(
        *_read_star_schema(spark, data_dir)
    )
    publish_views(warehouse)
    totals_before = checkpoint(control_totals(warehouse)).withColumn(
        "phase", F.lit("before")
    )

    feed = read_table(spark, data_dir, "transaction_feed").filter(
        TRANSACTION.is_complete()
    )
    warehouse.store(feed, F.localtimestamp())
    totals_after = control_totals(warehouse).withColumn("phase", F.lit("after"))
    return totals_before.union(totals_after).select(
        "view_name", "phase", "report_rows", "num_transactions", "total_amount"
    )
