"""Referential integrity checks between fact and dimension tables, which have no enforced foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.registry import query
from tallyhouse.schemas import TOTAL
from tallyhouse.sources.tables import read_tables


def audit_warehouse(
    facts: DataFrame, time_dim: DataFrame, user_dim: DataFrame
) -> DataFrame:
    """Return one row per ``finding`` and ``subject``.

    Findings cover orphaned facts, facts that predate the user's registration, and unreferenced dimension rows.
    """
    facts = facts.selectExpr(
        "transaction_id AS subject", "user_id", "transaction_time AS event_time"
    )
    profiles_df = user_dim.selectExpr(
        "user_id", "registration_date", "true AS has_profile"
    )
    user_finding = F.expr(
        """CASE WHEN has_profile IS NULL THEN 'fact_without_user'
                WHEN event_time < registration_date THEN 'fact_before_registration' END"""
    )
    findings = [
        facts.join(time_dim, "event_time", "left_anti").withColumn(
            "finding", F.lit("fact_without_time")
        ),
        facts.join(profiles_df, "user_id", "left")
        .withColumn("finding", user_finding)
        .filter("finding IS NOT NULL"),
        time_dim.join(
            facts.select("event_time").distinct(), "event_time", "left_anti"
        ).selectExpr(
            "'unused_time' AS finding", "string(time_id) AS subject", "event_time"
        ),
        user_dim.join(
            facts.select("user_id").distinct(), "user_id", "left_anti"
        ).selectExpr(
            "'user_without_facts' AS finding", "string(user_id) AS subject", "user_id"
        ),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), findings
    )
    return combined_df.select("finding", "subject", "user_id", "event_time")


def daily_coverage(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Reconcile facts with the time dimension per date, counting total and unmatched rows on each side."""
    combined_df = facts.selectExpr(
        "transaction_time AS event_time", "1 AS facts", "0 AS times", "amount"
    ).union(time_dim.selectExpr("event_time", "0", "1", "0"))
    per_timestamp_df = combined_df.groupBy("event_time").agg(
        *(F.sum(name).alias(name) for name in ("facts", "times", "amount"))
    )
    return per_timestamp_df.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.sum("facts").alias("fact_rows"),
        F.sum("times").alias("time_rows"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.expr("sum(if(facts = 0, times, 0))").alias("unused_time_rows"),
        F.expr("sum(if(times = 0, facts, 0))").alias("facts_without_time"),
    )


@query
def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that reports would silently drop or misattribute, and unreferenced dimension rows."""
    return audit_warehouse(
        *read_tables(
            spark, data_dir, "stored_transactions", "stored_times", "stored_users"
        )
    )
