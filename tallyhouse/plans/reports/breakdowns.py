"""Monthly completed volume by user segment and by merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import (
    is_completed,
    coalesce_unknown,
    reporting_category,
)
from tallyhouse.functions.times import period_start
from tallyhouse.registry import query
from tallyhouse.schemas import TOTAL
from tallyhouse.sources.tables import read_table, read_tables


def volume_by_segment(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate volume by month, country, user type and currency. Null or blank user attributes become UNKNOWN."""
    # Pre-aggregate by user to shrink the join and avoid key skew. Each row in a group is then one distinct user.
    user_monthly_df = (
        transactions.filter(is_completed())
        .groupBy(
            "user_id",
            period_start("transaction_time", "month").alias("month_start"),
            "currency",
        )
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("amount"))
    )
    segment_cols = [
        coalesce_unknown(F.nullif(F.upper(F.trim(name)), F.lit(""))).alias(name)
        for name in ("country", "user_type")
    ]
    return (
        user_monthly_df.join(users, "user_id", "left")
        .groupBy("month_start", *segment_cols, "currency")
        .agg(
            F.sum("transactions").alias("num_transactions"),
            F.count("*").alias("users"),
            F.sum("amount").cast(TOTAL).alias("total_amount"),
        )
    )


def top_merchants(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by amount per month, category and currency, with their share of the total."""
    group_cols = ["month_start", "category", "currency"]
    sales_df = transactions.filter(
        is_completed() & F.col("merchant_id").isNotNull()
    ).withColumns(
        {
            "month_start": period_start("transaction_time", "month"),
            "category": reporting_category(),
        }
    )
    merchants_df = sales_df.groupBy(*group_cols, "merchant_id").agg(
        F.sum("amount").alias("total_amount"),
        F.count("*").alias("num_transactions"),
        F.count_distinct("user_id").alias("customers"),
    )
    # Use this window only for ranking, so that Spark can apply the top-N limit in each task before the shuffle.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("total_amount"), "merchant_id"
    )
    top_df = merchants_df.withColumn(
        "merchant_rank", F.row_number().over(rank_window)
    ).filter(f"merchant_rank <= {top_n}")
    totals_df = sales_df.groupBy(*group_cols).agg(
        F.sum("amount").cast("double").alias("group_amount")
    )
    return top_df.join(totals_df, group_cols).select(
        *group_cols,
        "merchant_rank",
        "merchant_id",
        "total_amount",
        "num_transactions",
        "customers",
        F.try_divide("total_amount", "group_amount").alias("amount_share"),
    )


@query
def volume_by_user_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly completed volume by user country and type."""
    return volume_by_segment(
        *read_tables(spark, data_dir, "stored_transactions", "stored_users")
    )


@query
def top_merchants_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten merchants by completed volume in each month, category and currency."""
    return top_merchants(read_table(spark, data_dir, "stored_transactions"))
