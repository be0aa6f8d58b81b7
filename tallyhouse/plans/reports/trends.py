"""Transaction volume and status trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import is_completed
from tallyhouse.functions.times import explode_periods
from tallyhouse.registry import query
from tallyhouse.schemas import STATUSES, TOTAL
from tallyhouse.sources.tables import read_table

CALENDAR_LEVELS = ("day", "week", "month", "quarter", "year")


def roll_up_calendar(transactions: DataFrame) -> DataFrame:
    """Aggregate completed volume and exact distinct users by currency and period, at every calendar level."""
    user_days = (
        transactions.filter(is_completed())
        .groupBy("user_id", "currency", F.to_date("transaction_time").alias("date"))
        .agg(
            F.count("*").alias("num_transactions"),
            F.sum("amount").alias("total_amount"),
        )
    )
    totals = [
        F.sum("num_transactions").alias("num_transactions"),
        F.sum("total_amount").cast(TOTAL).alias("total_amount"),
    ]
    # Each user now has at most one row per day and currency. Repartition before exploding by calendar level
    # so that each user can be counted once per period without shuffling the exploded rows.
    user_periods = (
        user_days.repartition("user_id", "currency")
        .select("*", explode_periods("date", CALENDAR_LEVELS))
        .groupBy("user_id", "currency", "level", "period_start")
        .agg(*totals)
    )
    return user_periods.groupBy("level", "period_start", "currency").agg(
        *totals, F.count("*").alias("users")
    )


def daily_volume_series(transactions: DataFrame) -> DataFrame:
    """Return daily completed volume per currency with a rolling 7-day total and a week-over-week ratio.

    Missing dates between a currency's first and last date are filled with zeros.
    """
    daily_totals = (
        transactions.filter(is_completed())
        .groupBy("currency", F.to_date("transaction_time").alias("date"))
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("amount"))
    )
    next_date = F.lead("date").over(Window.partitionBy("currency").orderBy("date"))
    gap_filled = (
        daily_totals.withColumn("until", F.coalesce(next_date - 1, "date"))
        .withColumn("event_date", F.explode(F.sequence("date", "until")))
        .selectExpr(
            "currency",
            "event_date",
            "if(event_date = date, transactions, 0) AS num_transactions",
            "if(event_date = date, amount, 0) AS total_amount",
        )
    )
    currency_window = Window.partitionBy("currency").orderBy("event_date")
    amount = F.col("total_amount").cast("double")
    return gap_filled.withColumns(
        {
            "amount_7d": F.sum("total_amount")
            .over(currency_window.rowsBetween(-6, 0))
            .cast(TOTAL),
            "week_ratio": F.try_divide(amount, F.lag(amount, 7).over(currency_window)),
        }
    )


def weekly_status_rates(transactions: DataFrame) -> DataFrame:
    """Count transactions by status per ISO week and type. The failure rate covers only settled transactions."""
    status = F.col("status")
    counts = transactions.groupBy(
        F.expr("extract(YEAROFWEEK FROM transaction_time)").alias("iso_year"),
        F.weekofyear("transaction_time").alias("iso_week"),
        "transaction_type",
    ).agg(
        F.count("*").alias("num_transactions"),
        *(F.count_if(status == label).alias(label.lower()) for label in STATUSES),
        F.count_if(~status.isin(*STATUSES)).alias("other_status"),
    )
    return counts.withColumn(
        "failure_rate", F.expr("try_divide(failed, completed + failed + reversed)")
    )


@query
def calendar_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up completed volume and exact user counts per currency by day, week, month, quarter and year."""
    return roll_up_calendar(read_table(spark, data_dir, "stored_transactions"))


@query
def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily completed volume per currency, with a 7-day total and a week-over-week ratio."""
    return daily_volume_series(read_table(spark, data_dir, "stored_transactions"))


@query
def weekly_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts and the failure rate by ISO week and transaction type."""
    return weekly_status_rates(read_table(spark, data_dir, "stored_transactions"))
