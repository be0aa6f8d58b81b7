"""Forecast next week's hourly volume as day-of-week level * hour-of-day seasonal factor * trend.

Pooling each hour across weekdays, and across weekend days, gives a more stable profile than 168 separate averages.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import is_completed
from tallyhouse.functions.times import (
    HOUR,
    calendar_attributes,
    floor_time,
    interval_literal,
    timestamp_literal,
)
from tallyhouse.registry import query
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.tables import read_table

HOURS_PER_WEEK = 168


def forecast_week(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast hourly completed transactions for the week starting at ``cutoff``, which must be on the hour.
    Fits on all earlier data and returns ``forecast`` alongside the ``actual`` and ``last_week`` counts.
    """
    if (cutoff - datetime.min) % HOUR:
        raise ValueError("The cutoff must be a full hour")
    hourly_counts = checkpoint(
        transactions.filter(is_completed())
        .groupBy(floor_time(F.col("transaction_time"), HOUR).alias("hour_start"))
        .agg(F.count("*").alias("actual"))
    )
    first_day = (
        hourly_counts.agg(F.min(F.to_date("hour_start"))).first()[0] or cutoff.date()
    )
    history_weeks = max((cutoff.date() - first_day).days, 0) // 7 + 1
    hour_start = timestamp_literal(cutoff) + interval_literal(HOUR) * F.col("id")
    hourly_series = checkpoint(
        transactions.sparkSession.range(-history_weeks * HOURS_PER_WEEK, HOURS_PER_WEEK)
        .select(
            hour_start.alias("hour_start"),
            F.floor(F.col("id") / HOURS_PER_WEEK).alias("week"),
        )
        .join(hourly_counts, "hour_start", "left")
        .fillna({"actual": 0})
        .withColumns(calendar_attributes("hour_start"))
        # Treat days before the first transaction as missing data rather than zero volume.
        .withColumn(
            "was_open", F.to_date("hour_start") >= F.expr(f"DATE '{first_day}'")
        )
    )
    history = hourly_series.filter("week < 0 AND was_open")

    daily_levels = history.groupBy("day_of_week").agg(F.avg("actual").alias("level"))
    hourly_profiles = (
        history.groupBy("is_weekend", "hour")
        .agg(F.avg("actual").alias("mean"))
        .withColumn(
            "shape",
            F.try_divide("mean", F.avg("mean").over(Window.partitionBy("is_weekend"))),
        )
    )
    # The forecast week has index 0, so its trend value is the intercept of the regression over complete weeks.
    weekly_stats = history.groupBy("week").agg(
        F.avg("actual").alias("mean"), F.count("*").alias("hours")
    )
    complete_week_mean = F.when(F.col("hours") == HOURS_PER_WEEK, F.col("mean"))
    overall_mean, trend_factor = weekly_stats.agg(
        F.zeroifnull(F.avg("mean")),
        F.coalesce(
            F.try_divide(
                F.regr_intercept(complete_week_mean, "week"), F.avg(complete_week_mean)
            ),
            F.lit(1.0),
        ),
    ).first()

    last_week = hourly_series.filter("week = -1").select(
        "day_of_week", "hour", F.col("actual").alias("last_week")
    )
    forecast = (
        F.coalesce("level", F.lit(overall_mean))
        * F.coalesce("shape", F.lit(1.0))
        * max(trend_factor, 0.0)
    )
    return (
        hourly_series.filter("week = 0")
        .join(last_week, ["day_of_week", "hour"])
        .join(daily_levels, "day_of_week", "left")
        .join(hourly_profiles, ["is_weekend", "hour"], "left")
        .select("hour_start", "actual", "last_week", forecast.alias("forecast"))
    )


@query
def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 2, 22)
) -> DataFrame:
    """Forecast a week of hourly completed transactions from daily and weekly seasonality, alongside actuals."""
    return forecast_week(read_table(spark, data_dir, "stored_transactions"), cutoff)
