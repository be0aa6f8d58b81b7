"""Approximate aggregations using bounded-size sketches, for queries whose exact result would need a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import is_completed, reporting_category
from tallyhouse.functions.times import explode_periods, period_start
from tallyhouse.operators.joins import join_summary
from tallyhouse.registry import query
from tallyhouse.scratch import materialize
from tallyhouse.sources.catalog import Namespace, sql_text
from tallyhouse.sources.tables import read_table

# 2**14 HyperLogLog registers: at most 16 kB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_FIELDS = ("user_id", "merchant_id", "device_id", "ip_address")
_COUNTERS_PER_CANDIDATE = 8
_MERGE_PARTITIONS = 512


def daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Count completed transactions and build a mergeable HyperLogLog sketch of their users per date and category."""
    return (
        transactions.filter(is_completed())
        .groupBy(
            F.to_date("transaction_time").alias("event_date"), reporting_category()
        )
        .agg(
            F.count("*").alias("num_transactions"),
            F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
        )
    )


def estimate_distinct_users(
    sketches: DataFrame, granularities: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct users per category and period by merging the daily sketches."""
    return (
        sketches.select("*", explode_periods("event_date", granularities))
        .groupBy("level", "period_start", "category")
        .agg(
            F.sum("num_transactions").alias("num_transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount percentiles per month, currency and type, across all statuses. Each result is an observed amount.

    The sketch uses doubles, and over a thousand distinct large amounts can round to the same double. A second pass
    therefore counts each amount that matches an estimate, buckets the rest, and picks the amount with the nearest rank.
    """
    group_cols = ["month_start", "currency", "transaction_type"]
    amounts_df = transactions.select(
        period_start("transaction_time", "month").alias("month_start"),
        *group_cols[1:],
        "amount",
    )
    amount_double = F.col("amount").cast("double")
    approx_percentiles = F.percentile_approx(
        amount_double, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    estimates_df = amounts_df.groupBy(*group_cols).agg(
        *(
            approx_percentiles[index].alias(name)
            for index, name in enumerate(PERCENTILES)
        )
    )
    histogram_df = (
        join_summary(amounts_df, materialize(estimates_df), group_cols)
        .groupBy(
            *group_cols,
            *PERCENTILES,
            sum(
                (amount_double > F.col(name)).cast("int") for name in PERCENTILES
            ).alias("estimates_below"),
            F.when(amount_double.isin(*map(F.col, PERCENTILES)), F.col("amount")).alias(
                "amount"
            ),
        )
        .count()
        .withColumns(
            {
                "at_most": F.sum("count").over(
                    Window.partitionBy(*group_cols).orderBy("estimates_below", "amount")
                ),
                "num_transactions": F.sum("count").over(
                    Window.partitionBy(*group_cols)
                ),
            }
        )
    )

    def select_nearest_rank(name: str, percentile: float) -> Column:
        candidate = F.when(amount_double == F.col(name), F.col("amount"))
        meets_target_rank = F.col("at_most") >= percentile * F.col("num_transactions")
        return F.coalesce(
            F.min(F.when(meets_target_rank, candidate)), F.max(candidate)
        ).alias(name)

    return histogram_df.groupBy(*group_cols, "num_transactions").agg(
        *(select_nearest_rank(*entry) for entry in PERCENTILES.items())
    )


def find_heavy_hitter_candidates(
    df: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Return up to ``ceil(3 / min_share)`` candidate values per ``field``, as strings.

    The candidates include every value that accounts for at least ``min_share`` of the field's non-null rows.

    Each input partition builds a Misra-Gries sketch. The sketches are merged in two stages, so that no task reads
    them all. A value dropped by a first-stage merge has under a third of ``min_share`` in that group, so a true
    heavy hitter retains a high enough count to be selected.
    """
    max_candidates = math.ceil(3 / min_share)
    top_k_sql = ", ".join(
        f"'{name}', approx_top_k(string({name}), {max_candidates}, {_COUNTERS_PER_CANDIDATE * max_candidates})"
        f" FILTER (WHERE {name} IS NOT NULL)"
        for name in fields
    )
    merge_groups = df.select(
        *fields, (F.spark_partition_id() % _MERGE_PARTITIONS).alias("merger")
    ).groupBy("merger")
    partial_top_k_df = merge_groups.agg(
        F.explode(F.expr(f"map({top_k_sql})")).alias("field", "top")
    )
    totals_df = (
        partial_top_k_df.select("field", F.inline("top"))
        .groupBy("field", "item")
        .agg(F.sum("count").alias("count"))
    )
    top_items = F.slice(
        F.sort_array(F.collect_list(F.struct("count", "item")), asc=False),
        1,
        max_candidates,
    )
    return totals_df.groupBy("field").agg(top_items["item"].alias("values"))


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.004
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a field's non-null rows, with their counts.

    A second pass counts only the values from :func:`find_heavy_hitter_candidates`, so the long tail is never shuffled.
    """
    candidates = dict(find_heavy_hitter_candidates(df, fields, min_share).collect())

    def build_candidate_struct(field: str) -> Column:
        in_list_sql = ", ".join(["NULL", *map(sql_text, candidates.get(field, []))])
        value = F.expr(f"if(string({field}) IN ({in_list_sql}), string({field}), NULL)")
        return F.struct(
            F.lit(field).alias("field"),
            value.alias("field_value"),
            F.isnotnull(field).alias("is_present"),
        )

    counts_df = (
        df.select(F.inline(F.array(*map(build_candidate_struct, fields))))
        .groupBy("field", "field_value")
        .agg(F.count_if("is_present").alias("approx_count"))
        .withColumn(
            "field_rows", F.sum("approx_count").over(Window.partitionBy("field"))
        )
    )
    return counts_df.filter(
        F.isnotnull("field_value")
        & (F.col("approx_count") >= min_share * F.col("field_rows"))
    )


@query
def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying users per category by day, week and month from stored daily sketches."""
    sketches = daily_user_sketches(read_table(spark, data_dir, "stored_transactions"))
    return estimate_distinct_users(
        Namespace.scratch(spark).save("daily_user_sketches", sketches)
    )


@query
def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amount per month, currency and type, for tuning flag rule thresholds."""
    return amount_percentiles(read_table(spark, data_dir, "stored_transactions"))


@query
def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, merchants, devices and IP addresses with a disproportionate share of all transactions."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "stored_transactions"), HEAVY_HITTER_FIELDS
    )
