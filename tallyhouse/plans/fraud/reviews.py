"""Fraud review backlog metrics and merchant risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import DEFAULT_RULE, FlagRule
from tallyhouse.functions.times import period_start, seconds_between
from tallyhouse.registry import query
from tallyhouse.sources.tables import read_tables


def summarize_review_progress(
    transactions: DataFrame, reviews: DataFrame, rule: FlagRule = DEFAULT_RULE
) -> DataFrame:
    """Count the flagged transactions that are resolved, in review or awaiting review, by week and flag reason."""
    flagged = transactions.withColumn("flag_reason", rule.reason()).filter(
        "flag_reason IS NOT NULL"
    )
    cases = flagged.join(
        reviews.withColumn("picked_up", F.lit(True)), "transaction_id", "left"
    )
    is_open = F.isnull("is_fraud")
    hours_to_verdict = (
        seconds_between(F.col("transaction_time"), F.col("reviewed_at")) / 3600
    )
    return cases.groupBy(
        period_start("transaction_time", "week").alias("week_start"), "flag_reason"
    ).agg(
        F.count("*").alias("flagged"),
        F.count_if("is_fraud").alias("confirmed"),
        F.count_if(~F.col("is_fraud")).alias("cleared"),
        F.count_if(is_open & F.col("picked_up")).alias("in_review"),
        F.count_if(F.isnull("picked_up")).alias("waiting"),
        F.min(F.when(is_open, F.col("transaction_time"))).alias("oldest_open"),
        F.avg(F.when(~is_open, hours_to_verdict)).alias("avg_hours_to_verdict"),
    )


def score_merchant_risk(
    transactions: DataFrame, reviews: DataFrame, z_score: float = 2.0
) -> DataFrame:
    """Score each merchant by its rate of reversed or confirmed-fraud (``troubled``) transactions.

    ``risk`` is the lower bound of the Wilson score interval for that rate at the given ``z_score``. This
    discounts small samples, so 1 out of 2 ranks below 50 out of 100.
    """
    sales = transactions.filter("merchant_id <> ''").join(
        reviews.filter("is_fraud"), "transaction_id", "left"
    )
    is_reversed = F.col("status") == "REVERSED"
    merchant_stats = sales.groupBy("merchant_id").agg(
        F.count("*").alias("num_transactions"),
        F.count_if(is_reversed).alias("reversed"),
        F.count_if("is_fraud").alias("confirmed_fraud"),
        F.count_if(is_reversed | F.col("is_fraud")).alias("troubled"),
    )
    risky_count = F.col("troubled")
    total_count = F.col("num_transactions")
    margin = z_score * F.sqrt(
        risky_count * (1 - risky_count / total_count) + z_score**2 / 4
    )
    wilson_lower_bound = (risky_count + z_score**2 / 2 - margin) / (
        total_count + z_score**2
    )
    return merchant_stats.withColumns(
        {"trouble_rate": risky_count / total_count, "risk": wilson_lower_bound}
    )


@query
def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog of flagged transactions and the average time to a verdict, by week."""
    return summarize_review_progress(
        *read_tables(spark, data_dir, "stored_transactions", "fraud_reviews")
    )


@query
def merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each merchant by reversals and confirmed fraud, adjusted for sample size."""
    return score_merchant_risk(
        *read_tables(spark, data_dir, "stored_transactions", "fraud_reviews")
    )
