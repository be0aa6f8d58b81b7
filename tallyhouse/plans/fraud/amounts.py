"""Amount-based fraud detection: threshold flags, threshold backtesting, structuring and outliers."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import DEFAULT_RULE, FlagRule, is_completed
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.quantiles import cumulative_distribution, quantile
from tallyhouse.registry import query
from tallyhouse.sources.tables import read_table, read_tables

CANDIDATE_RULES = tuple(
    FlagRule(general_limit, international_limit)
    for general_limit, international_limit in product(
        (5_000, 7_500, 10_000, 12_500, 15_000), (1_000, 2_500, 5_000)
    )
)


def with_flag_reasons(
    transactions: DataFrame, rule: FlagRule = DEFAULT_RULE
) -> DataFrame:
    """Return each transaction with whether the rule flags it and which condition matched."""
    return transactions.select(
        "transaction_id",
        "user_id",
        "transaction_type",
        "amount",
        rule.fires().alias("is_flagged"),
        rule.reason().alias("flag_reason"),
    )


def backtest_rules(
    transactions: DataFrame, reviews: DataFrame, rules: Sequence[FlagRule]
) -> DataFrame:
    """Compute each rule's alert volume, and its precision and recall against completed reviews."""
    # A rule flags a user if and only if it flags their maximum amount or maximum international amount. Transactions,
    # users and verdicts therefore all reduce to these two columns, and a single pass counts them for every rule.
    amounts = transactions.selectExpr(
        "transaction_id",
        "user_id",
        "amount",
        "if(transaction_type = 'INTERNATIONAL', amount, NULL) AS abroad",
    )
    user_max_amounts = amounts.groupBy("user_id").agg(
        F.max("amount").alias("amount"), F.max("abroad").alias("abroad")
    )
    reviewed_amounts = amounts.join(
        reviews.filter("is_fraud IS NOT NULL"), "transaction_id"
    )
    amounts_by_kind = (
        amounts.selectExpr("'transaction' AS kind", "amount", "abroad")
        .union(user_max_amounts.selectExpr("'user'", "amount", "abroad"))
        .union(
            reviewed_amounts.selectExpr(
                "if(is_fraud, 'fraud', 'cleared')", "amount", "abroad"
            )
        )
    )
    rule_flags = [
        F.expr(
            f"(amount > {r.general_limit} OR abroad > {r.international_limit}) IS TRUE"
        )
        for r in rules
    ]
    flag_counts = amounts_by_kind.groupBy(
        "kind", F.array(*rule_flags).alias("fired")
    ).count()

    def count_where(condition: str) -> Column:
        return F.expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")

    rule_metrics = [
        F.struct(
            F.lit(rule.general_limit).alias("general_limit"),
            F.lit(rule.international_limit).alias("international_limit"),
            count_where(f"kind = 'transaction' AND fired[{i}]").alias("flagged"),
            count_where(f"kind = 'user' AND fired[{i}]").alias("flagged_users"),
            count_where(f"kind = 'fraud' AND fired[{i}]").alias("caught"),
            count_where(f"kind = 'cleared' AND fired[{i}]").alias("false_alarms"),
            count_where(f"kind = 'fraud' AND NOT fired[{i}]").alias("missed"),
        )
        for i, rule in enumerate(rules)
    ]
    return (
        flag_counts.agg(F.array(*rule_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn(
            "flag_precision", F.expr("try_divide(caught, caught + false_alarms)")
        )
        .withColumn("flag_recall", F.expr("try_divide(caught, caught + missed)"))
    )


def find_structuring(
    transactions: DataFrame, rule: FlagRule = DEFAULT_RULE
) -> DataFrame:
    """Find days on which a user's unflagged, completed transactions in one currency total more than the general limit."""
    return (
        transactions.filter(is_completed() & (F.col("amount") > 0) & ~rule.fires())
        .groupBy(
            "user_id", "currency", F.to_date("transaction_time").alias("event_date")
        )
        .agg(
            F.count("*").alias("num_transactions"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
            F.min("transaction_time").alias("first_time"),
            F.max("transaction_time").alias("last_time"),
        )
        .filter(F.col("total_amount") > rule.general_limit)
    )


def find_unusual_amounts(
    transactions: DataFrame, min_history: int = 12, iqr_multiplier: int = 3
) -> DataFrame:
    """Find completed transactions more than ``iqr_multiplier`` interquartile ranges above the user's upper quartile.

    Quartiles are computed per user and currency, and only for groups with at least ``min_history`` transactions.
    """
    group_keys = ["user_id", "currency"]
    completed = transactions.filter(is_completed()).select(
        "transaction_id", *group_keys, "amount"
    )
    outlier_threshold = (
        f"upper_quartile + {iqr_multiplier} * (upper_quartile - lower_quartile)"
    )
    quartiles = (
        cumulative_distribution(completed, group_keys, "amount")
        .filter(f"at_most + above >= {min_history}")
        .groupBy(*group_keys)
        .agg(
            quantile("amount", Fraction(1, 4)).alias("lower_quartile"),
            quantile("amount", Fraction(3, 4)).alias("upper_quartile"),
            F.sum("occurrences").alias("group_rows"),
        )
    )
    return join_summary(completed, quartiles, group_keys).filter(
        f"amount > {outlier_threshold}"
    )


@query
def flag_suspicious_transactions(
    spark: SparkSession, data_dir: str, rule: FlagRule = DEFAULT_RULE
) -> DataFrame:
    """Apply the suspicious-transaction rule to the full history and report which condition matched."""
    return with_flag_reasons(read_table(spark, data_dir, "stored_transactions"), rule)


@query
def flag_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate flag thresholds by alert volume and confirmed fraud detected."""
    return backtest_rules(
        *read_tables(spark, data_dir, "stored_transactions", "fraud_reviews"),
        CANDIDATE_RULES,
    )


@query
def split_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose individually unflagged transactions total more than the flag threshold in one day."""
    return find_structuring(read_table(spark, data_dir, "stored_transactions"))


@query
def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are high outliers for the user, whether or not they reach the flag threshold."""
    return find_unusual_amounts(read_table(spark, data_dir, "stored_transactions"))
