"""Customer value metrics from completed transactions: running net flow and RFM scores."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import is_completed
from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.ordered import running_sum, with_running_columns
from tallyhouse.operators.quantiles import cumulative_distribution, quantile
from tallyhouse.registry import query
from tallyhouse.schemas import TOTAL, TRANSACTION_ORDER
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.tables import read_table

CREDIT_TYPES = ("DEPOSIT",)
DEBIT_TYPES = ("WITHDRAWAL", "TRANSFER", "PAYMENT", "INTERNATIONAL")


def build_account_statements(transactions: DataFrame) -> DataFrame:
    """Return completed transactions with a running net flow per user and currency. Unknown types count as zero."""
    transaction_type = F.col("transaction_type")
    amount = F.col("amount")
    signed_amount = (
        F.when(transaction_type.isin(*CREDIT_TYPES), amount)
        .when(transaction_type.isin(*DEBIT_TYPES), -amount)
        .otherwise(0)
    )
    entries = transactions.filter(is_completed()).select(
        "transaction_id",
        "user_id",
        "currency",
        "transaction_time",
        signed_amount.alias("signed_amount"),
    )
    statements = with_running_columns(
        entries,
        ["user_id", "currency"],
        TRANSACTION_ORDER,
        net_flow=running_sum(F.col("signed_amount")),
    )
    return statements.withColumn("net_flow", F.col("net_flow").cast(TOTAL))


def compute_rfm_scores(transactions: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score paying users on recency, frequency and monetary value by the share of users strictly below them.

    That share reaches ``k / num_bins`` exactly when a value exceeds the ``k / num_bins`` quantile, so users are
    compared against a few exact thresholds instead of being joined to their ranks.
    """
    user_metrics = (
        transactions.filter(is_completed())
        .groupBy("user_id")
        .agg(
            F.max("transaction_time").alias("latest_transaction"),
            F.count("*").alias("num_transactions"),
            F.sum("amount").alias("total_amount"),
        )
    )
    user_metrics = checkpoint(user_metrics)
    measures = {
        "recency_score": epoch_micros(F.col("latest_transaction")).cast(TOTAL),
        "frequency_score": F.col("num_transactions").cast(TOTAL),
        "amount_score": F.col("total_amount"),
    }
    unpivoted = user_metrics.withColumns(measures).unpivot(
        [], list(measures), "score", "value"
    )
    quantiles = (
        cumulative_distribution(unpivoted, ["score"], "value")
        .groupBy("score")
        .agg(
            F.array(
                *(quantile("value", Fraction(k, num_bins)) for k in range(1, num_bins))
            )
        )
    )
    thresholds = dict(quantiles.collect())
    return user_metrics.withColumns(
        {
            score: sum(
                (
                    (value > threshold).cast("int")
                    for threshold in thresholds.get(score, [])
                ),
                F.lit(1),
            )
            for score, value in measures.items()
        }
    )


@query
def user_running_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build account statements: completed transactions with a running net flow per user and currency."""
    return build_account_statements(read_table(spark, data_dir, "stored_transactions"))


@query
def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying user from 1 to 5 by recency, frequency and monetary value (RFM) quintile."""
    return compute_rfm_scores(read_table(spark, data_dir, "stored_transactions"))
