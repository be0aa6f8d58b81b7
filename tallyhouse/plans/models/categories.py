"""Impute missing spending categories with a naive Bayes classifier.

The model is one table of counts per feature. Training is an aggregation and inference is a join, so it scales to
any number of merchants.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.joins import join_summary
from tallyhouse.registry import query
from tallyhouse.schemas import CATEGORIES
from tallyhouse.scratch import materialize
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_table

logger = logging.getLogger(__name__)

FEATURES = {
    "merchant": "nullif(merchant_id, '')",
    "size": "transaction_type || ' ' || floor(log1p(abs(amount)))",
}
# Smoothing pseudo-count for each feature value, distributed across categories in proportion to the class priors.
PRIOR_WEIGHT = {"merchant": 0.5, "size": 20.0}
FALLBACK_CATEGORY = "OTHER"


def predict_categories(labelled: DataFrame, transactions: DataFrame) -> DataFrame:
    """Train on ``labelled`` and add the most likely category to ``transactions`` as ``predicted_category``."""
    class_counts = F.array(
        *(F.count_if(F.col("category") == label) for label in CATEGORIES)
    )
    class_totals = labelled.agg(class_counts).first()[0]
    if not any(class_totals):
        return transactions.withColumn("predicted_category", F.lit(FALLBACK_CATEGORY))
    priors = [total / sum(class_totals) for total in class_totals]

    enriched = transactions
    for feature, feature_expr in FEATURES.items():
        # Materialize so Spark knows the counts table is small and can broadcast it without shuffling the transactions.
        feature_counts = materialize(
            labelled.groupBy(F.expr(feature_expr).alias(feature))
            .agg(class_counts.alias(f"{feature}_counts"))
            .dropna()
        )
        enriched = join_summary(
            enriched.withColumn(feature, F.expr(feature_expr)),
            feature_counts,
            [feature],
            "left",
        )

    def build_score_sql(index: int, prior: float) -> str:
        lifts = (
            f"(1 + coalesce({feature}_counts[{index}], 0) / {PRIOR_WEIGHT[feature] * prior}D)"
            for feature in FEATURES
        )
        return f"{prior}D * {' * '.join(lifts)}"

    candidates = [
        F.struct(
            F.expr(build_score_sql(index, prior)).alias("likelihood"),
            F.lit(CATEGORIES[index]).alias("label"),
        )
        for index, prior in enumerate(priors)
        if prior
    ]
    best_label = F.array_max(F.array(*candidates))["label"]
    return enriched.select(
        *transactions.columns, best_label.alias("predicted_category")
    )


def impute_categories(
    namespace: Namespace, transactions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Write ``category_predictions`` for all uncategorized transactions, training only on data before ``cutoff``.

    Labelled transactions at or after the cutoff are also scored, as the holdout set for ``category_model_quality``.
    """
    is_labelled = F.col("category").isin(*CATEGORIES)
    is_before_cutoff = F.col("transaction_time") < timestamp_literal(cutoff)
    to_predict = transactions.filter(
        F.isnull("category") | (is_labelled & ~is_before_cutoff)
    )
    predicted = predict_categories(
        transactions.filter(is_labelled & is_before_cutoff), to_predict
    )
    predictions = namespace.save(
        "category_predictions",
        predicted.select("transaction_id", "category", "predicted_category"),
    )
    holdout_metrics = predictions.selectExpr(
        "count(category) AS held_out",
        "avg(int(category = predicted_category)) AS accuracy",
    )
    logger.info(
        "Held-out quality: %s",
        namespace.save("category_model_quality", holdout_metrics).first(),
    )
    return predictions


@query
def predict_missing_categories(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Train on labelled transactions and predict a spending category for each uncategorized transaction."""
    return impute_categories(
        Namespace.scratch(spark),
        read_table(spark, data_dir, "stored_transactions"),
        cutoff,
    )
