"""Logistic regression fraud model, trained on review labels with behavioural and rule-based features."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import DEFAULT_RULE
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.ordered import preceding_sum, with_running_columns
from tallyhouse.plans.models.habits import (
    compute_baselines,
    with_device_age,
    with_user_features,
)
from tallyhouse.registry import query
from tallyhouse.schemas import TRANSACTION_ORDER, TRANSACTION_TYPES
from tallyhouse.scratch import materialize, materialize_with_metrics
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_tables

logger = logging.getLogger(__name__)

# SQL expressions over a transaction and its behavioural features. Null results are imputed as 0.
FEATURES = {
    "at_night": "hour(transaction_time) < 5",
    "log_amount": "log1p(abs(amount))",
    "tiny_amount": "abs(amount) < 5",
    "large_amount": f"amount > {DEFAULT_RULE.international_limit}",
    "very_large_amount": f"amount > {DEFAULT_RULE.general_limit}",
    "even_hundreds": "amount % 100 = 0",
    "failed": "status = 'FAILED'",
    **{
        f"is_{txn_type.lower()}": f"transaction_type = '{txn_type}'"
        for txn_type in TRANSACTION_TYPES
    },
    "above_habit": "log1p(greatest(amount_deviation, 0))",
    "below_habit": "log1p(greatest(-amount_deviation, 0))",
    "far_from_usual": "log1p(km_from_usual / 100)",
    "in_burst": "abs(seconds_since_last) <= 600",
    "new_device": "device_age_seconds < 86400",
}
SCORED_FIELDS = (
    *TRANSACTION_ORDER,
    "user_id",
    "transaction_type",
    "amount",
    "status",
    "latitude",
    "longitude",
    "device_id",
)

_MODEL_TABLE = "fraud_model"
_INTERCEPT = "intercept"


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression feature weights and intercept. An untrained model scores every transaction 0.5."""

    weights: dict[str, float]

    @classmethod
    def train(cls, labeled_df: DataFrame, regularization: float = 0.02) -> FraudModel:
        """Fit the model on transactions with behavioural features and an ``is_fraud`` label."""
        label = F.col("is_fraud").cast("double").alias("label")
        # Labeled rows are sparse, so rebalance to avoid scanning many near-empty partitions on every solver iteration.
        training_df = labeled_df.select(
            F.array(*map(_feature_column, FEATURES)).alias("values"), label
        ).hint("rebalance")
        training_df, metrics = materialize_with_metrics(
            training_df, fraud_share=F.avg("label")
        )
        if metrics["fraud_share"] in (None, 0, 1):
            logger.warning(
                "The verdicts are not of both kinds, so there is nothing to learn"
            )
            return cls({_INTERCEPT: 0.0})
        vectors_df = training_df.withColumn("features", array_to_vector("values"))
        lr_model = LogisticRegression(regParam=regularization).fit(vectors_df)
        return cls(
            {
                _INTERCEPT: lr_model.intercept,
                **dict(zip(FEATURES, lr_model.coefficients.tolist())),
            }
        )

    @classmethod
    def load(cls, namespace: Namespace) -> FraudModel:
        """Load the most recently saved model from the namespace."""
        return cls(dict(namespace.read(_MODEL_TABLE).collect()))

    @staticmethod
    def is_saved(namespace: Namespace) -> bool:
        """Return whether the namespace contains a model. An interrupted save leaves the table empty."""
        return (
            namespace.has(_MODEL_TABLE) and not namespace.read(_MODEL_TABLE).isEmpty()
        )

    def save(self, namespace: Namespace) -> None:
        """Write the weights to the ``fraud_model`` table, where analysts can also query them."""
        weights = [
            F.struct(F.lit(name).alias("feature"), F.lit(w).alias("weight"))
            for name, w in self.weights.items()
        ]
        namespace.save(_MODEL_TABLE, namespace.spark.tvf.inline(F.array(*weights)))

    def score(self) -> Column:
        """Return the fraud probability as a column expression over a transaction and its behavioural features."""
        terms = (
            self.weights[name] * _feature_column(name)
            for name in FEATURES
            if name in self.weights
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.weights[_INTERCEPT]))))


def _feature_column(name: str) -> Column:
    return F.expr(f"coalesce(double({FEATURES[name]}), 0D)")


def with_fraud_labels(
    transactions: DataFrame, reviews: DataFrame, also: Column | None = None
) -> DataFrame:
    """Return labeled transactions with their behavioural features, ``is_fraud`` and ``reviewed_at``.

    Unlabeled transactions are included if they match the ``also`` predicate.
    """
    is_labeled = F.isnotnull("is_fraud")
    features_df = with_user_features(transactions.select(*SCORED_FIELDS))
    joined_df = features_df.join(reviews.filter(is_labeled), "transaction_id", "left")
    filtered_df = joined_df.filter(is_labeled if also is None else is_labeled | also)
    return with_device_age(filtered_df, compute_baselines(transactions).devices)


def compute_roc_auc(labeled_df: DataFrame, **scores: Column) -> DataFrame:
    """Compute the exact ROC AUC of each named score: the probability that a fraud ranks above a non-fraud."""
    scores_df = labeled_df.withColumns(scores).unpivot(
        "is_fraud", list(scores), "method", "score"
    )
    label_counts_df = scores_df.groupBy("method", "score").agg(
        F.count_if("is_fraud").alias("frauds"),
        F.count_if(~F.col("is_fraud")).alias("cleared"),
    )
    ranked_df = with_running_columns(
        label_counts_df,
        ["method"],
        ["score"],
        outranked=preceding_sum(F.col("cleared")),
    )
    auc = F.expr(
        "try_divide(sum(frauds * (outranked + cleared / 2)), double(sum(frauds)) * sum(cleared))"
    )
    return ranked_df.groupBy("method").agg(
        auc.alias("roc_auc"),
        F.sum("frauds").alias("frauds"),
        F.sum("cleared").alias("cleared"),
    )


def train_and_score(
    namespace: Namespace, transactions: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on data available before ``cutoff``, save the model and score transactions at or after the cutoff.

    Also writes ``fraud_model_quality``, which compares the model with the fixed flag rule on held-out labels.
    """
    is_before_cutoff = F.col("transaction_time") < timestamp_literal(cutoff)
    features_df = materialize(
        with_fraud_labels(transactions, reviews, also=~is_before_cutoff)
    )
    FraudModel.train(
        features_df.filter(
            is_before_cutoff & (F.col("reviewed_at") < timestamp_literal(cutoff))
        )
    ).save(namespace)

    scored_df = features_df.filter(~is_before_cutoff).withColumn(
        "fraud_score", FraudModel.load(namespace).score()
    )
    evaluation_df = compute_roc_auc(
        scored_df.filter("is_fraud IS NOT NULL"),
        model=F.col("fraud_score"),
        flag_rule=DEFAULT_RULE.fires().cast("double"),
    )
    logger.info(
        "Held-out quality: %s",
        namespace.save("fraud_model_quality", evaluation_df).collect(),
    )
    return scored_df.select("transaction_id", "is_fraud", "fraud_score")


@query
def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Train a fraud model on historical labels and score transactions at or after the cutoff."""
    transactions, reviews = read_tables(
        spark, data_dir, "stored_transactions", "fraud_reviews"
    )
    return train_and_score(Namespace.scratch(spark), transactions, reviews, cutoff)
