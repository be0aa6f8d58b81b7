"""Tests for model quality on held-out data and for leakage of future data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.plans.models import segments
from tallyhouse.plans.models.anomalies import BINNED_FEATURES, score_anomalies
from tallyhouse.plans.models.categories import impute_categories, predict_categories
from tallyhouse.plans.models.forecast import forecast_week
from tallyhouse.plans.models.fraud_score import FraudModel, train_and_score
from tallyhouse.plans.models.habits import with_behaviour_features
from tallyhouse.schemas import CATEGORIES
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_table, read_tables
from tests.support import roc_auc, assert_same_table, at, frame, rows_of, transaction

CUTOFF = at("2025-02-01T00:00:00")
FORECAST_CUTOFF = at("2025-02-22T00:00:00")


@pytest.fixture
def history(spark, large_sample_dir):
    return read_table(spark, large_sample_dir, "stored_transactions")


def test_fraud_model_beats_flag_rule_on_holdout(
    spark, namespace, history, large_sample_dir
):
    scored = train_and_score(
        namespace, history, read_table(spark, large_sample_dir, "fraud_reviews"), CUTOFF
    )
    scores = rows_of(scored, "is_fraud", "fraud_score")
    assert (
        len(scores)
        == history.filter(
            F.col("transaction_time") >= timestamp_literal(CUTOFF)
        ).count()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    auc_by_method = dict(
        rows_of(namespace.read("fraud_model_quality"), "method", "roc_auc")
    )
    assert auc_by_method["model"] == pytest.approx(roc_auc(scores))
    assert auc_by_method["model"] > max(0.8, auc_by_method["flag_rule"])


def test_fraud_score_does_not_leak_future_labels_or_transactions(spark, sample_dir):
    transactions, reviews = read_tables(
        spark, sample_dir, "stored_transactions", "fraud_reviews"
    )
    truncated = transactions.filter(
        F.col("transaction_time") < timestamp_literal(CUTOFF + timedelta(days=10))
    )
    is_after_cutoff = F.col("reviewed_at") >= timestamp_literal(CUTOFF)
    flipped_reviews = reviews.withColumn(
        "is_fraud", F.col("is_fraud") != is_after_cutoff
    )
    full_scores, truncated_scores = (
        dict(
            rows_of(
                train_and_score(Namespace.scratch(spark), *tables, CUTOFF),
                "transaction_id",
                "fraud_score",
            )
        )
        for tables in ((transactions, reviews), (truncated, flipped_reviews))
    )
    assert truncated_scores and truncated_scores == pytest.approx(
        {key: full_scores[key] for key in truncated_scores}
    )


def test_single_class_labels_give_constant_scores(spark, namespace, awkward_dir):
    transactions, reviews = read_tables(
        spark, awkward_dir, "stored_transactions", "fraud_reviews"
    )
    scored = train_and_score(
        namespace, transactions, reviews.withColumn("is_fraud", F.lit(True)), CUTOFF
    )
    assert set(rows_of(scored, "fraud_score")) == {(0.5,)}


def test_behaviour_features_use_only_earlier_transactions_of_same_user(spark):
    home = {"latitude": 0, "longitude": 10, "device_id": "phone"}
    away = {"latitude": 0, "longitude": 11, "device_id": "new"}
    transactions = frame(
        spark,
        "stored_transactions",
        transaction("t1", **home, transaction_time="2025-03-01T10:00:00"),
        transaction("t2", **home, transaction_time="2025-03-01T10:01:00"),
        transaction("t3", **away, amount=900, transaction_time="2025-03-01T10:03:00"),
        transaction("u1", **home, user_id=2),
    )
    feature_cols = [
        "amount_deviation",
        "km_from_usual",
        "seconds_since_last",
        "device_age_seconds",
    ]
    features_df = with_behaviour_features(transactions)
    features = {
        key: values
        for key, *values in rows_of(features_df, "transaction_id", *feature_cols)
    }
    assert features["t1"] == features["u1"] == [None] * 4
    assert features["t2"] == pytest.approx([0, 0, 60, 60], abs=0.5)
    assert features["t3"] == pytest.approx(
        [np.log(901 / 11) * 3**0.5, 111.2, 120, 0], rel=0.01
    )


def test_category_model_beats_majority_baseline_and_ignores_holdout_labels(
    spark, namespace, history
):
    predicted = impute_categories(namespace, history, CUTOFF)
    pairs = rows_of(predicted, "category", "predicted_category")
    held_out = [(label, prediction) for label, prediction in pairs if label]
    accuracy = sum(label == prediction for label, prediction in held_out) / len(
        held_out
    )
    assert {prediction for _, prediction in pairs} <= set(CATEGORIES)
    assert (
        accuracy
        > max(Counter(label for label, _ in held_out).values()) / len(held_out) + 0.2
    )
    assert namespace.read("category_model_quality").first().accuracy == pytest.approx(
        accuracy
    )

    is_held_out = F.col("category").isin(*CATEGORIES) & (
        F.col("transaction_time") >= timestamp_literal(CUTOFF)
    )
    relabelled = history.withColumn(
        "category", F.when(is_held_out, "TRAVEL").otherwise(F.col("category"))
    )
    relabelled_predictions = impute_categories(
        Namespace.scratch(spark), relabelled, CUTOFF
    )
    assert_same_table(
        relabelled_predictions.drop("category"), predicted.drop("category")
    )


def test_category_prediction_falls_back_to_most_frequent_then_other(spark):
    sales = [("cafe", "FOOD"), ("baker", "FOOD"), (None, "FOOD"), ("airline", "TRAVEL")]
    labelled = frame(
        spark,
        "stored_transactions",
        *(transaction("t", merchant_id=m, category=c) for m, c in sales),
    )
    targets = frame(
        spark,
        "stored_transactions",
        *(transaction("t", merchant_id=m) for m in (None, "airline", "new")),
    )
    predictions = rows_of(
        predict_categories(labelled, targets), "merchant_id", "predicted_category"
    )
    assert predictions == [(None, "FOOD"), ("airline", "TRAVEL"), ("new", "FOOD")]
    assert (
        rows_of(predict_categories(labelled.limit(0), targets), "predicted_category")
        == [("OTHER",)] * 3
    )


def test_forecast_beats_last_week_baseline_without_leakage(history):
    forecast = forecast_week(history, FORECAST_CUTOFF)
    actual, last_week, predicted = np.array(
        rows_of(forecast, "actual", "last_week", "forecast")
    ).T
    assert np.abs(predicted - actual).mean() < 0.9 * np.abs(last_week - actual).mean()

    past_only = forecast_week(
        history.filter(F.col("transaction_time") < timestamp_literal(FORECAST_CUTOFF)),
        FORECAST_CUTOFF,
    )
    assert_same_table(past_only.drop("actual"), forecast.drop("actual"))


def test_forecast_trains_on_full_history(history):
    recent = history.filter(
        F.col("transaction_time") >= timestamp_literal(at("2024-11-20"))
    )
    full, partial = (
        rows_of(forecast_week(df, FORECAST_CUTOFF), "forecast")
        for df in (history, recent)
    )
    assert not np.allclose(full, partial)


def test_forecast_rejects_cutoff_not_aligned_to_hour(history):
    with pytest.raises(ValueError, match="full hour"):
        forecast_week(history, FORECAST_CUTOFF + timedelta(minutes=30))


def test_model_is_not_saved_after_interrupted_write(spark, namespace):
    with pytest.raises(Exception, match="made-up crash"):
        namespace.save(
            "fraud_model",
            spark.sql("SELECT double(raise_error('made-up crash')) AS weight"),
        )
    assert namespace.has("fraud_model") and not FraudModel.is_saved(namespace)


def test_forecast_is_exact_for_periodic_volume_and_zero_without_history(spark):
    def volume_at(hour) -> int:
        return (1 if hour.weekday() > 4 else 2) * (hour.hour // 8)

    hours = [FORECAST_CUTOFF + timedelta(hours=n) for n in range(-3 * 168, 168)]
    rows = (
        transaction("t", transaction_time=hour)
        for hour in hours
        for _ in range(volume_at(hour))
    )
    transactions = frame(spark, "stored_transactions", *rows)
    forecast = rows_of(forecast_week(transactions, FORECAST_CUTOFF))
    assert forecast == [
        (hour, volume_at(hour), volume_at(hour), pytest.approx(volume_at(hour)))
        for hour in hours[-168:]
    ]
    assert set(rows_of(forecast_week(transactions, hours[0]), "forecast")) == {(0.0,)}


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(history):
    users = segments.assign_segments(segments.build_behaviour_features(history))
    matrix = np.array(rows_of(users, "segment", *segments.FEATURES))
    labels = matrix[:, 0].astype(int)
    points = matrix[:, 1:] / matrix[:, 1:].std(axis=0)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.99
    assert ((points - centroids[labels]) ** 2).sum() < 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert rows_of(segments.describe_segments(users), "segment", "users") == sorted(
        Counter(labels).items()
    )


@pytest.mark.parametrize("amounts", [[10] * 4, [10, 10, 500, 500]])
def test_users_with_identical_features_share_a_segment(spark, amounts):
    rows = (
        transaction("t", user_id=user, amount=amount)
        for user, amount in enumerate(amounts)
    )
    users = segments.assign_segments(
        segments.build_behaviour_features(frame(spark, "stored_transactions", *rows))
    )
    assert (
        len(set(rows_of(users, "log_amount", "segment")))
        == len(set(rows_of(users, "segment")))
        == len(set(amounts))
    )


def test_injected_anomalies_rank_first_with_correct_main_factor(spark, as_if_large):
    rng = random.Random(8)
    start = at("2025-01-01T12:00:00")

    def make_transaction(key: str, user: int, day: float, **overrides) -> dict:
        defaults = {
            "amount": rng.randint(20, 40),
            "latitude": 40,
            "longitude": -100,
            "device_id": f"d{user}",
        }
        return transaction(
            key,
            user_id=user,
            transaction_time=start + timedelta(days=day),
            **defaults | overrides,
        )

    anomalies = [
        make_transaction("amount", 0, 60, amount=9_000),
        make_transaction("time", 1, 60.625),
        make_transaction("place", 2, 60, longitude=100),
        make_transaction("device", 3, 60, device_id="unknown"),
        make_transaction(
            "all", 4, 60.6, amount=9_000, longitude=100, device_id="unknown"
        ),
    ]
    normal = [
        make_transaction(f"t{user}-{day}", user, day)
        for user in range(5)
        for day in range(0, 60, 2)
    ]
    scored = score_anomalies(frame(spark, "stored_transactions", *normal, *anomalies))
    ranked = rows_of(scored, "anomaly_rank", "transaction_id", "main_factor")
    assert [rank for rank, _, _ in ranked] == list(
        range(1, len(normal) + len(anomalies) + 1)
    )
    assert ranked[0][1] == "all"
    assert {row[1:] for row in ranked[1:5]} == {
        (feature, feature) for feature in BINNED_FEATURES
    }


def test_unsupervised_anomaly_scores_predict_confirmed_fraud(
    spark, history, large_sample_dir
):
    labelled = score_anomalies(history).join(
        read_table(spark, large_sample_dir, "fraud_reviews"), "transaction_id"
    )
    assert roc_auc(rows_of(labelled, "is_fraud", "anomaly_score")) > 0.7
