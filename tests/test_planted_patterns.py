"""Tests for the model queries on a small synthetic history with known patterns and edge-case rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tallyhouse.plans.models.categories import predict_missing_categories
from tallyhouse.plans.models.fraud_score import fraud_score_model
from tallyhouse.plans.models.segments import user_behaviour_clusters
from tallyhouse.schemas import CATEGORIES
from tallyhouse.streaming.scoring import stream_fraud_scoring
from tests.support import roc_auc, at, rows_of, transaction, write_tables

START = at("2025-01-01T00:00:00")
# (transaction type, typical amount) for each of the five user profiles.
TYPE_AMOUNT_PAIRS = [
    ("PAYMENT", 10),
    ("DEPOSIT", 100),
    ("INTERNATIONAL", 100),
    ("TRANSFER", 2),
    ("TRANSFER", 4_000),
]
EDGE_CASE_OVERRIDES = [
    {"amount": 0},
    {"amount": -25},
    {"device_id": None},
    {"device_id": ""},
    {"latitude": None},
    {"latitude": 0, "longitude": 0},
    {"merchant_id": None},
    {"category": None},
    {"category": "食品"},
    {"status": "completed "},
]


def make_history(days: range) -> list[dict]:
    """Generate one transaction per user per day. Fraud occurs at night, far from home and on an unknown device."""
    rng, rows = random.Random(days.start), []
    for day in days:
        for user in range(20):
            (txn_type, typical_amount), merchant, is_fraud = (
                TYPE_AMOUNT_PAIRS[user % 5],
                rng.randrange(12),
                rng.random() < 0.1,
            )
            row = transaction(
                f"{'fraud' if is_fraud else 'fair'}-{user}-{day}",
                user_id=user,
                transaction_type=txn_type,
                amount=round(typical_amount * rng.uniform(0.8, 1.2), 2),
                transaction_time=START
                + timedelta(days=day, hours=2 if is_fraud else rng.randrange(8, 22)),
                merchant_id=f"m{merchant}",
                category=CATEGORIES[merchant % 6],
                latitude=40,
                longitude=rng.choice([20, 100]) if is_fraud else -100,
                device_id=f"strange-{day}" if is_fraud else f"own-{user}",
            )
            rows.append(row | rng.choice(EDGE_CASE_OVERRIDES + [{}] * 40))
    return rows


STORED_ROWS = make_history(range(45))
INCOMING_ROWS = [
    row | {"arrival_seq": 2 * n, "received_at": START}
    for n, row in enumerate(make_history(range(45, 55)))
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    reviews = [
        {
            "transaction_id": key,
            "reviewed_at": time,
            "is_fraud": None if n % 9 == 0 else key.startswith("fraud"),
        }
        for n, (key, time) in enumerate(
            (row["transaction_id"], row["transaction_time"]) for row in STORED_ROWS
        )
    ]
    first = INCOMING_ROWS[0]
    duplicate_or_invalid = [
        first,
        first | {"arrival_seq": 301, "amount": 1},
        first
        | {"arrival_seq": 303, "transaction_id": STORED_ROWS[0]["transaction_id"]},
        first | {"arrival_seq": 305, "transaction_id": "incomplete", "currency": None},
    ]
    tables = {
        "stored_transactions": STORED_ROWS,
        "fraud_reviews": reviews,
        "transaction_feed": INCOMING_ROWS + duplicate_or_invalid,
    }
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


def fraud_auc(scored_df) -> float:
    pairs = rows_of(scored_df, "transaction_id", "fraud_score")
    return roc_auc([(key.startswith("fraud"), score) for key, score in pairs])


def test_fraud_model_detects_injected_pattern_on_holdout(spark, data_dir):
    assert fraud_auc(fraud_score_model(spark, data_dir)) > 0.99


def test_predicts_category_from_known_merchant(spark, data_dir):
    predictions = dict(
        rows_of(
            predict_missing_categories(spark, data_dir),
            "transaction_id",
            "predicted_category",
        )
    )
    held_out = [
        row
        for row in STORED_ROWS
        if row["category"] in CATEGORIES and row["transaction_time"].month == 2
    ]
    targets = held_out + [row for row in STORED_ROWS if row["category"] is None]
    assert predictions.keys() == {row["transaction_id"] for row in targets}
    for row in (row for row in targets if row["merchant_id"]):
        assert (
            predictions[row["transaction_id"]]
            == CATEGORIES[int(row["merchant_id"][1:]) % 6]
        )


def test_segments_recover_user_profiles(spark, data_dir):
    users = rows_of(user_behaviour_clusters(spark, data_dir))
    for user, *features, _ in users:
        rows = [
            row
            for row in STORED_ROWS
            if row["user_id"] == user and row["status"] == "COMPLETED"
        ]
        log_amount = sum(math.log1p(abs(row["amount"])) for row in rows) / len(rows)
        shares = [
            float(TYPE_AMOUNT_PAIRS[user % 5][0] == txn_type)
            for txn_type in ("PAYMENT", "DEPOSIT", "INTERNATIONAL")
        ]
        assert features == pytest.approx([math.log(len(rows)), log_amount, *shares])
    segments = [row[-1] for row in users]
    assert segments == segments[:5] * 4 and sorted(segments[:5]) == [0, 1, 2, 3, 4]


def test_stream_scores_each_new_transaction_once_against_full_history(spark, data_dir):
    histories, expected = defaultdict(list), {}
    for row in STORED_ROWS + INCOMING_ROWS:
        prior_rows, event_time = histories[row["user_id"]], row["transaction_time"]
        if "arrival_seq" in row:
            log_amounts = [math.log1p(abs(other["amount"])) for other in prior_rows]
            mean = sum(log_amounts) / len(log_amounts)
            stddev = math.sqrt(
                (sum((x - mean) ** 2 for x in log_amounts) + 1) / (len(log_amounts) + 1)
            )
            first_device_use = next(
                other
                for other in [*prior_rows, row]
                if other["device_id"] == row["device_id"]
            )
            expected[row["transaction_id"]] = (
                pytest.approx(
                    (math.log1p(abs(row["amount"])) - mean) / stddev,
                    rel=0.01,
                    abs=0.001,
                ),
                (event_time - prior_rows[-1]["transaction_time"]).total_seconds(),
                (
                    (event_time - first_device_use["transaction_time"]).total_seconds()
                    if row["device_id"]
                    else None
                ),
            )
        prior_rows.append(row)

    scored = stream_fraud_scoring(spark, data_dir)
    features = rows_of(
        scored,
        "transaction_id",
        "amount_deviation",
        "seconds_since_last",
        "device_age_seconds",
    )
    assert features == [(key, *expected[key]) for key in sorted(expected)]
    assert fraud_auc(scored) > 0.99
