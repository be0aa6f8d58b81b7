"""Small synthetic tables dominated by edge cases: ties, boundary values, nulls and duplicates."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

# Near a month end, a year end and the daylight saving gap in the test session's time zone.
ANCHOR_TIMES = [
    datetime(2024, 11, 30, 23, 50),
    datetime(2024, 12, 30, 23, 50),
    datetime(2025, 2, 21, 23),
    datetime(2025, 3, 9, 2),
]
# Every duration that a rule uses as a threshold.
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 60, 120, 300, 600, 1_800, 3_600, 86_400)
]
TIME_JITTERS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]

USER_IDS = [7] * 6 + [-3, 0, 1, 2, 11, 12, 13, 2**62]
AMOUNTS = ["25"] * 9 + [
    "0",
    "-25",
    "0.0001",
    "5000",
    "5000.0001",
    "7500",
    "10000",
    "10000.0001",
    "90000000000.5",
]
COORDINATES = [
    ("24.25", "-66.25"),
    ("24.35", "-66.35"),
    ("24.5", "-66.3"),
    ("-0.05", "179.99"),
    ("0.04", "-179.99"),
]
EDGE_CASE_COORDINATES = [
    ("0", "0"),
    ("-120", "45"),
    ("90", "180"),
    (None, "10"),
    (None, None),
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice
    ids = [f"t{i}" for i in range(260)] + ["T1", "t1 ", "", "é", "￿", "😀"]

    def random_time() -> datetime:
        return pick(ANCHOR_TIMES) + pick(TIME_OFFSETS) + pick(TIME_JITTERS)

    def random_device_id(user_id: int) -> str | None:
        return pick(
            [f"d{user_id}", f"d{user_id}", f"d{user_id + 1}", f"D{user_id}", "", None]
        )

    def make_transaction(transaction_id: str) -> dict:
        user_id = pick(USER_IDS)
        latitude, longitude = pick(COORDINATES * 3 + EDGE_CASE_COORDINATES)
        return {
            "transaction_id": transaction_id,
            "user_id": user_id,
            "transaction_type": pick(
                ["PAYMENT"] * 4
                + ["DEPOSIT", "TRANSFER", "INTERNATIONAL", "international"]
            ),
            "amount": pick(AMOUNTS),
            "currency": pick(["USD"] * 5 + ["usd", "EUR"]),
            "status": pick(
                ["COMPLETED"] * 7
                + ["PENDING", "PENDING", "FAILED", "REVERSED", "COMPLETED "]
            ),
            "transaction_time": random_time(),
            "merchant_id": pick(["m1"] * 5 + ["d7", "", None]),
            "category": pick(["FOOD", "TRAVEL", "UNCATEGORIZED", "", "食品", None]),
            "latitude": latitude,
            "longitude": longitude,
            "device_id": random_device_id(user_id),
            "ip_address": pick(["192.0.2.1", "2001:db8::1", None]),
        }

    def make_activity(activity_id: str) -> dict:
        user_id = pick(USER_IDS)
        return {
            "activity_id": activity_id,
            "user_id": user_id,
            "activity_type": pick(
                ["LOGIN"] * 6 + ["ADD_CARD", "ADD_CARD", "CHANGE_PASSWORD", "login"]
            ),
            "platform": pick(["WEB", "IOS", "UNKNOWN"]),
            "activity_time": random_time(),
            "device_id": random_device_id(user_id),
            "ip_address": pick(["192.0.2.1"] * 3 + ["192.0.2.2", ""]),
            "session_id": pick(["s", "s" * 256]) if rng.random() < 0.1 else "s",
            "success": rng.random() < 0.45,
        }

    def make_profile(user_id: int) -> dict:
        return {
            "user_id": user_id,
            "username": "someone",
            "country": pick(["US", "US", " us ", " ", None]),
            "account_status": pick(["ACTIVE", "ACTIVE", "SUSPENDED", None]),
            "registration_date": pick([ANCHOR_TIMES[0], random_time(), None]),
            "last_login": pick([random_time(), None]),
            "user_type": "PERSONAL",
        }

    def inject_nulls(row: dict) -> dict:
        return {
            name: None if rng.random() < 0.03 else value for name, value in row.items()
        }

    def simulate_delivery(rows: list[dict]) -> list[dict]:
        sequenced = [
            row | {"arrival_seq": 3 * n - 20, "received_at": random_time()}
            for n, row in enumerate(rows)
        ]
        with_duplicates = (
            sequenced + rng.choices(sequenced, k=len(rows) // 5) + sequenced[:1] * 30
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    def to_message(row: dict) -> dict:
        numeric_fields = {
            name: float(row[name])
            for name in ("amount", "latitude", "longitude")
            if row.get(name)
        }
        payload = json.dumps(row | numeric_fields, default=datetime.isoformat)
        return {
            "payload": pick(
                [payload] * 60 + [payload[:40], json.dumps({"user_id": "x"}), None]
            )
        }

    stored = [
        make_transaction(transaction_id)
        for transaction_id in ids
        if transaction_id not in ids[10:40]
    ]
    times = sorted(
        {row["transaction_time"] for row in stored[10:]}
        | {datetime(1969, 12, 31, 23, 59, 59, 5)}
    )
    hot_ids = ids[:60] + ids[-6:] + ["t5"] * 25
    feed = [inject_nulls(make_transaction(pick(hot_ids))) for _ in range(220)] + [
        make_transaction("t2") | {"currency": "EURO"}
    ]
    tables = {
        "stored_transactions": [
            row | {"etl_updated_at": pick([ANCHOR_TIMES[0], None])} for row in stored
        ],
        "stored_times": [
            {"time_id": 5 * n - 9, "event_time": event_time}
            for n, event_time in enumerate(times)
        ],
        "stored_users": [
            make_profile(user_id) | {"etl_updated_at": ANCHOR_TIMES[0]}
            for user_id in (7, -3, 0, 1, 11, 99, 2**62)
        ],
        "fraud_reviews": [
            {
                "transaction_id": transaction_id,
                "reviewed_at": random_time(),
                "is_fraud": pick([False] * 9 + [True, None]),
            }
            for transaction_id in ids[::4]
        ],
        "transaction_feed": simulate_delivery(feed),
        "user_changes": simulate_delivery(
            [
                inject_nulls(
                    make_profile(pick(USER_IDS)) | {"changed_at": random_time()}
                )
                for _ in range(70)
            ]
        ),
        "user_activities": simulate_delivery(
            [
                inject_nulls(make_activity(activity_id)) | {"activity_id": activity_id}
                for activity_id in ids
            ]
        ),
        "transaction_messages": simulate_delivery(
            [to_message(make_transaction(pick(hot_ids))) for _ in range(150)]
        ),
        "activity_messages": simulate_delivery(
            [to_message(inject_nulls(make_activity(pick(hot_ids)))) for _ in range(100)]
        ),
    }
    arrival_seqs = sorted(
        {row["arrival_seq"] for row in tables["transaction_messages"]}
    )
    repairs = simulate_delivery(
        [to_message(inject_nulls(make_transaction(pick(hot_ids)))) for _ in range(250)]
    )
    target_seqs = {
        row["arrival_seq"]: pick([*arrival_seqs, -1_000, None]) for row in repairs
    }
    tables["repaired_messages"] = [
        row
        | {
            "repair_seq": row["arrival_seq"],
            "arrival_seq": target_seqs[row["arrival_seq"]],
        }
        for row in repairs
    ]
    tables["stored_users"].append(make_profile(12) | {"account_status": "CLOSED"})
    return tables
