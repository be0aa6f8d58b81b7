"""Run queries on small edge-case inputs and compare the output with hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.registry import all_queries
from tests.support import (
    activity,
    make_message,
    physical_plan,
    rows_of,
    run_cases_in_parallel,
    transaction,
    version,
    write_tables,
)

QUERIES = all_queries()
# The first Monday of ISO year 2025.
START = datetime(2024, 12, 30)
TICK, HOUR, DAY = 1e-6, 3_600, 86_400
DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)
EXAMPLES: dict[str, tuple[list[str], list[tuple], dict[str, list[dict]]]] = {}


def example(
    query: str, columns: str, expected: list[tuple], **tables: list[dict]
) -> None:
    """Register a test case: the query's input ``tables``, the ``columns`` to check and the sorted ``expected`` rows."""
    EXAMPLES[query] = columns.split(), expected, tables


def time(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def day(offset: int) -> date:
    return time(offset * DAY).date()


def make_fact(key: str, seconds: float = 0, **fields) -> dict:
    return transaction(key, transaction_time=time(seconds), **fields)


def make_feed_row(
    arrival_seq: int, key: str | None, seconds: float = 0, **fields
) -> dict:
    return version(
        arrival_seq,
        key,
        **{"received_at": time(seconds), "transaction_time": START} | fields,
    )


def make_activity(key: str, seconds: float = 0, **fields) -> dict:
    return activity(key, time(seconds), **fields)


def make_review(key: str, is_fraud: bool | None, seconds: float = 0) -> dict:
    return {"transaction_id": key, "is_fraud": is_fraud, "reviewed_at": time(seconds)}


def make_transaction_event(
    key: str, user_id: int, seconds: float, signed_amount: int, **fields
) -> dict:
    transaction_type = "DEPOSIT" if signed_amount > 0 else "TRANSFER"
    return make_fact(
        key,
        seconds,
        user_id=user_id,
        amount=abs(signed_amount),
        transaction_type=transaction_type,
        **fields,
    )


example(
    "pass_through_transfers",
    "deposit_id outflows outflow_amount",
    [
        ("hidden", 1, 9_000),
        ("in parts", 2, 9_000),
        ("just", 1, 90),
        ("once", 2, 18_000),
        ("small", 1, 9_000),
    ],
    stored_transactions=[
        *(
            make_transaction_event("hidden", 1, 0, 9_000),
            make_transaction_event("small", 1, 1, 1),
            make_transaction_event("a", 1, 2, -9_000),
        ),
        *(
            make_transaction_event("in parts", 2, 0, 9_000),
            make_transaction_event("b", 2, 0, -4_500),
            make_transaction_event("c", 2, DAY, -4_500),
        ),
        *(
            make_transaction_event("once", 3, 0, 9_000),
            make_transaction_event("d", 3, 1, -9_000),
            make_transaction_event("e", 3, 2, -9_000),
        ),
        *(
            make_transaction_event("just", 4, 0, 100),
            make_transaction_event("f", 4, 1, -90),
        ),
        *(
            make_transaction_event("kept", 5, 0, 100),
            make_transaction_event("g", 5, 1, -89),
            make_transaction_event("h", 5, DAY + TICK, -9),
            make_transaction_event("i", 5, -TICK, -9),
        ),
        *(
            make_transaction_event("j", 5, 1, -9, currency="EUR"),
            make_transaction_event("k", 5, 1, -9, status="FAILED"),
        ),
    ],
)
example(
    "velocity_alerts",
    "transaction_id window_count window_failed window_amount",
    [("d", 5, 1, 41), ("e", 5, 1, 41)],
    stored_transactions=[
        *(
            make_fact("a", amount=1),
            make_fact("b"),
            make_fact("c", 5, status="FAILED"),
            make_fact("d", 600),
            make_fact("e", 600),
        ),
        *(make_fact("too late", 600 + TICK), make_fact("stranger", 600, user_id=2)),
    ],
)
example(
    "duplicate_charges",
    "transaction_id original_id seconds_after",
    [("b", "a", 0), ("c", "a", 60), ("d", "a", 120)],
    stored_transactions=[
        *(
            make_fact(key, seconds, merchant_id="")
            for key, seconds in zip("abcde", (0, 0, 60, 120, 180 + TICK))
        ),
        *(
            make_fact("other amount", merchant_id="", amount=11),
            make_fact("no merchant"),
            make_fact("nor here"),
        ),
    ],
)
example(
    "impossible_travel",
    "transaction_id previous_id distance_km elapsed_seconds",
    [("b", "a", 6_371 * math.pi / 18, HOUR)],
    stored_transactions=[
        make_fact(key, seconds, latitude=latitude, longitude=0)
        for key, seconds, latitude in [
            ("a", 0, 30),
            ("0", 1, 0),
            ("b", HOUR, 40),
            ("c", HOUR, 44),
            ("d", DAY, 90),
        ]
    ],
)
example(
    "new_device_transactions",
    "transaction_id known_devices previous_device_id",
    [("c", 1, "x"), ("f", 2, "x")],
    stored_transactions=[
        make_fact(key, device_id=device)
        for key, device in zip("abcdef", ["x", "", "X", "x", None, "y"])
    ],
)
example(
    "dormant_account_reactivations",
    "transaction_id dormant_since same_device",
    [("b", START, True), ("d", time(60 * DAY - TICK), None)],
    stored_transactions=[
        *(make_fact("a", device_id="x"), make_fact("b", 30 * DAY, device_id="x")),
        *(
            make_fact("c", 60 * DAY - TICK, device_id=""),
            make_fact("d", 99 * DAY, device_id=""),
        ),
    ],
)
example(
    "account_status_at_transaction",
    "transaction_id account_status origin breach",
    [
        ("a", "ACTIVE", "stored", False),
        ("b", "CLOSED", "change", True),
        ("c", None, "change", False),
        ("d", None, "none", False),
    ],
    transaction_feed=[
        *(
            make_feed_row(n, key, transaction_time=time(seconds))
            for n, key, seconds in zip(range(3), "abc", (-TICK, 0, 9))
        ),
        make_feed_row(3, "d", user_id=2),
    ],
    stored_users=[{"user_id": 1, "account_status": "ACTIVE"}],
    user_changes=[
        {
            "user_id": 1,
            "arrival_seq": n,
            "changed_at": time(seconds),
            "account_status": status,
        }
        for n, (seconds, status) in enumerate(
            [(9, None), (0, "SUSPENDED"), (0, "CLOSED")]
        )
    ],
)
example(
    "last_login_before_transaction",
    "transaction_id login_id same_device",
    [("a", None, None), ("b", "second", True), ("c", "second", None)],
    stored_transactions=[
        make_fact("a", -TICK),
        make_fact("b", device_id=""),
        make_fact("c", 400 * DAY),
    ],
    user_activities=[
        make_activity("first"),
        make_activity("second", device_id=""),
        make_activity("failed", 1, success=False),
    ],
)
example(
    "logins_after_failure_streak",
    "activity_id failures first_failure failure_addresses",
    [("in", 3, START, 1)],
    user_activities=[
        *(
            make_activity(f"f{n}", n * DAY, success=False, ip_address="" if n else None)
            for n in (0, 1, 2, 5, 5, 6, 8, 9, 10)
        ),
        *(
            make_activity("unknown", 1, success=None),
            make_activity("in", 2 * DAY),
            make_activity("in again", 7 * DAY),
        ),
    ],
)
example(
    "flag_suspicious_transactions",
    "transaction_id is_flagged flag_reason",
    [
        ("a", False, None),
        ("b", True, "large"),
        ("c", False, None),
        ("d", True, "large_international"),
    ],
    stored_transactions=[
        make_fact("a", amount=10_000, transaction_type="international"),
        *(
            make_fact(key, amount=amount, transaction_type="INTERNATIONAL")
            for key, amount in zip("bcd", (10_001, 5_000, "5000.0001"))
        ),
    ],
)
example(
    "flag_threshold_backtest",
    "general_limit flagged caught false_alarms missed flag_precision flag_recall",
    [
        *[(5_000, 3, 1, 1, 0, 0.5, 1)] * 3,
        *[(7_500, 2, 0, 1, 1, 0, 0)] * 3,
        *[(10_000, 1, 0, 0, 1, None, 0)] * 3,
        *[(12_500, 1, 0, 0, 1, None, 0)] * 3,
        *[(15_000, 0, 0, 0, 1, None, 0)] * 3,
    ],
    stored_transactions=[
        make_fact("a", amount=7_500),
        make_fact("b", amount=10_000),
        make_fact("c", amount=15_000),
    ],
    fraud_reviews=[
        make_review("a", True),
        make_review("b", False),
        make_review("c", None),
        make_review("unstored", True),
    ],
)
example(
    "split_amount_alerts",
    "event_date num_transactions total_amount max_amount last_time",
    [(day(0), 2, 10_001, 10_000, time(DAY - TICK))],
    stored_transactions=[
        *(
            make_fact("a", amount=10_000),
            make_fact("b", DAY - TICK, amount=1),
            make_fact("flagged", amount=10_001),
        ),
        *(
            make_fact("refund", amount=-5),
            make_fact("c", DAY, amount=5_000),
            make_fact("d", DAY, amount=5_000),
        ),
    ],
)
example(
    "unusual_amounts",
    "amount lower_quartile upper_quartile group_rows",
    [(28, 3, 9, 12)],
    stored_transactions=[
        *(make_fact(f"a{amount}", amount=amount) for amount in [*range(1, 11), 27, 28]),
        *(
            make_fact(f"b{amount}", amount=amount, currency="EUR")
            for amount in [*range(1, 11), 999]
        ),
    ],
)
USER_DEVICE_PAIRS = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, ""), (5, "")]
DEVICE_EVENTS = [
    make_fact(f"{user}{device}", user_id=user, device_id=device)
    for user, device in USER_DEVICE_PAIRS
]
example(
    "shared_device_groups",
    "user_id group_id group_users group_devices",
    [
        (1, 1, 4, 2),
        (2, 1, 4, 2),
        (3, 1, 4, 2),
        (4, 4, 1, 1),
        (5, 5, 1, 0),
        (6, 1, 4, 2),
    ],
    stored_transactions=DEVICE_EVENTS,
    user_activities=[
        make_activity(f"{user}", user_id=user, device_id=device)
        for user, device in [(6, "y"), (4, "X"), (None, "X")]
    ],
)
example(
    "hops_from_confirmed_fraud",
    "user_id hops source_user_id",
    [(1, 0, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4), (5, None, None)],
    stored_transactions=DEVICE_EVENTS,
    fraud_reviews=[
        make_review("1x", True),
        make_review("3y", True),
        make_review("4", True),
        make_review("5", None),
    ],
)
example(
    "fraud_risk_propagation",
    "user_id is_source links risk",
    # Every two iterations, the two users split their combined risk damped by 0.85 squared, and the source gains 0.15.
    [
        (
            1,
            True,
            1,
            (shared := 0.7225 / 2 * (0.15 / 0.2775 + 0.1275 / 0.2775 * 0.7225**9))
            + 0.15,
        ),
        (2, False, 1, shared),
        (3, False, 1, 0),
    ],
    stored_transactions=[
        *DEVICE_EVENTS[:2],
        make_fact("shop", user_id=3, merchant_id="x"),
        DEVICE_EVENTS[4],
    ],
    fraud_reviews=[make_review("1x", True), make_review("4", True)],
)
example(
    "review_backlog",
    "week_start flagged confirmed cleared in_review waiting oldest_open avg_hours_to_verdict",
    [(day(0), 4, 1, 1, 1, 1, time(5), 2), (day(7), 1, 0, 0, 0, 1, time(7 * DAY), None)],
    stored_transactions=[
        *(
            make_fact(key, seconds, amount=10_001)
            for key, seconds in zip("abcde", (0, 0, 5, 7 * DAY - TICK, 7 * DAY))
        ),
        make_fact("unflagged"),
    ],
    fraud_reviews=[
        make_review("a", True, HOUR),
        make_review("b", False, 3 * HOUR),
        make_review("c", None),
        make_review("unflagged", True),
    ],
)
example(
    "merchant_risk",
    "merchant_id num_transactions reversed confirmed_fraud troubled trouble_rate risk",
    [
        ("few", 1, 1, 1, 1, 1, 1 / 5),
        ("many", 4, 4, 0, 4, 1, 4 / 8),
        ("sound", 1, 0, 0, 0, 0, 0),
    ],
    stored_transactions=[
        *(
            make_fact(f"t{n}", merchant_id=name, status="REVERSED")
            for n, name in enumerate(["few", *["many"] * 4, ""])
        ),
        make_fact("fine", merchant_id="sound"),
    ],
    fraud_reviews=[make_review("t0", True)],
)
example(
    "daily_activity_summary",
    "event_date platform activities users succeeded failed success_rate",
    [(day(0), "UNKNOWN", 2, 1, 1, 1, 0.5), (day(1), "", 1, 1, 0, 0, None)],
    user_activities=[
        *(
            make_activity("a"),
            make_activity("a"),
            make_activity(
                "b", DAY - TICK, platform="UNKNOWN", user_id=None, success=False
            ),
        ),
        *(
            make_activity("c", DAY, platform="", success=None),
            activity("timeless", None),
        ),
    ],
)
example(
    "rolling_active_users",
    "event_date users_1d users_7d users_30d new_users",
    [
        (day(0), 1, 1, 1, 1),
        (day(6), 1, 2, 2, 1),
        (day(7), 1, 1, 2, 0),
        (day(29), 1, 1, 2, 0),
        (day(30), 1, 1, 1, 0),
    ],
    stored_transactions=[make_fact("a", status="FAILED")],
    user_activities=[
        *(make_activity(f"a{n}", n * DAY, user_id=2) for n in (6, 7, 29, 30)),
        make_activity("nobody", DAY, user_id=None),
    ],
)
example(
    "registration_cohort_retention",
    "cohort_month months_since cohort_size active_users retention",
    [(DECEMBER, 0, 2, 1, 0.5), (DECEMBER, 1, 2, 1, 0.5)],
    stored_users=[{"user_id": user, "registration_date": START} for user in (1, 2)],
    stored_transactions=[
        make_fact("a"),
        make_fact("b"),
        make_fact("c", 2 * DAY),
        make_fact("d", -TICK, user_id=2),
        make_fact("e", user_id=3),
    ],
)
example(
    "card_to_payment_funnel",
    "week_start platform logged_in added_card paid",
    [(day(0), "UNKNOWN", 4, 3, 1)],
    user_activities=[
        *(make_activity(f"login{user}", user_id=user) for user in range(4)),
        *(
            make_activity(
                f"card{user}", min(user, 1), user_id=user, activity_type="ADD_CARD"
            )
            for user in range(4)
        ),
    ],
    stored_transactions=[
        make_fact(f"t{user}", seconds, user_id=user)
        for user, seconds in enumerate([9, 1, 30 * DAY, 30 * DAY + TICK])
    ],
)
example(
    "user_running_net_flow",
    "transaction_id signed_amount net_flow",
    [("a", -10, -10), ("b", 30, 20), ("c", 0, 20), ("d", 5, 25), ("e", -10, -10)],
    stored_transactions=[
        *(
            make_fact("a"),
            make_transaction_event("b", 1, 0, 30),
            make_fact("c", transaction_type="deposit"),
            make_fact("d", amount=-5),
        ),
        *(make_fact("e", currency="usd"), make_fact("f", status="PENDING")),
    ],
)
example(
    "user_value_scores",
    "user_id recency_score frequency_score amount_score",
    [(1, 1, 4, 1), (2, 2, 1, 1), (3, 4, 1, 4)],
    stored_transactions=[
        make_fact("a"),
        make_fact("b"),
        make_fact("c", 1, user_id=2, amount=20),
        make_fact("d", 2, user_id=3, amount=21),
    ],
)
example(
    "volume_by_user_segment",
    "month_start country user_type num_transactions users total_amount",
    [(DECEMBER, "UNKNOWN", "UNKNOWN", 2, 2, 20), (DECEMBER, "US", "UNKNOWN", 3, 2, 30)],
    stored_users=[
        {"user_id": user, "country": country}
        for user, country in enumerate(["US", " us ", " "])
    ],
    stored_transactions=[make_fact(f"t{n}", user_id=n % 4) for n in range(5)],
)
example(
    "top_merchants_by_category",
    "category merchant_rank merchant_id amount_share",
    [
        ("", 1, "a", None),
        ("UNCATEGORIZED", 1, "z", 0.5),
        *(("UNCATEGORIZED", n + 2, f"m{n}", 0.05) for n in range(9)),
    ],
    stored_transactions=[
        *(make_fact(f"t{n}", merchant_id=f"m{n}") for n in range(10)),
        *(
            make_fact("big", merchant_id="z", amount=100),
            make_fact("none"),
            make_fact("free", merchant_id="a", amount=0, category=""),
        ),
    ],
)
example(
    "geographic_hotspots",
    "anchor_lat anchor_lng cells num_transactions",
    [(Decimal("-0.1"), Decimal("-0.1"), 2, 4), (Decimal("0.2"), Decimal("0.2"), 1, 3)],
    stored_transactions=[
        make_fact(f"t{n}", latitude=degrees, longitude=degrees)
        for n, degrees in enumerate(
            ["-0.05", "-0.1", "0", "0.04", "0.1", "0.15", "0.2", "0.2"]
        )
    ],
)
example(
    "status_transitions",
    "from_status to_status moves transactions median_seconds max_seconds",
    [("COMPLETED", "PENDING", 1, 1, 1, 1), ("PENDING", "COMPLETED", 2, 1, -2, 9)],
    transaction_feed=[
        *(
            make_feed_row(1, "a", 0, status="PENDING"),
            make_feed_row(2, "a", 4, status="PENDING"),
            make_feed_row(3, "a", 5, status=None),
        ),
        *(
            make_feed_row(4, "a", 9),
            make_feed_row(4, "a", 9),
            make_feed_row(5, "a", 10, status="PENDING"),
            make_feed_row(6, "a", 8),
        ),
    ],
)
example(
    "daily_status_snapshots",
    "close_date status num_transactions total_amount",
    [
        (day(0), "PENDING", 2, 20),
        (day(1), "COMPLETED", 1, 7),
        (day(1), "PENDING", 1, 10),
    ],
    transaction_feed=[
        *(
            make_feed_row(1, "a", DAY - TICK, status="PENDING"),
            make_feed_row(2, "a", DAY, amount=7),
            make_feed_row(9, "a", 2 * DAY, status=None),
        ),
        *(
            make_feed_row(4, "b", status="PENDING"),
            make_feed_row(3, "b", DAY, status="FAILED"),
        ),
    ],
)
example(
    "calendar_volume_rollup",
    "level period_start num_transactions users",
    [
        *(
            ("day", day(0), 1, 1),
            ("day", JANUARY, 1, 1),
            ("month", DECEMBER, 1, 1),
            ("month", JANUARY, 1, 1),
        ),
        *(
            ("quarter", date(2024, 10, 1), 1, 1),
            ("quarter", JANUARY, 1, 1),
            ("week", day(0), 2, 1),
        ),
        *(("year", date(2024, 1, 1), 1, 1), ("year", JANUARY, 1, 1)),
    ],
    stored_transactions=[
        make_fact("a"),
        make_fact("b", 2 * DAY),
        make_fact("c", status="COMPLETED "),
    ],
)
example(
    "daily_volume_trend",
    "event_date total_amount amount_7d week_ratio",
    [
        (day(0), 10, 10, None),
        *((day(n), 0, 10, None) for n in range(1, 7)),
        (day(7), 5, 5, 0.5),
        (day(8), 1, 6, None),
    ],
    stored_transactions=[
        make_fact("a"),
        make_fact("b", 7 * DAY, amount=5),
        make_fact("c", 8 * DAY, amount=1),
    ],
)
example(
    "weekly_outcome_rates",
    "iso_year iso_week completed pending failed reversed other_status failure_rate",
    [(2024, 52, 0, 1, 0, 0, 0, None), (2025, 1, 1, 0, 1, 1, 1, 1 / 3)],
    stored_transactions=[
        make_fact("old year", -TICK, status="PENDING"),
        *(
            make_fact(status, status=status)
            for status in ("COMPLETED", "FAILED", "REVERSED", "failed")
        ),
    ],
)
example(
    "restated_daily_volume",
    "event_date reported_transactions restated_transactions reported_amount restated_amount",
    [(day(0), 1, 2, 10, 17), (day(1), 1, 0, 10, 0)],
    stored_transactions=[
        make_fact("a"),
        make_fact("moved", DAY),
        make_fact("untouched", 2 * DAY),
    ],
    transaction_feed=[
        make_feed_row(1, "moved", amount=7),
        make_feed_row(2, "unreported", transaction_time=time(3 * DAY)),
    ],
)
example(
    "warehouse_integrity_audit",
    "finding subject",
    [
        *(
            ("fact_before_registration", "early"),
            ("fact_without_time", "early"),
            ("fact_without_user", "stranger"),
        ),
        *(("unused_time", "8"), ("user_without_facts", "3")),
    ],
    stored_transactions=[
        make_fact("sound"),
        make_fact("early", -TICK),
        make_fact("stranger", user_id=2),
    ],
    stored_times=[
        {"time_id": 7, "event_time": START},
        {"time_id": 8, "event_time": time(TICK)},
    ],
    stored_users=[{"user_id": 1, "registration_date": START}, {"user_id": 3}],
)
example(
    "feed_field_profile",
    "field events null_values distinct_values top_value_rows max_length",
    [
        *(
            ("amount", 2, 0, 1, 2, None),
            ("category", 2, 1, 1, 1, 0),
            ("currency", 2, 0, 1, 2, 3),
        ),
        *(
            (name, 2, 2, 0, 0, None)
            for name in (
                "device_id",
                "ip_address",
                "latitude",
                "longitude",
                "merchant_id",
            )
        ),
        *(
            ("status", 2, 0, 1, 2, 9),
            ("transaction_id", 2, 0, 2, 1, 2),
            ("transaction_time", 2, 0, 1, 2, None),
        ),
        *(("transaction_type", 2, 0, 1, 2, 7), ("user_id", 2, 0, 1, 2, None)),
    ],
    transaction_feed=[
        make_feed_row(1, "a"),
        make_feed_row(1, "a"),
        make_feed_row(2, "😀😀", category=""),
    ],
)
example(
    "arrival_lateness",
    "topic events from_future over_hour over_day median_seconds p99_seconds",
    [
        ("activities", 1, 0, 1, 1, DAY + 1, DAY + 1),
        ("transactions", 4, 1, 1, 0, 0, DAY),
    ],
    transaction_feed=[
        make_feed_row(n, "a", transaction_time=time(-delay))
        for n, delay in enumerate([-TICK, 0, HOUR, DAY])
    ],
    user_activities=[
        *[make_activity("a", -DAY - 1, received_at=START)] * 2,
        activity("timeless", None),
    ],
)
example(
    "hourly_topic_health",
    "topic hour_start messages copies unreadable rejected",
    [
        ("activities", START, 1, 0, 0, 1),
        ("transactions", START, 2, 2, 1, 1),
        ("transactions", time(HOUR), 1, 0, 1, 1),
    ],
    # The malformed payloads are synthetic test data.
    transaction_messages=[
        *[make_message(1, transaction("a"), START)] * 3,
        *(make_message(2, "{", time(HOUR - TICK)), make_message(3, None, time(HOUR))),
    ],
    activity_messages=[make_message(1, {}, START)],
)


@pytest.fixture(scope="module")
def example_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(query: str) -> list[tuple]:
        columns, _, tables = EXAMPLES[query]
        return rows_of(
            QUERIES[query](spark, write_tables(root / query, **tables)), *columns
        )

    return run_cases_in_parallel(request, run_example)


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_hand_computed_result(request, example_runs, query):
    actual = example_runs[request.node.nodeid].result()
    assert [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in actual
    ] == EXAMPLES[query][1]


@pytest.mark.parametrize("query", ["velocity_alerts", "pass_through_transfers"])
def test_window_totals_use_one_scan_one_shuffle_and_no_join(spark, awkward_dir, query):
    plan = physical_plan(QUERIES[query](spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
