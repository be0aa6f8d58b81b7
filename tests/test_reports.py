"""Tests for the six standard reports, with hand-computed expected results for seven transactions."""

from __future__ import annotations

import re
from decimal import Decimal as D

import pytest
from tallyhouse.plans.reports import views
from tests.support import at, frame, physical_plan, rows_of, transaction

FIELDS = "user_id transaction_type amount currency status transaction_time category latitude longitude".split()
INPUT_ROWS = [
    (
        1,
        "PAYMENT",
        10000.00,
        "USD",
        "COMPLETED",
        "2024-01-05T23:59:59.999999",
        "FOOD",
        24.25,
        -66.25,
    ),
    (
        1,
        "PAYMENT",
        10000.01,
        "USD",
        "COMPLETED",
        "2024-01-05T23:59:59.999999",
        "FOOD",
        24.34,
        -66.34,
    ),
    (
        2,
        "INTERNATIONAL",
        5000.00,
        "EUR",
        "COMPLETED",
        "2024-01-06T00:00:00",
        None,
        None,
        -70.0,
    ),
    (
        2,
        "INTERNATIONAL",
        5000.01,
        "JPY",
        "FAILED",
        "2024-01-07T12:00:00",
        "TRAVEL",
        40.0,
        -100.0,
    ),
    (
        3,
        "TRANSFER",
        5000.01,
        "GBP",
        "PENDING",
        "2021-01-01T00:00:00",
        "OTHER",
        40.0,
        -100.0,
    ),
    (3, "DEPOSIT", 1.00, "CAD", "REVERSED", "2024-12-30T08:00:00"),
    (
        2,
        "WITHDRAWAL",
        20.00,
        "USD",
        "COMPLETED",
        "2024-01-06T00:30:00",
        "UNCATEGORIZED",
        24.2499996,
        -66.25,
    ),
]

EXPECTED = {
    "vw_daily_transaction_volume": [
        (2024, 1, 5, 2, D("20000.01"), "USD", "PAYMENT"),
        (2024, 1, 6, 1, 5000, "EUR", "INTERNATIONAL"),
        (2024, 1, 6, 1, 20, "USD", "WITHDRAWAL"),
    ],
    "vw_user_transaction_summary ORDER BY user_id": [
        (
            1,
            2,
            2,
            0,
            1,
            D("20000.01"),
            at("2024-01-05T23:59:59.999999"),
            at("2024-01-05T23:59:59.999999"),
        ),
        (
            2,
            3,
            2,
            1,
            1,
            D("10020.01"),
            at("2024-01-07T12:00:00"),
            at("2024-01-06T00:00:00"),
        ),
        (
            3,
            2,
            0,
            0,
            0,
            D("5001.01"),
            at("2024-12-30T08:00:00"),
            at("2021-01-01T00:00:00"),
        ),
    ],
    "vw_category_analysis": [
        ("FOOD", 2, D("20000.01"), 10000.005, 10000, D("10000.01"), 2024, 1),
        ("UNCATEGORIZED", 2, 5020, 2510, 20, 5000, 2024, 1),
    ],
    "vw_hourly_patterns": [
        (0, 2, 5020, 2510, True),
        (23, 2, D("20000.01"), 10000.005, False),
    ],
    "vw_geographic_distribution": [
        (D("24.3"), D("-66.3"), 3, D("20020.01"), 20020.01 / 3)
    ],
    "vw_flagged_transactions": [
        (2024, 1, 5, 1, D("10000.01"), "PAYMENT"),
        (2024, 1, 7, 1, D("5000.01"), "INTERNATIONAL"),
    ],
}


def test_geographic_distribution_is_sorted_by_count_descending(spark, sample_dir):
    counts = [
        cell.num_transactions
        for cell in views.geographic_distribution(spark, sample_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)


def test_only_calendar_reports_drop_facts_missing_from_time_dimension(spark):
    facts = frame(
        spark,
        "stored_transactions",
        transaction("t1", amount=20_000, latitude=1, longitude=1),
    )
    non_empty_reports = [
        report
        for report in views.REPORTS
        if rows_of(report.over(facts, frame(spark, "stored_times")))
    ]
    assert non_empty_reports == [views.USER_SUMMARY, views.GEOGRAPHIC_DISTRIBUTION]


def test_reports_without_time_dimension_keep_all_facts_and_skip_join(spark):
    facts = frame(
        spark,
        "stored_transactions",
        transaction("t1", amount=20_000, latitude=1, longitude=1),
    )
    for report in views.REPORTS:
        assert report.over(facts).count() == 1
        assert "Join" not in physical_plan(report.over(facts))


def test_report_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(views.hourly_patterns(spark, sample_dir))
    assert "EqualTo(status,COMPLETED)" in plan
    scanned_columns = [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert scanned_columns == [["amount", "status", "transaction_time"], ["event_time"]]
