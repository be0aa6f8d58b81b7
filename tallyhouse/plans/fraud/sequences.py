"""Sequence-based fraud rules that evaluate each transaction against the same user's other transactions."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.geo import distance_km, has_valid_coordinates
from tallyhouse.functions.rules import is_completed, is_outflow
from tallyhouse.functions.times import interval_literal, seconds_between
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.ordered import (
    preceding_sum,
    previous_non_null,
    with_running_columns,
)
from tallyhouse.operators.sessions import sessionize_by_slot, time_slot
from tallyhouse.operators.spans import sum_over_time_range
from tallyhouse.registry import query
from tallyhouse.schemas import TOTAL, TRANSACTION_ORDER
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table


def find_transaction_bursts(
    transactions: DataFrame,
    window: timedelta = timedelta(minutes=10),
    min_count: int = 5,
) -> DataFrame:
    """Return transactions whose user has at least ``min_count`` in the trailing ``window``, bounds inclusive."""
    window_totals = sum_over_time_range(
        transactions,
        ["user_id"],
        TRANSACTION_ORDER,
        F.struct("transaction_id"),
        before=window,
        window_count=F.lit(1),
        window_failed=F.expr("int(status = 'FAILED')"),
        window_amount=F.col("amount"),
    )
    return window_totals.filter(F.col("window_count") >= min_count).select(
        *(
            "transaction_id",
            "user_id",
            "transaction_time",
            "window_count",
            "window_failed",
        ),
        F.col("window_amount").cast(TOTAL),
    )


def find_duplicate_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return completed payments duplicated within ``max_gap``, each linked to the first payment in its session."""
    charge_key = ["user_id", "merchant_id", "currency", "amount"]
    payments = transactions.filter(
        is_completed()
        & F.expr(
            "transaction_type = 'PAYMENT' AND amount > 0 AND merchant_id IS NOT NULL"
        )
    ).select("transaction_id", *charge_key, "transaction_time")
    aggregations = [
        F.min(F.struct(*TRANSACTION_ORDER)).alias("earliest"),
        F.count("*").alias("payments"),
    ]
    slots = sessionize_by_slot(
        payments,
        charge_key,
        "transaction_time",
        "transaction_time",
        max_gap,
        *aggregations,
    )
    duplicate_slots = (
        slots.withColumn(
            "original",
            F.min("earliest").over(Window.partitionBy(*charge_key, "session_start")),
        )
        .filter("payments > 1 OR earliest <> original")
        .select(*charge_key, "slot", "original")
    )
    return (
        join_summary(
            payments.select("*", time_slot("transaction_time", max_gap)),
            duplicate_slots,
            [*charge_key, "slot"],
        )
        .filter("transaction_id <> original.transaction_id")
        .select(
            "transaction_id",
            *charge_key,
            F.col("original.transaction_id").alias("original_id"),
            seconds_between(
                F.col("original.transaction_time"), F.col("transaction_time")
            ).alias("seconds_after"),
        )
    )


def find_impossible_travel(
    transactions: DataFrame, min_distance_km: float = 500, max_speed_kmh: float = 900
) -> DataFrame:
    """Return geolocated transactions too far from the user's previous one to reach at ``max_speed_kmh``."""
    point_cols = [*TRANSACTION_ORDER, "latitude", "longitude"]
    geolocated = transactions.filter(has_valid_coordinates()).select(
        "user_id", *point_cols
    )
    pairs = with_running_columns(
        geolocated,
        ["user_id"],
        TRANSACTION_ORDER,
        origin=previous_non_null(F.struct(*point_cols)),
    ).select(
        "transaction_id",
        F.col("origin.transaction_id").alias("previous_id"),
        "user_id",
        distance_km(
            *map(
                F.col, ("origin.latitude", "origin.longitude", "latitude", "longitude")
            )
        ).alias("distance_km"),
        seconds_between(
            F.col("origin.transaction_time"), F.col("transaction_time")
        ).alias("elapsed_seconds"),
    )
    reachable_km = F.greatest(
        F.lit(min_distance_km), F.col("elapsed_seconds") / 3600 * max_speed_kmh
    )
    return pairs.filter(F.col("distance_km") > reachable_km)


def find_new_devices(transactions: DataFrame) -> DataFrame:
    """Return the first transaction per user and device, excluding each user's first device."""
    device_events = transactions.filter("device_id <> ''").select(
        "user_id", "device_id", *TRANSACTION_ORDER, "amount"
    )
    device_changes = with_running_columns(
        device_events,
        ["user_id"],
        TRANSACTION_ORDER,
        previous_device_id=previous_non_null(F.col("device_id")),
    ).filter("device_id IS DISTINCT FROM previous_device_id")
    first_seen = materialize(
        device_changes.groupBy("user_id", "device_id")
        .agg(
            F.min(F.struct(*TRANSACTION_ORDER, "amount", "previous_device_id")).alias(
                "first"
            )
        )
        .select("user_id", "device_id", "first.*")
    )
    with_counts = with_running_columns(
        first_seen,
        ["user_id"],
        TRANSACTION_ORDER,
        known_devices=preceding_sum(F.lit(1)),
    )
    return with_counts.filter("known_devices > 0").select(
        "transaction_id",
        "user_id",
        "device_id",
        "transaction_time",
        "amount",
        "known_devices",
        "previous_device_id",
    )


def find_reactivations(
    transactions: DataFrame, min_inactivity: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return transactions at least ``min_inactivity`` after the user's previous one, with a ``same_device`` flag."""
    output_cols = [
        "transaction_id",
        "user_id",
        "transaction_type",
        "amount",
        "currency",
        "transaction_time",
    ]
    timeline = transactions.select(
        *output_cols, F.nullif("device_id", F.lit("")).alias("device_id")
    )
    with_previous = with_running_columns(
        timeline,
        ["user_id"],
        TRANSACTION_ORDER,
        before=previous_non_null(F.struct("transaction_time", "device_id")),
    )
    return with_previous.filter(
        F.col("transaction_time")
        >= F.col("before.transaction_time") + interval_literal(min_inactivity)
    ).selectExpr(
        *output_cols,
        "before.transaction_time AS dormant_since",
        "before.device_id = device_id AS same_device",
    )


def find_pass_throughs(
    transactions: DataFrame,
    window: timedelta = timedelta(hours=24),
    min_outflow_ratio: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Return deposits followed by outflows totalling at least ``min_outflow_ratio`` of the deposit amount.

    Only completed, positive amounts in the deposit's currency count, within the ``window`` starting at the deposit.
    """
    is_deposit = F.col("transaction_type") == "DEPOSIT"
    deposit_outflows = sum_over_time_range(
        transactions.filter(
            is_completed() & (F.col("amount") > 0) & (is_deposit | is_outflow())
        ),
        ["user_id", "currency"],
        TRANSACTION_ORDER,
        F.when(is_deposit, F.struct("transaction_id", "amount")),
        after=window,
        outflows=F.when(is_outflow(), 1),
        outflow_amount=F.when(is_outflow(), F.col("amount")),
    )
    return deposit_outflows.filter(
        F.col("outflow_amount") >= F.col("amount") * min_outflow_ratio
    ).select(
        F.col("transaction_id").alias("deposit_id"),
        "user_id",
        "currency",
        F.col("transaction_time").alias("deposit_time"),
        F.col("amount").alias("deposit_amount"),
        "outflows",
        F.col("outflow_amount").cast(TOTAL),
    )


@query
def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made in rapid bursts, which the amount rule does not detect."""
    return find_transaction_bursts(read_table(spark, data_dir, "stored_transactions"))


@query
def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments charged again under a new transaction ID, each linked to the original charge."""
    return find_duplicate_charges(read_table(spark, data_dir, "stored_transactions"))


@query
def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive transactions by the same user that are too far apart for the elapsed time."""
    return find_impossible_travel(read_table(spark, data_dir, "stored_transactions"))


@query
def new_device_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first transaction from each new device of an existing user."""
    return find_new_devices(read_table(spark, data_dir, "stored_transactions"))


@query
def dormant_account_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that follow at least 30 days of inactivity, a possible sign of account takeover."""
    return find_reactivations(read_table(spark, data_dir, "stored_transactions"))


@query
def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits moved out almost in full within 24 hours, a pattern typical of money mule accounts."""
    return find_pass_throughs(read_table(spark, data_dir, "stored_transactions"))
