"""Behavioural features that compare a transaction with its user's history.

All four features are point-in-time: they use only prior history, and are null when there is none.

======================  ================================================================
``amount_deviation``    standard deviations from the user's mean, on a logarithmic scale
``km_from_usual``       distance from the centroid of the user's previous locations
``seconds_since_last``  time since the user's previous transaction
``device_age_seconds``  time since the user first used the device
======================  ================================================================

Batch and streaming scoring share this code. A stream passes in the :class:`UserBaselines` from previous
micro-batches, and gets the same features as if all transactions had been processed in a single batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.geo import distance_km, has_valid_coordinates
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.ordered import (
    preceding_sum,
    previous_non_null,
    with_running_columns,
)
from tallyhouse.schemas import INTEGER, TEXT, TIME, TRANSACTION_ORDER, columns

# Sums are stored as fixed-point integers so that results don't depend on summation order.
_FIXED_POINT_SCALE = 10_000
_SUM_COLUMNS = ("transactions", "log_amounts", "log_amount_squares", "x", "y", "z")

USER_BASELINES_SCHEMA = columns(
    user_id=INTEGER, **dict.fromkeys(_SUM_COLUMNS, INTEGER), last_time=TIME
)
KNOWN_DEVICES_SCHEMA = columns(user_id=INTEGER, device_id=TEXT, first_seen=TIME)


class UserBaselines(NamedTuple):
    """Aggregated transaction history: one row of sums per user and one row per (user, device) pair."""

    users: DataFrame
    devices: DataFrame


def log_amount() -> Column:
    """Return the log-scaled absolute amount, which is also defined for zero and negative amounts."""
    return F.log1p(F.abs("amount"))


def amount_deviation() -> Column:
    """Return the z-score of the log ``amount``, given the user's ``usual_log_amount`` and ``log_amount_spread``."""
    return (log_amount() - F.col("usual_log_amount")) / F.col("log_amount_spread")


def compute_baselines(
    transactions: DataFrame,
    order_col: str = "transaction_time",
    prior_state: UserBaselines | None = None,
) -> UserBaselines:
    """Aggregate ``transactions``, ordered by ``order_col``, into baselines on top of any ``prior_state``."""
    last_time = F.coalesce(F.max_by("last_time", order_col), F.max("last_time"))
    users = (
        _union_prior_state(
            _with_sum_inputs(transactions), prior_state and prior_state.users
        )
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            last_time.alias("last_time"),
        )
    )
    device_events_df = transactions.filter("device_id <> ''").withColumn(
        "first_seen", F.col("transaction_time")
    )
    prior_first_seen = F.min(F.when(F.isnull(order_col), F.col("first_seen")))
    devices = (
        _union_prior_state(device_events_df, prior_state and prior_state.devices)
        .groupBy("user_id", "device_id")
        .agg(
            F.coalesce(prior_first_seen, F.min_by("first_seen", order_col)).alias(
                "first_seen"
            )
        )
    )
    return UserBaselines(users, devices)


def with_behaviour_features(transactions: DataFrame) -> DataFrame:
    """Add all four behavioural features to a full transaction history."""
    return with_device_age(
        with_user_features(transactions), compute_baselines(transactions).devices
    )


def with_user_features(
    transactions: DataFrame,
    order_cols: Sequence[str] = TRANSACTION_ORDER,
    prior_state: UserBaselines | None = None,
) -> DataFrame:
    """Add the three user-level features, computed from the user's preceding transactions in ``order_cols`` order.

    Also adds the mean and standard deviation used by :func:`amount_deviation`, so that it can be recomputed
    for a corrected amount.
    """
    history_df = _union_prior_state(
        _with_sum_inputs(transactions), prior_state and prior_state.users
    )
    prior_sums = {f"past_{name}": preceding_sum(F.col(name)) for name in _SUM_COLUMNS}
    running_df = with_running_columns(
        history_df,
        ["user_id"],
        order_cols,
        **prior_sums,
        past_time=previous_non_null(F.col("last_time")),
    )

    count, log_sum, log_sum_sq, x, y, z = (
        F.col(name) / _FIXED_POINT_SCALE for name in prior_sums
    )
    mean = F.try_divide(log_sum, count)
    # Smooth with one pseudo-observation of deviation 1, so that few or identical amounts don't make every new one an outlier.
    stddev = F.sqrt(
        (F.greatest(log_sum_sq - log_sum * mean, F.lit(0)) + 1) / (count + 1)
    )
    centroid = F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))
    has_locations = has_valid_coordinates() & ((x != 0) | (y != 0) | (z != 0))
    amount_stats = {"usual_log_amount": mean, "log_amount_spread": stddev}
    return (
        running_df.filter("transaction_id IS NOT NULL")
        .withColumns(amount_stats)
        .select(
            *transactions.columns,
            *amount_stats,
            amount_deviation().alias("amount_deviation"),
            F.when(
                has_locations,
                distance_km(*centroid, F.col("latitude"), F.col("longitude")),
            ).alias("km_from_usual"),
            seconds_between(F.col("past_time"), F.col("transaction_time")).alias(
                "seconds_since_last"
            ),
        )
    )


def with_device_age(features_df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``device_age_seconds`` to any rows from :func:`with_user_features`. ``devices`` must cover those rows."""
    age = seconds_between(F.col("first_seen"), F.col("transaction_time"))
    return join_summary(features_df, devices, ["user_id", "device_id"], "left").select(
        *features_df.columns,
        F.when(F.isnotnull("seconds_since_last"), age).alias("device_age_seconds"),
    )


def _with_sum_inputs(transactions: DataFrame) -> DataFrame:
    latitude, longitude = (
        F.when(has_valid_coordinates(), F.radians(name))
        for name in ("latitude", "longitude")
    )
    terms = (
        F.lit(1),
        log_amount(),
        log_amount() ** 2,
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    scaled_terms = {
        name: F.rint(term * _FIXED_POINT_SCALE).cast(INTEGER)
        for name, term in zip(_SUM_COLUMNS, terms)
    }
    return transactions.withColumns(
        {**scaled_terms, "last_time": F.col("transaction_time")}
    )


def _union_prior_state(df: DataFrame, state_df: DataFrame | None) -> DataFrame:
    # State rows have null ordering columns, so they sort before the new rows.
    return (
        df if state_df is None else df.unionByName(state_df, allowMissingColumns=True)
    )
