"""Date and time arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``timestamp_diff`` and Python ``datetime`` literals all apply a time zone conversion, so their results
shift around daylight saving transitions. These functions are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def format_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp column as ``YYYY-MM-DD hh:mm:ss.ffffff``."""
    text = F.col(timestamp_col).cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )


def interval_literal(duration: timedelta) -> Column:
    """Return ``duration`` as an ``INTERVAL`` literal for timestamp arithmetic."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, interval_literal(MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including fractional seconds."""
    return micros_between(start, end) / 1e6


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``step``, aligned to midnight on 1970-01-01."""
    return timestamp - interval_literal(MICROSECOND) * F.pmod(
        epoch_micros(timestamp), F.lit(step // MICROSECOND)
    )


def period_start(timestamp: Column | str, granularity: str) -> Column:
    """Truncate ``timestamp`` to the start date of its day, week (starting Monday), month, quarter or year."""
    date = F.to_date(timestamp)
    return date if granularity == "day" else F.trunc(date, granularity)


def explode_periods(timestamp: Column | str, granularities: Sequence[str]) -> Column:
    """Explode ``timestamp`` into one ``(level, period_start)`` row per calendar granularity."""
    periods = [
        F.struct(
            F.lit(granularity).alias("level"),
            period_start(timestamp, granularity).alias("period_start"),
        )
        for granularity in granularities
    ]
    return F.inline(F.array(*periods))


def calendar_attributes(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension attributes. Monday is day 0; weeks are ISO weeks, but years are calendar years."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "day_of_week": F.weekday(timestamp),
        "week_of_year": F.weekofyear(timestamp),
        "is_weekend": F.weekday(timestamp) >= 5,
        "quarter": F.quarter(timestamp),
    }
