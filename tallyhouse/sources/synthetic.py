"""Generate synthetic events at any scale, for development and load tests.

Every value is derived from a hash of the seed, the row number and the field name. The output is therefore
independent of partitioning, and a task retried after executor loss produces the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.basics import uniform_hash
from tallyhouse.functions.times import interval_literal, timestamp_literal

# Ranges for uniformly sampled values, followed by null and failure rates.
DEFAULT_USER_COUNT = 1_000
AMOUNT_RANGE = (1, 20_000)
LATITUDE_RANGE = (24, 49)
LONGITUDE_RANGE = (-125, -66)
MERCHANT_ID_RANGE = (1_000, 9_999)
DEVICE_ID_RANGE = (10_000, 99_999)
IP_OCTET_RANGE = (1, 255)
MAX_AGE = timedelta(days=7, hours=23, minutes=59, seconds=59)
MISSING_MERCHANT_RATE = 0.3
MISSING_CATEGORY_RATE = 0.2
FAILURE_RATE = 0.1

_SECOND = timedelta(seconds=1)


def generate_transactions(
    spark: SparkSession,
    num_rows: int,
    now: datetime,
    seed: int,
    num_users: int = DEFAULT_USER_COUNT,
) -> DataFrame:
    """Generate ``num_rows`` transactions with timestamps up to ``MAX_AGE`` before ``now``."""
    rng = _RandomColumns(seed, "transaction")
    merchant = F.format_string("MERCH-%d", rng.integer("merchant", *MERCHANT_ID_RANGE))
    category = rng.choice("category", schemas.CATEGORIES)
    fields = {
        "transaction_id": rng.uuid("id"),
        "user_id": rng.integer("user", 1, num_users),
        "transaction_type": rng.choice("type", schemas.TRANSACTION_TYPES),
        "amount": F.round(rng.real("amount", *AMOUNT_RANGE), 2).cast(schemas.AMOUNT),
        "currency": rng.choice("currency", schemas.CURRENCIES),
        "status": rng.choice("status", schemas.STATUSES),
        "transaction_time": rng.time_before(now),
        "merchant_id": F.when(
            rng.real("has merchant") >= MISSING_MERCHANT_RATE, merchant
        ),
        "category": F.when(rng.real("has category") >= MISSING_CATEGORY_RATE, category),
        "latitude": rng.real("latitude", *LATITUDE_RANGE).cast(schemas.DEGREES),
        "longitude": rng.real("longitude", *LONGITUDE_RANGE).cast(schemas.DEGREES),
        "device_id": rng.device(),
        "ip_address": rng.address(),
    }
    return spark.range(num_rows).withColumns(fields).drop("id")


def generate_activities(
    spark: SparkSession,
    num_rows: int,
    now: datetime,
    seed: int,
    num_users: int = DEFAULT_USER_COUNT,
) -> DataFrame:
    """Generate ``num_rows`` user activities with timestamps up to ``MAX_AGE`` before ``now``."""
    rng = _RandomColumns(seed, "activity")
    fields = {
        "activity_id": rng.uuid("id"),
        "user_id": rng.integer("user", 1, num_users),
        "activity_type": rng.choice("type", schemas.ACTIVITY_TYPES),
        "platform": rng.choice("platform", schemas.PLATFORMS),
        "activity_time": rng.time_before(now),
        "device_id": rng.device(),
        "ip_address": rng.address(),
        "session_id": rng.uuid("session"),
        "success": rng.real("success") >= FAILURE_RATE,
    }
    return spark.range(num_rows).withColumns(fields).drop("id")


@dataclass(frozen=True)
class _RandomColumns:
    """Builds deterministic pseudorandom columns over ``spark.range``. Each name yields an independent column."""

    seed: int
    record: str

    def real(self, name: str, low: float = 0, high: float = 1) -> Column:
        return low + uniform_hash(self._salt(name), "id") * (high - low)

    def integer(self, name: str, low: int, high: int) -> Column:
        return low + F.pmod(F.xxhash64(self._salt(name), "id"), F.lit(high - low + 1))

    def choice(self, name: str, values: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def uuid(self, name: str) -> Column:
        digest = F.md5(F.concat(self._salt(name), F.col("id").cast("string")))
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
        )

    def time_before(self, now: datetime) -> Column:
        return timestamp_literal(now) - interval_literal(_SECOND) * self.integer(
            "age", 0, MAX_AGE // _SECOND
        )

    def device(self) -> Column:
        return F.format_string("DEV-%d", self.integer("device", *DEVICE_ID_RANGE))

    def address(self) -> Column:
        return F.format_string(
            "%d.%d.%d.%d",
            *(self.integer(f"octet {n}", *IP_OCTET_RANGE) for n in range(4)),
        )

    def _salt(self, name: str) -> Column:
        return F.lit(f"{self.seed}/{self.record}/{name}/")
