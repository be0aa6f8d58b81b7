"""The records that flow through the warehouse, with the constraints it enforces on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(19, 4)
TOTAL = DecimalType(29, 4)
DEGREES = DecimalType(9, 6)


@dataclass(frozen=True)
class Field:
    """One field of a record. ``max_length`` counts code points."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    unique: bool = False


@dataclass(frozen=True)
class RecordSchema:
    """A flat record whose first field is its key."""

    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def schema(self, **extra: DataType) -> StructType:
        """The record's columns, followed by any ``extra`` ones."""
        return columns(**{field.name: field.type for field in self.fields}, **extra)

    def backfill(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a null column for each optional field that they lack."""
        present = set(rows.columns)
        absent = [
            field
            for field in self.fields
            if not field.required and field.name not in present
        ]
        return rows.withColumns(
            {field.name: F.lit(None).cast(field.type) for field in absent}
        )

    def is_complete(self) -> Column:
        """True where no required field is null."""
        return F.expr(
            " AND ".join(
                f"{field.name} IS NOT NULL" for field in self.fields if field.required
            )
        )

    def is_storable(self) -> Column:
        """True where the record is complete and no text exceeds its limit."""
        limits = [
            f"coalesce(length({f.name}), 0) <= {f.max_length}"
            for f in self.fields
            if f.max_length
        ]
        return self.is_complete() & F.expr(" AND ".join(limits) or "true")


def columns(**types: DataType) -> StructType:
    """A schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


TRANSACTION = RecordSchema(
    (
        Field("transaction_id", TEXT, required=True, max_length=255),
        Field("user_id", INTEGER, required=True),
        Field("transaction_type", TEXT, required=True, max_length=50),
        Field("amount", AMOUNT, required=True),
        Field("currency", TEXT, required=True, max_length=3),
        Field("status", TEXT, required=True, max_length=20),
        Field("transaction_time", TIME, required=True),
        Field("merchant_id", TEXT, max_length=255),
        Field("category", TEXT, max_length=100),
        Field("latitude", DEGREES),
        Field("longitude", DEGREES),
        Field("device_id", TEXT, max_length=255),
        Field("ip_address", TEXT, max_length=45),
    )
)

# A transaction as the warehouse keeps it: with the verdict of the flag rule and the time it was loaded.
FACT = RecordSchema(
    (*TRANSACTION.fields, Field("is_flagged", BOOLEAN), Field("etl_updated_at", TIME))
)

# The order in which transactions happened. Times can tie, so the id settles it.
TRANSACTION_ORDER = ("transaction_time", "transaction_id")

ACTIVITY = RecordSchema(
    (
        Field("activity_id", TEXT, required=True, max_length=255),
        Field("user_id", INTEGER, required=True),
        Field("activity_type", TEXT, required=True, max_length=50),
        Field("platform", TEXT, max_length=50),
        Field("activity_time", TIME, required=True),
        Field("device_id", TEXT, max_length=255),
        Field("ip_address", TEXT, max_length=45),
        Field("session_id", TEXT, max_length=255),
        Field("success", BOOLEAN),
    )
)

PROFILE = RecordSchema(
    (
        Field("user_id", INTEGER, required=True),
        Field("username", TEXT, max_length=255),
        Field("email", TEXT, max_length=255),
        Field("country", TEXT, max_length=100),
        Field("account_status", TEXT, max_length=50),
        Field("registration_date", TIME),
        Field("last_login", TIME),
        Field("user_type", TEXT, max_length=50),
    )
)

USER = RecordSchema((*PROFILE.fields, Field("etl_updated_at", TIME)))

# A row of the time dimension.
TIME_DIMENSION = RecordSchema(
    (
        Field("time_id", INTEGER, required=True),
        Field("event_time", TIME, required=True, unique=True),
        Field("hour", IntegerType()),
        Field("day", IntegerType()),
        Field("month", IntegerType()),
        Field("year", IntegerType()),
        Field("day_of_week", IntegerType()),
        Field("week_of_year", IntegerType()),
        Field("is_weekend", BOOLEAN),
        Field("quarter", IntegerType()),
    )
)

# A message on a topic. Delivery is at least once: messages with the same arrival_seq are copies.
MESSAGE_SCHEMA = columns(arrival_seq=INTEGER, received_at=TIME, payload=TEXT)

# The labels that senders are meant to use. The warehouse stores any other label as it comes.
TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT", "INTERNATIONAL")
CURRENCIES = ("USD", "EUR", "GBP", "JPY", "CAD")
STATUSES = ("COMPLETED", "PENDING", "FAILED", "REVERSED")
CATEGORIES = ("FOOD", "SHOPPING", "ENTERTAINMENT", "TRAVEL", "UTILITIES", "OTHER")
ACTIVITY_TYPES = (
    "LOGIN",
    "LOGOUT",
    "VIEW_TRANSACTION",
    "UPDATE_PROFILE",
    "CHANGE_PASSWORD",
    "ADD_CARD",
)
PLATFORMS = ("WEB", "ANDROID", "IOS", "API")
