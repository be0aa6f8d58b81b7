"""The user dimension: current profiles and the SCD Type 2 history of tracked attributes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import is_successful
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.keyed import latest_per_key, filter_by_batch_keys
from tallyhouse.operators.ordered import (
    next_non_null,
    previous_non_null,
    row_number,
    with_running_columns,
)
from tallyhouse.registry import query
from tallyhouse.schemas import INTEGER, PROFILE, TIME, USER
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import read_tables

# changed_at and arrival_seq version each profile, so that a late-arriving older change cannot overwrite it.
USERS_SCHEMA = USER.schema(changed_at=TIME, arrival_seq=INTEGER)
TRACKED_ATTRIBUTES = ("country", "account_status", "user_type")

_CHANGE_ORDER = ("changed_at", "arrival_seq")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the profile changes with a non-null ``user_id`` and ``changed_at``."""
    return changes.filter("user_id IS NOT NULL AND changed_at IS NOT NULL")


class UserDimension(KeyedTable):
    """The ``dim_users`` table, which holds each user's current profile."""

    def __init__(self, namespace: Namespace):
        super().__init__(namespace, "dim_users", USERS_SCHEMA, [PROFILE.key])

    def adopt(self, users: DataFrame) -> None:
        """Seed a new dimension from existing profiles."""
        self.seed(users.withColumns(dict.fromkeys(_CHANGE_ORDER, F.lit(None))))

    def refresh(
        self, changes: DataFrame, activities: DataFrame, run_time: datetime
    ) -> int:
        """Upsert each user's latest change as a full row, then advance ``last_login`` to their latest login.

        Activities never create users. ``etl_updated_at`` is set to ``run_time`` only for profiles whose
        values changed. Returns the number of rows written.
        """
        changes = filter_valid_changes(changes).select(*PROFILE.names, *_CHANGE_ORDER)
        logins = activities.filter(is_successful("LOGIN")).select(
            "user_id", "activity_time"
        )
        with scratch_scope():
            events = changes.unionByName(logins, allowMissingColumns=True)
            updates = latest_per_key(
                events, self.key, _CHANGE_ORDER, F.max("activity_time").alias("login")
            )
            return self.upsert(self._updated_rows(materialize(updates), run_time))

    def _updated_rows(self, updates: DataFrame, run_time: datetime) -> DataFrame:
        versioned_columns = [*PROFILE.names, *_CHANGE_ORDER]
        stored_profiles = filter_by_batch_keys(self.read(), updates, self.key).select(
            "user_id", "etl_updated_at", F.struct(*versioned_columns).alias("old")
        )
        is_newer = F.struct(*_CHANGE_ORDER) > F.struct(
            *(f"old.{name}" for name in _CHANGE_ORDER)
        )
        profiles = (
            updates.join(stored_profiles, "user_id", "left")
            .withColumn(
                "new",
                F.when(is_newer, F.struct(*versioned_columns)).otherwise(F.col("old")),
            )
            .filter("new IS NOT NULL")
            .withColumn(
                "new",
                F.col("new").withField(
                    "last_login", F.greatest("new.last_login", "login")
                ),
            )
            .filter("new IS DISTINCT FROM old")
        )
        old, new = (
            F.struct(*(f"{side}.{name}" for name in PROFILE.names))
            for side in ("old", "new")
        )
        updated_at = F.when(old == new, F.col("etl_updated_at")).otherwise(
            timestamp_literal(run_time)
        )
        return profiles.select("new.*", updated_at.alias("etl_updated_at"))


def build_scd2_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each user's tracked attributes as contiguous SCD Type 2 validity periods; ``valid_to`` is exclusive.

    The stored profile is the first version and has a null ``valid_from``. Changes with the same timestamp are
    deduplicated by keeping the last to arrive. A change that alters no tracked attribute creates no new version.
    """
    changes = filter_valid_changes(changes).select(
        "user_id", *_CHANGE_ORDER, *TRACKED_ATTRIBUTES
    )
    deduplicated = latest_per_key(changes, ["user_id", "changed_at"], ["arrival_seq"])
    versions = users.select("user_id", *TRACKED_ATTRIBUTES).unionByName(
        deduplicated.select(
            "user_id", *TRACKED_ATTRIBUTES, F.col("changed_at").alias("valid_from")
        ),
        allowMissingColumns=True,
    )
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    with_previous = with_running_columns(
        versions, ["user_id"], ["valid_from"], before=previous_non_null(attributes)
    )
    periods = with_running_columns(
        materialize(
            with_previous.filter(~attributes.eqNullSafe(F.col("before"))).drop("before")
        ),
        ["user_id"],
        ["valid_from"],
        version_no=row_number(),
        valid_to=next_non_null(F.col("valid_from")),
    )
    return periods.select(
        "user_id",
        F.col("version_no").cast("int"),
        *TRACKED_ATTRIBUTES,
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


@query
def load_user_dimension(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Refresh the user dimension from profile changes and logins."""
    users, changes, activities = read_tables(
        spark, data_dir, "stored_users", "user_changes", "user_activities"
    )
    dimension = UserDimension(Namespace.scratch(spark))
    dimension.adopt(users)
    dimension.refresh(changes, activities, run_time)
    return dimension.read().drop(*_CHANGE_ORDER)


@query
def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each user's country, account status and user type."""
    periods = build_scd2_history(
        *read_tables(spark, data_dir, "stored_users", "user_changes")
    )
    return Namespace.scratch(spark).save("user_profile_history", periods)
