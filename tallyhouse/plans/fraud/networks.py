"""Link analysis of accounts that share devices and merchants.

The graph is bipartite: users link to devices or merchants, never to each other. A device shared by a million users
produces a million edges instead of one per pair of users, so high-degree nodes do not need to be excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.graph import (
    connected_components,
    find_nearest_sources,
    personalized_pagerank,
)
from tallyhouse.operators.joins import join_summary
from tallyhouse.registry import query
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_tables


def confirmed_fraud_users(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the distinct users with at least one transaction confirmed as fraud."""
    return (
        transactions.join(reviews.filter("is_fraud"), "transaction_id", "left_semi")
        .select("user_id")
        .distinct()
    )


def cluster_users_by_shared_devices(user_devices: DataFrame) -> DataFrame:
    """Assign each user in the ``user_id, device_id`` rows to a connected component of the shared-device graph."""
    user_devices = materialize(
        user_devices.filter("user_id IS NOT NULL")
        .select("user_id", "device_id")
        .distinct()
    )
    # Represent each device by its smallest user ID and link its other users to that one. Most devices have one user.
    devices = (
        user_devices.filter("device_id <> ''")
        .groupBy("device_id")
        .agg(F.min("user_id").alias("owner"), F.count("*").alias("users"))
    )
    edges = join_summary(
        user_devices, devices.filter("users > 1"), ["device_id"]
    ).selectExpr("user_id AS a", "owner AS b")
    components = connected_components(edges).selectExpr(
        "node AS user_id", "0 AS devices", "component"
    )

    all_users = components.union(user_devices.selectExpr("user_id", "0", "NULL")).union(
        devices.selectExpr("owner", "1", "NULL")
    )
    members = materialize(
        all_users.groupBy("user_id").agg(
            F.sum("devices").alias("devices"),
            F.coalesce(F.max("component"), "user_id").alias("component"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_users"),
        F.sum("devices").alias("group_devices"),
    )
    return join_summary(members, groups, ["component"]).drop("component", "devices")


def compute_hops_from_fraud(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each user's shared-device hop count to the nearest user with confirmed fraud, or null if unreachable."""
    links = (
        transactions.filter("device_id <> ''")
        .selectExpr("user_id AS node", "device_id AS hub")
        .distinct()
    )
    distances = find_nearest_sources(
        links, confirmed_fraud_users(transactions, reviews).toDF("node")
    )
    users = transactions.select("user_id").distinct()
    return users.join(
        distances.toDF("user_id", "hops", "source_user_id"), "user_id", "left"
    )


def propagate_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Compute each linked user's ``risk`` with personalized PageRank, seeded from users with confirmed fraud."""
    hubs = F.expr(
        "array('device ' || nullif(device_id, ''), 'merchant ' || nullif(merchant_id, ''))"
    )
    links = (
        transactions.select(
            F.col("user_id").alias("node"), F.explode(hubs).alias("hub")
        )
        .dropna()
        .distinct()
    )
    sources = confirmed_fraud_users(transactions, reviews).toDF("node")
    return personalized_pagerank(links, sources, damping, iterations).selectExpr(
        "node AS user_id", "is_source", "degree AS links", "score AS risk"
    )


@query
def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected directly or transitively through shared devices."""
    transactions, activities = read_tables(
        spark, data_dir, "stored_transactions", "user_activities"
    )
    return cluster_users_by_shared_devices(
        transactions.unionByName(activities, allowMissingColumns=True)
    )


@query
def hops_from_confirmed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each user to the nearest account with confirmed fraud."""
    return compute_hops_from_fraud(
        *read_tables(spark, data_dir, "stored_transactions", "fraud_reviews")
    )


@query
def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by proximity to confirmed fraud, propagating risk through shared devices and merchants."""
    return propagate_risk(
        *read_tables(spark, data_dir, "stored_transactions", "fraud_reviews")
    )
