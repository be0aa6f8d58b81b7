"""User segmentation by k-means on transaction frequency, amount and type.

With random initialization and a small k, k-means often splits one true cluster and merges two others. To avoid this,
users are first grouped into a few dozen micro-clusters, which are merged (Ward's method) to give the initial centroids.
"""

from __future__ import annotations

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import is_completed
from tallyhouse.plans.models.habits import log_amount
from tallyhouse.registry import query
from tallyhouse.scratch import materialize_with_metrics
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.tables import read_table

FEATURES = (
    "log_count",
    "log_amount",
    "payment_share",
    "deposit_share",
    "international_share",
)
# A standard deviation below this threshold is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12
_CLUSTERS_PER_SEGMENT = 8
# Stop once no centroid moves by this many standard deviations. Each iteration lowers the error, so this terminates.
_CONVERGENCE_TOLERANCE = 0.01
_UNLIMITED_ITERATIONS = 2**31 - 1


def build_behaviour_features(transactions: DataFrame) -> DataFrame:
    """Compute the clustering features for each user with completed transactions."""
    type_shares = (
        F.avg((F.col("transaction_type") == txn_type).cast("double")).alias(
            f"{txn_type.lower()}_share"
        )
        for txn_type in ("PAYMENT", "DEPOSIT", "INTERNATIONAL")
    )
    return (
        transactions.filter(is_completed())
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("log_count"),
            F.avg(log_amount()).alias("log_amount"),
            *type_shares,
        )
    )


def assign_segments(users: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based ``segment`` column, clustering on features scaled to unit variance."""
    users, stddevs = materialize_with_metrics(
        users, **{name: F.stddev_pop(name) for name in FEATURES}
    )
    feature_cols = [
        F.col(name) / stddevs[name]
        for name in FEATURES
        if (stddevs[name] or 0) > _MIN_STDDEV
    ]
    if not feature_cols:
        return users.withColumn("segment", F.lit(0))
    centroids = _merge_closest_clusters(
        _fit_micro_clusters(users, feature_cols, num_segments * _CLUSTERS_PER_SEGMENT),
        num_segments,
    )
    return users.withColumn(
        "segment",
        _nearest_centroid(
            feature_cols, _refine_centroids(users, feature_cols, centroids)
        ),
    )


class _Cluster(NamedTuple):
    size: int
    centre: np.ndarray


def _fit_micro_clusters(
    users: DataFrame, feature_cols: list[Column], num_clusters: int
) -> list[_Cluster]:
    vectors_df = users.select(array_to_vector(F.array(*feature_cols)).alias("features"))
    model = KMeans(
        k=num_clusters,
        maxIter=_UNLIMITED_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        seed=0,
    ).fit(vectors_df)
    return [
        _Cluster(size, centroid)
        for size, centroid in zip(model.summary.clusterSizes, model.clusterCenters())
        if size
    ]


def _merge_closest_clusters(clusters: list[_Cluster], num_clusters: int) -> np.ndarray:
    """Return up to ``num_clusters`` centroids by repeatedly merging the pair that adds the least squared error."""

    def ward_merge_cost(pair: tuple[_Cluster, _Cluster]) -> float:
        a, b = pair
        return a.size * b.size / (a.size + b.size) * math.dist(a.centre, b.centre) ** 2

    while len(clusters) > num_clusters:
        a, b = min(combinations(clusters, 2), key=ward_merge_cost)
        merged = _Cluster(
            a.size + b.size,
            np.average([a.centre, b.centre], axis=0, weights=[a.size, b.size]),
        )
        clusters = [
            cluster for cluster in clusters if cluster is not a and cluster is not b
        ] + [merged]
    return np.array([cluster.centre for cluster in clusters])


def _refine_centroids(
    users: DataFrame, feature_cols: list[Column], centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until convergence. Spark ML's KMeans does not accept initial centroids."""
    while True:
        means = dict(
            users.groupBy(_nearest_centroid(feature_cols, centroids))
            .agg(F.array(*map(F.avg, feature_cols)))
            .collect()
        )
        previous, centroids = centroids, np.array(
            [means.get(index, centroid) for index, centroid in enumerate(centroids)]
        )
        if np.abs(centroids - previous).max() < _CONVERGENCE_TOLERANCE:
            return centroids


def _nearest_centroid(feature_cols: list[Column], centroids: np.ndarray) -> Column:
    candidates = [
        F.struct(
            sum((x - c) ** 2 for x, c in zip(feature_cols, centroid)).alias("distance"),
            F.lit(index).alias("number"),
        )
        for index, centroid in enumerate(centroids.tolist())
    ]
    return F.array_min(F.array(*candidates))["number"]


def describe_segments(users: DataFrame) -> DataFrame:
    """Return the user count and mean feature values for each segment."""
    return users.groupBy("segment").agg(
        F.count("*").alias("users"), *(F.avg(name).alias(name) for name in FEATURES)
    )


@query
def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by transaction frequency, amount and type."""
    users = assign_segments(
        build_behaviour_features(read_table(spark, data_dir, "stored_transactions"))
    )
    Namespace.scratch(spark).save("user_segments", describe_segments(users))
    return users
