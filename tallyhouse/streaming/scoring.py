"""Streaming fraud scoring for incoming transactions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from tallyhouse.operators.keyed import latest_per_key, filter_by_batch_keys
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.models.fraud_score import (
    SCORED_FIELDS,
    FraudModel,
    with_fraud_labels,
)
from tallyhouse.plans.models.habits import (
    KNOWN_DEVICES_SCHEMA,
    USER_BASELINES_SCHEMA,
    UserBaselines,
    amount_deviation,
    compute_baselines,
    with_device_age,
    with_user_features,
)
from tallyhouse.registry import query
from tallyhouse.schemas import AMOUNT, INTEGER, TEXT, TIME, TRANSACTION, columns
from tallyhouse.scratch import materialize
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import read_tables
from tallyhouse.streaming.runner import replay, start_stream

SCORES_SCHEMA = columns(
    transaction_id=TEXT,
    user_id=INTEGER,
    arrival_seq=INTEGER,
    transaction_time=TIME,
    amount=AMOUNT,
    usual_log_amount=DoubleType(),
    log_amount_spread=DoubleType(),
    amount_deviation=DoubleType(),
    km_from_usual=DoubleType(),
    seconds_since_last=DoubleType(),
    device_age_seconds=DoubleType(),
    fraud_score=DoubleType(),
    latest_seq=INTEGER,
    latest_amount=AMOUNT,
    latest_score=DoubleType(),
    batch_id=INTEGER,
)

_KEY = [TRANSACTION.key]
_FIRST_VERSION_COLUMNS = [
    name for name in SCORES_SCHEMA.names if not name.startswith("latest_")
]
_CORRECTION_COLUMNS = ["arrival_seq", "transaction_type", "status", "amount"]


class FraudScoring:
    """Maintains ``fraud_scores``: the score and features of each new transaction.

    ``fraud_score`` is computed from a transaction's first complete version, using the user's point-in-time baselines
    from ``history`` and all earlier arrivals. ``latest_score`` uses the type, status and amount of the latest version
    with those same baselines. Corrections are not new spending, so they do not update the baselines. Transactions in
    ``history`` are not scored. The model is loaded from the namespace when the stream starts.
    """

    def __init__(self, namespace: Namespace, history: DataFrame):
        self._namespace = namespace
        self.table = KeyedTable(
            namespace, "fraud_scores", SCORES_SCHEMA, _KEY, bucketed=True
        )
        self._history = KeyedTable(
            namespace,
            "unscored_history",
            columns(transaction_id=TEXT),
            _KEY,
            bucketed=True,
        )
        self._users = KeyedTable(
            namespace, "user_habits", USER_BASELINES_SCHEMA, ["user_id"]
        )
        self._devices = KeyedTable(
            namespace, "known_devices", KNOWN_DEVICES_SCHEMA, ["user_id", "device_id"]
        )
        baselines = compute_baselines(history)
        run_in_parallel(
            namespace.spark,
            lambda: self._history.seed(history),
            lambda: self._users.seed(baselines.users),
            lambda: self._devices.seed(baselines.devices),
        )

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query on the transaction feed."""
        score_batch = partial(self._score, FraudModel.load(self._namespace).score())
        complete_records = feed.filter(TRANSACTION.is_complete()).select(
            *SCORED_FIELDS, "arrival_seq"
        )
        return start_stream(
            self._namespace,
            "fraud_scores",
            complete_records,
            score_batch,
            every,
            stateful=False,
        )

    def _score(self, score_expr: Column, batch: DataFrame, batch_id: int) -> None:
        first_versions = latest_per_key(
            batch.withColumn("earliness", -F.col("arrival_seq")), _KEY, ["earliness"]
        )
        # Ignore scores from a failed attempt at this batch, so a retry still adds its transactions to the baselines.
        scored_keys = (
            self.table.read().filter(F.col("batch_id") < batch_id).select(*_KEY)
        )
        # Join on the raw batch keys: grouped keys with more partitions than the history has buckets would shuffle it.
        existing_keys = (
            self._history.read()
            .union(scored_keys)
            .join(batch.select(*_KEY), _KEY, "left_semi")
        )
        new_records = materialize(
            first_versions.drop("earliness").join(existing_keys, _KEY, "left_anti")
        )

        spark = self._namespace.spark
        lookups = (
            filter_by_batch_keys(table.read(), new_records, table.key)
            for table in (self._users, self._devices)
        )
        prior_baselines = UserBaselines(
            *run_in_parallel(spark, *(partial(materialize, df) for df in lookups))
        )
        baselines = compute_baselines(new_records, "arrival_seq", prior_baselines)
        features = with_device_age(
            with_user_features(new_records, ["arrival_seq"], prior_baselines),
            baselines.devices,
        )
        first_scores = features.withColumns(
            {"fraud_score": score_expr, "batch_id": F.lit(batch_id)}
        ).select(*_FIRST_VERSION_COLUMNS)
        current_scores = filter_by_batch_keys(
            self.table.read(), batch, _KEY
        ).unionByName(first_scores, allowMissingColumns=True)
        updated_scores = _with_latest_scores(current_scores, batch, score_expr)

        # Commit scores first: a retry that recomputes them must see the baselines from before this batch.
        updates = {
            self.table: updated_scores,
            self._users: baselines.users,
            self._devices: baselines.devices,
        }
        prepare_tasks = (
            partial(table.prepare, df, batch_id=batch_id)
            for table, df in updates.items()
        )
        for table, change in zip(updates, run_in_parallel(spark, *prepare_tasks)):
            table.commit(change)


def _with_latest_scores(
    scores: DataFrame, batch: DataFrame, score_expr: Column
) -> DataFrame:
    """Rescore each scored transaction from its latest version in the batch, skipping stale versions."""
    latest = latest_per_key(
        batch.select(*_KEY, *_CORRECTION_COLUMNS), _KEY, ["arrival_seq"]
    )
    versions = (
        scores.withColumn("first", F.struct(*_FIRST_VERSION_COLUMNS))
        .drop(*_CORRECTION_COLUMNS)
        .join(latest, _KEY)
    )
    newer_versions = versions.filter("latest_seq IS NULL OR arrival_seq > latest_seq")
    return newer_versions.withColumn("amount_deviation", amount_deviation()).select(
        "first.*",
        F.col("arrival_seq").alias("latest_seq"),
        F.col("amount").alias("latest_amount"),
        score_expr.alias("latest_score"),
    )


def ensure_model(namespace: Namespace, history: DataFrame, reviews: DataFrame) -> None:
    """Train a fraud model on all review labels and save it, unless the namespace already has one."""
    if not FraudModel.is_saved(namespace):
        FraudModel.train(with_fraud_labels(history, reviews)).save(namespace)


@query
def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fraud model, then score incoming transactions against incrementally updated user baselines."""
    feed, history, reviews = read_tables(
        spark, data_dir, "transaction_feed", "stored_transactions", "fraud_reviews"
    )
    namespace = Namespace.scratch(spark)
    ensure_model(namespace, history, reviews)
    scoring = FraudScoring(namespace, history)
    replay(scoring.start, feed)
    return scoring.table.read().drop("batch_id")
