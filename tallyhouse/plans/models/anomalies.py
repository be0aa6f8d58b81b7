"""Unsupervised anomaly detection for transactions.

Implements a histogram-based outlier score (HBOS; Goldstein and Dengel, KI 2012). Four transaction features are
each discretized into a fixed number of bins. Bin densities over the full history model normal behaviour, and a
feature's *surprisal* is the log ratio of the highest bin density to the density of its own bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import row_number, with_running_columns
from tallyhouse.plans.models.habits import with_behaviour_features
from tallyhouse.registry import query
from tallyhouse.schemas import TRANSACTION_ORDER
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table

# SQL binning expressions over the behaviour features. A null bin means the feature cannot be scored.
BINNED_FEATURES = {
    "amount": "width_bucket(amount_deviation, -4, 4, 16)",
    "time": "hour(transaction_time)",
    "place": "width_bucket(log1p(km_from_usual / 250), 0, 3, 4)",
    "device": "int(device_age_seconds < 86400)",
}


def score_anomalies(transactions: DataFrame) -> DataFrame:
    """Return each transaction's per-feature surprisal, total score, top contributing feature and 1-based rank."""
    inputs = transactions.select(
        "user_id", *TRANSACTION_ORDER, "amount", "latitude", "longitude", "device_id"
    )
    binned = materialize(
        with_behaviour_features(inputs).selectExpr(
            "transaction_id",
            "user_id",
            *(
                f"int({bin_expr}) AS {feature}"
                for feature, bin_expr in BINNED_FEATURES.items()
            ),
        )
    )
    surprisal_exprs = {
        f"{feature}_surprise": F.zeroifnull(
            F.map_from_arrays(F.lit(bins), F.lit(surprisals))[F.col(feature)]
        )
        for feature, bins, surprisals in _compute_bin_surprisal(binned).collect()
    }
    score_cols = [f"{feature}_surprise" for feature in BINNED_FEATURES]
    top_feature = F.greatest(
        *(
            F.struct(F.col(c).alias("size"), F.lit(f).alias("facet"))
            for c, f in zip(score_cols, BINNED_FEATURES)
        )
    )
    scored = (
        binned.select(
            "transaction_id",
            "user_id",
            *(surprisal_exprs.get(name, F.lit(0.0)).alias(name) for name in score_cols),
        )
        .withColumn("anomaly_score", F.expr(" + ".join(score_cols)))
        .withColumn(
            "main_factor", F.when(F.col("anomaly_score") > 0, top_feature["facet"])
        )
        .withColumn("normality", -F.col("anomaly_score"))
    )
    return with_running_columns(
        scored, [], ["normality", "transaction_id"], anomaly_rank=row_number()
    ).drop("normality")


def _compute_bin_surprisal(binned: DataFrame) -> DataFrame:
    """Return one row per feature, with arrays of its bins (a few dozen at most) and their surprisal values."""
    bin_counts = (
        binned.unpivot([], list(BINNED_FEATURES), "facet", "bin")
        .dropna()
        .groupBy("facet", "bin")
        .count()
    )
    feature_window = Window.partitionBy("facet")
    # Smooth the narrow amount bins: a sparse bin next to a dense one is much less anomalous than an isolated one.
    neighbourhood_count = F.sum("count").over(
        feature_window.orderBy("bin").rangeBetween(-1, 1)
    )
    histograms = (
        bin_counts.withColumn(
            "density",
            F.col("count")
            + F.when(F.col("facet") == "amount", neighbourhood_count).otherwise(0),
        )
        .withColumn(
            "surprise", F.log(F.max("density").over(feature_window) / F.col("density"))
        )
        .groupBy("facet")
        .agg(F.collect_list(F.struct("bin", "surprise")).alias("bins"))
    )
    return histograms.select("facet", "bins.bin", "bins.surprise")


@query
def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transactions by their combined anomaly score for amount, time, location and device."""
    return score_anomalies(read_table(spark, data_dir, "stored_transactions"))
