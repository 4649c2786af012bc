"""Behavioural card segmentation, so that fraud limits can be set per segment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from swipewatch.functions.money import is_reject
from swipewatch.models.habits import is_night
from swipewatch.storage.warehouse import WriteTransaction, Snapshot

MODEL_TABLE = "card_segment_model"
FEATURES = ["log_count", "mean_log_amount", "reject_share", "night_share"]

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
MIN_STDDEV = 1e-9


def build_card_features(transactions: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per card from transactions with a date and a positive amount."""
    valid_df = transactions.dropna(subset=["card_num", "transaction_date"]).filter(
        F.col("amount") > 0
    )
    return valid_df.groupBy("card_num").agg(
        F.log(F.count("*")).alias("log_count"),
        F.avg(F.log1p("amount")).alias("mean_log_amount"),
        F.avg(is_reject().cast("int")).alias("reject_share"),
        F.avg(is_night().cast("int")).alias("night_share"),
    )


def fit_segments(
    txn: WriteTransaction, features: DataFrame, n_segments: int = 5, seed: int = 0
) -> None:
    """Fit k-means on the standardised features, and store the scaling parameters and centroids."""

    def compute_scale_factor(name: str) -> Column:
        stddev = F.stddev_pop(name)
        return F.when(stddev > MIN_STDDEV, F.try_divide(F.lit(1), stddev)).otherwise(
            0.0
        )

    scaling = features.agg(
        F.array([F.coalesce(F.avg(name), F.lit(0.0)) for name in FEATURES]).alias(
            "means"
        ),
        F.array([compute_scale_factor(name) for name in FEATURES]).alias("weights"),
    ).first()
    centroids = [[0.0] * len(FEATURES)]
    if any(scaling.weights):
        vectors_df = features.select(
            array_to_vector(F.array(_scale_features(scaling))).alias("features")
        )
        model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01).fit(vectors_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())

    model_params = {
        "means": scaling.means,
        "weights": scaling.weights,
        "centres": centroids,
    }
    single_row_df = txn.spark.range(0, 1, numPartitions=1)
    txn.replace(
        MODEL_TABLE,
        single_row_df.select([F.lit(v).alias(k) for k, v in model_params.items()]),
    )


def assign_segments(snapshot: Snapshot, features: DataFrame) -> DataFrame:
    """Add a ``segment`` column with the index of each card's nearest stored centroid."""
    model = snapshot.read(MODEL_TABLE).first()
    scaled_features = _scale_features(model)

    def squared_distance(centroid: Sequence[float]) -> Column:
        return reduce(
            add, [(x - c) ** 2 for x, c in zip(scaled_features, centroid, strict=True)]
        )

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(model.centres)
    ]
    return features.withColumn("segment", F.array_min(F.array(candidates))["segment"])


def _scale_features(scaling: Row) -> list[Column]:
    feature_params = zip(FEATURES, scaling.means, scaling.weights, strict=True)
    return [(F.col(name) - mean) * scale for name, mean, scale in feature_params]
