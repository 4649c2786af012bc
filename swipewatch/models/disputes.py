"""Fraud probability model for dispute cases, trained on resolved cases."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.models.habits import ANOMALY_SCORE_COLUMNS, BehaviourProfiles
from swipewatch.operators.joins import lookup
from swipewatch.session import materialize
from swipewatch.storage.warehouse import WriteTransaction, Snapshot

MODEL_TABLE = "dispute_model"
INCOMING_TYPES = ("DEPOSIT", "REFUND")
BURST_SECONDS = 1200
DEFAULT_SCORE = 0.5


def build_case_features(
    cases: DataFrame, observations: DataFrame, profiles: BehaviourProfiles
) -> DataFrame:
    """Materialize one row per case, with its transaction's features in ``evidence``.

    The features do not use the label.
    """
    disputed_ids = cases.select("transaction_id").distinct()
    disputed_df = profiles.with_surprises(
        observations.join(disputed_ids, "transaction_id")
    )
    joined_df = lookup(cases.drop("card_num"), disputed_df, "transaction_id", "left")
    feature_cols = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in _feature_columns()
    ]
    features_df = joined_df.select(
        "case_id", "opened_at", "is_fraud", F.array(feature_cols).alias("evidence")
    )
    return materialize(features_df, "evidence")


def _feature_columns() -> list[Column]:
    return [
        *map(F.col, ANOMALY_SCORE_COLUMNS),
        F.col("amount_surprise") * F.col("pace_surprise"),
        F.col("pause") < BURST_SECONDS,
        F.col("rejected"),
        F.col("oper_type").isin(*INCOMING_TYPES),
        F.log1p("n_timed"),
        F.isnull("rejected"),
    ]


def _with_feature_vector(cases: DataFrame) -> DataFrame:
    return cases.withColumn("features", array_to_vector(F.col("evidence")))


def _filter_labelled_cases(cases: DataFrame) -> DataFrame:
    return cases.filter(F.col("is_fraud").isin(0, 1))


def _has_both_classes(cases: DataFrame) -> bool:
    return tuple(
        _filter_labelled_cases(cases).agg(F.min("is_fraud"), F.max("is_fraud")).first()
    ) == (0, 1)


def train(txn: WriteTransaction, cases: DataFrame) -> None:
    """Fit and save a logistic regression. If either class is missing, unset the current model."""
    model_dir = None
    if _has_both_classes(cases):
        estimator = LogisticRegression(labelCol="is_fraud", regParam=0.005, tol=1e-4)
        model_dir = f"models/{MODEL_TABLE}/{uuid.uuid4().hex}"
        estimator.fit(_with_feature_vector(_filter_labelled_cases(cases))).save(
            f"{txn.root}/{model_dir}"
        )
    txn.set_mark(MODEL_TABLE, model_dir)


def score(snapshot: Snapshot, cases: DataFrame) -> DataFrame:
    """Return ``case_id``, ``is_fraud`` and the saved model's fraud probability as ``score``."""
    model_dir = snapshot.mark(MODEL_TABLE)
    if model_dir is None:
        return cases.select("case_id", "is_fraud", F.lit(DEFAULT_SCORE).alias("score"))
    predictions = LogisticRegressionModel.load(
        f"{snapshot.root}/{model_dir}"
    ).transform(_with_feature_vector(cases))
    fraud_probability = vector_to_array(F.col("probability"))[1]
    return predictions.select("case_id", "is_fraud", fraud_probability.alias("score"))


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the confirmed and cleared case counts and the ROC AUC."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="is_fraud"
    )
    auc = (
        evaluator.evaluate(_filter_labelled_cases(scores))
        if _has_both_classes(scores)
        else None
    )
    return scores.agg(
        F.count_if(F.col("is_fraud") == 1).alias("n_confirmed"),
        F.count_if(F.col("is_fraud") == 0).alias("n_cleared"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
