"""Jobs that train models, persist them and run inference with the saved models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.clock import timestamp_literal
from swipewatch.models import disputes, habits, segments
from swipewatch.sources.tables import SourceTables
from swipewatch.storage.warehouse import Warehouse

TRAINING_CUTOFF = datetime(2024, 3, 12)


def _fit_card_profiles(
    tables: SourceTables, warehouse: Warehouse
) -> tuple[DataFrame, habits.BehaviourProfiles]:
    observations = habits.build_observations(tables.transactions, tables.terminals)
    with warehouse.change() as txn:
        habits.fit_profiles(txn, observations)
    return observations, habits.BehaviourProfiles.load(warehouse.snapshot())


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute unsupervised anomaly scores from transaction amount, hour, location and velocity."""
    observations, profiles = _fit_card_profiles(
        SourceTables(spark, data_dir), Warehouse(spark, root)
    )
    return profiles.score(observations)


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    at: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on cases opened before ``at``, score the later ones and store evaluation metrics."""
    tables = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    cases = disputes.build_case_features(
        tables.disputes, *_fit_card_profiles(tables, warehouse)
    )
    is_holdout = F.col("opened_at") >= timestamp_literal(at)
    with warehouse.change() as txn:
        disputes.train(txn, cases.filter(~is_holdout))
        scores = txn.replace(
            "dispute_scores", disputes.score(txn, cases.filter(is_holdout))
        ).rows
        txn.replace("dispute_model_quality", disputes.evaluate_scores(scores))
    return scores


def card_behaviour_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster cards into five behavioural segments and return each card's assignment."""
    warehouse = Warehouse(spark, root)
    with warehouse.change() as txn:
        features = segments.build_card_features(
            SourceTables(spark, data_dir).transactions
        )
        stored_features = txn.replace("card_features", features).rows
        segments.fit_segments(txn, stored_features)
    return segments.assign_segments(warehouse.snapshot(), stored_features)
