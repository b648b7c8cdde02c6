"""Model training and inference. Each job saves its artifacts and evaluation metrics in a folder under ``target``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pegflow.config import Lookback
from pegflow.defaults import FORECAST_TRAINED_THROUGH, WINDOW
from pegflow.models import anomalies, classifiers, forecast, segments
from pegflow.models.storage import ModelStore
from pegflow.plans.ledger import Ledger
from pegflow.sources.scratch import MaterializedFrame, resolve_target
from pegflow.sources.tables import store


def _get_model_store(spark: SparkSession, target: str | None, name: str) -> ModelStore:
    return ModelStore(spark, f"{resolve_target(spark, target, 'models')}/{name}")


def wallet_label_classifier(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a classifier on wallet behaviour and analyst labels, then predict a label for every wallet."""
    ledger = Ledger(spark, source)
    model_store = _get_model_store(spark, target, "label_model")
    return classifiers.predict_labels(
        ledger.tracked, ledger.accounts, ledger.labels, model_store
    )


def contract_flag_prediction(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each wallet's probability of being a contract from its behaviour, even if its flag is unknown."""
    ledger = Ledger(spark, source)
    model_store = _get_model_store(spark, target, "contract_model")
    return classifiers.predict_contracts(ledger.tracked, ledger.accounts, model_store)


def wallet_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
) -> DataFrame:
    """Cluster wallets into six segments by activity and size."""
    ledger = Ledger(spark, source, window)
    segmented_wallets = segments.segment_wallets(
        ledger.tracked, short_span=ledger.short_span
    )
    store(
        segments.summarize_segments(segmented_wallets),
        target,
        "wallet_segment_profiles",
    )
    return segmented_wallets.drop(*segments.SCALED_FEATURE_COLUMNS)


def wallet_anomaly_triage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
) -> DataFrame:
    """Rank all wallets for review by deviation from their peer group baseline, with reasons."""
    ledger = Ledger(spark, source, window)
    wallets = MaterializedFrame(
        anomalies.assign_peer_groups(ledger.tracked, ledger.accounts)
    )
    ranked_wallets = anomalies.rank_anomalies(
        wallets.rows,
        store(anomalies.compute_peer_baselines(wallets.rows), target, "wallet_norms"),
    )
    wallets.discard()
    return ranked_wallets


def transfer_count_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trained_through: date = FORECAST_TRAINED_THROUGH,
) -> DataFrame:
    """Forecast each asset's daily transfer count a week ahead, and report the error against a flat baseline."""
    target = resolve_target(spark, target, "models")
    predictions = forecast.forecast_transfer_counts(
        Ledger(spark, source).tracked, trained_through
    )
    stored_predictions = store(predictions, target, "transfer_count_forecast")
    _get_model_store(spark, target, "forecast_model").publish(
        forecast.compute_forecast_errors(stored_predictions)
    )
    return stored_predictions
