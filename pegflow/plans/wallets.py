"""Wallet behaviour reports: counterparty analysis and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pegflow.config import Lookback
from pegflow.defaults import WINDOW
from pegflow.operators import counterparties, surveillance
from pegflow.operators.accounts import current_labels
from pegflow.plans.ledger import Ledger


def label_flow_matrix(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Aggregate daily flows between exchanges, bridges, treasuries, protocols and other wallets."""
    ledger = Ledger(spark, source, window)
    return counterparties.label_flow_matrix(
        ledger.tracked, current_labels(ledger.labels)
    )


def top_counterparties(
    spark: SparkSession, source: str, window: Lookback = WINDOW, k: int = 3
) -> DataFrame:
    """Return each wallet's top ``k`` counterparties and their share of its volume."""
    return counterparties.top_counterparties(Ledger(spark, source, window).payments, k)


def unusual_wallet_days(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Find recent days on which a wallet's net flow was an outlier relative to its own history."""
    return surveillance.unusual_wallet_days(Ledger(spark, source).tracked, window.start)


def pass_through_transfers(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Find payments that a wallet forwarded almost in full within a day."""
    return surveillance.pass_through_transfers(Ledger(spark, source, window).payments)
