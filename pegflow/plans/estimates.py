"""Low-cost approximate aggregations with known error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pegflow.config import Lookback
from pegflow.defaults import SYMBOL_CHOICES, WINDOW
from pegflow.operators import sketches
from pegflow.plans.ledger import Ledger
from pegflow.sources.tables import store


def approx_active_wallets(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily wallet and transaction counts per token over the full history."""
    return sketches.approx_active_wallets(Ledger(spark, source).transfers)


def approx_range_wallets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
    choices: Sequence[Sequence[str]] = SYMBOL_CHOICES,
) -> DataFrame:
    """Store daily sketches and use them to estimate the distinct wallet count for every date range."""
    daily_sketches = sketches.daily_wallet_sketches(
        Ledger(spark, source, window).tracked
    )
    return sketches.approx_range_wallets(
        store(daily_sketches, target, "daily_wallet_sketches"), window, choices
    )


def approx_transfer_size_quantiles(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Estimate the median and upper quantiles of transfer size per asset and day."""
    return sketches.approx_transfer_size_quantiles(
        Ledger(spark, source, window).tracked
    )


def approx_gas_price_quantiles(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Estimate daily gas price quantiles for monitored-asset transactions versus all others."""
    ledger = Ledger(spark, source, window)
    return sketches.approx_gas_price_quantiles(
        ledger.transactions, ledger.receipts, ledger.tracked
    )


def approx_heavy_senders(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters that send about 1% or more of an asset's transfers, without keeping a count for every wallet."""
    return sketches.approx_heavy_senders(Ledger(spark, source).tracked)
