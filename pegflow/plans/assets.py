"""Queries for asset adoption, overlap and trading activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pegflow.config import Lookback
from pegflow.defaults import WINDOW
from pegflow.operators import assets, engagement, fees
from pegflow.plans.ledger import Ledger


def issuer_weekly_rollup(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Roll up weekly activity by asset, by issuer and overall."""
    return assets.issuer_weekly_rollup(Ledger(spark, source, window).tracked)


def stablecoin_gas_cost(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Compute the daily gas fees paid by each asset's transactions."""
    ledger = Ledger(spark, source, window)
    return fees.stablecoin_gas_cost(ledger.tracked, ledger.receipts)


def asset_pair_overlap(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Count wallets and transactions shared by each asset pair, which summing per-asset counts would double-count."""
    return assets.asset_pair_overlap(Ledger(spark, source, window).tracked)


def cross_asset_swaps(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Aggregate daily swaps between monitored assets, with the implied exchange rate."""
    return assets.cross_asset_swaps(
        Ledger(spark, source, window).tracked, Ledger(spark, source).transactions
    )


def settled_transfer_volume(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Compute daily settled volume, excluding duplicates, issuance and intermediate hops within a transaction."""
    return assets.settled_transfer_volume(Ledger(spark, source, window).tracked)


def registry_candidates(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Profile each unmonitored token to distinguish registry candidates from spam."""
    ledger = Ledger(spark, source, window)
    return assets.registry_candidates(ledger.transfers, ledger.assets)


def rolling_active_wallets(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Compute exact counts of daily, weekly and monthly active wallets and of new wallets per asset."""
    return engagement.rolling_active_wallets(Ledger(spark, source).tracked, window)


def wallet_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention for each asset's weekly cohorts of new wallets."""
    return engagement.wallet_cohort_retention(Ledger(spark, source).tracked)
