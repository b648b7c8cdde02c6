"""Balance and supply reports. These scan the full history because a balance depends on every transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pegflow.defaults import HOLDER_SYMBOL
from pegflow.operators import holdings
from pegflow.operators.accounts import current_labels
from pegflow.plans.ledger import Ledger
from pegflow.sources.tables import store


def holder_balances(spark: SparkSession, source: str) -> DataFrame:
    """Compute the balance per account and monitored asset."""
    return holdings.holder_balances(Ledger(spark, source).tracked)


def top_holders(
    spark: SparkSession, source: str, symbol: str = HOLDER_SYMBOL, k: int = 20
) -> DataFrame:
    """Return the top ``k`` holders of an asset."""
    return holdings.top_holders(Ledger(spark, source).tracked, symbol, k)


def holder_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute holder concentration metrics per asset."""
    return holdings.holder_concentration(holder_balances(spark, source))


def circulating_supply(spark: SparkSession, source: str) -> DataFrame:
    """Compute each asset's supply and turnover for every calendar day."""
    return holdings.circulating_supply(Ledger(spark, source).tracked)


def category_reserves(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily holdings per asset and wallet category, such as exchange, bridge or treasury."""
    ledger = Ledger(spark, source)
    return holdings.category_reserves(ledger.tracked, current_labels(ledger.labels))


def supply_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each asset's issuance with its wallet balances and report discrepancies caused by dirty rows."""
    return holdings.supply_reconciliation(Ledger(spark, source).tracked)


def wallet_daily_balances(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store each wallet's balance history for point-in-time lookups."""
    return store(
        holdings.wallet_daily_balances(Ledger(spark, source).tracked),
        target,
        "wallet_daily_balances",
    )


def holding_age_bands(spark: SparkSession, source: str) -> DataFrame:
    """Break down each asset's daily holdings by age to distinguish active from dormant supply."""
    return holdings.holding_age_bands(Ledger(spark, source).tracked)
