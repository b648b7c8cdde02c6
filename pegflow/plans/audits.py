"""Data quality checks and source audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pegflow.config import Lookback
from pegflow.defaults import WINDOW
from pegflow.operators import audits, quality
from pegflow.plans.ledger import Ledger
from pegflow.sources.schemas import REGISTRY_TABLE


def quality_report(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Run not-null and uniqueness checks on the registry, staged sources and marts."""
    ledger = Ledger(spark, source, window)
    return quality.quality_report(
        {
            REGISTRY_TABLE: ledger.registry,
            **ledger.staged_views(),
            **ledger.marts.by_name(),
        }
    )


def source_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report daily mismatches between blocks, transactions, receipts and transfers."""
    ledger = Ledger(spark, source)
    return audits.source_integrity_audit(
        ledger.blocks, ledger.transactions, ledger.receipts, ledger.transfers
    )


def late_arrival_report(spark: SparkSession, source: str) -> DataFrame:
    """Report ingestion lag for transactions and transfers, showing when daily metrics become final."""
    ledger = Ledger(spark, source)
    return audits.late_arrival_report(
        {name: ledger.raw(name) for name in ("chain_transactions", "token_transfers")}
    )
