"""Row-level views of the ledger. Staged tables are also registered as temporary views for use in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pegflow.config import Lookback
from pegflow.defaults import WINDOW
from pegflow.operators import fees
from pegflow.operators.staging import to_published_transfers
from pegflow.plans.ledger import Ledger


def publish_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def stage_blocks(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Register recent blocks, with their date and base fee, as ``staged_blocks``."""
    return publish_view(Ledger(spark, source, window).blocks, "staged_blocks")


def stage_transactions(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Register recent transactions, with lowercase addresses and exact values, as ``staged_transactions``."""
    return publish_view(
        Ledger(spark, source, window).transactions, "staged_transactions"
    )


def stage_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Register all receipts, with exact gas usage and price, as ``staged_receipts``."""
    return publish_view(Ledger(spark, source).receipts, "staged_receipts")


def stage_token_transfers(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Register recent transfers of all tokens, with exact raw quantities, as ``staged_token_transfers``."""
    return publish_view(
        to_published_transfers(Ledger(spark, source, window).transfers),
        "staged_token_transfers",
    )


def stage_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Register all account records, with lowercase addresses, as ``staged_accounts``."""
    return publish_view(
        Ledger(spark, source).accounts.select("address", "is_contract"),
        "staged_accounts",
    )


def tracked_transfers(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Return recent transfers of monitored assets with exact token amounts."""
    return Ledger(spark, source, window).tracked.drop("block_number")


def transaction_fees(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Return recent transactions with their status, gas and exact fee."""
    ledger = Ledger(spark, source, window)
    return fees.transaction_fees(ledger.transactions, ledger.receipts)
