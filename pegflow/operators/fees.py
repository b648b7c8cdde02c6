"""Join transactions to their receipts and compute gas fees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, explode, size

from pegflow.functions.amounts import fee_wei, total, wei_to_eth
from pegflow.operators.reshape import filter_to_range_of
from pegflow.operators.skew import skew_aware_join
from pegflow.sources.schemas import TRANSACTION_KEY


def filter_receipts_by_block_range(
    receipts: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Filter receipts to the block range of ``reference_df``.

    Receipts have no timestamp to filter on; this avoids shuffling the full receipt history for a one-month report.
    """
    return filter_to_range_of(receipts, reference_df, "block_number")


def join_transactions_with_receipts(
    transactions: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Left join transactions to receipts on block number and hash. Duplicate keys on either side cause fan-out."""
    return skew_aware_join(
        transactions,
        filter_receipts_by_block_range(receipts, transactions),
        TRANSACTION_KEY,
        "left",
    )


def transaction_fees(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one row per transaction and matching receipt, with null status and fee if no receipt matches."""
    transaction_senders = transactions.select(
        *TRANSACTION_KEY, "block_date", "from_address"
    )
    return join_transactions_with_receipts(transaction_senders, receipts).select(
        "transaction_hash",
        "block_number",
        "block_date",
        "from_address",
        "tx_status",
        "gas_used",
        "effective_gas_price_wei",
        wei_to_eth(fee_wei()).alias("fee_eth"),
    )


def stablecoin_gas_cost(transfers: DataFrame, receipts: DataFrame) -> DataFrame:
    """Aggregate gas fees per day and symbol, both gross and allocated evenly across each transaction's symbols.

    If a transaction has multiple receipts, only the largest fee is counted.
    """
    transactions = transfers.groupBy("block_date", *TRANSACTION_KEY).agg(
        collect_set("asset_symbol").alias("symbols")
    )
    fees = (
        filter_receipts_by_block_range(receipts, transfers)
        .groupBy(*TRANSACTION_KEY)
        .agg(F.max(fee_wei()).alias("fee"))
    )
    return (
        transactions.join(fees, TRANSACTION_KEY, "left")
        .withColumn("asset_symbol", explode("symbols"))
        .groupBy("block_date", "asset_symbol")
        .agg(
            count("*").alias("transaction_count"),
            count_if(col("fee").isNull()).alias("unpriced_count"),
            wei_to_eth(total("fee")).alias("gross_fee_eth"),
            (total(col("fee").cast("double") / size("symbols")) / 1e18).alias(
                "allocated_fee_eth"
            ),
        )
    )
