"""The four marts: network activity, asset flows, network share and wallet activity.

Marts keep unknown metrics as null; only reports coalesce them to 0. Inputs are aggregated before joins so that
hot wallets and large numbers of duplicate rows do not skew a single task. Hashes and addresses account for most
of the shuffle volume, so they are packed before shuffling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from pegflow.functions.addresses import is_burn, is_mint
from pegflow.functions.amounts import (
    WEI_PER_GWEI,
    exact_difference,
    fee_wei,
    safe_ratio,
    total,
    wei_to_eth,
)
from pegflow.functions.dates import count_distinct_days
from pegflow.functions.packing import pack_columns, unpack_columns
from pegflow.operators.accounts import attach_contract_flag
from pegflow.operators.skew import may_be_hot_key, profile_skew, with_row_weights
from pegflow.operators.transfers import explode_wallet_legs
from pegflow.sources.schemas import (
    FLOWS_MART,
    FLOWS_KEY,
    MART_SCHEMAS,
    NETWORK_MART,
    SHARE_MART,
    TRANSACTION_KEY,
    WALLETS_MART,
    WALLETS_KEY,
)


@dataclass(frozen=True)
class Marts:
    """The four marts, whether stored, read from CSV files or not yet computed."""

    network: DataFrame
    flows: DataFrame
    share: DataFrame
    wallets: DataFrame

    @classmethod
    def load(cls, read_table: Callable[[str], DataFrame]) -> Marts:
        """Load each mart by its table name."""
        return cls(
            read_table(NETWORK_MART),
            read_table(FLOWS_MART),
            read_table(SHARE_MART),
            read_table(WALLETS_MART),
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            NETWORK_MART: self.network,
            FLOWS_MART: self.flows,
            SHARE_MART: self.share,
            WALLETS_MART: self.wallets,
        }


def daily_transaction_stats(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute daily transaction count, success count, gas and fees over transactions left-joined to receipts.

    Duplicates on either side multiply the totals, as in a many-to-many join. Row counts are multiplied instead
    of materializing each pair, so the join never fans out, however often a row was redelivered.
    """
    block_profile = profile_skew("block_number", transactions)
    transactions = pack_columns(transactions, "transaction_hash")
    receipts = pack_columns(receipts, "transaction_hash")
    receipt_totals = (
        receipts.filter(
            col("block_number").between(block_profile.lowest, block_profile.highest)
        )
        .groupBy(*TRANSACTION_KEY)
        .agg(
            count("*").alias("receipts"),
            count_if(col("tx_status") == 1).alias("successes"),
            F.sum("gas_used").alias("gas"),
            F.sum(fee_wei()).alias("fee"),
        )
    )
    row_weight = col("copies")
    return (
        with_row_weights(
            transactions.select("block_date", *TRANSACTION_KEY),
            collapse=block_profile.flooded,
        )
        .join(receipt_totals, TRANSACTION_KEY, "left")
        .groupBy("block_date")
        .agg(
            F.sum(row_weight * coalesce("receipts", lit(1))).alias("transaction_count"),
            total(row_weight * col("successes")).alias("successful_transaction_count"),
            F.sum(row_weight * col("gas")).alias("total_gas_used"),
            wei_to_eth(F.sum(row_weight * col("fee"))).alias("total_gas_paid_eth"),
        )
    )


def daily_address_stats(transactions: DataFrame) -> DataFrame:
    """Count distinct senders and receivers per day. Computed separately to keep addresses out of the receipt join."""
    return (
        pack_columns(transactions, "from_address", "to_address")
        .groupBy("block_date")
        .agg(
            count_distinct("from_address").alias("active_senders"),
            count_distinct("to_address").alias("active_receivers"),
        )
    )


def daily_block_stats(blocks: DataFrame) -> DataFrame:
    mean_fee = safe_ratio(F.sum("base_fee_per_gas_wei"), count("base_fee_per_gas_wei"))
    return blocks.groupBy("block_date").agg(
        count("*").alias("block_count"),
        (mean_fee / WEI_PER_GWEI).alias("avg_base_fee_gwei"),
    )


def daily_network_activity(
    transactions: DataFrame, receipts: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Build the network mart, with one row per day that has transactions."""
    return (
        daily_transaction_stats(transactions, receipts)
        .join(daily_address_stats(transactions), "block_date", "left")
        .join(daily_block_stats(blocks), "block_date", "left")
        .select(*MART_SCHEMAS[NETWORK_MART].names)
    )


def count_active_wallets(
    transfers: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the exact distinct wallet count grouped by ``keys``. Groups with no wallets are omitted."""
    wallet_legs = pack_columns(
        explode_wallet_legs(transfers).select(*keys, "wallet_address"), "wallet_address"
    )
    return wallet_legs.distinct().groupBy(*keys).agg(count("*").alias(output_col))


def additive_flow_aggregates() -> dict[str, Column]:
    """Return aggregate expressions over tracked transfers for the flows mart metrics that are additive across loads."""
    return {
        "transfer_count": count("*"),
        "quantity_transferred": F.sum("amount"),
        "minted_quantity": F.sum(when(is_mint(), col("amount")).otherwise(0)),
        "burned_quantity": F.sum(when(is_burn(), col("amount")).otherwise(0)),
        "mint_event_count": count_if(is_mint()),
        "burn_event_count": count_if(is_burn()),
    }


def stablecoin_daily_flows(transfers: DataFrame) -> DataFrame:
    """Build the flows mart: volume, mints, burns and active wallets per day and asset.

    Wallets are counted per symbol, so assets that share a symbol show the same count.
    """
    join_keys = ["block_date", "asset_symbol"]
    agg_exprs = [expr.alias(name) for name, expr in additive_flow_aggregates().items()]
    return (
        pack_columns(transfers, "transaction_hash")
        .groupBy(*FLOWS_KEY)
        .agg(count_distinct("transaction_hash").alias("transaction_count"), *agg_exprs)
        .withColumn(
            "net_issuance", exact_difference("minted_quantity", "burned_quantity")
        )
        .join(
            count_active_wallets(transfers, join_keys, "active_wallet_count"),
            join_keys,
            "left",
        )
        .select(*MART_SCHEMAS[FLOWS_MART].names)
    )


def tracked_daily_totals(transfers: DataFrame) -> DataFrame:
    """Aggregate daily activity across all assets. The distinct counts cannot be summed from the flows mart."""
    totals = (
        pack_columns(transfers, "transaction_hash")
        .groupBy("block_date")
        .agg(
            count("*").alias("stablecoin_transfer_count"),
            count_distinct("transaction_hash").alias("stablecoin_transaction_count"),
            F.sum("amount").alias("stablecoin_quantity_transferred"),
        )
    )
    wallet_counts = count_active_wallets(
        transfers, ["block_date"], "stablecoin_active_wallet_count"
    )
    return totals.join(wallet_counts, "block_date", "left")


def attach_network_share(daily_totals: DataFrame, network: DataFrame) -> DataFrame:
    """Add each day's share of network transactions, or null for dates missing from the network mart."""
    network_counts = network.select(
        "block_date", col("transaction_count").alias("network_transaction_count")
    )
    share = safe_ratio("stablecoin_transaction_count", "network_transaction_count")
    return (
        daily_totals.join(network_counts, "block_date", "left")
        .withColumn("share_of_network_transactions", share)
        .select(*MART_SCHEMAS[SHARE_MART].names)
    )


def stablecoin_network_share(transfers: DataFrame, network: DataFrame) -> DataFrame:
    """Build the share mart, with one row per day that has a tracked transfer."""
    return attach_network_share(tracked_daily_totals(transfers), network)


def aggregate_wallet_activity(legs: DataFrame, short_span: bool = False) -> DataFrame:
    """Aggregate activity per asset and wallet. A self-transfer counts as both inflow and outflow."""
    return (
        legs.groupBy(*WALLETS_KEY)
        .agg(
            F.min("block_timestamp").alias("first_seen_at"),
            F.max("block_timestamp").alias("last_seen_at"),
            count_distinct("transaction_hash").alias("transaction_count"),
            F.sum("inflow").alias("gross_inflow"),
            F.sum("outflow").alias("gross_outflow"),
            count_distinct_days("block_date", short_span).alias("active_days"),
        )
        .withColumn("net_flow", exact_difference("gross_inflow", "gross_outflow"))
    )


def _build_wallet_mart(
    packed_legs: DataFrame, accounts: DataFrame, short_span: bool
) -> DataFrame:
    activity = attach_contract_flag(
        aggregate_wallet_activity(packed_legs, short_span=short_span),
        pack_columns(accounts, "address"),
    )
    return unpack_columns(activity, "wallet_address").select(
        *MART_SCHEMAS[WALLETS_MART].names
    )


def stablecoin_wallet_activity(
    transfers: DataFrame, accounts: DataFrame, short_span: bool = False
) -> DataFrame:
    """Build the wallet mart. Net flow covers only the given transfers, so with a lookback it is not a balance."""
    legs = pack_columns(
        explode_wallet_legs(pack_columns(transfers, "transaction_hash")),
        "wallet_address",
    )
    return _build_wallet_mart(legs, accounts, short_span)


def skew_aware_wallet_activity(
    transfers: DataFrame, accounts: DataFrame, short_span: bool = False
) -> DataFrame:
    """Build the wallet mart with less shuffling. ``transfers`` should be cheap to scan multiple times.

    Only hot wallets need multi-stage aggregation. For the rest, all stages reuse a single repartition by wallet.
    """
    legs = explode_wallet_legs(transfers)
    key_cols = ("wallet_address", "transaction_hash")
    is_hot = may_be_hot_key(legs, "wallet_address")
    hot_legs = pack_columns(legs.filter(is_hot), *key_cols)
    cold_legs = pack_columns(legs.filter(~is_hot), *key_cols).repartition(
        "wallet_address"
    )
    return _build_wallet_mart(cold_legs, accounts, short_span).union(
        _build_wallet_mart(hot_legs, accounts, short_span)
    )
