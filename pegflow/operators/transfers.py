"""Build transfers of monitored assets and reshape them for downstream operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from pegflow.functions.addresses import is_burn, is_mint, is_wallet
from pegflow.functions.amounts import (
    exact_difference,
    scale_units,
    total,
    is_valid_decimals,
)
from pegflow.sources.schemas import ASSET_KEY


def tracked_transfers(
    transfers: DataFrame, assets: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Inner join staged transfers to the asset registry, adding the asset key and exact ``amount``.

    Rows with an invalid quantity or invalid asset decimals are kept with a null amount. The join has no
    broadcast hint: Spark broadcasts the registry while its size is below
    ``spark.sql.autoBroadcastJoinThreshold``, so transfers are not shuffled, and otherwise uses a shuffle join.
    """
    contracts = assets.select(
        col("contract_address").alias("token_address"),
        *ASSET_KEY,
        when(is_valid_decimals("decimals"), col("decimals").cast("string")).alias(
            "places"
        ),
    )
    return transfers.join(contracts, "token_address").select(
        "transaction_hash",
        "event_index",
        "block_number",
        "block_timestamp",
        "block_date",
        *ASSET_KEY,
        "from_address",
        "to_address",
        scale_units("quantity_digits", col("places")).alias("amount"),
        *extra_cols,
    )


def filter_transfers_by_symbol(tracked: DataFrame, symbol: str) -> DataFrame:
    """Return transfers of all contracts with this symbol. The filter is pushed down to the join's registry side."""
    return tracked.filter(col("asset_symbol") == symbol.upper())


def explode_account_legs(tracked: DataFrame) -> DataFrame:
    """Explode each transfer into a sender outflow leg and a receiver inflow leg in a single scan.

    ``wallet_address`` can be null or the zero address. The sender's ``inflow`` and the receiver's ``outflow``
    are 0 even if the amount is null.
    """
    is_outflow, sender, receiver, amount = map(
        col, ("sends", "from_address", "to_address", "amount")
    )
    return tracked.withColumn("sends", explode(lit([True, False]))).withColumns(
        {
            "wallet_address": when(is_outflow, sender).otherwise(receiver),
            "counterparty": when(is_outflow, receiver).otherwise(sender),
            "inflow": when(is_outflow, 0).otherwise(amount),
            "outflow": when(is_outflow, amount).otherwise(0),
        }
    )


def explode_wallet_legs(tracked: DataFrame) -> DataFrame:
    """Explode transfers into wallet legs, excluding null addresses and the zero address."""
    return explode_account_legs(tracked).filter(is_wallet("wallet_address"))


def get_distinct_wallets(tracked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct sender and receiver wallets for each value of ``keys``."""
    return explode_wallet_legs(tracked).select(*keys, "wallet_address").distinct()


def payments(tracked: DataFrame) -> DataFrame:
    """Return wallet-to-wallet transfers with a positive amount, excluding mints, burns and self-transfers."""
    return tracked.filter(
        is_wallet("from_address")
        & is_wallet("to_address")
        & (col("from_address") != col("to_address"))
        & (col("amount") > 0)
    )


def net_issuance() -> Column:
    """Return an aggregate expression for minted minus burned over tracked transfers, treating null amounts as 0."""
    return exact_difference(total("amount", is_mint()), total("amount", is_burn()))


def net_flow() -> Column:
    """Return an aggregate expression for inflow minus outflow over transfer legs, treating null amounts as 0."""
    return exact_difference(total("inflow"), total("outflow"))
