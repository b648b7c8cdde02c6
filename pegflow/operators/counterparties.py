"""Payment flows between wallet categories and between individual wallets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from pegflow.functions.addresses import ZERO_ADDRESS
from pegflow.functions.amounts import exact_difference, safe_ratio, total
from pegflow.operators.accounts import UNLABELED
from pegflow.operators.ranking import top_k_per_group
from pegflow.operators.skew import salted_join
from pegflow.operators.transfers import explode_account_legs


def alias_labels_for_side(side: str, current_labels: DataFrame) -> DataFrame:
    """Rename the label columns for joining to the ``from`` or ``to`` side of a transfer."""
    return current_labels.withColumnsRenamed(
        {"wallet_address": f"{side}_address", "category": f"{side}_category"}
    )


def _category(side: str) -> Column:
    address = col(f"{side}_address")
    category_col = f"{side}_category"
    special_category = when(address.isNull(), "missing").when(
        address == ZERO_ADDRESS, "zero"
    )
    return coalesce(special_category, category_col, lit(UNLABELED)).alias(category_col)


def label_flow_matrix(
    tracked_transfers: DataFrame, current_labels: DataFrame
) -> DataFrame:
    """Aggregate daily transfer count and volume by symbol, sender category and receiver category."""
    group_cols = ["block_date", "asset_symbol"]
    transfers = tracked_transfers.select(
        *group_cols, "from_address", "to_address", "amount"
    )
    return (
        salted_join(
            transfers,
            alias_labels_for_side("from", current_labels),
            ["from_address"],
            "left",
        )
        # Pre-aggregate by sender category to avoid join skew: even the busiest receiver has only a few rows per day.
        .groupBy(*group_cols, _category("from"), "to_address")
        .agg(count("*").alias("transfer_count"), total("amount").alias("volume"))
        .join(alias_labels_for_side("to", current_labels), "to_address", "left")
        .groupBy(*group_cols, "from_category", _category("to"))
        .agg(
            F.sum("transfer_count").alias("transfer_count"),
            F.sum("volume").alias("volume"),
        )
    )


def top_counterparties(payments: DataFrame, k: int = 3) -> DataFrame:
    """Return each wallet's top ``k`` counterparties by volume, with their share of its total sent and received."""
    legs = explode_account_legs(payments)
    pair_totals = legs.groupBy("wallet_address", "counterparty").agg(
        F.sum("outflow").alias("sent"),
        F.sum("amount").alias("volume"),
        count("*").alias("payment_count"),
    )
    # Use groupBy because a window would shuffle all of an exchange's counterparties to a single task.
    wallet_totals = legs.groupBy("wallet_address").agg(
        F.sum("amount").alias("wallet_volume")
    )
    top_pairs = top_k_per_group(
        pair_totals, [desc("volume"), "counterparty"], k, within=["wallet_address"]
    )
    return top_pairs.join(wallet_totals, "wallet_address").select(
        "wallet_address",
        "rank_no",
        "counterparty",
        "sent",
        exact_difference("volume", "sent").alias("received"),
        "payment_count",
        safe_ratio("volume", "wallet_volume").alias("volume_share"),
    )
