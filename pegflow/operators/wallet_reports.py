"""Rankings and counts over the wallet mart, whose size scales with the number of wallets.

Every ranking uses the mart's key as the final tiebreaker, so top-k results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    create_map,
    desc,
    explode,
    lit,
    when,
)

from pegflow.functions.amounts import (
    AMOUNT_TYPE,
    exact_difference,
    exact_abs,
    zero_if_null,
    total,
)
from pegflow.operators.ranking import with_row_number, top_k_per_group
from pegflow.operators.reshape import union_by_name
from pegflow.sources.schemas import WALLETS_KEY

WALLET_EXPORT_LIMIT = 100
RANKING_MODES = ("abs_net_flow", "gross_inflow", "gross_outflow", "transaction_count")

_FLOW_COLUMNS = ("gross_inflow", "gross_outflow", "net_flow")
_RANKED_COLUMNS = (
    "rank_no",
    "asset_symbol",
    "issuer",
    "wallet_address",
    "transaction_count",
    *_FLOW_COLUMNS,
    "active_days",
    "is_contract",
)


def wallet_type() -> Column:
    """Classify a wallet as ``Contracts`` or ``EOAs`` (externally owned accounts)."""
    return when(col("is_contract"), "Contracts").otherwise("EOAs")


def filter_wallet_segment(wallets: DataFrame, segment: str) -> DataFrame:
    return wallets if segment == "All" else wallets.filter(wallet_type() == segment)


def get_wallet_export_order() -> list[Column | str]:
    return [exact_abs("net_flow").desc(), desc("transaction_count"), *WALLETS_KEY]


def select_export_wallets(
    wallets: DataFrame, k: int = WALLET_EXPORT_LIMIT
) -> DataFrame:
    """Select the top ``k`` rows by absolute net flow for the wallet export."""
    return wallets.orderBy(*get_wallet_export_order()).limit(k)


def get_largest_net_flows(wallets: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` asset and wallet pairs with the largest absolute net flow."""
    return top_k_per_group(wallets, [exact_abs("net_flow").desc(), *WALLETS_KEY], k)


def top_net_flow_wallets(wallets: DataFrame, k: int = 50) -> DataFrame:
    """Return the largest absolute net flows, with the columns needed for a concentration review."""
    return get_largest_net_flows(wallets, k).select(
        "rank_no",
        "asset_symbol",
        "wallet_address",
        "issuer",
        *_FLOW_COLUMNS,
        "transaction_count",
        "is_contract",
    )


def _ranking_value(mode: str) -> Column:
    if mode not in RANKING_MODES:
        raise ValueError(f"ranking mode must be one of {RANKING_MODES}, got {mode!r}")
    return zero_if_null(exact_abs("net_flow") if mode == "abs_net_flow" else mode).cast(
        AMOUNT_TYPE
    )


def rank_wallets(wallets: DataFrame, mode: str, k: int = 25) -> DataFrame:
    """Return the top ``k`` rows by one of the ``RANKING_MODES``."""
    return (
        top_k_per_group(wallets, [_ranking_value(mode).desc(), *WALLETS_KEY], k)
        .select(*_RANKED_COLUMNS)
        .fillna(0)
    )


def _explode_ranking_modes(wallets: DataFrame) -> DataFrame:
    values_by_mode = create_map(
        *[item for mode in RANKING_MODES for item in (lit(mode), _ranking_value(mode))]
    )
    return wallets.select("*", explode(values_by_mode).alias("ranking_mode", "value"))


def _select_top_k_candidates(wallets: DataFrame, k: int) -> DataFrame:
    """Select the exported rows plus the top ``k`` rows per wallet type and ranking mode."""
    top_wallets = top_k_per_group(
        _explode_ranking_modes(wallets),
        [desc("value"), *WALLETS_KEY],
        k,
        ["is_contract", "ranking_mode"],
    )
    return (
        select_export_wallets(wallets)
        .union(top_wallets.select(*wallets.columns))
        .distinct()
    )


def wallet_rankings(wallets: DataFrame, k: int = 25) -> DataFrame:
    """Return the top ``k`` rows for every combination of scope (all or exported), segment and ranking mode.

    The mart is scanned twice, so it should be materialized. Only its top rows are shuffled.
    """
    export_scope = when(col("rank_no") <= WALLET_EXPORT_LIMIT, "exported")
    candidates = _explode_ranking_modes(
        with_row_number(_select_top_k_candidates(wallets, k), get_wallet_export_order())
        .withColumn(
            "wallet_scope", explode(array_compact(array(lit("all"), export_scope)))
        )
        .withColumn("segment", explode(array(lit("All"), wallet_type())))
        .drop("rank_no")
    )
    group_keys = ["wallet_scope", "segment", "ranking_mode"]
    ranked = top_k_per_group(
        candidates, [desc("value"), *WALLETS_KEY], k, within=group_keys
    )
    return ranked.select(*group_keys, *_RANKED_COLUMNS).fillna(0)


def count_wallet_types(wallets: DataFrame) -> DataFrame:
    """Count distinct contracts and EOAs. A wallet active in several assets is counted once."""
    by_type = wallets.groupBy(wallet_type().alias("wallet_type"))
    return by_type.agg(count_distinct("wallet_address").alias("wallet_count"))


def wallet_type_mix(wallets: DataFrame) -> DataFrame:
    """Count wallets by type, for all rows and for the exported rows."""
    return union_by_name(
        count_wallet_types(df).select(lit(scope).alias("wallet_scope"), "*")
        for scope, df in {
            "all": wallets,
            "exported": select_export_wallets(wallets),
        }.items()
    )


def unlabeled_review_queue(
    wallets: DataFrame, labels: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` unlabeled wallets by absolute net flow across all assets."""
    totals = wallets.groupBy("wallet_address").agg(
        total("gross_inflow").alias("gross_inflow"),
        total("gross_outflow").alias("gross_outflow"),
        exact_difference(total("gross_inflow"), total("gross_outflow")).alias(
            "net_flow"
        ),
        count_distinct("asset_symbol").alias("symbol_count"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.max("is_contract").alias("is_contract"),
    )
    labeled = (
        labels.dropna(subset="category")
        .select(col("address").alias("wallet_address"))
        .distinct()
    )
    unlabeled = totals.join(labeled, "wallet_address", "left_anti")
    return top_k_per_group(
        unlabeled, [exact_abs("net_flow").desc(), "wallet_address"], k
    )
