"""Asset usage metrics and cross-asset analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode_outer,
    flatten,
    get,
    grouping,
    inline,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pegflow.functions.addresses import is_burn, is_mint, wallet_or_null
from pegflow.functions.amounts import exact_difference, exact_abs, safe_ratio, total
from pegflow.functions.dates import week_start
from pegflow.operators.reshape import union_by_name
from pegflow.operators.skew import salted_join_with_totals
from pegflow.operators.transfers import (
    explode_account_legs,
    get_distinct_wallets,
    net_flow,
    net_issuance,
)
from pegflow.sources.scratch import MaterializedFrame


def issuer_weekly_rollup(transfers: DataFrame) -> DataFrame:
    """Roll up weekly activity by asset, by issuer and overall, with exact distinct counts at each level."""
    group_cols = ["week_start", "issuer", "asset_symbol"]

    def aggregate_rollup(df: DataFrame, *aggregates: Column) -> DataFrame:
        level = when(grouping("issuer") == 1, "total").when(
            grouping("asset_symbol") == 1, "issuer"
        )
        grouped = df.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        return grouped.agg(level.otherwise("asset").alias("rollup_level"), *aggregates)

    weekly = transfers.withColumn("week_start", week_start("block_date"))
    rollups = union_by_name(
        [
            aggregate_rollup(
                weekly.groupBy(*group_cols).agg(
                    count("*").alias("transfer_count"),
                    total("amount").alias("volume"),
                    net_issuance().alias("net_issuance"),
                ),
                *[
                    F.sum(name).alias(name)
                    for name in ("transfer_count", "volume", "net_issuance")
                ],
            ),
            aggregate_rollup(
                weekly, count_distinct("transaction_hash").alias("transaction_count")
            ),
            aggregate_rollup(
                get_distinct_wallets(weekly, group_cols),
                count_distinct("wallet_address").alias("active_wallet_count"),
            ),
        ]
    )
    metric_cols = (
        "transfer_count",
        "transaction_count",
        "active_wallet_count",
        "volume",
        "net_issuance",
    )
    by_group = rollups.groupBy("week_start", "rollup_level", "issuer", "asset_symbol")
    return by_group.agg(*[total(name).alias(name) for name in metric_cols])


def _ordered_pairs(array_col: Column | str) -> Column:
    """Pair each element ``a`` of an array of registry symbols with each later element ``b``."""
    return flatten(
        transform(
            array_col,
            lambda a, index: transform(
                F.slice(array_col, index + 2, size(array_col)),
                lambda b: struct(a.alias("a"), b.alias("b")),
            ),
        )
    )


def asset_pair_overlap(transfers: DataFrame) -> DataFrame:
    """Count the wallets and transactions shared by each pair of symbols.

    To avoid a self-join, each wallet and transaction is aggregated to its set of symbols. Identical sets are
    counted, and only the few distinct sets are exploded into pairs.
    """

    def count_by_symbol_set(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
        symbol_sets = df.groupBy(key_col).agg(
            sort_array(collect_set("asset_symbol")).alias("symbols")
        )
        return symbol_sets.groupBy("symbols").agg(count(key_col).alias(count_col))

    # Map non-wallet addresses to null, which is not counted, so symbols with no wallets still appear.
    legs = explode_account_legs(transfers).withColumn(
        "wallet_address", wallet_or_null("wallet_address")
    )
    wallet_counts = count_by_symbol_set(legs, "wallet_address", "wallets")
    shared_counts = (
        union_by_name(
            [
                wallet_counts,
                count_by_symbol_set(transfers, "transaction_hash", "transactions"),
            ]
        )
        .select(
            "*", inline_outer(_ordered_pairs("symbols")).alias("symbol_a", "symbol_b")
        )
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.sum("wallets").alias("shared_wallets"),
            F.sum("transactions").alias("shared_transactions"),
        )
    )
    pairs = (
        wallet_counts.select(explode_outer("symbols").alias("symbol"), "wallets")
        .groupBy("symbol")
        .agg(F.sum("wallets").alias("wallets"))
        .agg(sort_array(collect_list(struct("symbol", "wallets"))).alias("assets"))
        .select(inline(_ordered_pairs("assets")))
        .select(
            [
                col(f"{side}.{name}").alias(f"{name}_{side}")
                for name in ("symbol", "wallets")
                for side in "ab"
            ]
        )
    )
    union_size = col("wallets_a") + col("wallets_b") - col("shared_wallets")
    overlap = pairs.join(shared_counts, ["symbol_a", "symbol_b"], "left").fillna(0)
    return overlap.withColumn("jaccard", safe_ratio("shared_wallets", union_size))


def cross_asset_swaps(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate daily swaps: transactions whose signer has a net outflow of one symbol and a net inflow of one other.

    The signer's transaction record may have any date, so the full history is scanned, filtered to multi-asset hashes.
    """
    by_hash = transfers.groupBy("transaction_hash").agg(
        count_distinct("asset_symbol").alias("symbols"), count("*")
    )
    # Materialize the hashes so Spark knows their size and can use them to filter the scan if there are few enough.
    multi_asset_hashes = MaterializedFrame(
        by_hash.filter("symbols > 1")
        .drop("symbols")
        .toDF("transaction_hash", "transfers")
    ).rows
    candidates = transactions.select("transaction_hash", "from_address").join(
        multi_asset_hashes, "transaction_hash"
    )
    signers = candidates.groupBy("transaction_hash", "transfers").agg(
        F.min("from_address").alias("signer")
    )
    transfer_amounts = transfers.select(
        "transaction_hash",
        "block_date",
        "asset_symbol",
        "from_address",
        "to_address",
        "amount",
    )
    with_signers = salted_join_with_totals(
        transfer_amounts,
        MaterializedFrame(signers).rows,
        ["transaction_hash"],
        "transfers",
    )
    transaction_cols = ["block_date", "transaction_hash", "signer"]
    return (
        explode_account_legs(with_signers)
        .filter("wallet_address = signer")
        .groupBy(*transaction_cols, "asset_symbol")
        .agg(net_flow().alias("net"))
        .filter("net != 0")
        .groupBy(*transaction_cols)
        .agg(sort_array(collect_list(struct("net", "asset_symbol"))).alias("nets"))
        .withColumns({"sold": get("nets", 0), "bought": get("nets", 1)})
        .filter("size(nets) = 2 AND sold.net < 0 AND bought.net > 0")
        .groupBy(
            "block_date",
            col("sold.asset_symbol").alias("sold_symbol"),
            col("bought.asset_symbol").alias("bought_symbol"),
        )
        .agg(
            count("*").alias("swap_count"),
            count_distinct("signer").alias("trader_count"),
            exact_abs(F.sum("sold.net")).alias("sold_amount"),
            F.sum("bought.net").alias("bought_amount"),
        )
        .withColumn("implied_rate", safe_ratio("bought_amount", "sold_amount"))
    )


def settled_transfer_volume(transfers: DataFrame) -> DataFrame:
    """Split daily gross volume exactly into duplicate, issuance, void, routed and settled volume.

    Settled volume is the sum of each wallet's positive net inflow within each transaction.
    """
    group_cols = ["block_date", "asset_symbol"]
    event_cols = transfers.drop("block_number").columns
    addresses_differ = col("from_address") != col("to_address")
    transfer_kind = (
        when(is_mint() | is_burn(), "issuance")
        .when(addresses_differ, "paid")
        .otherwise("void")
    )
    deduplicated = (
        transfers.groupBy(*event_cols)
        .agg(F.sum("amount").alias("delivered"))
        .withColumn("kind", transfer_kind)
    )
    events = MaterializedFrame(
        deduplicated.drop("event_index", "block_timestamp", "asset_name", "issuer")
    )
    daily_volumes = events.rows.groupBy(*group_cols).agg(
        total("delivered").alias("gross_volume"),
        exact_difference(total("delivered"), total("amount")).alias("repeat_volume"),
        *[
            total("amount", col("kind") == name).alias(f"{name}_volume")
            for name in ("issuance", "void", "paid")
        ],
    )
    by_wallet = explode_account_legs(events.rows.filter("kind = 'paid'")).groupBy(
        *group_cols, "transaction_hash", "wallet_address"
    )
    net_inflows = (
        by_wallet.agg(net_flow().alias("net"))
        .filter("net > 0")
        .groupBy(*group_cols)
        .agg(F.sum("net").alias("gained"))
    )
    settled = coalesce("gained", lit(0))
    paid_breakdown = {
        "routed_volume": exact_difference("paid_volume", settled),
        "settled_volume": settled,
    }
    return events.advance(
        daily_volumes.join(net_inflows, group_cols, "left")
        .withColumns(paid_breakdown)
        .drop("paid_volume", "gained")
    ).rows


def registry_candidates(transfers: DataFrame, assets: DataFrame) -> DataFrame:
    """Profile the activity of each token missing from the asset registry.

    Legitimate assets have many senders and share transactions with monitored assets; spam tokens have one sender,
    many receivers and implausible quantities.
    """
    contracts = assets.select(col("contract_address").alias("token_address"))
    unregistered_transfers = transfers.dropna(subset="token_address").join(
        contracts, "token_address", "left_anti"
    )
    monitored_hashes = (
        transfers.join(contracts, "token_address", "left_semi")
        .select("transaction_hash", lit(True).alias("paired"))
        .distinct()
    )
    transaction_counts = (
        unregistered_transfers.select("token_address", "transaction_hash")
        .distinct()
        .join(monitored_hashes, "transaction_hash", "left")
        .groupBy("token_address")
        .agg(
            count("*").alias("transaction_count"),
            count("paired").alias("paired_transaction_count"),
        )
    )
    activity = unregistered_transfers.groupBy("token_address").agg(
        count("*").alias("transfer_count"),
        count_distinct(wallet_or_null("from_address")).alias("sender_count"),
        count_distinct(wallet_or_null("to_address")).alias("receiver_count"),
        count_distinct("block_date").alias("active_days"),
        count_if(col("quantity_digits").isNull()).alias("unreadable_count"),
    )
    profile = activity.join(transaction_counts, "token_address")
    return profile.select(*profile.drop("unreadable_count").columns, "unreadable_count")
