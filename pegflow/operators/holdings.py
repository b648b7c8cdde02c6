"""Balance and supply metrics. These require the full history of tracked transfers."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from pegflow.functions.addresses import ZERO_ADDRESS, is_wallet
from pegflow.functions.amounts import (
    AMOUNT_TYPE,
    exact_difference,
    zero_if_null,
    safe_ratio,
    total,
)
from pegflow.functions.dates import dates_between
from pegflow.operators.accounts import UNLABELED
from pegflow.operators.ranking import rank_all_rows, top_k_per_group
from pegflow.operators.reshape import fill_dates
from pegflow.operators.transfers import (
    explode_account_legs,
    net_flow,
    net_issuance,
    filter_transfers_by_symbol,
    explode_wallet_legs,
)

HOLDING_KEY = ["asset_symbol", "wallet_address"]
# Age band -> exclusive upper bound in days.
AGE_BANDS = {"0": 1, "1-6": 7, "7-29": 30, "30+": None}


def holder_balances(transfers: DataFrame) -> DataFrame:
    """Compute total received, total sent and balance per symbol and account.

    The zero address and the null address count as accounts, so each symbol's balances sum to 0.
    """
    return (
        explode_account_legs(transfers)
        .groupBy("asset_symbol", col("wallet_address").alias("account"))
        .agg(
            F.sum("inflow").alias("total_received"),
            F.sum("outflow").alias("total_sent"),
        )
        .withColumn("balance", exact_difference("total_received", "total_sent"))
    )


def top_holders(transfers: DataFrame, symbol: str, k: int = 20) -> DataFrame:
    """Return the ``k`` accounts with the largest balances for a symbol."""
    balances = holder_balances(filter_transfers_by_symbol(transfers, symbol)).select(
        "account", "balance"
    )
    return top_k_per_group(balances, [desc("balance"), "account"], k)


def holder_concentration(balances: DataFrame) -> DataFrame:
    """Compute concentration metrics per symbol over wallets with a positive balance.

    Includes the top-10 share, the minimum number of holders that form a majority, the Herfindahl-Hirschman
    index and the Gini coefficient.
    """
    balance = col("balance")
    rank = col("rank_no")
    holder_count = col("group_size")
    holders = balances.filter(is_wallet("account") & (balance > 0)).select(
        "asset_symbol", "account", "balance"
    )
    share = safe_ratio(balance, "group_amount")
    needed_for_majority = col("amount_before") <= exact_difference(
        "group_amount", "amount_before"
    )
    return (
        rank_all_rows(
            holders,
            [balance.desc(), "account"],
            within=["asset_symbol"],
            amount="balance",
        )
        .groupBy("asset_symbol")
        .agg(
            count("*").alias("holder_count"),
            F.sum(balance).alias("total_balance"),
            safe_ratio(total(balance, rank <= 10), F.sum(balance)).alias("top10_share"),
            count_if(needed_for_majority).alias("majority_holders"),
            F.sum(share * share).alias("hhi"),
            F.sum((holder_count + 1 - 2 * rank) * share / holder_count).alias("gini"),
        )
    )


def _fill_dates_to_ledger_end(
    daily: DataFrame, keys: list[str], metric_cols: list[str]
) -> DataFrame:
    """Zero-fill missing dates in each series, from its first date to the latest date across all series."""
    with_end_date = daily.withColumn(
        "ledger_end", F.max("block_date").over(Window.partitionBy())
    )
    return fill_dates(
        with_end_date,
        keys,
        dates_between(F.min("block_date"), F.max("ledger_end")),
        metric_cols,
    )


def circulating_supply(transfers: DataFrame) -> DataFrame:
    """Compute daily supply and turnover per symbol, from its first transfer to the ledger's last date."""
    by_day = transfers.groupBy("asset_symbol", "block_date")
    daily = by_day.agg(
        net_issuance().alias("net_issuance"), total("amount").alias("volume")
    )
    running_window = Window.partitionBy("asset_symbol").orderBy("block_date")
    return (
        _fill_dates_to_ledger_end(daily, ["asset_symbol"], ["net_issuance", "volume"])
        .withColumn("supply", F.sum("net_issuance").over(running_window))
        .withColumn("turnover", when(col("supply") > 0, safe_ratio("volume", "supply")))
        .select(
            "asset_symbol", "block_date", "net_issuance", "supply", "volume", "turnover"
        )
    )


def category_reserves(transfers: DataFrame, current_labels: DataFrame) -> DataFrame:
    """Compute daily net flow and cumulative reserves per symbol and wallet label category."""
    series_keys = ["asset_symbol", "category"]
    daily = (
        wallet_days(transfers)
        .join(current_labels, "wallet_address", "left")
        .fillna({"category": UNLABELED})
        .groupBy(*series_keys, "block_date")
        .agg(net_flow().alias("net_flow"))
    )
    reserves = F.sum("net_flow").over(
        Window.partitionBy(*series_keys).orderBy("block_date")
    )
    return _fill_dates_to_ledger_end(daily, series_keys, ["net_flow"]).withColumn(
        "reserves", reserves
    )


def wallet_days(transfers: DataFrame) -> DataFrame:
    """Sum inflow and outflow to one row per holding and active day, regardless of the wallet's transfer count."""
    by_day = explode_wallet_legs(transfers).groupBy(*HOLDING_KEY, "block_date")
    return by_day.agg(
        total("inflow").alias("inflow"), total("outflow").alias("outflow")
    )


def wallet_daily_balances(transfers: DataFrame) -> DataFrame:
    """Compute each holding's closing balance per active day. Each row is valid until its ``next_active_date``."""
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("block_date")
    return wallet_days(transfers).withColumns(
        {
            "closing_balance": F.sum(exact_difference("inflow", "outflow")).over(
                holding_window
            ),
            "next_active_date": lead("block_date").over(holding_window),
        }
    )


def get_balances_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each holding's closing balance on ``as_of_date`` from the output of ``wallet_daily_balances``."""
    is_superseded = coalesce(col("next_active_date") <= as_of_date, lit(False))
    return history.filter((col("block_date") <= as_of_date) & ~is_superseded).select(
        *HOLDING_KEY, "closing_balance"
    )


def _compute_age_band_balances(transfers: DataFrame) -> DataFrame:
    """Compute each holding's balance per age band, only for dates on which it can change.

    Tokens are spent FIFO, so the amount younger than a given age is the inflow over that period, capped at the
    balance. That inflow changes only on an active day and when that day's inflow reaches the age threshold.
    """
    thresholds = [age for age in AGE_BANDS.values() if age]
    day_offsets = when(col("inflow") > 0, lit([0, *thresholds])).otherwise(lit([0]))
    events = wallet_days(transfers).withColumn("delay", explode(day_offsets))

    def lagged_sum(days: int, flow_col: str) -> Column:
        return total(flow_col, col("delay") == days)

    deltas = events.groupBy(
        *HOLDING_KEY, date_add("block_date", col("delay")).alias("block_date")
    ).agg(
        exact_difference(lagged_sum(0, "inflow"), lagged_sum(0, "outflow")).alias(
            "balance"
        ),
        *[
            exact_difference(lagged_sum(0, "inflow"), lagged_sum(age, "inflow")).alias(
                f"under_{age}"
            )
            for age in thresholds
        ],
    )
    running_window = Window.partitionBy(*HOLDING_KEY).orderBy("block_date")
    zero = lit(0).cast(AMOUNT_TYPE)
    balance = greatest(F.sum("balance").over(running_window), zero)
    bounds = [
        zero,
        *[
            least(F.sum(f"under_{age}").over(running_window), balance)
            for age in thresholds
        ],
        balance,
    ]
    bands = [
        struct(
            lit(band).alias("age_band"), exact_difference(upper, lower).alias("held")
        )
        for band, (lower, upper) in zip(AGE_BANDS, pairwise(bounds), strict=True)
    ]
    return deltas.withColumn("bands", array(*bands)).select(
        *HOLDING_KEY, "block_date", inline("bands")
    )


def holding_age_bands(transfers: DataFrame) -> DataFrame:
    """Compute the amount held and the holder count per symbol, date and age band.

    Only per-wallet deltas are aggregated, so cost scales with active wallet-days rather than wallets times dates.
    """
    non_self_transfers = transfers.filter(
        coalesce(col("from_address") != col("to_address"), lit(True))
    )
    series_keys = ["asset_symbol", "age_band"]
    balance = col("held")
    prev_balance = col("before")
    lagged = lag("held").over(
        Window.partitionBy(*HOLDING_KEY, "age_band").orderBy("block_date")
    )
    by_day = (
        _compute_age_band_balances(non_self_transfers)
        .withColumn("before", zero_if_null(lagged))
        .groupBy(*series_keys, "block_date")
    )
    daily_deltas = by_day.agg(
        F.sum(exact_difference(balance, prev_balance)).alias("held_amount"),
        (count_if(balance > 0) - count_if(prev_balance > 0)).alias("holder_count"),
    )
    last_date = non_self_transfers.agg(F.max("block_date")).first()[0]
    metric_cols = ["held_amount", "holder_count"]
    filled = fill_dates(
        daily_deltas,
        series_keys,
        dates_between(F.min("block_date"), last_date),
        metric_cols,
    )
    running_window = Window.partitionBy(*series_keys).orderBy("block_date")
    running_totals = [
        F.sum(name).over(running_window).alias(name) for name in metric_cols
    ]
    return filled.select(
        "asset_symbol", "block_date", "age_band", *running_totals
    ).filter("held_amount > 0")


def supply_reconciliation(transfers: DataFrame) -> DataFrame:
    """Split each symbol's net issuance exactly into positive, negative and unattributed balances."""
    account = col("wallet_address")
    balance = col("balance")
    is_overdrawn = is_wallet(account) & (balance < 0)
    return (
        explode_account_legs(transfers)
        .groupBy(*HOLDING_KEY)
        .agg(
            net_flow().alias("balance"),
            count_if(col("outflow").isNull()).alias("unreadable"),
        )
        .groupBy("asset_symbol")
        .agg(
            exact_difference(lit(0), total(balance, account == ZERO_ADDRESS)).alias(
                "net_issuance"
            ),
            total(balance, is_wallet(account) & (balance > 0)).alias(
                "positive_balances"
            ),
            total(balance, is_overdrawn).alias("negative_balances"),
            count_if(is_overdrawn).alias("negative_wallets"),
            total(balance, account.isNull()).alias("unattributed"),
            F.sum("unreadable").alias("unreadable_transfers"),
        )
    )
