"""Approximate aggregations using mergeable sketches, to avoid shuffling every address or amount."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_get,
    call_function,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile,
    percentile_approx,
    sequence,
    when,
)

from pegflow.config import Lookback
from pegflow.functions.addresses import is_wallet, wallet_or_null
from pegflow.functions.amounts import WEI_PER_GWEI, total
from pegflow.functions.dates import dates_between
from pegflow.operators.fees import filter_receipts_by_block_range
from pegflow.operators.reshape import union_by_name
from pegflow.operators.skew import with_row_weights
from pegflow.sources.schemas import TRANSACTION_KEY

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# Quantile estimates have a relative rank error of at most 1/2,000.
QUANTILE_ACCURACY = 2_000
# Computing quantiles from a histogram of this size adds up to 1/1,000 to the rank error.
HISTOGRAM_POINTS = 500
# This many counters per potential heavy hitter keeps the sketch error below 20% of the share threshold.
COUNTERS_PER_HEAVY_SENDER = 15


def _wallet_sketch() -> Column:
    """Return an aggregate expression that builds an HLL sketch of sender and receiver wallets."""
    sketches = [
        hll_sketch_agg(wallet_or_null(column), HLL_PRECISION)
        for column in ("from_address", "to_address")
    ]
    return hll_union(*sketches)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count. The self-union removes a correction that depends on row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_active_wallets(transfers: DataFrame) -> DataFrame:
    """Estimate daily distinct wallets and transactions for every token, including unmonitored ones."""
    return (
        transfers.dropna(subset="token_address")
        .groupBy("block_date", "token_address")
        .agg(
            count("*").alias("transfer_count"),
            _estimate_distinct_count(_wallet_sketch()).alias("approx_wallets"),
            _estimate_distinct_count(
                hll_sketch_agg("transaction_hash", HLL_PRECISION)
            ).alias("approx_transactions"),
        )
    )


def daily_wallet_sketches(tracked: DataFrame) -> DataFrame:
    """Build a transfer count and bounded-size wallet sketch per day and symbol, mergeable over any date range."""
    by_day = tracked.groupBy("block_date", "asset_symbol")
    return by_day.agg(
        count("*").alias("transfer_count"), _wallet_sketch().alias("wallet_sketch")
    )


def approx_range_wallets(
    sketches: DataFrame, window: Lookback, symbol_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Count transfers and estimate distinct wallets per symbol group for every date range in the window.

    Ranges with the same start date share one cumulative union of the daily sketches.
    """
    symbols_by_label = {
        "+".join(symbols) or "ALL": symbols for symbols in symbol_groups
    }
    label_exprs = [
        when(col("asset_symbol").isin(*symbols), label) if symbols else lit(label)
        for label, symbols in symbols_by_label.items()
    ]
    active_days = sketches.filter(
        col("block_date").between(window.start, window.as_of)
    ).withColumn("asset_choice", explode(array_compact(array(*label_exprs))))
    date_spine = (
        sketches.sparkSession.range(1, numPartitions=1)
        .select(explode(dates_between(window.start, window.as_of)).alias("block_date"))
        .withColumn("asset_choice", explode(lit(list(symbols_by_label))))
    )
    daily = (
        union_by_name([active_days, date_spine])
        .groupBy("asset_choice", col("block_date").alias("end_date"))
        .agg(
            total("transfer_count").alias("transfer_count"),
            # An empty union has the default precision, so it could not be merged with the other sketches.
            when(count("wallet_sketch") > 0, hll_union_agg("wallet_sketch")).alias(
                "wallet_sketch"
            ),
        )
    )
    running_window = Window.partitionBy("asset_choice", "start_date").orderBy(
        "end_date"
    )
    return daily.withColumn(
        "start_date", explode(dates_between(window.start, col("end_date")))
    ).select(
        "asset_choice",
        "start_date",
        "end_date",
        F.sum("transfer_count").over(running_window).alias("transfer_count"),
        _estimate_distinct_count(
            hll_union_agg("wallet_sketch").over(running_window)
        ).alias("approx_wallets"),
    )


def _quantiles(value: Column, **probabilities: float) -> list[Column]:
    """Return an aggregate expression for each named quantile, all computed from one sketch."""
    estimates = percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def approx_transfer_size_quantiles(tracked: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 transfer amounts per day and symbol."""
    return (
        tracked.dropna(subset="amount")
        .groupBy("block_date", "asset_symbol")
        .agg(
            count("*").alias("transfer_count"),
            F.max("amount").alias("max_amount"),
            *_quantiles(col("amount").cast("double"), p50=0.5, p90=0.9, p99=0.99),
        )
    )


def _weighted_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Summarize rows weighted by ``copies`` as a bounded number of points per key, each with a ``mass``.

    Sketches do not support weights, so a row is added to one sketch per set bit of ``copies``. Each sketch yields
    evenly spaced quantiles with a mass of 2^bit * its row count. The masses sum to sum(copies) * HISTOGRAM_POINTS.
    """
    set_bits = F.filter(
        sequence(lit(0), length(F.bin("copies")) - 1),
        lambda pos: bit_get("copies", pos) == 1,
    )
    probabilities_sql = ", ".join(
        f"{(i + 0.5) / HISTOGRAM_POINTS}D" for i in range(HISTOGRAM_POINTS)
    )
    sketches = (
        df.withColumn("digit", explode(set_bits))
        .groupBy(*keys, "digit")
        .agg(
            percentile_approx(
                value_col, expr(f"array({probabilities_sql})"), QUANTILE_ACCURACY
            ).alias("points"),
            expr("shiftleft(count(*), digit)").alias("mass"),
        )
    )
    return sketches.select(*keys, explode("points").alias(value_col), "mass")


def approx_gas_price_quantiles(
    transactions: DataFrame, receipts: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Estimate daily gas price quantiles, grouped by whether the transaction transfers a monitored asset.

    Duplicate transactions and receipts are collapsed into counts that are multiplied, avoiding join fan-out.
    """
    gwei = col("effective_gas_price_wei").cast("double") / WEI_PER_GWEI
    weighted_txs = with_row_weights(
        transactions.select(*TRANSACTION_KEY, "block_date").dropna(
            subset="transaction_hash"
        )
    )
    prices = with_row_weights(
        filter_receipts_by_block_range(receipts, transactions)
        .select(*TRANSACTION_KEY, gwei.alias("gwei"))
        .dropna()
    )
    stablecoin_txs = tracked.select(
        "transaction_hash", lit(True).alias("moves_stablecoin")
    ).distinct()
    priced_txs = (
        weighted_txs.join(stablecoin_txs, "transaction_hash", "left")
        .fillna({"moves_stablecoin": False})
        .join(prices.withColumnRenamed("copies", "receipts"), TRANSACTION_KEY)
        .withColumn("copies", col("copies") * col("receipts"))
    )
    keys = ["block_date", "moves_stablecoin"]
    estimates = percentile("gwei", [0.5, 0.95], col("mass"))
    return (
        _weighted_histogram(priced_txs, keys, "gwei")
        .groupBy(*keys)
        .agg(
            expr(f"sum(mass) div {HISTOGRAM_POINTS}").alias("transaction_count"),
            estimates[0].alias("p50_gwei"),
            estimates[1].alias("p95_gwei"),
        )
    )


def approx_heavy_senders(tracked: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find wallets that send at least ``min_share`` of a symbol's transfers. May include some just below it.

    Sketches are merged per day and then per symbol, so no task receives a sketch from every input file. The
    cutoff is 25% below ``min_share``, a margin that exceeds the sketch error, so there are no false negatives.
    """
    num_counters = lit(math.ceil(COUNTERS_PER_HEAVY_SENDER / min_share))
    sketch = call_function("approx_top_k_accumulate", col("from_address"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_senders = call_function("approx_top_k_estimate", col("sketch"), num_counters)
    return (
        tracked.filter(is_wallet("from_address"))
        .groupBy("asset_symbol", "block_date")
        .agg(count("*").alias("transfers"), sketch.alias("sketch"))
        .groupBy("asset_symbol")
        .agg(
            F.sum("transfers").alias("symbol_transfer_count"),
            merged_sketch.alias("sketch"),
        )
        .select(
            "asset_symbol",
            inline(top_senders).alias("wallet_address", "approx_transfer_count"),
            "symbol_transfer_count",
        )
        .filter(
            col("approx_transfer_count")
            >= 0.75 * min_share * col("symbol_transfer_count")
        )
    )
