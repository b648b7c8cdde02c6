"""Numeric behavioural features for each wallet, derived only from tracked transfers.

All sums use integer arithmetic, with division applied last. Floating-point sums depend on task completion order,
which would make the trained models nondeterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    sqrt,
    unix_seconds,
    weekday,
    when,
    xxhash64,
)

from pegflow.functions.addresses import ZERO_ADDRESS
from pegflow.functions.amounts import safe_ratio, total
from pegflow.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_number
from pegflow.operators.transfers import net_flow, explode_wallet_legs

_LOG_QUANTIZATION_SCALE = 100


def _fraction_where(condition: Column) -> Column:
    return count_if(condition) / count("*")


def _mean(values: Column) -> Column:
    return safe_ratio(F.sum(values), count(values))


def _stddev(values: Column) -> Column:
    return sqrt(greatest(_mean(values * values) - _mean(values) ** 2, lit(0.0)))


def _aggregate_by_wallet(df: DataFrame, **features: Column) -> DataFrame:
    agg_exprs = [
        feature.cast("double").alias(name) for name, feature in features.items()
    ]
    return df.groupBy("wallet_address").agg(*agg_exprs)


def _transfer_features(legs: DataFrame) -> DataFrame:
    is_sender = col("sends")
    log_amount = col("size")
    hour = pmod(period_number("block_timestamp", SECONDS_PER_HOUR), 24)
    epoch_seconds = unix_seconds("block_timestamp")
    return _aggregate_by_wallet(
        legs,
        transfers=log1p(count("*")),
        transfers_sent=log1p(count_if(is_sender)),
        transfers_received=log1p(count_if(~is_sender)),
        sending_share=_fraction_where(is_sender),
        value_sent=log1p(total("outflow")),
        value_received=log1p(total("inflow")),
        net_flow_size=log1p(F.abs(net_flow())),
        typical_size=_mean(log_amount) / _LOG_QUANTIZATION_SCALE,
        typical_size_sent=_mean(when(is_sender, log_amount)) / _LOG_QUANTIZATION_SCALE,
        typical_size_received=_mean(when(~is_sender, log_amount))
        / _LOG_QUANTIZATION_SCALE,
        size_variation=_stddev(log_amount) / _LOG_QUANTIZATION_SCALE,
        largest_transfer=F.max(log_amount) / _LOG_QUANTIZATION_SCALE,
        whole_amount_share=_fraction_where(col("is_whole")),
        mint_share=_fraction_where(~is_sender & (col("counterparty") == ZERO_ADDRESS)),
        burn_share=_fraction_where(is_sender & (col("counterparty") == ZERO_ADDRESS)),
        weekend_share=_fraction_where(weekday("block_date") >= 5),
        night_share=_fraction_where(hour < 6),
        hour_variation=_stddev(hour),
        lifetime=log1p((F.max(epoch_seconds) - F.min(epoch_seconds)) / SECONDS_PER_DAY),
    )


def _transaction_features(legs: DataFrame) -> DataFrame:
    is_sender = col("sends")
    symbol_hash = xxhash64("asset_symbol")
    transactions = legs.groupBy("wallet_address", "transaction_hash").agg(
        count_if(is_sender).alias("sent"),
        count_if(~is_sender).alias("received"),
        (F.min(symbol_hash) != F.max(symbol_hash)).alias("several_assets"),
    )
    return _aggregate_by_wallet(
        transactions,
        transactions=log1p(count("*")),
        largest_batch=log1p(F.max("sent")),
        in_and_out_share=_fraction_where((col("sent") > 0) & (col("received") > 0)),
        multi_asset_share=_fraction_where(col("several_assets")),
    )


def _counterparty_features(legs: DataFrame) -> DataFrame:
    sent, received = col("sent"), col("received")
    counterparty_counts = legs.groupBy("wallet_address", "counterparty").agg(
        count_if("sends").alias("sent"), count_if(~col("sends")).alias("received")
    )
    return _aggregate_by_wallet(
        counterparty_counts,
        payees=log1p(count_if(sent > 0)),
        payers=log1p(count_if(received > 0)),
        two_way_share=_fraction_where((sent > 0) & (received > 0)),
        main_counterparty_share=F.max(sent + received) / F.sum(sent + received),
    )


def _calendar_features(legs: DataFrame) -> DataFrame:
    daily_counts = legs.groupBy("wallet_address", "block_date").count()
    return _aggregate_by_wallet(
        daily_counts, active_days=log1p(count("*")), busiest_day=log1p(F.max("count"))
    )


def build_wallet_features(transfers: DataFrame) -> DataFrame:
    """Return one row of non-null double features per ``wallet_address``. Counts and amounts are log-scaled."""
    amount = col("amount").cast("double")
    log_amount = floor(log1p(amount) * _LOG_QUANTIZATION_SCALE)
    legs = explode_wallet_legs(
        transfers.withColumns({"size": log_amount, "is_whole": amount % 1 == 0})
    )
    features = _transfer_features(legs)
    for build_features in (
        _transaction_features,
        _counterparty_features,
        _calendar_features,
    ):
        features = features.join(build_features(legs), "wallet_address")
    return features.fillna(0.0)


def get_feature_names(features: DataFrame) -> list[str]:
    return [name for name in features.columns if name != "wallet_address"]
