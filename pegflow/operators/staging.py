"""Stage raw tables with normalized case, UTC dates and exact numeric types.

Staging never removes duplicates or nulls; the data quality checks report them. Every function supports both
streaming and batch DataFrames.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, nullif, trim, upper

from pegflow.config import Lookback, start_of_day
from pegflow.functions.amounts import WHOLE_NUMBER_TYPE, safe_decimal, digits_or_null
from pegflow.functions.dates import utc_date


def filter_block_dates(
    raw: DataFrame, start_date: date | None, end_date: date | None = None
) -> DataFrame:
    """Filter raw rows to the dates from ``start_date`` through ``end_date``, inclusive.

    Filters on the stored timestamp for Parquet predicate pushdown, and also on ``block_date`` for partition
    pruning when the source is partitioned by it.
    """
    is_partitioned = "block_date" in raw.columns
    if start_date:
        raw = raw.filter(col("block_timestamp") >= start_of_day(start_date))
        raw = raw.filter(col("block_date") >= start_date) if is_partitioned else raw
    if end_date:
        raw = raw.filter(
            col("block_timestamp") < start_of_day(end_date + timedelta(days=1))
        )
        raw = raw.filter(col("block_date") <= end_date) if is_partitioned else raw
    return raw


def filter_lookback(raw: DataFrame, window: Lookback | None) -> DataFrame:
    """Return raw rows from the start of the lookback window onward, or all rows if no window is given."""
    return filter_block_dates(raw, window.start) if window else raw


def filter_by_arrival_time(
    raw: DataFrame, column: str, since: datetime | None, before: datetime | None
) -> DataFrame:
    """Return rows whose arrival time in ``column`` is in ``[since, before)``. Either bound may be None."""
    raw = raw.filter(col(column) >= since) if since else raw
    return raw.filter(col(column) < before) if before else raw


def stage_blocks(raw: DataFrame, window: Lookback | None = None) -> DataFrame:
    return filter_lookback(raw, window).select(
        col("block_number").cast("long"),
        "block_timestamp",
        utc_date("block_timestamp").alias("block_date"),
        col("base_fee_per_gas")
        .try_cast(WHOLE_NUMBER_TYPE)
        .alias("base_fee_per_gas_wei"),
    )


def stage_transactions(
    raw: DataFrame, window: Lookback | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    return filter_lookback(raw, window).select(
        col("block_number").cast("long"),
        "transaction_hash",
        lower("from_address").alias("from_address"),
        lower("to_address").alias("to_address"),
        "block_timestamp",
        utc_date("block_timestamp").alias("block_date"),
        safe_decimal("value").alias("value_wei"),
        *keep,
    )


def stage_receipts(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage receipts. They have no block timestamp, so no lookback filter applies."""
    return raw.select(
        col("block_number").cast("long"),
        "transaction_hash",
        col("gas_used").try_cast(WHOLE_NUMBER_TYPE).alias("gas_used"),
        col("effective_gas_price")
        .try_cast(WHOLE_NUMBER_TYPE)
        .alias("effective_gas_price_wei"),
        col("status").cast("long").alias("tx_status"),
        *keep,
    )


def stage_token_transfers(
    raw: DataFrame, window: Lookback | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Stage transfers of all tokens. The quantity stays a validated string so it is parsed only once, when scaled."""
    return filter_lookback(raw, window).select(
        "transaction_hash",
        "event_index",
        "block_number",
        "block_timestamp",
        utc_date("block_timestamp").alias("block_date"),
        lower("address").alias("token_address"),
        lower("from_address").alias("from_address"),
        lower("to_address").alias("to_address"),
        digits_or_null("quantity").alias("quantity_digits"),
        *keep,
    )


def to_published_transfers(transfers: DataFrame) -> DataFrame:
    """Convert staged transfers to the analyst-facing schema, with an integer-valued quantity."""
    with_quantity = transfers.withColumn(
        "quantity_raw", col("quantity_digits").cast(WHOLE_NUMBER_TYPE)
    )
    return with_quantity.drop("event_index", "block_number", "quantity_digits")


def stage_accounts(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {"address": lower("address"), "is_contract": col("is_contract").cast("boolean")}
    )


def stage_assets(registry: DataFrame, keep: tuple[Column, ...] = ()) -> DataFrame:
    return registry.select(
        lower("contract_address").alias("contract_address"),
        "asset_name",
        upper("asset_symbol").alias("asset_symbol"),
        lower("asset_type").alias("asset_type"),
        lower("chain").alias("chain"),
        "issuer",
        col("decimals").cast("long"),
        *keep,
    )


def stage_labels(raw: DataFrame) -> DataFrame:
    """Stage analyst labels, trimming and lowercasing the category and converting blank categories to null."""
    category = nullif(lower(trim("category")), lit(""))
    return raw.select(
        lower("address").alias("address"), category.alias("category"), "labeled_at"
    )
