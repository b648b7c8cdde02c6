"""Streaming jobs that maintain aggregates by upserting the rows changed by each micro-batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from pegflow.config import Lookback
from pegflow.defaults import WINDOW
from pegflow.functions.amounts import safe_ratio, total
from pegflow.functions.dates import SECONDS_PER_HOUR, period_number
from pegflow.jobs.incremental import DailyFlowsUpdater
from pegflow.operators.holdings import HOLDING_KEY
from pegflow.operators.reshape import (
    filter_by_keys,
    union_by_name,
    find_new_rows,
    filter_to_range_of,
)
from pegflow.operators.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    merge_sessions,
    build_session_fragments,
    within_gap,
)
from pegflow.operators.staging import stage_transactions
from pegflow.operators.transfers import net_flow, net_issuance, explode_wallet_legs
from pegflow.sources.scratch import MaterializedFrame
from pegflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

_HOURLY_COUNT_COLUMNS = ("network_transaction_count", "stablecoin_transaction_count")


def stream_daily_flows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the daily flows mart with exact distinct counts, applying each batch as an incremental load."""
    job = StreamJob(spark, source, target, "live_flows", pace)
    updater = DailyFlowsUpdater(spark, job.path)
    job.run(
        job.tracked(window),
        lambda batch, batch_id: updater.apply(batch_id, batch.rows, window.start),
    )
    return updater.mart.read()


def stream_holder_balances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the current balance per wallet and monitored asset."""
    job = StreamJob(spark, source, target, "live_balances", pace)
    balances = (
        explode_wallet_legs(job.tracked())
        .groupBy(*HOLDING_KEY)
        .agg(
            net_flow().alias("balance"),
            count("*").alias("leg_count"),
            F.max("block_timestamp").alias("last_seen_at"),
        )
    )
    return job.upsert(balances, HOLDING_KEY)


def stream_sliding_volume(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each asset's volume and net issuance over 24-hour windows that slide every six hours."""
    job = StreamJob(spark, source, target, "sliding_volume", pace)
    windowed_volume = (
        job.tracked(window)
        .groupBy(F.window("block_timestamp", "24 hours", "6 hours"), "asset_symbol")
        .agg(
            count("*").alias("transfer_count"),
            total("amount").alias("volume"),
            net_issuance().alias("net_issuance"),
        )
        .withColumns(
            {"period_start": col("window.start"), "period_end": col("window.end")}
        )
        .select(
            "period_start",
            "asset_symbol",
            "period_end",
            "transfer_count",
            "volume",
            "net_issuance",
        )
    )
    return job.upsert(windowed_volume, ["period_start", "asset_symbol"])


def _aggregate_hourly_counts(tx_hashes: DataFrame) -> DataFrame:
    hour_start = timestamp_seconds(col("hour_no") * SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    counts = [
        count(when(col("side") == name, col("transaction_hash"))).alias(name)
        for name in _HOURLY_COUNT_COLUMNS
    ]
    return tx_hashes.groupBy(hour_start).agg(*counts)


def _compute_hourly_share(*counts: DataFrame) -> DataFrame:
    """Sum the hourly counts and compute the stablecoin share of network transactions."""
    network_col, stablecoin_col = _HOURLY_COUNT_COLUMNS
    totals = (
        union_by_name(counts)
        .groupBy("hour_start")
        .agg(*[F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS])
    )
    return totals.withColumn(
        "share_of_network_transactions", safe_ratio(stablecoin_col, network_col)
    )


def stream_hourly_network_share(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the hourly share of network transactions that transfer a monitored asset.

    Hashes are deduplicated across batches per hour and input stream, so both distinct counts are exact.
    """
    job = StreamJob(spark, source, target, "hourly_network_share", pace)
    streams = (
        stage_transactions(job.raw("chain_transactions"), window),
        job.tracked(window),
    )
    hour_no = period_number("block_timestamp", SECONDS_PER_HOUR).alias("hour_no")
    tx_hashes = union_by_name(
        stream.select(
            "block_date", hour_no, "transaction_hash", lit(name).alias("side")
        )
        for stream, name in zip(streams, _HOURLY_COUNT_COLUMNS, strict=True)
    )
    state_table = job.state(tx_hashes.schema, partition_by="block_date")
    output_table = job.output(
        _compute_hourly_share(_aggregate_hourly_counts(tx_hashes)).schema
    )

    def upsert_hourly_counts(batch: MaterializedFrame, batch_id: int) -> None:
        seen_hashes = filter_to_range_of(
            state_table.read_near(batch.rows), batch.rows, "hour_no"
        )
        new_hashes = MaterializedFrame(
            find_new_rows(batch.rows, seen_hashes, "transaction_hash")
        )
        new_counts = _aggregate_hourly_counts(new_hashes.rows)
        existing_counts = output_table.read().join(
            new_counts, "hour_start", "left_semi"
        )
        output_table.merge(
            _compute_hourly_share(existing_counts, new_counts),
            ["hour_start"],
            load=batch_id,
        )
        state_table.append(new_hashes.rows, batch_id)
        new_hashes.discard()

    job.run(tx_hashes, upsert_hourly_counts)
    return output_table.read()


def stream_wallet_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
    pace: Pace = AVAILABLE_NOW,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Maintain each wallet's activity sessions, including open ones. A late transfer may merge existing sessions."""
    job = StreamJob(spark, source, target, "wallet_sessions", pace)
    transfers = job.tracked(window).select(
        "block_timestamp", "from_address", "to_address", "amount"
    )
    output_table = job.output(
        build_session_fragments(transfers, gap).schema, sort_by="wallet_address"
    )

    def upsert_sessions(batch: MaterializedFrame, batch_id: int) -> None:
        fragments = MaterializedFrame(
            build_session_fragments(batch.rows, gap),
            reach=unix_micros(F.min("session_start") - gap),
        )
        time_bounds = fragments.rows.groupBy("wallet_address").agg(
            F.min("session_start").alias("first_new"),
            F.max("session_end").alias("last_new"),
        )
        may_merge = within_gap("session_end", "first_new", gap) & within_gap(
            "last_new", "session_start", gap
        )
        # The time and wallet filters are both pushed down to the Parquet scan, which skips most stored sessions.
        cutoff = timestamp_micros(lit(fragments.stats["reach"]).cast("long"))
        existing = filter_by_keys(
            output_table.read().filter(col("session_end") >= cutoff),
            fragments.rows,
            "wallet_address",
        )
        affected = MaterializedFrame(
            existing.join(time_bounds, "wallet_address")
            .filter(may_merge)
            .select(*fragments.rows.columns)
        )
        merged = merge_sessions(union_by_name([affected.rows, fragments.rows]), gap)
        output_table.merge(merged, SESSION_KEY, deletes=affected.rows, load=batch_id)
        fragments.discard()
        affected.discard()

    job.run(transfers, upsert_sessions)
    return output_table.read()
