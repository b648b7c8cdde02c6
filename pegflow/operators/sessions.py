"""Gap-based sessionization of wallet activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from pegflow.functions.amounts import total
from pegflow.functions.dates import MICROS_PER_SECOND, micros_between, period_number
from pegflow.operators.transfers import explode_wallet_legs

SESSION_GAP = timedelta(hours=2)
SESSION_KEY = ["wallet_address", "session_start"]


def within_gap(earlier: Column | str, later: Column | str, gap: timedelta) -> Column:
    return micros_between(earlier, later) <= int(
        gap.total_seconds() * MICROS_PER_SECOND
    )


def build_session_fragments(
    transfers: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each wallet's activity into fixed time buckets.

    A bucket is no longer than ``gap``, so its transfers belong to one session. This leaves only a few rows per
    day to sort even for a hot wallet, whereas ``session_window`` would sort all its transfers in one task.
    """
    time_bucket = period_number("block_timestamp", int(gap.total_seconds()))
    fragments = (
        explode_wallet_legs(transfers)
        .groupBy("wallet_address", time_bucket.alias("slot"))
        .agg(
            F.min("block_timestamp").alias("session_start"),
            F.max("block_timestamp").alias("session_end"),
            count("*").alias("leg_count"),
            total("inflow").alias("inflow"),
            total("outflow").alias("outflow"),
        )
    )
    return fragments.drop("slot")


def merge_sessions(fragments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge fragments or complete sessions that overlap or are at most ``gap`` apart."""
    wallet_window = Window.partitionBy("wallet_address").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        wallet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "opens",
            when(within_gap(max_prev_end, "session_start", gap), 0).otherwise(1),
        )
        .withColumn("session_no", F.sum("opens").over(wallet_window))
        .groupBy("wallet_address", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in ("leg_count", "inflow", "outflow")],
        )
        .drop("session_no")
    )
