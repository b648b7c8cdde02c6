"""Append-only streaming jobs: deduplicated transfers, transaction fees and alerts."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, explode, lit, when
from pyspark.sql.types import StructType

from pegflow.config import Lookback
from pegflow.defaults import WINDOW
from pegflow.functions.addresses import is_burn, is_mint
from pegflow.functions.amounts import AMOUNT_TYPE, fee_wei, wei_to_eth
from pegflow.functions.dates import dates_between, micros_between, utc_date
from pegflow.operators import staging
from pegflow.operators.accounts import current_labels
from pegflow.operators.counterparties import alias_labels_for_side
from pegflow.operators.reshape import union_by_name, find_new_rows, filter_to_range_of
from pegflow.operators.skew import salted_join, skew_aware_join
from pegflow.operators.validation import transfer_events
from pegflow.plans.ledger import Ledger
from pegflow.sources.schemas import (
    DATE,
    INSTANT,
    LONG,
    TEXT,
    TRANSACTION_KEY,
    build_schema,
)
from pegflow.sources.scratch import MaterializedFrame
from pegflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

RECEIPT_TOLERANCE = timedelta(days=7)
FEES_SCHEMA = build_schema(
    transaction_hash=TEXT,
    block_number=LONG,
    block_timestamp=INSTANT,
    from_address=TEXT,
    tx_status=LONG,
    fee_eth=AMOUNT_TYPE,
    block_date=DATE,
)


def stream_transfer_dedup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a deduplicated table of transfer events, handling redelivered and late-arriving records."""
    job = StreamJob(spark, source, target, "transfer_events", pace)
    stream_df = transfer_events(job.raw("token_transfers")).withColumn(
        "block_date", utc_date("block_timestamp")
    )
    events_table = job.output(stream_df.schema, partition_by="block_date")

    def append_new_events(batch: MaterializedFrame, batch_id: int) -> None:
        existing_df = filter_to_range_of(
            events_table.read_near(batch.rows), batch.rows, "block_number"
        )
        events_table.append(
            find_new_rows(batch.rows, existing_df, "block_number"), batch_id
        )

    job.run(stream_df, append_new_events)
    return events_table.read().drop("block_date")


def _join_fees(
    transactions: DataFrame, receipts: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join transactions to their receipts when both were ingested within ``tolerance`` of each other.

    Either input may contain both record types, so each is filtered on ``is_receipt``.
    """
    transactions_df = transactions.filter("NOT is_receipt").select(
        *TRANSACTION_KEY, "block_timestamp", "from_address", "ingested_at"
    )
    receipts_df = receipts.filter("is_receipt").select(
        *TRANSACTION_KEY,
        "tx_status",
        "fee_eth",
        col("ingested_at").alias("receipt_ingested_at"),
    )
    ingestion_gap_micros = F.abs(micros_between("ingested_at", "receipt_ingested_at"))
    return (
        skew_aware_join(transactions_df, receipts_df, TRANSACTION_KEY)
        .filter(ingestion_gap_micros <= tolerance // timedelta(microseconds=1))
        .withColumn("block_date", utc_date("block_timestamp"))
        .select(*FEES_SCHEMA.names)
    )


def stream_transaction_fees(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    tolerance: timedelta = RECEIPT_TOLERANCE,
) -> DataFrame:
    """Append the status and fee of each transaction ingested within ``tolerance`` of its receipt.

    A match is written by the micro-batch containing the later record, so arrival order does not matter.
    """
    job = StreamJob(spark, source, target, "transaction_fees", pace)
    transactions_df = staging.stage_transactions(
        job.raw("chain_transactions"), keep=("ingested_at",)
    ).select(
        *TRANSACTION_KEY,
        "ingested_at",
        lit(False).alias("is_receipt"),
        "block_timestamp",
        "from_address",
    )
    receipts_df = staging.stage_receipts(
        job.raw("chain_receipts"), keep=("ingested_at",)
    ).select(
        *TRANSACTION_KEY,
        "ingested_at",
        lit(True).alias("is_receipt"),
        "tx_status",
        wei_to_eth(fee_wei()).alias("fee_eth"),
    )
    stream_df = (
        union_by_name([transactions_df, receipts_df])
        .dropna(subset="transaction_hash")
        .withColumn("ingested_on", utc_date("ingested_at"))
    )
    state_table = job.state(stream_df.schema, partition_by="ingested_on")
    fees_table = job.output(FEES_SCHEMA, partition_by="block_date")
    tolerance_days = math.ceil(tolerance / timedelta(days=1))
    date_range = dates_between(
        date_sub("ingested_on", tolerance_days), date_add("ingested_on", tolerance_days)
    )

    def append_matches(batch: MaterializedFrame, batch_id: int) -> None:
        batch_df = batch.rows
        partition_dates_df = (
            batch_df.select("ingested_on")
            .distinct()
            .withColumn("ingested_on", explode(date_range))
        )
        state_df = filter_to_range_of(
            state_table.read_near(partition_dates_df), batch_df, "block_number"
        )
        matched_df = union_by_name(
            [
                _join_fees(batch_df, union_by_name([batch_df, state_df]), tolerance),
                _join_fees(state_df, batch_df, tolerance),
            ]
        )
        fees_table.append(matched_df, batch_id)
        state_table.append(batch_df, batch_id)

    job.run(stream_df, append_matches)
    return fees_table.read().drop("block_date")


def stream_large_transfer_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
    pace: Pace = AVAILABLE_NOW,
    threshold: int = 100_000,
) -> DataFrame:
    """Append one alert per large mint, burn or transfer, with the current sender and recipient labels.

    Rows are deduplicated before labels are joined, so relabelling a wallet cannot trigger a duplicate alert.
    """
    job = StreamJob(spark, source, target, "large_transfer_alerts", pace)
    large_transfers_df = (
        job.tracked(window)
        .filter(col("amount") >= threshold)
        .drop("block_number", "asset_name", "issuer")
        .withColumn(
            "alert_kind",
            when(is_mint(), "mint").when(is_burn(), "burn").otherwise("transfer"),
        )
    )
    schema = StructType(
        [
            *large_transfers_df.schema,
            *build_schema(from_category=TEXT, to_category=TEXT),
        ]
    )
    alerts_table = job.output(schema, partition_by="block_date")

    def append_alerts(batch: MaterializedFrame, batch_id: int) -> None:
        new_alerts_df = find_new_rows(
            batch.rows, alerts_table.read_near(batch.rows), "transaction_hash"
        )
        labels_df = current_labels(Ledger(spark, source).labels)
        for side in ("from", "to"):
            new_alerts_df = salted_join(
                new_alerts_df,
                alias_labels_for_side(side, labels_df),
                [f"{side}_address"],
                "left",
                at_most=batch.count,
            )
        alerts_table.append(new_alerts_df.select(*schema.names), batch_id)

    job.run(large_transfers_df, append_alerts)
    return alerts_table.read().drop("block_date")
