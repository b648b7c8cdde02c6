"""Data quality audits of the raw tables: referential integrity and ingestion lag."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, when

from pegflow.functions.amounts import total
from pegflow.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    utc_date,
)
from pegflow.operators.reshape import union_by_name
from pegflow.operators.skew import collapse_duplicates_if_skewed
from pegflow.sources.schemas import TRANSACTION_KEY

LATE_AFTER_SECONDS = SECONDS_PER_HOUR


def _count_matches(
    left: DataFrame, right: DataFrame, join_keys: list[str], **conditions: Column
) -> DataFrame:
    """Sum ``copies`` per date for ``left`` rows that meet each condition on their number of ``matches`` in ``right``."""
    match_counts = right.groupBy(*join_keys).agg(count("*").alias("matches"))
    joined = left.join(match_counts, join_keys, "left").fillna({"matches": 0})
    return joined.groupBy("block_date").agg(
        *[
            total("copies", condition).alias(name)
            for name, condition in conditions.items()
        ]
    )


def source_integrity_audit(
    blocks: DataFrame,
    transactions: DataFrame,
    receipts: DataFrame,
    transfers: DataFrame,
) -> DataFrame:
    """Report daily row counts and the number of rows with missing or duplicate matches in related tables."""
    all_rows = lit(True)
    no_match = col("matches") == 0
    multiple_matches = col("matches") > 1
    by_block = transactions.groupBy("block_date", "block_number").agg(
        count("*").alias("copies")
    )
    by_key = collapse_duplicates_if_skewed(
        transactions.select("block_date", *TRANSACTION_KEY), "block_number"
    )
    by_hash, transfers_by_hash = (
        collapse_duplicates_if_skewed(
            df.select("block_date", "transaction_hash"), "transaction_hash"
        )
        for df in (transactions, transfers)
    )
    audit_counts = union_by_name(
        [
            blocks.groupBy("block_date").agg(count("*").alias("block_rows")),
            _count_matches(
                by_block,
                blocks,
                ["block_number"],
                transaction_rows=all_rows,
                without_block=no_match,
            ),
            _count_matches(
                by_hash, receipts, ["transaction_hash"], without_receipt=no_match
            ),
            _count_matches(
                by_key,
                receipts,
                TRANSACTION_KEY,
                not_in_block=no_match,
                several_receipts=multiple_matches,
            ),
            _count_matches(
                transfers_by_hash,
                transactions,
                ["transaction_hash"],
                transfer_rows=all_rows,
                orphan_transfers=no_match,
            ),
        ]
    )
    daily = audit_counts.groupBy("block_date").agg(
        *[total(name).alias(name) for name in audit_counts.columns[1:]]
    )
    return daily.select(
        "block_date",
        "block_rows",
        "transaction_rows",
        "transfer_rows",
        "without_block",
        "without_receipt",
        (col("not_in_block") - col("without_receipt")).alias("receipt_elsewhere"),
        "several_receipts",
        "orphan_transfers",
    )


def late_arrival_report(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the lag between block time and ingestion time per table and day.

    Percentiles are exact. They are computed from a histogram with one-second buckets, whose size scales with
    the maximum lag rather than the row count.
    """
    group_cols = ["source_table", "block_date"]
    ingestion_lags = union_by_name(
        raw_df.select(
            lit(name).alias("source_table"),
            utc_date("block_timestamp").alias("block_date"),
            floor(
                micros_between("block_timestamp", "ingested_at") / MICROS_PER_SECOND
            ).alias("lag"),
            "ingested_at",
        )
        for name, raw_df in raw_tables.items()
    )
    histogram = ingestion_lags.groupBy(*group_cols, "lag").agg(
        count("*").alias("rows"),
        count_if(utc_date("ingested_at") > col("block_date")).alias("next_day_rows"),
        F.max("ingested_at").alias("complete_at"),
    )
    day_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "rows_so_far": F.sum("rows").over(day_window.orderBy("lag")),
            "day_rows": F.sum("rows").over(day_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("rows_so_far") >= percent * col("day_rows"), col("lag"))
        )

    return cumulative.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        total("rows", col("lag") > LATE_AFTER_SECONDS).alias("late_rows"),
        F.sum("next_day_rows").alias("next_day_rows"),
        percentile(50).alias("median_lag_seconds"),
        percentile(99).alias("p99_lag_seconds"),
        F.max("complete_at").alias("complete_at"),
    )
