"""Classify raw transfers as accepted, duplicate or invalid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lower, row_number, spark_partition_id, when

from pegflow.functions.addresses import is_well_formed
from pegflow.functions.amounts import digits_or_null
from pegflow.functions.dates import utc_date
from pegflow.operators.skew import is_skewed
from pegflow.sources.schemas import RAW_SCHEMAS

ACCEPTED = "accepted"

_TRANSFER_COLUMNS = RAW_SCHEMAS["token_transfers"].names
_ADDRESS_COLUMNS = ("address", "from_address", "to_address")


def lowercase_addresses(raw: DataFrame) -> DataFrame:
    return raw.withColumns({name: lower(name) for name in _ADDRESS_COLUMNS})


def transfer_events(raw: DataFrame) -> DataFrame:
    """Select and normalize the columns that identify an event, so duplicate deliveries become identical rows."""
    events = lowercase_addresses(raw.select(*_TRANSFER_COLUMNS)).drop("ingested_at")
    return events.withColumnRenamed("address", "token_address")


def _mark_duplicates(df: DataFrame, partition_col: Column | str) -> DataFrame:
    """Mark all but the earliest accepted row per event key and ``partition_col`` as ``repeat``."""
    event_key = [
        lower(name) if name in _ADDRESS_COLUMNS else name
        for name in _TRANSFER_COLUMNS
        if name != "ingested_at"
    ]
    row_num = row_number().over(
        Window.partitionBy(*event_key, partition_col).orderBy(
            "ingested_at", *_ADDRESS_COLUMNS
        )
    )
    outcome = col("outcome")
    return df.withColumn(
        "outcome",
        when((outcome == ACCEPTED) & (row_num > 1), "repeat").otherwise(outcome),
    )


def classify_transfers(raw: DataFrame) -> DataFrame:
    """Add ``block_date`` and ``outcome`` to otherwise unchanged rows.

    The outcome is ``bad_address`` or ``bad_quantity`` for invalid rows, ``accepted`` for the earliest delivery
    of an event and ``repeat`` for its duplicates. If the input is skewed, duplicates are first marked within each
    input partition, and only each partition's earliest delivery is compared globally.
    """
    valid_address, valid_sender, valid_receiver = (
        is_well_formed(lower(name)) for name in _ADDRESS_COLUMNS
    )
    outcome = (
        when(~(valid_address & valid_sender & valid_receiver), "bad_address")
        .when(digits_or_null("quantity").isNull(), "bad_quantity")
        .otherwise(ACCEPTED)
    )
    classified = raw.select(
        *_TRANSFER_COLUMNS,
        utc_date("block_timestamp").alias("block_date"),
        outcome.alias("outcome"),
        spark_partition_id().alias("split"),
    )
    if is_skewed("block_number", raw):
        classified = _mark_duplicates(classified, "split")
    return _mark_duplicates(
        classified, when(col("outcome") != ACCEPTED, col("split"))
    ).drop("split")
