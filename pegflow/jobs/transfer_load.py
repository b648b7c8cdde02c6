"""Load raw transfers into a clean table and quarantine rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit

from pegflow.jobs.concurrency import run_concurrently
from pegflow.operators.validation import (
    ACCEPTED,
    classify_transfers,
    lowercase_addresses,
)
from pegflow.sources.raw import require_columns, read_source
from pegflow.sources.scratch import MaterializedFrame, resolve_target
from pegflow.sources.tables import Table


class TransferStore:
    """The ``clean`` and ``quarantine`` tables in ``target``, both partitioned by date."""

    def __init__(self, spark: SparkSession, target: str):
        self.clean = Table(
            spark, f"{target}/clean_transfers", partition_by="block_date"
        )
        self.quarantine = Table(
            spark, f"{target}/quarantined_transfers", partition_by="block_date"
        )

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite the date partitions present in ``raw_df``, which must contain all deliveries for those dates."""
        classified = MaterializedFrame(
            classify_transfers(raw_df),
            days=collect_set(col("block_date").cast("string")),
        )
        days = classified.stats["days"]
        is_accepted = col("outcome") == ACCEPTED
        clean_df = lowercase_addresses(classified.rows.filter(is_accepted)).drop(
            "outcome"
        )
        run_concurrently(
            raw_df.sparkSession,
            lambda: self.clean.replace_partitions(clean_df, drop=days),
            lambda: self.quarantine.replace_partitions(
                classified.rows.filter(~is_accepted), drop=days
            ),
        )
        classified.discard()

    def outcomes(self) -> DataFrame:
        """Count the stored rows per date and outcome."""
        transfers = (
            self.clean.read()
            .withColumn("outcome", lit(ACCEPTED))
            .unionByName(self.quarantine.read())
        )
        return transfers.groupBy("block_date", "outcome").agg(
            count("*").alias("row_count")
        )


def validated_transfer_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all raw transfers, quarantine invalid and duplicate rows, and count the outcomes per date."""
    require_columns(spark, source, "token_transfers")
    transfer_store = TransferStore(spark, resolve_target(spark, target, "transfers"))
    transfer_store.load(read_source(spark, source, "token_transfers"))
    return transfer_store.outcomes()
