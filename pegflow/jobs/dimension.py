"""Wallet dimension table, with one row of attributes per address."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pegflow.config import start_of_day
from pegflow.defaults import WINDOW
from pegflow.operators.accounts import build_address_facts, combine_address_facts
from pegflow.operators.staging import filter_by_arrival_time
from pegflow.plans.ledger import Ledger
from pegflow.sources.scratch import resolve_target
from pegflow.sources.tables import Table


class WalletDimension:
    """The wallet dimension stored in ``target``. Loads are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, target: str):
        self.table = Table(spark, f"{target}/wallet_dimension")

    def merge(self, accounts: DataFrame, labels: DataFrame) -> None:
        """Upsert staged account records and labels, writing only the rows for their addresses."""
        facts = build_address_facts(accounts, labels)
        if self.table.exists():
            existing_facts = self.table.read().join(
                facts.select("address").distinct(), "address", "left_semi"
            )
            facts = facts.unionByName(existing_facts)
        self.table.merge(combine_address_facts(facts), ["address"])

    def read(self) -> DataFrame:
        # The table stores whether any record marked the address as a non-contract, since a later load may conflict.
        has_conflict = col("is_contract") & col("called_ordinary")
        df = self.table.read().withColumn("called_ordinary", has_conflict)
        return df.withColumnRenamed("called_ordinary", "flag_conflict")


def wallet_dimension_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = (start_of_day(WINDOW.start),),
) -> DataFrame:
    """Upsert account records and labels into the dimension, in incremental loads split at ``cutoffs``."""
    ledger = Ledger(spark, source)
    dimension = WalletDimension(spark, resolve_target(spark, target, "dimension"))
    for since, before in pairwise([None, *cutoffs, None]):
        dimension.merge(
            filter_by_arrival_time(ledger.accounts, "ingested_at", since, before),
            filter_by_arrival_time(ledger.labels, "labeled_at", since, before),
        )
    return dimension.read()
