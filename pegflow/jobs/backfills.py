"""Backfill stored marts after registry edits or for historical dates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper
from pyspark.sql.types import StructType

from pegflow.config import Lookback
from pegflow.defaults import WINDOW
from pegflow.jobs.warehouse import Warehouse, replace_registry, store_registry
from pegflow.operators import marts, registry, staging
from pegflow.plans.ledger import Ledger
from pegflow.sources.schemas import (
    FLOWS_MART,
    LONG,
    MART_SCHEMAS,
    NETWORK_MART,
    REGISTRY_TABLE,
    build_schema,
)
from pegflow.sources.scratch import MaterializedFrame, resolve_target
from pegflow.sources.tables import Table, store

REJECTED_EDITS = "rejected_registry_edits"
NETWORK_HISTORY = "network_history"


def _apply_registry_edits(warehouse: Warehouse, ledger: Ledger) -> MaterializedFrame:
    """Return the registry with the source's edits applied, and store rejected edits with their reasons."""
    edits = ledger.raw("registry_edits")
    store(registry.get_rejected_edits(edits), warehouse.location, REJECTED_EDITS)
    return MaterializedFrame(registry.apply_edits(ledger.registry, edits))


def edit_registry(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Apply the requested edits to the stored registry only. The marts pick them up on the next build or update."""
    warehouse = Warehouse(spark, target)
    updated_registry = _apply_registry_edits(warehouse, warehouse.ledger(source))
    assets = replace_registry(updated_registry.rows, target)
    updated_registry.discard()
    return assets


def registry_edit_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
) -> DataFrame:
    """Apply the requested registry edits and recompute the flows mart for the affected symbols.

    Whole symbols are recomputed because assets with the same symbol share a wallet count. The registry is
    overwritten last, so an interrupted run detects the same changes on retry.
    """
    warehouse = Warehouse(spark, resolve_target(spark, target, "warehouse"))
    ledger = warehouse.ledger(source, window)
    mart = warehouse.table(FLOWS_MART)
    if not warehouse.table(REGISTRY_TABLE).exists():
        store_registry(ledger.registry, warehouse.location)
    if not mart.exists():
        mart.replace(ledger.flows)

    updated_registry = _apply_registry_edits(warehouse, ledger)
    if changed_symbols := registry.find_changed_symbols(
        ledger.registry, updated_registry.rows
    ):
        is_changed = upper("asset_symbol").isin(changed_symbols)
        rebuilt_flows = Ledger(
            spark, source, window, updated_registry.rows.filter(is_changed)
        ).flows
        mart.replace(mart.read().filter(~is_changed).unionByName(rebuilt_flows))
        store_registry(updated_registry.rows, warehouse.location)
    updated_registry.discard()
    warehouse.refresh_views()
    return mart.read()


class NetworkHistory:
    """The full-history network mart, partitioned by date in ``target``. Existing partitions are treated as complete."""

    def __init__(self, spark: SparkSession, target: str):
        schema = StructType([*MART_SCHEMAS[NETWORK_MART], *build_schema(run_no=LONG)])
        self.table = Table(
            spark, f"{target}/{NETWORK_HISTORY}", schema, partition_by="block_date"
        )

    def backfill(
        self,
        source: str,
        first: date | None = None,
        last: date | None = None,
        days_per_step: int = 31,
    ) -> list[date]:
        """Write the missing partitions from ``first`` through ``last`` and return their dates.

        Dates are committed in batches of ``days_per_step``, so an interruption loses at most one batch.
        """
        ledger = Ledger(self.table.spark, source)

        def read_raw(name: str, start: date | None, end: date | None) -> DataFrame:
            return staging.filter_block_dates(ledger.raw(name), start, end)

        source_dates = self.table.partitions_of(
            staging.stage_transactions(read_raw("chain_transactions", first, last))
        )
        pending_dates = sorted(
            date.fromisoformat(day)
            for day in set(source_dates) - set(self.table.partitions())
        )
        run_no = self._next_run_no()
        for offset in range(0, len(pending_dates), days_per_step):
            batch_dates = pending_dates[offset : offset + days_per_step]
            transactions = staging.stage_transactions(
                read_raw("chain_transactions", batch_dates[0], batch_dates[-1])
            )
            activity = marts.daily_network_activity(
                transactions.filter(col("block_date").isin(batch_dates)),
                ledger.receipts,
                staging.stage_blocks(
                    read_raw("chain_blocks", batch_dates[0], batch_dates[-1])
                ),
            )
            self.table.replace_partitions(
                activity.withColumn("run_no", lit(run_no).cast(LONG))
            )
        if not self.table.exists():
            self.table.replace(self.table.read())
        return pending_dates

    def _next_run_no(self) -> int:
        """Return the next run number. The run that creates the table is run 1, even if it writes no partitions."""
        return (
            (self.table.read().agg(F.max("run_no")).first()[0] or 1) + 1
            if self.table.exists()
            else 1
        )


def network_history_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
) -> DataFrame:
    """Backfill the network mart over all history: one run for the dates before the lookback, one for the rest."""
    history = NetworkHistory(spark, resolve_target(spark, target, "history"))
    history.backfill(source, last=window.start - timedelta(days=1))
    history.backfill(source)
    return history.table.read()
