"""Lazily built DataFrames for a single source, from staged tables to marts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pegflow.config import Lookback, Scope
from pegflow.functions.dates import SHORT_SPAN_DAYS
from pegflow.operators import marts, staging, transfers
from pegflow.operators.marts import Marts
from pegflow.sources.raw import read_source
from pegflow.sources.schemas import REGISTRY_TABLE


@dataclass(frozen=True)
class Ledger:
    """A source filtered to a lookback ``window``, or its full history if no window is given.

    ``own_registry`` overrides the source's monitored assets table. ``ingested_before`` gives a point-in-time view
    of transfers, transactions and receipts; other tables are unaffected. ``scope`` further restricts the date range.
    """

    spark: SparkSession
    source: str
    window: Lookback | None = None
    own_registry: DataFrame | None = None
    ingested_before: datetime | None = None
    scope: Scope = Scope()

    def raw(self, table_name: str) -> DataFrame:
        df = read_source(self.spark, self.source, table_name)
        if table_name in ("token_transfers", "chain_transactions", "chain_receipts"):
            df = staging.filter_by_arrival_time(
                df, "ingested_at", None, self.ingested_before
            )
        has_block_timestamp = "block_timestamp" in df.columns
        return (
            staging.filter_block_dates(df, self.scope.start, self.scope.end)
            if has_block_timestamp
            else df
        )

    @cached_property
    def registry(self) -> DataFrame:
        return (
            self.raw(REGISTRY_TABLE) if self.own_registry is None else self.own_registry
        )

    @cached_property
    def assets(self) -> DataFrame:
        return staging.stage_assets(self.registry)

    @cached_property
    def blocks(self) -> DataFrame:
        return staging.stage_blocks(self.raw("chain_blocks"), self.window)

    @cached_property
    def transactions(self) -> DataFrame:
        return staging.stage_transactions(self.raw("chain_transactions"), self.window)

    @cached_property
    def receipts(self) -> DataFrame:
        return staging.stage_receipts(self.raw("chain_receipts"))

    @cached_property
    def transfers(self) -> DataFrame:
        return staging.stage_token_transfers(self.raw("token_transfers"), self.window)

    @cached_property
    def accounts(self) -> DataFrame:
        return staging.stage_accounts(self.raw("chain_accounts"))

    @cached_property
    def labels(self) -> DataFrame:
        return staging.stage_labels(self.raw("wallet_labels"))

    def track(self, raw_transfers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Build tracked transfers from a raw batch or stream, retaining the raw columns listed in ``keep``."""
        staged_transfers = staging.stage_token_transfers(
            raw_transfers, self.window, keep
        )
        return transfers.tracked_transfers(staged_transfers, self.assets, keep)

    @cached_property
    def tracked(self) -> DataFrame:
        return transfers.tracked_transfers(self.transfers, self.assets)

    @cached_property
    def short_span(self) -> bool:
        """Whether transfers end within ``SHORT_SPAN_DAYS`` of the window start. The check can use Parquet statistics."""
        if self.window is None or self.window.days >= SHORT_SPAN_DAYS:
            return False
        cutoff_date = self.window.start + timedelta(days=SHORT_SPAN_DAYS)
        return staging.filter_block_dates(
            self.raw("token_transfers"), cutoff_date
        ).isEmpty()

    @cached_property
    def payments(self) -> DataFrame:
        return transfers.payments(self.tracked)

    @cached_property
    def transaction_stats(self) -> DataFrame:
        """The subset of the network mart used as the baseline for shares and trends. Does not read blocks."""
        return marts.daily_transaction_stats(self.transactions, self.receipts)

    @cached_property
    def network(self) -> DataFrame:
        return marts.daily_network_activity(
            self.transactions, self.receipts, self.blocks
        )

    @cached_property
    def flows(self) -> DataFrame:
        return marts.stablecoin_daily_flows(self.tracked)

    @cached_property
    def share(self) -> DataFrame:
        return marts.stablecoin_network_share(self.tracked, self.transaction_stats)

    @cached_property
    def wallets(self) -> DataFrame:
        return marts.stablecoin_wallet_activity(
            self.tracked, self.accounts, self.short_span
        )

    @property
    def marts(self) -> Marts:
        share = marts.stablecoin_network_share(self.tracked, self.network)
        return Marts(self.network, self.flows, share, self.wallets)

    def staged_views(self) -> dict[str, DataFrame]:
        """Return the staged DataFrames keyed by published view name."""
        return {
            "staged_blocks": self.blocks,
            "staged_transactions": self.transactions,
            "staged_receipts": self.receipts,
            "staged_token_transfers": staging.to_published_transfers(self.transfers),
            "staged_accounts": self.accounts.select("address", "is_contract"),
            "staged_assets": self.assets,
        }
