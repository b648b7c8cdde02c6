"""Dashboard reports computed directly from a source.

Spark prunes each mart to the columns a report reads. To serve many reports, build the warehouse once and pass
``Warehouse.marts()`` to the same operators.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pegflow.config import Lookback, Scope
from pegflow.defaults import SCOPE, WINDOW
from pegflow.operators import marts, reports, wallet_reports
from pegflow.plans.ledger import Ledger
from pegflow.sources.scratch import MaterializedFrame


def _build_network_and_share(
    ledger: Ledger, *metric_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Build a column-pruned network mart and the share mart, joining transactions and receipts only once."""
    network = MaterializedFrame(
        ledger.transaction_stats.select(
            "block_date", "transaction_count", *metric_columns
        )
    ).rows
    return network, marts.stablecoin_network_share(ledger.tracked, network)


def _report_from_materialized_wallets(
    ledger: Ledger, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build a small report that scans the wallet mart twice. The mart is materialized once and then released."""
    wallets = MaterializedFrame(ledger.wallets.drop("first_seen_at", "last_seen_at"))
    return wallets.advance(build_report(wallets.rows)).rows


def overview_kpis(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Compute the four headline KPIs and their week-over-week change."""
    return reports.overview_kpis(
        *_build_network_and_share(Ledger(spark, source, window))
    )


def report_filter_options(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """List the dates and symbols available as report filters, and any empty marts."""
    return reports.get_filter_options(Ledger(spark, source, window).marts)


def subset_network_share(
    spark: SparkSession, source: str, window: Lookback = WINDOW, scope: Scope = SCOPE
) -> DataFrame:
    """Estimate the daily network share of the selected assets using only the marts."""
    ledger = Ledger(spark, source, window, scope=scope)
    return reports.subset_network_share(ledger.transaction_stats, ledger.flows, scope)


def exact_subset_share(
    spark: SparkSession, source: str, window: Lookback = WINDOW, scope: Scope = SCOPE
) -> DataFrame:
    """Compute the daily network share of the selected assets, deduplicating wallets and transactions across them."""
    ledger = Ledger(spark, source, window, scope=scope)
    return reports.exact_subset_share(ledger.tracked, ledger.transaction_stats, scope)


def network_trend(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Compare daily monitored-asset activity with network-wide transactions and fees."""
    return reports.network_trend(
        *_build_network_and_share(Ledger(spark, source, window), "total_gas_paid_eth")
    )


def network_growth_split(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Split the daily change in network usage between monitored assets and other activity."""
    ledger = Ledger(spark, source, window)
    return reports.network_growth_split(
        ledger.transaction_stats, marts.tracked_daily_totals(ledger.tracked)
    )


def volume_change_attribution(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Attribute the daily change in volume to assets and issuers."""
    return reports.volume_change_attribution(Ledger(spark, source, window).flows)


def asset_metric_series(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Return each asset's daily volume, transfers and issuance in long format."""
    return reports.asset_metric_series(Ledger(spark, source, window).flows)


def asset_snapshot(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Return each asset's latest daily metrics with its baseline active wallet count."""
    return reports.asset_snapshot(Ledger(spark, source, window).flows)


def latest_asset_rows(
    spark: SparkSession, source: str, window: Lookback = WINDOW, k: int = 20
) -> DataFrame:
    """Return the latest daily flow rows for each symbol."""
    return reports.latest_asset_rows(Ledger(spark, source, window).flows, k)


def latest_mint_burn_days(
    spark: SparkSession, source: str, window: Lookback = WINDOW, k: int = 100
) -> DataFrame:
    """Return the most recent asset-days on which tokens were minted or burned."""
    return reports.latest_mint_burn_days(Ledger(spark, source, window).flows, k)


def top_net_flow_wallets(
    spark: SparkSession, source: str, window: Lookback = WINDOW, k: int = 50
) -> DataFrame:
    """Return the top ``k`` asset-wallet pairs by absolute net flow."""
    return wallet_reports.top_net_flow_wallets(Ledger(spark, source, window).wallets, k)


def wallet_rankings(
    spark: SparkSession, source: str, window: Lookback = WINDOW, k: int = 25
) -> DataFrame:
    """Return the top ``k`` wallets per segment by net flow, inflow, outflow and transaction count."""
    return _report_from_materialized_wallets(
        Ledger(spark, source, window), partial(wallet_reports.wallet_rankings, k=k)
    )


def wallet_type_mix(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Compare active contract and non-contract accounts, overall and among the exported wallets."""
    return _report_from_materialized_wallets(
        Ledger(spark, source, window), wallet_reports.wallet_type_mix
    )


def unlabeled_review_queue(
    spark: SparkSession, source: str, window: Lookback = WINDOW, k: int = 100
) -> DataFrame:
    """Return the unlabelled wallets with the largest net flow."""
    ledger = Ledger(spark, source, window)
    return wallet_reports.unlabeled_review_queue(ledger.wallets, ledger.labels, k)
