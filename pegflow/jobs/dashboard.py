"""Export the monitoring dashboard's panel data for one scope as CSV files for any charting tool."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from pegflow.config import Scope
from pegflow.jobs.concurrency import run_concurrently
from pegflow.operators import reports, wallet_reports
from pegflow.operators.marts import Marts
from pegflow.sources.csv_files import write_csv


def build_dashboard_panels(
    marts: Marts, scope: Scope, top_wallets: int = 25
) -> dict[str, DataFrame]:
    """Return DataFrames by panel name. Row counts are bounded by the date range, registry size or ``top_wallets``."""
    scoped_marts, _ = reports.apply_scope(marts, scope)
    rankings = {
        f"wallets_by_{mode}": wallet_reports.rank_wallets(
            scoped_marts.wallets, mode, top_wallets
        )
        for mode in wallet_reports.RANKING_MODES
    }
    return {
        "overview_kpis": reports.overview_kpis(
            scoped_marts.network, scoped_marts.share
        ),
        "network_trend": reports.network_trend(
            scoped_marts.network, scoped_marts.share
        ),
        "asset_metric_series": reports.asset_metric_series(scoped_marts.flows),
        "asset_snapshot": reports.asset_snapshot(scoped_marts.flows),
        "latest_asset_rows": reports.latest_asset_rows(scoped_marts.flows),
        "wallet_type_mix": wallet_reports.count_wallet_types(scoped_marts.wallets),
        **rankings,
    }


def write_dashboard(
    marts: Marts, scope: Scope, output: str, top_wallets: int = 25
) -> None:
    """Write one CSV file per panel to the ``output`` directory."""
    panels = build_dashboard_panels(marts, scope, top_wallets)
    writes = [
        partial(write_csv, df, f"{output}/{name}.csv", df.columns)
        for name, df in panels.items()
    ]
    run_concurrently(marts.flows.sparkSession, *writes)
