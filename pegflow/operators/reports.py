"""Reports over the three daily marts: filters, KPIs, trends and change attribution.

Reports treat null metrics as 0. The daily marts have one row per day, or per day and asset, so window sizes
are bounded by the number of dates and assets rather than by transaction volume.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    desc,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from pegflow.config import Scope
from pegflow.functions.amounts import (
    AMOUNT_TYPE,
    to_approx_tokens,
    to_base_units,
    exact_abs,
    zero_if_null,
    safe_ratio,
)
from pegflow.functions.text import format_metric
from pegflow.operators.marts import Marts, stablecoin_network_share
from pegflow.operators.quality import find_empty_relations
from pegflow.operators.ranking import top_k_per_group
from pegflow.operators.reshape import fill_dates, cross_join_single_rows, union_by_name
from pegflow.operators.wallet_reports import filter_wallet_segment
from pegflow.sources.schemas import (
    ASSET_KEY,
    FLOWS_KEY,
    MART_SCHEMAS,
    NETWORK_MART,
    SHARE_MART,
)

# Number of preceding rows in the "prior week". Missing dates are skipped, not counted as 0.
PRIOR_ROWS = 7

SERIES_METRICS = (
    "quantity_transferred",
    "transfer_count",
    "minted_quantity",
    "burned_quantity",
    "net_issuance",
)

# KPIs per mart, mapped to the number of decimal places to display.
KPIS = {
    NETWORK_MART: {"transaction_count": 0},
    SHARE_MART: {
        "share_of_network_transactions": 4,
        "stablecoin_quantity_transferred": 2,
        "stablecoin_active_wallet_count": 0,
    },
}


def prior_week_window(*keys: str) -> WindowSpec:
    """Return a window over the ``PRIOR_ROWS`` rows preceding the current row of a daily series."""
    return Window.partitionBy(*keys).orderBy("block_date").rowsBetween(-PRIOR_ROWS, -1)


def filter_date_range(
    daily: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive. Either bound may be ``None``; null dates are dropped."""
    block_date = col("block_date")
    return daily.filter(block_date.between(start or block_date, end or block_date))


def filter_assets(mart: DataFrame, symbols: Collection[str]) -> DataFrame:
    """Filter to the given symbols, or return all rows if ``symbols`` is empty."""
    return mart.filter(col("asset_symbol").isin(*symbols)) if symbols else mart


def list_asset_symbols(flows: DataFrame) -> list[str]:
    """Collect the sorted distinct symbols in ``flows``. The result is bounded by the registry size."""
    return flows.agg(sort_array(collect_set("asset_symbol"))).first()[0]


def get_filter_options(marts: Marts) -> DataFrame:
    """Return a single row with the dates and symbols available for filtering and the names of any empty marts."""
    options = cross_join_single_rows(
        marts.flows.agg(
            F.min("block_date").alias("first_date"),
            F.max("block_date").alias("last_date"),
            sort_array(collect_set("asset_symbol")).alias("asset_symbols"),
        ),
        marts.share.agg(F.max("block_date").alias("latest_day")),
        find_empty_relations(marts.by_name()).toDF("empty_marts"),
    )
    return options.select(
        "first_date", "last_date", "latest_day", "asset_symbols", "empty_marts"
    )


def subset_network_share(
    network: DataFrame, flows: DataFrame, scope: Scope
) -> DataFrame:
    """Estimate the share mart for a subset of assets from the other marts, for every network date in scope.

    Per-asset distinct counts are summed, so a wallet or transaction seen in two assets is double-counted.
    """
    metric_cols = (
        "transfer_count",
        "transaction_count",
        "active_wallet_count",
        "quantity_transferred",
    )
    totals = (
        filter_assets(flows, scope.symbols)
        .groupBy("block_date")
        .agg(*[F.sum(name).alias(f"stablecoin_{name}") for name in metric_cols])
    )
    share = safe_ratio("stablecoin_transaction_count", "network_transaction_count")
    return (
        filter_date_range(network, scope.start, scope.end)
        .select(
            "block_date", col("transaction_count").alias("network_transaction_count")
        )
        .join(totals, "block_date", "left")
        .withColumn("share_of_network_transactions", share)
        .select(*MART_SCHEMAS[SHARE_MART].names, lit(True).alias("share_is_estimated"))
        .fillna(0)
    )


def exact_subset_share(
    transfers: DataFrame, network: DataFrame, scope: Scope
) -> DataFrame:
    """Compute the share mart for a subset of assets directly from their transfers to avoid double-counting."""
    scoped_transfers = filter_assets(
        filter_date_range(transfers, scope.start, scope.end), scope.symbols
    )
    return stablecoin_network_share(scoped_transfers, network)


def apply_scope(marts: Marts, scope: Scope) -> tuple[Marts, bool]:
    """Return the marts filtered to ``scope`` and whether the share mart was estimated for a subset of assets.

    Wallet rows cover the whole lookback period and have no date, so the date filter does not apply to them.
    """
    is_estimated = bool(scope.symbols) and set(scope.symbols) != set(
        list_asset_symbols(marts.flows)
    )
    share = (
        subset_network_share(marts.network, marts.flows, scope)
        if is_estimated
        else marts.share
    )
    scoped_marts = Marts(
        network=filter_date_range(marts.network, scope.start, scope.end),
        flows=filter_assets(
            filter_date_range(marts.flows, scope.start, scope.end), scope.symbols
        ),
        share=filter_date_range(share, scope.start, scope.end),
        wallets=filter_wallet_segment(
            filter_assets(marts.wallets, scope.symbols), scope.segment
        ),
    )
    return scoped_marts, is_estimated


def prior_week_comparison(value: Column | str) -> Column:
    """Aggregate a series' most recent rows, ranked from 1, into a struct of ``latest``, ``prior`` and ``delta``.

    ``prior`` is the mean of the rows after the first. Missing values default to 0, so empty input yields zeros.
    """
    value = zero_if_null(value).cast("double")
    is_latest = col("rank_no") == 1
    latest = zero_if_null(F.max(when(is_latest, value)))
    prior = zero_if_null(avg(when(~is_latest, value)))
    # Treat deltas within the mean's floating-point rounding error as 0 to avoid a spurious sign.
    tolerance = PRIOR_ROWS * sys.float_info.epsilon * F.max(F.abs(value))
    delta = when(F.abs(latest - prior) <= tolerance, 0.0).otherwise(latest - prior)
    return struct(latest.alias("latest"), prior.alias("prior"), delta.alias("delta"))


def compare_latest_to_prior(daily: DataFrame, metrics: Collection[str]) -> DataFrame:
    """Return a single row with the latest ``block_date`` and each metric's ``prior_week_comparison``."""
    recent = top_k_per_group(daily, [desc("block_date")], PRIOR_ROWS + 1)
    return recent.agg(
        F.max("block_date").alias("block_date"),
        *[prior_week_comparison(m).alias(m) for m in metrics],
    )


def overview_kpis(network: DataFrame, share: DataFrame) -> DataFrame:
    """Return each KPI and its change from the prior-week mean, as numbers and as display text."""

    def kpi_struct(metric: str, decimals: int) -> Column:
        comparison = col(metric)
        return struct(
            lit(metric).alias("metric"),
            comparison["latest"].alias("latest_value"),
            comparison["prior"].alias("prior_mean"),
            comparison["delta"].alias("delta"),
            format_metric(comparison["latest"], decimals, grouped=True).alias(
                "value_text"
            ),
            format_metric(
                comparison["delta"], decimals, grouped=True, signed=True
            ).alias("delta_text"),
        )

    return union_by_name(
        compare_latest_to_prior(mart, KPIS[name]).select(
            inline(array(*[kpi_struct(*kpi) for kpi in KPIS[name].items()]))
        )
        for name, mart in {NETWORK_MART: network, SHARE_MART: share}.items()
    )


def network_trend(network: DataFrame, share: DataFrame) -> DataFrame:
    """Left-join daily share metrics to network transaction counts and fees, which are null for unmatched dates."""
    share_metrics = share.select(
        "block_date", "stablecoin_transaction_count", "share_of_network_transactions"
    )
    network_metrics = network.select(
        "block_date", "transaction_count", "total_gas_paid_eth"
    )
    return share_metrics.fillna(0).join(network_metrics.fillna(0), "block_date", "left")


def asset_metric_series(
    flows: DataFrame, metrics: Sequence[str] = SERIES_METRICS
) -> DataFrame:
    """Unpivot the flows mart to one row per day, asset and metric for charting."""
    wide_metrics = flows.select(
        *FLOWS_KEY,
        *[zero_if_null(name).cast(AMOUNT_TYPE).alias(name) for name in metrics],
    )
    return wide_metrics.unpivot(FLOWS_KEY, list(metrics), "metric", "metric_value")


def asset_snapshot(flows: DataFrame) -> DataFrame:
    """Return each asset's latest daily metrics with its prior-week mean active wallet count."""
    return (
        flows.fillna(0)
        .select(
            *ASSET_KEY,
            "block_date",
            "quantity_transferred",
            "net_issuance",
            "minted_quantity",
            "burned_quantity",
            "active_wallet_count",
            "transfer_count",
            zero_if_null(
                avg("active_wallet_count").over(prior_week_window(*ASSET_KEY))
            ).alias("prior_mean_active_wallets"),
            F.max("block_date")
            .over(Window.partitionBy(*ASSET_KEY))
            .alias("newest_date"),
        )
        .filter("block_date = newest_date")
        .drop("newest_date")
    )


def latest_asset_rows(flows: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most recent rows per symbol."""
    return top_k_per_group(
        flows.fillna(0), [desc("block_date"), *ASSET_KEY], k, within=["asset_symbol"]
    )


def filter_issuance_days(flows: DataFrame) -> DataFrame:
    """Filter to asset-days with a mint or burn event, including events with an unparseable amount."""
    return flows.filter(col("mint_event_count") + col("burn_event_count") > 0)


def latest_mint_burn_days(flows: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most recent asset-days with a mint or burn, breaking ties by absolute net issuance."""
    order_by = [desc("block_date"), exact_abs("net_issuance").desc(), *ASSET_KEY]
    drop_cols = (
        "asset_name",
        "transfer_count",
        "transaction_count",
        "active_wallet_count",
        "quantity_transferred",
    )
    return top_k_per_group(filter_issuance_days(flows), order_by, k).drop(*drop_cols)


def _scaled_change(value: Column, prior_window: WindowSpec) -> Column:
    """Return an integer value's change from its prior mean, multiplied by the number of prior rows.

    Avoiding the division keeps the result exact, so equal changes compare as equal.
    """
    return value * count("*").over(prior_window) - F.sum(value).over(prior_window)


def volume_change_attribution(flows: DataFrame) -> DataFrame:
    """Attribute each day's volume change from the prior-week mean to assets and issuers."""
    all_dates = flows.select(collect_set("block_date")).scalar()
    volumes = flows.select(*FLOWS_KEY, col("quantity_transferred").alias("volume"))
    prior_window = prior_week_window(*ASSET_KEY)
    changes = (
        fill_dates(volumes, ASSET_KEY, all_dates, ["volume"])
        .withColumns(
            {
                "prior_days": count("*").over(prior_window),
                "prior_volume": F.sum("volume").over(prior_window),
                "change": _scaled_change(to_base_units("volume"), prior_window),
            }
        )
        .filter("prior_days > 0")
        .withColumn("size", greatest("change", 0 - col("change")))
    )
    day_window = Window.partitionBy("block_date")
    issuer_day_window = Window.partitionBy("block_date", "issuer")
    abs_change = col("size")
    prior_days = col("prior_days")
    return changes.select(
        *FLOWS_KEY,
        "volume",
        safe_ratio("prior_volume", prior_days).alias("prior_mean"),
        (to_approx_tokens("change") / prior_days).alias("delta"),
        (to_approx_tokens(F.sum("change").over(issuer_day_window)) / prior_days).alias(
            "issuer_delta"
        ),
        safe_ratio(abs_change, F.sum(abs_change).over(day_window)).alias(
            "share_of_change"
        ),
        ((abs_change > 0) & (abs_change == F.max(abs_change).over(day_window))).alias(
            "is_driver"
        ),
    )


def network_growth_split(network: DataFrame, share: DataFrame) -> DataFrame:
    """Split each day's change in transaction count into stablecoin and other activity, and label the main driver."""
    counts = network.join(
        share.select("block_date", "stablecoin_transaction_count"), "block_date", "left"
    )
    stablecoin_count = zero_if_null("stablecoin_transaction_count")
    prior_window = prior_week_window()
    changes = counts.select(
        "block_date",
        col("transaction_count").alias("network_transaction_count"),
        stablecoin_count.alias("stablecoin_transaction_count"),
        count("*").over(prior_window).alias("prior_days"),
        _scaled_change(col("transaction_count"), prior_window).alias("network"),
        _scaled_change(stablecoin_count, prior_window).alias("stablecoin"),
    ).withColumn("other", col("network") - col("stablecoin"))
    return changes.filter("prior_days > 0").select(
        "block_date",
        "network_transaction_count",
        "stablecoin_transaction_count",
        *[
            safe_ratio(name, "prior_days").alias(f"{name}_delta")
            for name in ("network", "stablecoin", "other")
        ],
        when(F.abs("stablecoin") > F.abs("other"), "stablecoins")
        .otherwise("other")
        .alias("main_driver"),
    )
