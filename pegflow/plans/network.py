"""Payment graph analytics: clustering, centrality, cycle detection and fund tracing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pegflow.config import Lookback
from pegflow.defaults import WINDOW
from pegflow.graph import clusters, communities, core, influence, rings, routes
from pegflow.operators.accounts import get_service_wallets
from pegflow.operators.marts import aggregate_wallet_activity
from pegflow.operators.transfers import explode_wallet_legs
from pegflow.operators.wallet_reports import get_largest_net_flows
from pegflow.plans.ledger import Ledger


def wallet_clusters(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Cluster wallets connected by direct payments, excluding contracts and labelled services."""
    ledger = Ledger(spark, source, window)
    return clusters.wallet_clusters(
        ledger.payments, get_service_wallets(ledger.accounts, ledger.labels)
    )


def wallet_communities(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Detect communities of wallets that mostly pay each other, as candidates for a shared label."""
    return communities.wallet_communities(Ledger(spark, source, window).payments)


def wallet_core(
    spark: SparkSession, source: str, window: Lookback = WINDOW, k: int = 3
) -> DataFrame:
    """Compute the k-core of the payment graph by pruning low-degree wallets."""
    return core.wallet_core(Ledger(spark, source, window).payments, k)


def wallet_influence_rank(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Score each wallet's centrality by how much value ultimately flows through it."""
    return influence.wallet_influence_rank(Ledger(spark, source, window).payments)


def circular_flows(
    spark: SparkSession, source: str, window: Lookback = WINDOW
) -> DataFrame:
    """Find three-wallet payment cycles that complete within a day and inflate an asset's volume."""
    return rings.circular_flows(Ledger(spark, source, window).payments)


def mint_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute the number of transfer hops from an asset's issuance to each wallet."""
    return routes.mint_distance(Ledger(spark, source).tracked)


def review_wallet_tracing(
    spark: SparkSession, source: str, window: Lookback = WINDOW, k: int = 5
) -> DataFrame:
    """Trace possible destinations and earliest arrivals of funds from the wallets with the largest net flows."""
    ledger = Ledger(spark, source, window)
    return routes.trace_funds(
        ledger.payments,
        get_largest_net_flows(
            aggregate_wallet_activity(explode_wallet_legs(ledger.tracked)), k
        ),
    )
