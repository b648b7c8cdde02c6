"""Stablecoin flow analytics for account-based ledgers, on Apache Spark."""

from pegflow.config import Load, Lookback, Scope

__all__ = ["Load", "Lookback", "Scope"]
