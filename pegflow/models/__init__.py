"""Models of wallet and asset behaviour, trained and applied with Spark ML and DataFrame aggregates."""
