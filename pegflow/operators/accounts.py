"""Address attributes, deduplicated to one row per address to prevent fan-out when joined to transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

UNLABELED = "unlabeled"


def get_contract_flags(accounts: DataFrame) -> DataFrame:
    """Return ``is_contract`` per address: true if any account record is flagged, null if all flags are null."""
    by_address = accounts.groupBy(col("address").alias("wallet_address"))
    return by_address.agg(F.max("is_contract").alias("is_contract"))


def attach_contract_flag(wallets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``is_contract`` to rows already aggregated by wallet, defaulting to false for unknown addresses."""
    contracts = get_contract_flags(accounts.filter("is_contract"))
    return wallets.join(contracts, "wallet_address", "left").fillna(
        {"is_contract": False}
    )


def _latest_label() -> Column:
    """Aggregate to the latest label with a non-null category, breaking ties by ascending category."""
    candidate = struct(
        (-unix_micros("labeled_at")).alias("age"), "category", "labeled_at"
    )
    return F.min(when(col("category").isNotNull(), candidate))


def current_labels(labels: DataFrame) -> DataFrame:
    """Return the current ``category`` of each labelled address."""
    by_address = labels.dropna(subset="category").groupBy(
        col("address").alias("wallet_address")
    )
    return by_address.agg(_latest_label()["category"].alias("category"))


def get_service_wallets(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return contract addresses and labelled addresses whose current category is not ``individual``."""
    contracts = accounts.filter("is_contract").select(
        col("address").alias("wallet_address")
    )
    labelled_services = (
        current_labels(labels)
        .filter(col("category") != "individual")
        .select("wallet_address")
    )
    return contracts.unionByName(labelled_services).distinct()


def build_address_facts(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Union account records and labels into the wallet dimension schema, as input to ``combine_address_facts``."""
    account_facts = accounts.select(
        "address",
        "is_contract",
        (~col("is_contract")).alias("called_ordinary"),
        col("ingested_at").alias("first_ingested_at"),
        col("ingested_at").alias("last_ingested_at"),
    )
    return account_facts.unionByName(labels, allowMissingColumns=True)


def combine_address_facts(facts: DataFrame) -> DataFrame:
    """Aggregate to one row per address using only min and max, so row order and duplicates have no effect."""
    label = _latest_label()
    return facts.groupBy("address").agg(
        coalesce(F.max("is_contract"), lit(False)).alias("is_contract"),
        coalesce(F.max("called_ordinary"), lit(False)).alias("called_ordinary"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        label["category"].alias("category"),
        label["labeled_at"].alias("labeled_at"),
    )
