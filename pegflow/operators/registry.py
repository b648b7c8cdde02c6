"""Validate and apply edits to the asset registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, lower, sort_array, when

from pegflow.functions.amounts import is_valid_decimals
from pegflow.operators.ranking import top_k_per_group
from pegflow.operators.staging import stage_assets


def validate_edits(edits: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the rejection reason, or null if the edit is valid."""
    edit_kind = col("edit_kind")
    reason = (
        when(edit_kind == "remove", None)
        .when(~edit_kind.eqNullSafe("upsert"), "unknown_kind")
        .when(col("asset_symbol").isNull(), "missing_symbol")
        .when(~is_valid_decimals("decimals"), "bad_decimals")
    )
    return edits.withColumn("reason", reason)


def get_rejected_edits(edits: DataFrame) -> DataFrame:
    return validate_edits(edits).dropna(subset="reason")


def apply_edits(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each contract's latest valid edit to the registry, matching addresses case-insensitively."""
    contract_key = lower("contract_address")
    valid_edits = (
        validate_edits(edits)
        .filter("reason IS NULL")
        .withColumn("contract", contract_key)
    )
    latest_edits = top_k_per_group(
        valid_edits, [desc("edited_at"), desc("edit_id")], 1, within=["contract"]
    )
    unchanged = registry.withColumn("contract", contract_key).join(
        latest_edits, "contract", "left_anti"
    )
    upserts = latest_edits.filter(col("edit_kind") == "upsert")
    return unchanged.select(*registry.columns).unionByName(
        upserts.select(*registry.columns)
    )


def find_changed_symbols(before: DataFrame, after: DataFrame) -> list[str]:
    """Return the symbols with a contract added, removed or modified between two registry versions."""
    old = stage_assets(before)
    new = stage_assets(after)
    signed_rows = old.withColumn("sign", lit(-1)).unionByName(
        new.withColumn("sign", lit(1))
    )
    changed_rows = (
        signed_rows.groupBy(*old.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    return changed_rows.agg(sort_array(collect_set("asset_symbol"))).first()[0]
