"""Data quality checks. Failures are counted rather than raised, so one failure does not hide the others."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType

from pegflow.functions.amounts import total
from pegflow.functions.packing import pack_columns
from pegflow.operators.reshape import union_by_name
from pegflow.sources.schemas import (
    FLOWS_MART,
    NETWORK_MART,
    REGISTRY_TABLE,
    SHARE_MART,
    WALLETS_MART,
)


@dataclass(frozen=True)
class Expectation:
    """Column constraints: ``key`` must be non-null and unique; ``required`` columns must be non-null."""

    key: str | None = None
    required: tuple[str, ...] = ()


EXPECTATIONS = {
    REGISTRY_TABLE: Expectation(key="contract_address", required=("asset_symbol",)),
    "staged_assets": Expectation(key="contract_address"),
    "staged_blocks": Expectation(key="block_number"),
    "staged_transactions": Expectation(key="transaction_hash"),
    "staged_receipts": Expectation(key="transaction_hash"),
    NETWORK_MART: Expectation(key="block_date"),
    FLOWS_MART: Expectation(required=("block_date", "asset_symbol")),
    SHARE_MART: Expectation(key="block_date"),
    WALLETS_MART: Expectation(required=("wallet_address", "asset_symbol")),
}


def check_relation(relation: DataFrame, expectation: Expectation) -> DataFrame:
    """Run a relation's checks in one pass, counting nulls per column and duplicated key values."""
    key = expectation.key
    columns = [key, *expectation.required] if key else list(expectation.required)
    if key and relation.select(key).schema[0].dataType == StringType():
        relation = pack_columns(relation, key)
    group_counts = relation.groupBy([key] if key else []).agg(
        F.count("*").alias("rows"),
        *[count_if(col(name).isNull()).alias(f"null_{name}") for name in columns],
    )
    failure_counts = {(name, "not_null"): total(f"null_{name}") for name in columns}
    if key:
        failure_counts[key, "unique"] = count_if(
            col(key).isNotNull() & (col("rows") > 1)
        )
    results = [
        struct(
            lit(name).alias("column_name"),
            lit(check).alias("check_name"),
            count.alias("failures"),
        )
        for (name, check), count in failure_counts.items()
    ]
    totals = group_counts.agg(
        array(*results).alias("results"), total("rows").alias("row_count")
    )
    return totals.select(inline("results"), "row_count")


def run_checks(
    relations: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectation] = EXPECTATIONS,
) -> DataFrame:
    """Check each relation that has expectations, returning one row per check with the relation's ``row_count``."""
    report = union_by_name(
        check_relation(relation, expectations[name]).select(
            lit(name).alias("relation_name"), "*"
        )
        for name, relation in relations.items()
        if name in expectations
    )
    return report.withColumn("passed", col("failures") == 0)


def quality_report(
    relations: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectation] = EXPECTATIONS,
) -> DataFrame:
    return run_checks(relations, expectations).drop("row_count")


def find_empty_relations(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with the sorted ``names`` of the empty relations."""
    names = union_by_name(
        relation.limit(1).agg(when(F.count("*") == 0, name).alias("name"))
        for name, relation in relations.items()
    )
    return names.agg(sort_array(collect_list("name")).alias("names"))
