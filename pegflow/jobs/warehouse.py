"""Build the warehouse: the registry, the staged views, the four marts and their data quality checks."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    lit,
    unix_micros,
    when,
)

from pegflow.config import Load, Lookback
from pegflow.defaults import REBUILDS, WINDOW
from pegflow.functions.amounts import total, is_valid_decimals
from pegflow.functions.dates import SHORT_SPAN_DAYS, utc_date
from pegflow.jobs.concurrency import run_concurrently
from pegflow.operators import marts
from pegflow.operators.marts import Marts
from pegflow.operators.quality import EXPECTATIONS, run_checks
from pegflow.operators.reshape import union_by_name
from pegflow.operators.staging import stage_assets
from pegflow.plans.ledger import Ledger
from pegflow.plans.staging import publish_view
from pegflow.sources import files
from pegflow.sources.csv_files import read_registry_csv
from pegflow.sources.schemas import (
    FLOWS_MART,
    MART_SCHEMAS,
    NETWORK_MART,
    RAW_SCHEMAS,
    REGISTRY_TABLE,
    SHARE_MART,
    WALLETS_MART,
)
from pegflow.sources.scratch import MaterializedFrame, resolve_target
from pegflow.sources.tables import Table, store

log = logging.getLogger(__name__)

QUALITY_REPORT = "quality_report"
REGISTRY_CHECKS = "registry_checks"
VIEWS_FILE = "published_views.json"

# The stored registry also keeps each address in its original case, which only the quality checks need.
_RAW_ADDRESS_COLUMN = "written_address"

# The amount column used to summarize each mart.
MAIN_AMOUNT_COLUMNS = {
    NETWORK_MART: "total_gas_paid_eth",
    FLOWS_MART: "quantity_transferred",
    SHARE_MART: "stablecoin_quantity_transferred",
    WALLETS_MART: "gross_inflow",
}


class Warehouse:
    """A directory of tables, each stored under its own name."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.location}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read().drop(_RAW_ADDRESS_COLUMN)

    def marts(self) -> Marts:
        return Marts.load(self.read)

    def ledger(
        self,
        source: str,
        window: Lookback | None = None,
        ingested_before: datetime | None = None,
    ) -> Ledger:
        """Return a ledger over ``source`` that uses the stored registry, falling back to the source's registry."""
        registry = None
        if self.table(REGISTRY_TABLE).exists():
            stored = self.table(REGISTRY_TABLE).read()
            address_col = (
                _RAW_ADDRESS_COLUMN
                if _RAW_ADDRESS_COLUMN in stored.columns
                else "contract_address"
            )
            registry = stored.withColumn("contract_address", col(address_col)).select(
                *RAW_SCHEMAS[REGISTRY_TABLE].names
            )
        return Ledger(self.spark, source, window, registry, ingested_before)

    def totals_by_symbol(self) -> DataFrame:
        """Return per-symbol totals for reconciling the stored registry, flows mart and wallet mart."""
        combined = union_by_name(
            [
                self.read(REGISTRY_TABLE).select(
                    "asset_symbol", lit(1).alias("registry_rows")
                ),
                self.read(WALLETS_MART).select(
                    "asset_symbol", lit(1).alias("wallet_rows"), "gross_inflow"
                ),
                self.read(FLOWS_MART).select(
                    "asset_symbol", "transfer_count", "quantity_transferred"
                ),
            ]
        )
        metrics = (
            "registry_rows",
            "wallet_rows",
            "transfer_count",
            "quantity_transferred",
            "gross_inflow",
        )
        return combined.groupBy("asset_symbol").agg(
            *[total(name).alias(name) for name in metrics]
        )

    def publish(self, namespace: str) -> None:
        """Publish the marts as views in an existing ``namespace``. Every later build or update refreshes them."""
        manifest = self._views()
        self._record_views(
            sorted({*manifest["namespaces"], namespace}), manifest["folders"]
        )
        self.refresh_views()

    def refresh_views(self) -> None:
        """Point any published views at the current marts. Old and new versions are both marked in use until done."""
        manifest = self._views()
        if not manifest["namespaces"]:
            return
        folders = {
            name: self.table(name).plain_folder()
            for name in MART_SCHEMAS
            if self.table(name).exists()
        }
        folder_names = [folder.rpartition("/")[2] for folder in folders.values()]
        self._record_views(manifest["namespaces"], manifest["folders"] + folder_names)
        for namespace in manifest["namespaces"]:
            for name, folder in folders.items():
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT * FROM parquet.`{folder}`"
                )
        self._record_views(manifest["namespaces"], folder_names)

    def obsolete_folders(self, name: str) -> list[str]:
        """List the folders that neither the table nor a view references, for a retention job to delete."""
        view_folders = self._views()["folders"]
        return [
            folder
            for folder in self.table(name).obsolete_folders()
            if folder.rpartition("/")[2] not in view_folders
        ]

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a saved query that names tables as ``{stablecoin_daily_flows}`` and parameters as ``:name``."""
        tables = {
            name: self.read(name)
            for name in (REGISTRY_TABLE, *MART_SCHEMAS)
            if f"{{{name}}}" in query
        }
        return self.spark.sql(query, args=parameters, **tables)

    def _views(self) -> dict[str, list[str]]:
        if not files.exists(self.spark, f"{self.location}/{VIEWS_FILE}"):
            return {"namespaces": [], "folders": []}
        return json.loads(files.read_text(self.spark, f"{self.location}/{VIEWS_FILE}"))

    def _record_views(self, namespaces: list[str], folders: list[str]) -> None:
        manifest_json = json.dumps({"namespaces": namespaces, "folders": folders})
        files.write_text(self.spark, f"{self.location}/{VIEWS_FILE}", manifest_json)


def _report_checks(relations: dict[str, DataFrame], target: str, name: str) -> None:
    """Store the quality check results and log failures. A failed check does not roll back published data."""
    for check in (
        store(run_checks(relations), target, name).filter("NOT passed").collect()
    ):
        log.warning(
            "%s.%s fails %s %d times",
            check.relation_name,
            check.column_name,
            check.check_name,
            check.failures,
        )


def store_registry(registry: DataFrame, target: str) -> DataFrame:
    """Overwrite the stored registry with a normalized copy, without filtering or deduplicating rows."""
    staged = stage_assets(
        registry, keep=(col("contract_address").alias(_RAW_ADDRESS_COLUMN),)
    )
    return store(
        staged.withColumn("decimals_ok", is_valid_decimals("decimals")),
        target,
        REGISTRY_TABLE,
    ).drop(_RAW_ADDRESS_COLUMN)


def replace_registry(registry: DataFrame, target: str) -> DataFrame:
    """Replace the registry used by all later builds and updates, and report missing or duplicate entries."""
    assets = store_registry(registry, target)
    _report_checks(
        {REGISTRY_TABLE: registry, "staged_assets": assets}, target, REGISTRY_CHECKS
    )
    return assets


def load_registry(
    spark: SparkSession, registry_csv: str, target: str | None = None
) -> DataFrame:
    """Load the manually maintained CSV registry. A malformed file raises and leaves the stored registry unchanged."""
    return replace_registry(
        read_registry_csv(spark, registry_csv),
        resolve_target(spark, target, "warehouse"),
    )


def ingestion_watermark() -> Column:
    """Return an aggregate for the next load's inclusive lower bound: one microsecond past the latest ingestion."""
    return F.max(unix_micros("ingested_at")) + 1


def replace_marts(ledger: Ledger, target: str) -> Marts:
    """Overwrite all four marts from a single scan of the transfers, refreshing views only after all are written."""
    warehouse = Warehouse(ledger.spark, target)

    def replace_mart(name: str, df: DataFrame, **metadata: object) -> None:
        warehouse.table(name).replace(df, note=metadata)

    def build_transfer_marts() -> MaterializedFrame:
        transfers = ledger.track(
            ledger.raw("token_transfers"), keep=("ingested_at",)
        ).drop("event_index", "block_number")
        span_days = date_diff(F.max("block_date"), F.min("block_date"))
        tracked = MaterializedFrame(
            transfers, compact=True, before=ingestion_watermark(), span=span_days
        )
        is_short_span = (tracked.stats["span"] or 0) < SHORT_SPAN_DAYS
        watermark = tracked.stats["before"]
        wallets = marts.skew_aware_wallet_activity(
            tracked.rows, ledger.accounts, is_short_span
        )
        *_, daily_totals = run_concurrently(
            ledger.spark,
            partial(replace_mart, WALLETS_MART, wallets, before=watermark),
            lambda: replace_mart(
                FLOWS_MART, marts.stablecoin_daily_flows(tracked.rows), before=watermark
            ),
            lambda: MaterializedFrame(marts.tracked_daily_totals(tracked.rows)),
        )
        tracked.discard()
        return daily_totals

    _, totals = run_concurrently(
        ledger.spark,
        lambda: replace_mart(NETWORK_MART, ledger.network),
        build_transfer_marts,
    )
    replace_mart(
        SHARE_MART,
        marts.attach_network_share(totals.rows, warehouse.read(NETWORK_MART)),
    )
    totals.discard()
    warehouse.refresh_views()
    return warehouse.marts()


def stage_sources(
    warehouse: Warehouse,
    source: str,
    window: Lookback,
    registry_csv: str | None = None,
    ingested_before: datetime | None = None,
) -> Ledger:
    """Run a build's staging step: store the registry if one is given or none exists, and publish the staged views."""
    if registry_csv:
        store_registry(
            read_registry_csv(warehouse.spark, registry_csv), warehouse.location
        )
    elif not warehouse.table(REGISTRY_TABLE).exists():
        store_registry(warehouse.ledger(source).registry, warehouse.location)
    ledger = warehouse.ledger(source, window, ingested_before)
    for name, view in ledger.staged_views().items():
        publish_view(view, name)
    return ledger


def build(
    spark: SparkSession,
    source: str,
    target: str,
    window: Lookback,
    registry_csv: str | None = None,
    ingested_before: datetime | None = None,
) -> Ledger:
    """Stage the source, overwrite the marts, and run quality checks on the registry, staged views and marts."""
    ledger = stage_sources(
        Warehouse(spark, target), source, window, registry_csv, ingested_before
    )
    marts_by_name = replace_marts(ledger, target).by_name()
    _report_checks(
        {REGISTRY_TABLE: ledger.registry, **ledger.staged_views(), **marts_by_name},
        target,
        QUALITY_REPORT,
    )
    return ledger


def warehouse_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
    registry_csv: str | None = None,
) -> DataFrame:
    """Build the whole warehouse and return the row count and failed check count of each published relation."""
    warehouse = Warehouse(spark, resolve_target(spark, target, "warehouse"))
    views = build(
        spark, source, warehouse.location, window, registry_csv
    ).staged_views()
    checks = (
        warehouse.read(QUALITY_REPORT)
        .filter(col("relation_name") != REGISTRY_TABLE)
        .groupBy("relation_name")
    )
    checked = checks.agg(
        F.max("row_count").alias("row_count"),
        count_if(~col("passed")).alias("failed_checks"),
    )
    unchecked = [
        view.agg(lit(name).alias("relation_name"), count("*").alias("row_count"))
        for name, view in views.items()
        if name not in EXPECTATIONS
    ]
    kind = (
        when(col("relation_name").isin(*views), "view")
        .otherwise("table")
        .alias("relation_kind")
    )
    return (
        union_by_name([checked, *unchecked])
        .select("relation_name", kind, "row_count", "failed_checks")
        .fillna(0)
    )


def describe_views(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each mart's row count, date range and total amount, queried through its view in ``namespace``."""

    def summarize_view(name: str) -> DataFrame:
        start_col, end_col = (
            map(utc_date, ("first_seen_at", "last_seen_at"))
            if name == WALLETS_MART
            else ["block_date"] * 2
        )
        return spark.table(f"{namespace}.{name}").agg(
            lit(name).alias("mart_name"),
            count("*").alias("row_count"),
            F.min(start_col).alias("first_date"),
            F.max(end_col).alias("last_date"),
            total(MAIN_AMOUNT_COLUMNS[name]).alias("total_amount"),
        )

    return union_by_name(map(summarize_view, MART_SCHEMAS))


def mart_catalog_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str | None = None,
    builds: Sequence[Load] = REBUILDS,
) -> DataFrame:
    """Publish the marts once, rebuild them, and return view summaries from before, during and after each rebuild."""
    warehouse = Warehouse(spark, resolve_target(spark, target, "warehouse"))
    namespace, snapshots = namespace or f"marts_{uuid4().hex}", []

    def snapshot_views() -> None:
        read_no = lit(len(snapshots) + 1).cast("long").alias("read_no")
        snapshots.append(
            MaterializedFrame(
                describe_views(spark, namespace).select(read_no, "*")
            ).rows
        )

    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{warehouse.location}/namespace'"
    )
    warehouse.publish(namespace)
    for load in builds:
        if snapshots:
            stage_sources(warehouse, source, load.window, ingested_before=load.before)
            snapshot_views()
        build(
            spark, source, warehouse.location, load.window, ingested_before=load.before
        )
        snapshot_views()
    return union_by_name(snapshots)


def _rebuild_mart(
    spark: SparkSession, source: str, target: str | None, window: Lookback, name: str
) -> DataFrame:
    warehouse = Warehouse(spark, resolve_target(spark, target, name))
    ledger_attr = {
        NETWORK_MART: "network",
        FLOWS_MART: "flows",
        SHARE_MART: "share",
        WALLETS_MART: "wallets",
    }[name]
    stored = store(
        getattr(warehouse.ledger(source, window), ledger_attr), warehouse.location, name
    )
    warehouse.refresh_views()
    return stored


def daily_network_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
) -> DataFrame:
    """Rebuild the mart of daily transactions, active addresses, gas, fees and blocks."""
    return _rebuild_mart(spark, source, target, window, NETWORK_MART)


def stablecoin_daily_flows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
) -> DataFrame:
    """Rebuild the mart of volume, mints, burns and active wallets per day and asset."""
    return _rebuild_mart(spark, source, target, window, FLOWS_MART)


def stablecoin_network_share(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
) -> DataFrame:
    """Rebuild the mart of daily activity across monitored assets and its share of the network."""
    return _rebuild_mart(spark, source, target, window, SHARE_MART)


def stablecoin_wallet_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
) -> DataFrame:
    """Rebuild the mart of flows, activity and contract flag per asset and wallet."""
    return _rebuild_mart(spark, source, target, window, WALLETS_MART)
