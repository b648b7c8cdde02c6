"""Incremental mart updates whose cost scales with the size of the load rather than the size of the mart.

Sums are additive. Distinct counts are not, so each mart has a state table of already counted keys, partitioned by day
and sorted for lookup, and counts only new keys. State tables are committed first and the mart last, all tagged with
the load number. This makes loads idempotent: rerunning an interrupted load completes it without double counting.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    nullif,
    stack,
    struct,
    timestamp_micros,
    to_json,
    xxhash64,
)

from pegflow.config import Load, epoch_micros, start_of_day
from pegflow.defaults import LOADS
from pegflow.functions.amounts import exact_difference, zero_if_null, total
from pegflow.functions.packing import pack_columns, unpack_columns
from pegflow.jobs.warehouse import Warehouse, ingestion_watermark
from pegflow.operators import marts
from pegflow.operators.accounts import attach_contract_flag
from pegflow.operators.holdings import HOLDING_KEY
from pegflow.operators.reshape import filter_by_keys, collect_keys_if_few, union_by_name
from pegflow.operators.transfers import explode_wallet_legs
from pegflow.plans.ledger import Ledger
from pegflow.sources.schemas import (
    ASSET_KEY,
    FLOWS_MART,
    FLOWS_KEY,
    MART_SCHEMAS,
    WALLETS_MART,
    WALLETS_KEY,
)
from pegflow.sources.scratch import MaterializedFrame, discard, resolve_target
from pegflow.sources.tables import Table

_DAY_AND_SYMBOL = ["block_date", "asset_symbol"]


def _find_stale_partitions(table: Table, start: date, full_refresh: bool) -> list[str]:
    return [
        day for day in table.partitions() if full_refresh or day < start.isoformat()
    ]


class DailyFlowsUpdater:
    """Incrementally updates the flows mart in ``target``. A load changes only the days and symbols it has rows for."""

    def __init__(self, spark: SparkSession, target: str):
        self.mart = Table(spark, f"{target}/{FLOWS_MART}", MART_SCHEMAS[FLOWS_MART])
        self.state = Table(
            spark,
            f"{target}/{FLOWS_MART}_counted",
            partition_by="block_date",
            sort_by="member",
        )

    def apply(
        self, load: int, transfers: DataFrame, start: date, note: dict | None = None
    ) -> None:
        """Apply a load of tracked transfers and drop the days before ``start``."""
        if self.mart.has_load(load):
            return
        full_refresh = not self.mart.exists() or bool(note and note["since"] is None)
        current = transfers.filter(col("block_date") >= start)
        hashes = current.select(
            *FLOWS_KEY,
            col("transaction_hash").alias("member"),
            lit(False).alias("is_wallet"),
        )
        wallets = explode_wallet_legs(current).select(
            *_DAY_AND_SYMBOL, col("wallet_address").alias("member")
        )
        members = union_by_name(
            [hashes.dropna(subset="member"), wallets.withColumn("is_wallet", lit(True))]
        )
        new_keys = pack_columns(members, "member").distinct()
        if not full_refresh:
            existing_keys = filter_by_keys(
                self.state.read_near(current), members, "member"
            )
            new_keys = new_keys.subtract(
                pack_columns(existing_keys, "member").select(*new_keys.columns)
            )
        state_rows = unpack_columns(
            new_keys.hint("rebalance", "block_date"), "member"
        ).withColumn("load_no", lit(load))
        self.state.append(
            state_rows,
            load,
            _find_stale_partitions(self.state, start, full_refresh),
            note,
            gathered=True,
        )

        inserted_keys = self.state.read_near(current).filter(col("load_no") == load)
        updates = self._added_up(
            self.mart.read().limit(0) if full_refresh else self.mart.read(),
            current,
            inserted_keys,
        )
        if full_refresh:
            self.mart.replace(updates, load, note)
        else:
            self.mart.merge(
                updates,
                FLOWS_KEY,
                self.mart.read().filter(col("block_date") < start),
                load,
                note,
            )

    @staticmethod
    def _added_up(
        existing: DataFrame, current: DataFrame, new_keys: DataFrame
    ) -> DataFrame:
        """Return mart rows for the days and symbols in ``current``, incremented by its sums and new key counts."""
        sums = marts.additive_flow_aggregates()
        deltas = current.groupBy(*FLOWS_KEY).agg(
            *[expr.alias(name) for name, expr in sums.items()]
        )
        tx_counts = (
            new_keys.filter("NOT is_wallet")
            .groupBy(*FLOWS_KEY)
            .agg(count("*").alias("transaction_count"))
        )
        wallet_counts = (
            new_keys.filter("is_wallet")
            .groupBy(*_DAY_AND_SYMBOL)
            .agg(count("*").alias("new_wallets"))
        )
        # Assets with the same symbol share one wallet count, including assets that first appear in this load.
        previous_count = F.max("active_wallet_count").over(
            Window.partitionBy(*_DAY_AND_SYMBOL)
        )
        return (
            union_by_name(
                [existing.join(deltas, _DAY_AND_SYMBOL, "left_semi"), deltas, tx_counts]
            )
            .groupBy(*FLOWS_KEY)
            .agg(
                *[F.sum(name).alias(name) for name in sums],
                total("transaction_count").alias("transaction_count"),
                F.max("active_wallet_count").alias("active_wallet_count"),
            )
            .join(wallet_counts, _DAY_AND_SYMBOL, "left")
            .withColumn(
                "active_wallet_count",
                nullif(
                    zero_if_null(previous_count) + zero_if_null("new_wallets"), lit(0)
                ),
            )
            .withColumn(
                "net_issuance", exact_difference("minted_quantity", "burned_quantity")
            )
            .select(*MART_SCHEMAS[FLOWS_MART].names)
        )


class WalletActivityUpdater:
    """Incrementally updates the wallet mart in ``target``, rewriting only wallets with new or expired transfers.

    ``days`` has one row per wallet, day and load, regardless of transfer volume. A transaction is counted on its
    last-seen date, so it expires exactly when its last transfer does; ``state`` tracks these dates. Both tables store
    addresses and hashes packed. To avoid a shuffle, each load is written to the partition of its latest date, so
    readers filter out expired rows until the whole partition can be dropped.
    """

    def __init__(self, spark: SparkSession, target: str, accounts: DataFrame):
        self.accounts = pack_columns(accounts, "address")
        self.mart = Table(spark, f"{target}/{WALLETS_MART}", sort_by="first_seen_at")
        self.state = Table(
            spark,
            f"{target}/{WALLETS_MART}_counted",
            partition_by="last_day",
            sort_by="transaction_hash",
        )
        self.days = Table(
            spark,
            f"{target}/{WALLETS_MART}_daily",
            partition_by="last_day",
            sort_by="wallet_address",
        )

    def apply(
        self, load: int, transfers: DataFrame, start: date, note: dict | None = None
    ) -> None:
        """Apply a load of tracked transfers and expire those before ``start``."""
        if self.mart.has_load(load):
            return
        full_refresh = not self.mart.exists() or bool(note and note["since"] is None)
        current = transfers.filter(col("block_date") >= start)
        last_day = current.agg(F.max("block_date")).first()[0] or start

        def append_load(table: Table, df: DataFrame) -> None:
            tagged = df.withColumns(
                {"load_no": lit(load).cast("long"), "last_day": lit(last_day)}
            )
            table.append(
                tagged,
                load,
                _find_stale_partitions(table, start, full_refresh),
                note,
                gathered=True,
            )

        legs = pack_columns(
            explode_wallet_legs(pack_columns(current, "transaction_hash")),
            "wallet_address",
        )
        append_load(self.state, self._later_sightings(legs, start, full_refresh))
        append_load(
            self.days,
            self._daily_changes(legs, self.state.read().filter(col("load_no") == load)),
        )
        days = self.days.read().filter(col("block_date") >= start)
        if full_refresh:
            self.mart.replace(self._rows(days, self.accounts), load, note)
            return
        changed = MaterializedFrame(self._changed_wallets(legs, start))
        expired_keys = unpack_columns(
            changed.rows.select("wallet_address", inline("expiring")), "wallet_address"
        )
        accounts = filter_by_keys(
            self.accounts,
            changed.rows.withColumnRenamed("wallet_address", "address"),
            "address",
        )
        self.mart.merge(
            self._rows(self._days_of(changed.rows, days), accounts),
            WALLETS_KEY,
            expired_keys,
            load,
            note,
        )
        changed.discard()

    def _changed_wallets(self, legs: DataFrame, start: date) -> DataFrame:
        """Return wallets with new or expired transfers, with their affected ``symbols`` and ``expiring`` assets."""
        expired = pack_columns(
            self.mart.read().filter(col("first_seen_at") < start_of_day(start)),
            "wallet_address",
        )
        changes = union_by_name(
            [
                legs.select(*HOLDING_KEY),
                expired.select(*HOLDING_KEY, struct(*ASSET_KEY).alias("expiring")),
            ]
        )
        return changes.groupBy("wallet_address").agg(
            collect_set("asset_symbol").alias("symbols"),
            collect_set("expiring").alias("expiring"),
        )

    @staticmethod
    def _days_of(changed: DataFrame, days: DataFrame) -> DataFrame:
        """Filter ``days`` to changed holdings. A wallet-only join key preserves the partitioning for ``_rows``."""
        wallet = col("wallet_address")
        if (addresses := collect_keys_if_few(changed, "wallet_address")) is not None:
            days = days.filter(wallet.isin(addresses))
        join_condition = (wallet == col("changed")) & array_contains(
            "symbols", col("asset_symbol")
        )
        return days.join(
            changed.select(wallet.alias("changed"), "symbols"),
            join_condition,
            "left_semi",
        )

    def _later_sightings(
        self, legs: DataFrame, start: date, full_refresh: bool
    ) -> DataFrame:
        """Return wallet transactions that are new or that reappear after their ``counted_on`` date."""
        keys = [*WALLETS_KEY, "transaction_hash"]
        incoming = legs.dropna(subset="transaction_hash").select(*keys, "block_date")
        existing = (
            incoming.limit(0)
            if full_refresh
            else filter_by_keys(self.state.read(), incoming, "transaction_hash")
        )
        counted = existing.filter(col("block_date") >= start).select(
            *keys, col("block_date").alias("counted_on")
        )
        grouped = union_by_name([incoming, counted]).groupBy(*keys)
        latest = grouped.agg(
            F.max("block_date").alias("block_date"),
            F.max("counted_on").alias("counted_on"),
        )
        return latest.filter("counted_on IS NULL OR block_date > counted_on")

    @staticmethod
    def _daily_changes(legs: DataFrame, state_updates: DataFrame) -> DataFrame:
        deltas = stack(lit(2), "block_date", lit(1), "counted_on", lit(-1)).alias(
            "block_date", "transactions"
        )
        count_deltas = state_updates.select(*WALLETS_KEY, deltas).dropna(
            subset="block_date"
        )
        return (
            union_by_name([legs, count_deltas])
            .groupBy(*WALLETS_KEY, "block_date")
            .agg(
                F.min("block_timestamp").alias("first_seen_at"),
                F.max("block_timestamp").alias("last_seen_at"),
                *[
                    F.sum(name).alias(name)
                    for name in ("transactions", "inflow", "outflow")
                ],
            )
        )

    @staticmethod
    def _rows(days: DataFrame, accounts: DataFrame) -> DataFrame:
        # Each wallet has few rows, so one shuffle can serve the sums, the distinct day count and the accounts join.
        rollup = (
            days.repartition("wallet_address")
            .groupBy(*WALLETS_KEY)
            .agg(
                F.min("first_seen_at").alias("first_seen_at"),
                F.max("last_seen_at").alias("last_seen_at"),
                total("transactions").alias("transaction_count"),
                F.sum("inflow").alias("gross_inflow"),
                F.sum("outflow").alias("gross_outflow"),
                exact_difference(F.sum("inflow"), F.sum("outflow")).alias("net_flow"),
                count_distinct("block_date").alias("active_days"),
                F.max("load_no").alias("last_load_no"),
            )
        )
        flagged = unpack_columns(
            attach_contract_flag(rollup, accounts), "wallet_address"
        )
        return flagged.select(*MART_SCHEMAS[WALLETS_MART].names, "last_load_no")


Updater = DailyFlowsUpdater | WalletActivityUpdater


def _bounds(updater: Updater, ledger: Ledger, load: Load) -> dict:
    """Return a load's ingestion range ``[since, before)`` in epoch microseconds, registry hash and window start.

    A mart commits this metadata with its rows. Each load resumes from the previous watermark, so overlaps are counted
    once and a gap that skips transfers raises an error. A full refresh, with no lower bound, runs if the load has no
    ``since``, the mart came from a full build or has no state table, the registry has changed or the lookback has grown.
    """
    if updater.state.has_load(load.number):
        return updater.state.note
    previous = updater.mart.note
    start = load.window.start.isoformat()
    registry_hash = str(
        ledger.assets.agg(
            F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)"))
        ).first()[0]
    )
    before = (
        epoch_micros(load.before)
        if load.before
        else ledger.raw("token_transfers").agg(ingestion_watermark()).first()[0]
    )
    watermark = (previous.get("before") if load.since else None) or 0
    is_incremental = (
        load.since
        and updater.state.exists()
        and previous.get("registry") == registry_hash
        and previous["start"] <= start
    )
    if is_incremental and epoch_micros(load.since) > watermark:
        skipped = _filter_by_ingestion_time(ledger, watermark, epoch_micros(load.since))
        if not skipped.isEmpty():
            raise ValueError(
                f"load {load.number} leaves out transfers that arrived after the last load"
            )
    since = watermark if is_incremental else None
    return {
        "since": since,
        "before": max(before or 0, watermark),
        "registry": registry_hash,
        "start": start,
    }


def _filter_by_ingestion_time(
    ledger: Ledger, since: int | None, before: int
) -> DataFrame:
    transfers = ledger.raw("token_transfers").filter(
        col("ingested_at") < timestamp_micros(lit(before))
    )
    return (
        transfers
        if since is None
        else transfers.filter(col("ingested_at") >= timestamp_micros(lit(since)))
    )


def _apply_loads(
    warehouse: Warehouse, source: str, loads: Sequence[Load], *updaters: Updater
) -> None:
    for load in loads:
        ledger = warehouse.ledger(source, load.window)
        transfers_by_range: dict[tuple[int | None, int], MaterializedFrame] = {}
        for updater in (
            updater for updater in updaters if not updater.mart.has_load(load.number)
        ):
            bounds = _bounds(updater, ledger, load)
            if (
                time_range := (bounds["since"], bounds["before"])
            ) not in transfers_by_range:
                incoming = ledger.track(_filter_by_ingestion_time(ledger, *time_range))
                transfers_by_range[time_range] = MaterializedFrame(
                    incoming.drop("event_index", "block_number"), compact=True
                )
            updater.apply(
                load.number,
                transfers_by_range[time_range].rows,
                date.fromisoformat(bounds["start"]),
                bounds,
            )
        discard(*transfers_by_range.values())
    warehouse.refresh_views()


def update_marts(spark: SparkSession, source: str, target: str, load: Load) -> None:
    """Apply one load of transfers to the flows and wallet marts, skipping any mart that has already committed it."""
    wallet_updater = WalletActivityUpdater(
        spark, target, Ledger(spark, source).accounts
    )
    _apply_loads(
        Warehouse(spark, target),
        source,
        [load],
        DailyFlowsUpdater(spark, target),
        wallet_updater,
    )


def incremental_daily_flows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = LOADS,
) -> DataFrame:
    """Apply loads of transfers to the flows mart and return a snapshot of the mart after each load."""
    target = resolve_target(spark, target, "flows")
    updater = DailyFlowsUpdater(spark, target)
    _apply_loads(Warehouse(spark, target), source, loads, updater)
    return union_by_name(
        updater.mart.read_after(load.number).select(
            lit(load.number).cast("long").alias("load_no"), "*"
        )
        for load in loads
    )


def incremental_wallet_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = LOADS,
) -> DataFrame:
    """Apply loads of transfers to the wallet mart using upserts and deletes, and return the mart."""
    target = resolve_target(spark, target, "wallets")
    updater = WalletActivityUpdater(spark, target, Ledger(spark, source).accounts)
    _apply_loads(Warehouse(spark, target), source, loads, updater)
    return updater.mart.read()
