"""Test incremental loads and backfills with interrupted, replayed and out-of-order runs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pegflow.defaults import LOADS
from pegflow.jobs import backfills, incremental
from pegflow.jobs.dimension import WalletDimension
from pegflow.jobs.transfer_load import TransferStore, validated_transfer_load
from pegflow.jobs.warehouse import Warehouse
from pegflow.plans.ledger import Ledger
from pegflow.sources.schemas import FLOWS_MART, REGISTRY_TABLE, WALLETS_MART
from tests.comparison import assert_same_rows, records, rows, run_reference_sql
from tests.ledgers import (
    EIGHTEEN_PLACES,
    SIX_PLACES,
    UNMONITORED,
    address,
    make_asset,
    march_timestamp,
    make_transfer,
    write_ledger,
)
from tests.settings import stopped_at

A, B, C, D = map(address, range(1, 5))


def test_flow_loads_apply_exactly_once_after_interruption(
    spark, hostile_source, target
):
    with stopped_at(f"{FLOWS_MART}/commits/0*3.json"):
        incremental.incremental_daily_flows(spark, hostile_source, target)
    versions_df = incremental.incremental_daily_flows(spark, hostile_source, target)
    assert_same_rows(
        versions_df, run_reference_sql("incremental_daily_flows", hostile_source)
    )


def test_wallet_loads_apply_exactly_once_after_interruption(
    spark, hostile_source, target
):
    with stopped_at(f"{WALLETS_MART}/commits/0*2.json"):
        incremental.incremental_wallet_activity(spark, hostile_source, target)
    mart_df = incremental.incremental_wallet_activity(spark, hostile_source, target)
    assert_same_rows(
        mart_df, run_reference_sql("incremental_wallet_activity", hostile_source)
    )


def test_incremental_load_writes_only_changed_wallets(spark, tmp_path, target):
    source = write_ledger(
        tmp_path,
        token_transfers=[
            make_transfer(A, B, 7, day=-5),
            make_transfer(B, C, 2, day=10),
            make_transfer(D, None, 1, day=9, ingested_at=march_timestamp(21)),
        ],
    )
    previous_files = incremental.incremental_wallet_activity(
        spark, source, target, LOADS[:1]
    ).inputFiles()
    mart_df = incremental.incremental_wallet_activity(spark, source, target, LOADS[:2])
    assert rows(mart_df.select("wallet_address", "net_flow", "last_load_no")) == [
        (B, -2, 1),
        (C, 2, 1),
        (D, -1, 2),
    ]
    written_df = spark.read.parquet(*set(mart_df.inputFiles()) - set(previous_files))
    assert rows(written_df.select("wallet_address").distinct()) == [(A,), (B,), (D,)]


def test_dimension_upsert_is_idempotent_and_order_independent(
    spark, hostile_source, target
):
    ledger = Ledger(spark, hostile_source)
    dimension = WalletDimension(spark, target)
    for is_later_batch in (True, False, True):
        dimension.merge(
            ledger.accounts.filter(
                (col("ingested_at") > march_timestamp(9)) == is_later_batch
            ),
            ledger.labels.filter(
                (col("labeled_at") > march_timestamp(2)) == is_later_batch
            ),
        )
    assert_same_rows(
        dimension.read(), run_reference_sql("wallet_dimension_upsert", hostile_source)
    )


def test_registry_edit_backfill_is_resumable_and_idempotent(spark, tmp_path, target):
    edits = [
        ("upsert", make_asset(UNMONITORED.upper(), "qlrs", 18, issuer="Bridge")),
        ("upsert", make_asset(SIX_PLACES, "ORVD", 6, issuer="Renamed")),
        ("remove", {"contract_address": SIX_PLACES.upper()}),
        ("upsert", make_asset(EIGHTEEN_PLACES, None, 18)),
        ("upsert", make_asset(EIGHTEEN_PLACES, "QLRS", 19)),
        ("pause", {"contract_address": EIGHTEEN_PLACES}),
    ]
    source = write_ledger(
        tmp_path,
        token_transfers=[
            make_transfer(A, B),
            make_transfer(B, C, address=UNMONITORED),
            make_transfer(C, D, address=SIX_PLACES),
        ],
        registry_edits=[
            {
                "edit_id": edit_id,
                "edited_at": march_timestamp(20),
                "edit_kind": kind,
                **row,
            }
            for edit_id, (kind, row) in enumerate(edits)
        ],
    )
    warehouse = Warehouse(spark, target)
    with stopped_at(f"{REGISTRY_TABLE}/commits/0*2.json"):
        backfills.registry_edit_backfill(spark, source, target)
    mart_df = backfills.registry_edit_backfill(spark, source, target)
    version = warehouse.table(FLOWS_MART).version

    assert rows(mart_df.select("asset_symbol", "issuer", "active_wallet_count")) == [
        ("QLRS", "Bridge", 3),
        ("QLRS", "qlrs bank", 3),
    ]
    assert rows(warehouse.read(REGISTRY_TABLE).select("contract_address")) == [
        (EIGHTEEN_PLACES,),
        (UNMONITORED,),
    ]
    rejected_df = warehouse.read(backfills.REJECTED_EDITS).select("edit_id", "reason")
    assert rows(rejected_df) == [
        (3, "missing_symbol"),
        (4, "bad_decimals"),
        (5, "unknown_kind"),
    ]
    assert rows(backfills.registry_edit_backfill(spark, source, target)) == rows(
        mart_df
    )
    assert warehouse.table(FLOWS_MART).version == version


def test_history_backfill_reprocesses_only_incomplete_range(
    spark, hostile_source, target
):
    history = backfills.NetworkHistory(spark, target)
    expected = run_reference_sql("network_history", hostile_source)
    days = sorted(expected["block_date"].to_pylist())
    with stopped_at("commits/0*2.json"):
        history.backfill(hostile_source, first=days[2], days_per_step=5)
    assert history.backfill(hostile_source) == days[:2] + days[7:]
    assert history.backfill(hostile_source) == []
    assert_same_rows(history.table.read().drop("run_no"), expected)
    assert rows(history.table.read().filter("run_no = 1").select("block_date")) == [
        (day,) for day in days[2:7]
    ]


def test_empty_first_backfill_counts_as_run_and_rerun_is_noop(spark, tmp_path, target):
    source = write_ledger(tmp_path, chain_transactions=[make_transfer(A, B)])
    for _ in range(2):
        assert rows(
            backfills.network_history_backfill(spark, source, target).select("run_no")
        ) == [(2,)]
        assert backfills.NetworkHistory(spark, target).table.version == 2


def test_quarantine_preserves_raw_rows_and_reload_is_idempotent(
    spark, tmp_path, target
):
    original = make_transfer(A.upper(), B)
    duplicate = {
        **original,
        "to_address": B.upper(),
        "ingested_at": march_timestamp(12),
    }
    bad_address = make_transfer(A + " ", B, quantity=None, day=11)
    bad_quantity = make_transfer(A.upper(), B, quantity="-1")
    source = write_ledger(
        tmp_path,
        token_transfers=[duplicate, original, bad_address] * 2 + [bad_quantity],
    )
    with stopped_at("quarantined_transfers/commits"):
        validated_transfer_load(spark, source, target)
    for _ in range(2):
        validated_transfer_load(spark, source, target)

    store = TransferStore(spark, target)
    assert records(store.clean.read().drop("block_date")) == [
        {**original, "from_address": A}
    ]
    rejected_by_outcome = {
        "repeat": [original, duplicate, duplicate],
        "bad_address": [bad_address] * 2,
        "bad_quantity": [bad_quantity],
    }
    expected = [
        {**row, "outcome": outcome}
        for outcome, group in rejected_by_outcome.items()
        for row in group
    ]
    quarantined = records(store.quarantine.read().drop("block_date"))
    assert len(quarantined) == len(expected)
    assert all(quarantined.count(row) == expected.count(row) for row in expected)


@pytest.mark.parametrize("file_name", ["first.parquet", "the last.parquet"])
def test_loading_fails_if_any_file_lacks_a_column(
    spark, small_source, tmp_path, target, file_name
):
    source = write_ledger(
        tmp_path, token_transfers=[make_transfer(A, None), make_transfer(A, B)]
    )
    table_without_quantity = pq.read_table(
        f"{small_source}/token_transfers.parquet"
    ).drop_columns("quantity")
    pq.write_table(
        table_without_quantity, tmp_path / "token_transfers.parquet" / file_name
    )
    with pytest.raises(ValueError, match="lacks the columns quantity"):
        validated_transfer_load(spark, source, target)
