"""Sequences of full builds, incremental updates, registry changes and view refreshes against one target."""

from dataclasses import replace

import pytest

from pegflow.config import Load
from pegflow.defaults import WINDOW
from pegflow.jobs.daily_run import DailyRun
from pegflow.jobs.exports import export_saved_queries
from pegflow.jobs.incremental import incremental_daily_flows, update_marts
from pegflow.jobs.warehouse import (
    QUALITY_REPORT,
    Warehouse,
    build,
    load_registry,
    mart_catalog_refresh,
    stablecoin_daily_flows,
)
from pegflow.sources.schemas import FLOWS_MART, REGISTRY_TABLE, SHARE_MART, WALLETS_MART
from tests.comparison import rows
from tests.ledgers import (
    UNMONITORED,
    address,
    march_timestamp,
    make_transfer,
    write_ledger,
)
from tests.settings import session_settings, stopped_at

A, B = address(1), address(2)
REGISTRY_HEADER = (
    "contract_address,asset_name,asset_symbol,asset_type,chain,issuer,decimals\n"
)


@pytest.fixture
def late(tmp_path) -> str:
    """Write same-day transfers of 1, 10 and 100 for each of two tokens, ingested on March 10, 15 and 22."""
    transfers = [
        make_transfer(A, B, amount, ingested_at=march_timestamp(day))
        for amount, day in ((1, 10), (10, 15), (100, 22))
    ]
    return write_ledger(
        tmp_path,
        token_transfers=transfers
        + [{**row, "address": UNMONITORED} for row in transfers],
    )


def get_asset_volumes(mart_df) -> list[tuple]:
    return rows(mart_df.select("asset_symbol", "quantity_transferred"))


def test_incremental_update_preserves_registry_and_full_build_totals(
    spark, late, tmp_path, target
):
    duplicate_assets = "0xA,Idle,idle,,,,6\n0xa,Idle,idle,,,,6\n"
    (tmp_path / "assets.csv").write_text(
        f"{REGISTRY_HEADER}{UNMONITORED},New,new,,,,18\n{duplicate_assets}"
    )
    warehouse = Warehouse(spark, target)
    load_registry(spark, str(tmp_path / "assets.csv"), target)
    build(spark, late, target, WINDOW, ingested_before=march_timestamp(20))
    assert get_asset_volumes(warehouse.read(FLOWS_MART)) == [("NEW", 11)]
    assert rows(
        warehouse.read(QUALITY_REPORT).filter("NOT passed").select("relation_name")
    ) == [("staged_assets",)]

    update_marts(
        spark, late, target, Load(1, WINDOW, march_timestamp(11), march_timestamp(12))
    )
    assert get_asset_volumes(warehouse.read(FLOWS_MART)) == [("NEW", 11)]
    for _ in range(2):
        update_marts(spark, late, target, Load(2, WINDOW, since=march_timestamp(20)))
    assert get_asset_volumes(warehouse.read(FLOWS_MART)) == [("NEW", 111)]
    assert rows(warehouse.read(WALLETS_MART).select("wallet_address", "net_flow")) == [
        (A, -111),
        (B, 111),
    ]
    assert warehouse.table(REGISTRY_TABLE).version == 1


def test_load_rejects_gaps_deduplicates_overlaps_and_recomputes_on_registry_change(
    spark, late, tmp_path, target
):
    def run_load(load: Load) -> list[tuple]:
        return get_asset_volumes(incremental_daily_flows(spark, late, target, [load]))

    second_load = Load(2, WINDOW, march_timestamp(16), march_timestamp(23))
    assert run_load(Load(1, WINDOW, before=march_timestamp(11))) == [("QLRS", 1)]
    with pytest.raises(ValueError, match="leaves out transfers"):
        run_load(second_load)
    assert run_load(replace(second_load, since=march_timestamp(1))) == [("QLRS", 111)]
    (tmp_path / "assets.csv").write_text(
        f"{REGISTRY_HEADER}{UNMONITORED},New,new,,,,18\n"
    )
    load_registry(spark, str(tmp_path / "assets.csv"), target)
    assert run_load(Load(3, WINDOW, since=march_timestamp(23))) == [("NEW", 111)]


def test_views_reflect_completed_builds_and_never_read_obsolete_files(
    spark, late, target
):
    reads_df = mart_catalog_refresh(spark, late, target, "lifecycle").filter(
        f"mart_name = '{FLOWS_MART}'"
    )
    assert rows(reads_df.select("read_no", "total_amount")) == [
        (1, 11),
        (2, 11),
        (3, 111),
    ]

    with stopped_at(f"{SHARE_MART}/commits"):
        build(spark, late, target, WINDOW, ingested_before=march_timestamp(11))
    view_df = spark.table(f"lifecycle.{FLOWS_MART}")
    assert get_asset_volumes(view_df) == [("QLRS", 111)]
    obsolete_folders = Warehouse(spark, target).obsolete_folders(FLOWS_MART)
    assert obsolete_folders and not any(
        folder in path for folder in obsolete_folders for path in view_df.inputFiles()
    )

    incremental_daily_flows(
        spark, late, target, [Load(1, WINDOW, march_timestamp(11), march_timestamp(16))]
    )
    assert get_asset_volumes(spark.table(f"lifecycle.{FLOWS_MART}")) == [("QLRS", 11)]


def test_daily_run_reruns_for_new_source_and_logs_skip_otherwise(
    spark, late, empty_source, target, caplog
):
    for source in (empty_source, late, late):
        DailyRun(spark, source, target).attempt(WINDOW.as_of, through="build")
    assert get_asset_volumes(Warehouse(spark, target).read(FLOWS_MART)) == [
        ("QLRS", 111)
    ]
    assert caplog.text.count("Nothing to do") == 1


def test_exports_one_ordered_csv_per_saved_query(spark, late, tmp_path, target):
    query_dir = tmp_path / "queries"
    output_dir = tmp_path / "csv"
    query_dir.mkdir()
    (query_dir / "draft.sql").write_text("not SQL")
    with pytest.raises(FileNotFoundError):
        export_saved_queries(spark, str(query_dir), target, str(output_dir))

    stablecoin_daily_flows(spark, late, target)
    volume_sql = (
        "SELECT quantity_transferred, 'é,\"' AS `a,b` FROM {stablecoin_daily_flows}"
    )
    (query_dir / "export_volume.sql").write_text(volume_sql)
    for row_count in (5_000, 3_000):
        (query_dir / "export_export_ids.sql").write_text(
            f"SELECT id FROM range({row_count}) ORDER BY id DESC"
        )
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            assert export_saved_queries(
                spark, str(query_dir), target, str(output_dir)
            ) == ["ids.csv", "volume.csv"]
    assert (output_dir / "ids.csv").read_text().split() == [
        "id",
        *map(str, range(2_999, -1, -1)),
    ]
    assert (
        output_dir / "volume.csv"
    ).read_text() == 'quantity_transferred,"a,b"\n111.000000000000000000,"é,"""\n'
