"""End-to-end CLI tests, from loading a registry file to generating a filtered report."""

import csv
import json
from pathlib import Path

import pytest

from pegflow.catalog import QUERIES
from pegflow.cli import main
from pegflow.jobs.warehouse import Warehouse
from pegflow.sources.schemas import FLOWS_MART, WALLETS_MART
from tests.comparison import rows
from tests.ledgers import UNMONITORED, address, make_transfer, write_ledger


def run(command: str) -> None:
    main(command.split())


def read_csv(path: Path) -> list[dict]:
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


def test_list_prints_every_query(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []


def test_end_to_end_from_registry_csv_to_reports(spark, tmp_path, target, capsys):
    transfers = [
        make_transfer(address(1), address(day), day, day, address=UNMONITORED)
        for day in (5, 9, 10)
    ]
    source = write_ledger(
        tmp_path, token_transfers=transfers, chain_transactions=transfers
    )
    registry_path = tmp_path / "assets.csv"
    sql_path = tmp_path / "saved.sql"
    registry_path.write_text(
        f"contract_address,asset_name,asset_symbol,asset_type,chain,issuer,decimals\n{UNMONITORED},New,new,,,,18\n"
    )
    sql_path.write_text(
        "SELECT sum(quantity_transferred) AS moved FROM {stablecoin_daily_flows}"
    )

    run(
        f"build --source {source} --target {target} --registry-csv {registry_path} --as-of 2025-03-10 --lookback-days 2"
    )
    run(f"export --target {target} --output {tmp_path}/csv")
    run(f"brief --input {tmp_path}/csv --output {tmp_path}/brief")
    run(
        f"report --target {target} --output {tmp_path}/report --end 2025-03-09 --symbols new --segment EOAs -k 2"
    )
    run(f"sql {sql_path} --target {target} --output {tmp_path}/answer --format csv")
    run(f"backfill --source {source} --target {target} --end 2025-03-09")

    assert (
        json.loads((tmp_path / "brief/llm_context.json").read_text())["latest_day"]
        == "2025-03-10"
    )
    assert (
        json.loads((tmp_path / "report/llm_context.json").read_text())["latest_day"]
        == "2025-03-09"
    )
    kpis = {
        row["metric"]: row["value_text"]
        for row in read_csv(tmp_path / "report/overview_kpis.csv")
    }
    assert kpis["stablecoin_quantity_transferred"] == "9.00"
    receivers = read_csv(tmp_path / "report/wallets_by_gross_inflow.csv")
    assert [row["wallet_address"] for row in receivers] == [address(10), address(9)]
    assert [
        float(row["moved"])
        for part_file in tmp_path.glob("answer/*.csv")
        for row in read_csv(part_file)
    ] == [19]
    assert "stored 2 dates" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="nothing to report"):
        run(
            f"report --input {tmp_path}/csv --output {tmp_path}/none --start 2026-01-01"
        )


def test_query_command_forwards_supported_options(spark, tmp_path):
    source = write_ledger(
        tmp_path,
        token_transfers=[make_transfer(address(1), address(n), n) for n in (2, 3, 4)],
    )
    run(
        f"query top_holders --source {source} --symbol qlrs -k 2 --output {tmp_path}/holders"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/holders")) == [
        (1, address(4), 4),
        (2, address(3), 3),
    ]


def test_incremental_loads_supersede_full_build(spark, tmp_path, target, capsys):
    source = write_ledger(
        tmp_path,
        token_transfers=[
            make_transfer(address(1), None, day, day) for day in (4, 6, 9)
        ],
    )
    common_args = f"--source {source} --target {target} --lookback-days 3"
    run(f"query stablecoin_daily_flows {common_args} --as-of 2025-03-09")
    run(f"update {common_args} --as-of 2025-03-04 --load-no 1 --before 2025-03-05")
    for _ in range(2):
        run(
            f"update {common_args} --as-of 2025-03-08 --load-no 2 --since 2025-03-05 --before 2025-03-09T00:00"
        )
    warehouse = Warehouse(spark, target)
    assert rows(warehouse.read(FLOWS_MART).select("quantity_transferred")) == [(6,)]
    assert rows(warehouse.read(WALLETS_MART).select("net_flow", "last_load_no")) == [
        (-6, 2)
    ]

    capsys.readouterr()
    run(f"obsolete {FLOWS_MART} --target {target}")
    assert len(capsys.readouterr().out.splitlines()) == 1
