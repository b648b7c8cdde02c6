"""Test the registry load, build, export and brief jobs, including interrupted runs. The CSV data is synthetic."""

import csv
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pegflow import Lookback, Scope
from pegflow.defaults import WINDOW
from pegflow.jobs import briefs, exports
from pegflow.jobs.daily_run import DailyRun
from pegflow.jobs.warehouse import REGISTRY_CHECKS, Warehouse, build, load_registry
from pegflow.operators import brief
from pegflow.operators.exports import select_export_rows
from pegflow.sources.schemas import (
    FLOWS_MART,
    MART_SCHEMAS,
    NETWORK_MART,
    REGISTRY_TABLE,
    WALLETS_MART,
)
from tests.comparison import assert_same_rows, records, rows, run_reference_sql
from tests.settings import stopped_at

REGISTRY_HEADER = (
    "decimals,asset_symbol,contract_address,asset_name,issuer,chain,asset_type\n"
)


def read_folder_contents(folder: str) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in Path(folder).iterdir()}


@pytest.fixture(scope="module")
def finished(spark, hostile_source, tmp_path_factory) -> DailyRun:
    run = DailyRun(spark, hostile_source, str(tmp_path_factory.mktemp("run")))
    run.attempt(WINDOW.as_of)
    return run


def test_registry_csv_is_normalised_and_validated(spark, tmp_path, target):
    path = tmp_path / "registry.csv"
    path.write_text(
        REGISTRY_HEADER
        + '6,abc,0xAA," Mønt, ""new""",,Main,ERC20\n24,,0xaa,,,,\n,x,,,,,\n',
        "utf-8",
    )
    for _ in range(2):
        assert rows(load_registry(spark, str(path), target)) == [
            ("0xaa", ' Mønt, "new"', "ABC", "erc20", "main", None, 6, True),
            ("0xaa", None, None, None, None, None, 24, False),
            (None, None, "X", None, None, None, None, False),
        ]
    assert rows(
        Warehouse(spark, target)
        .read(REGISTRY_CHECKS)
        .filter("NOT passed")
        .drop("passed", "row_count")
    ) == [
        (REGISTRY_TABLE, "asset_symbol", "not_null", 1),
        (REGISTRY_TABLE, "contract_address", "not_null", 1),
        ("staged_assets", "contract_address", "not_null", 1),
        ("staged_assets", "contract_address", "unique", 1),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (REGISTRY_HEADER + "6.5,abc,0xbb,,,,\n", "MALFORMED_RECORD"),
        ("asset_symbol\nabc\n", "lacks the columns"),
    ],
)
def test_malformed_csv_leaves_stored_registry_unchanged(
    spark, tmp_path, target, text, complaint
):
    valid_path = tmp_path / "good.csv"
    malformed_path = tmp_path / "bad.csv"
    valid_path.write_text(REGISTRY_HEADER + "6,abc,0xaa,,,,\n")
    malformed_path.write_text(text)
    stored_rows = rows(load_registry(spark, str(valid_path), target))
    with pytest.raises(Exception, match=complaint):
        load_registry(spark, str(malformed_path), target)
    assert rows(Warehouse(spark, target).read(REGISTRY_TABLE)) == stored_rows


def test_exports_round_trip_all_values(spark, finished):
    expected_by_name = select_export_rows(
        Warehouse(spark, finished.target).marts()
    ).by_name()
    for name, exported_df in (
        exports.read_exports(spark, finished.reports).by_name().items()
    ):
        assert rows(exported_df.drop("row_no")) == rows(
            expected_by_name[name].replace("", None)
        )


def test_exports_are_standard_csv(finished, hostile_source):
    with Path(finished.reports, f"{WALLETS_MART}.csv").open(
        encoding="utf-8", newline=""
    ) as file:
        csv_rows = list(csv.DictReader(file))
    expected = records(
        run_reference_sql("exported_wallets", hostile_source).sort_by("row_no")
    )
    assert list(csv_rows[0]) == MART_SCHEMAS[WALLETS_MART].names
    for csv_row, row in zip(csv_rows, expected, strict=True):
        assert (csv_row["asset_name"], csv_row["issuer"]) == (
            row["asset_name"] or "",
            row["issuer"] or "",
        )
        assert csv_row["gross_inflow"] == (
            "" if row["gross_inflow"] is None else f"{row['gross_inflow']:f}"
        )


def test_brief_lines_contain_figures_in_order(
    spark, finished, hostile_source, tmp_path
):
    lines_df = brief.render_brief_lines(
        briefs.write_brief(spark, finished.reports, str(tmp_path))
    )
    assert_same_rows(
        lines_df.drop("line_text"), run_reference_sql("brief_figures", hostile_source)
    )
    markdown_lines = Path(tmp_path, briefs.BRIEF_FILE).read_text("utf-8").splitlines()
    for line in records(lines_df):
        assert line["line_text"] in markdown_lines
        remaining_text = line["line_text"]
        for figure in line["figures"]:
            remaining_text = remaining_text[
                remaining_text.index(figure) + len(figure) :
            ]


def test_brief_reports_zeros_for_empty_ledger(spark, empty_source):
    assert_same_rows(
        briefs.ops_brief(spark, empty_source).drop("line_text"),
        run_reference_sql("brief_figures", empty_source),
    )


def test_brief_requires_all_four_exports(spark, finished, tmp_path):
    for name, content in read_folder_contents(finished.reports).items():
        if name != f"{FLOWS_MART}.csv":
            (tmp_path / name).write_bytes(content)
    with pytest.raises(FileNotFoundError, match=FLOWS_MART):
        briefs.write_brief(spark, str(tmp_path), str(tmp_path / "out"))


def test_empty_scope_writes_nothing(spark, finished, tmp_path, caplog):
    marts = Warehouse(spark, finished.target).marts()
    assert briefs.write_scoped_brief(
        marts, Scope(symbols=("IDLE",)), str(tmp_path)
    ).isEmpty()
    assert read_folder_contents(tmp_path) == {}
    assert "no rows in flows in scope" in caplog.text


def test_hand_edited_exports_are_coerced(spark, finished, tmp_path):
    for name, content in read_folder_contents(finished.reports).items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / f"{NETWORK_MART}.csv").write_text(
        "note,total_gas_paid_eth,block_date,transaction_count\nx,1.5E-3,2025-03-02,n/a\ny,,total, 12.7 \n"
    )
    network_df = exports.read_edited_exports(spark, str(tmp_path)).network
    assert rows(
        network_df.select(
            "block_date", "transaction_count", "total_gas_paid_eth", "block_count"
        )
    ) == [
        (date(2025, 3, 2), 0, Decimal("0.0015"), None),
        (None, 12, 0, None),
    ]


def test_run_interrupted_at_every_stage_matches_uninterrupted_run(
    spark, finished, hostile_source, target, monkeypatch
):
    run = DailyRun(spark, hostile_source, target)
    monkeypatch.setattr(
        Lookback, "ending_today", lambda days: Lookback(WINDOW.as_of, days)
    )
    with stopped_at(f"{WALLETS_MART}/commits"):
        run.attempt()
    monkeypatch.setattr(
        Lookback, "ending_today", lambda days: Lookback(date(2025, 4, 15), days)
    )
    with stopped_at(f"{FLOWS_MART}.csv"):
        run.attempt()
    version_after_build = Warehouse(spark, target).table(FLOWS_MART).version
    with stopped_at(briefs.BRIEF_FILE):
        run.attempt()

    assert run.attempt().finished == {"build": 2, "export": 3, "brief": 4}
    assert run.attempt(WINDOW.as_of).attempts == 4
    assert Warehouse(spark, target).table(FLOWS_MART).version == version_after_build
    published_files = {
        name: content
        for name, content in read_folder_contents(run.reports).items()
        if not name.startswith(".")
    }
    assert published_files == read_folder_contents(finished.reports)


def test_new_run_date_fully_overwrites_marts(spark, small_source, target):
    build(spark, small_source, target, WINDOW)
    DailyRun(spark, small_source, target).attempt(
        date(2025, 3, 30), lookback_days=3, through="build"
    )
    for df in (
        Warehouse(spark, target).read(FLOWS_MART),
        spark.table("staged_token_transfers"),
    ):
        assert df.agg(F.min("block_date"), F.max("block_date")).first() == (
            date(2025, 3, 27),
            date(2025, 3, 31),
        )
