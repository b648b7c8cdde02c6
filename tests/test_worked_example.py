"""Check null handling and boundary conditions against hand-computed results for a ledger of nine transfers."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from pegflow import Lookback, Scope
from pegflow.functions.addresses import ZERO_ADDRESS as ZERO
from pegflow.jobs import briefs, exports
from pegflow.jobs.warehouse import QUALITY_REPORT, Warehouse, build
from pegflow.operators import brief, reports, wallet_reports
from pegflow.operators.holdings import get_balances_as_of
from pegflow.plans import holdings
from tests.comparison import records, rows
from tests.ledgers import (
    SIX_PLACES,
    UNMONITORED,
    address,
    march_timestamp,
    make_transfer,
    write_ledger,
)

A, B, C = address(10), address(11), address(12)
D1, D2, D3 = (date(2025, 3, day) for day in (1, 2, 3))
LOOKBACK_WINDOW = Lookback(D3, days=2)
ONE_PLUS_ONE_WEI = Decimal("1.000000000000000001")
GWEI = 10**9


@pytest.fixture(scope="module")
def ledger(tmp_path_factory) -> str:
    def make_orvd_transfer(tx_hash, day, sender, receiver, amount):
        quantity = str(amount * 10**6)
        return make_transfer(
            sender,
            receiver,
            day=day,
            transaction_hash=tx_hash,
            address=SIX_PLACES,
            quantity=quantity,
        )

    transactions = [
        (1, A, B),
        (1, A, B),
        (2, B, A),
        (2, C, None),
        (3, B, A),
        (3, A, A),
        (3, A, C),
    ]
    receipts = [
        (1, 21_000, 10, 1),
        (1, 50_000, 20, 1),
        (2, 30_000, 10, 1),
        (2, 100_000, 10, 0),
        (99, 21_000, 10, 1),
    ]
    return write_ledger(
        tmp_path_factory.mktemp("worked"),
        token_transfers=[
            make_orvd_transfer("t0", 0.99, ZERO, A, 50),
            make_orvd_transfer("t1", 1, ZERO, A, 100),
            make_orvd_transfer("t2", 1, A, B.upper(), 30),
            make_transfer(B, A, ONE_PLUS_ONE_WEI, day=1, transaction_hash="t2"),
            make_transfer(A, B, day=1, transaction_hash="t3", address=UNMONITORED),
            make_orvd_transfer("t5", 2, B, ZERO, 10),
            make_orvd_transfer("t6", 2, A, A, 5),
            make_transfer(ZERO, C, day=2, transaction_hash="t7", quantity="n/a"),
            make_orvd_transfer("t8", 3, ZERO, ZERO, 2),
        ],
        chain_transactions=[
            {
                "transaction_hash": f"t{number}",
                "block_number": block,
                "block_timestamp": march_timestamp(2 if block == 3 else 1),
                "from_address": sender,
                "to_address": receiver,
            }
            for number, (block, sender, receiver) in enumerate(transactions, 1)
        ],
        chain_receipts=[
            {
                "transaction_hash": f"t{number}",
                "block_number": block,
                "gas_used": gas,
                "effective_gas_price": price * GWEI,
                "status": status,
            }
            for number, (block, gas, price, status) in enumerate(receipts, 1)
        ],
        chain_blocks=[
            {
                "block_number": block,
                "block_timestamp": march_timestamp(1),
                "base_fee_per_gas": fee * GWEI,
            }
            for block, fee in [(1, 10), (2, 15)]
        ],
        chain_accounts=[
            {"address": A, "is_contract": False},
            {"address": B, "is_contract": True},
        ],
    )


@pytest.fixture(scope="module")
def warehouse(spark, ledger, tmp_path_factory) -> Warehouse:
    location = str(tmp_path_factory.mktemp("warehouse"))
    build(spark, ledger, location, LOOKBACK_WINDOW)
    return Warehouse(spark, location)


def test_network_mart(warehouse):
    assert rows(warehouse.marts().network) == [
        (D1, 2, 4, 3, 2, 3, 201_000, Decimal("0.00251"), 12.5),
        (D2, None, 3, 2, 2, 0, None, None, None),
    ]


def test_flows_mart(warehouse):
    assert rows(warehouse.marts().flows.drop("asset_name", "issuer")) == [
        (D1, "ORVD", 2, 2, 2, 130, 100, 0, 100, 1, 0),
        (D1, "QLRS", 1, 1, 2, ONE_PLUS_ONE_WEI, 0, 0, 0, 0, 0),
        (D2, "ORVD", 2, 2, 2, 15, 0, 10, -10, 0, 1),
        (D2, "QLRS", 1, 1, 1, None, None, 0, None, 1, 0),
        (D3, "ORVD", 1, 1, None, 2, 2, 2, 0, 1, 1),
    ]


def test_share_mart(warehouse):
    assert rows(warehouse.marts().share) == [
        (D1, 3, 2, 2, 130 + ONE_PLUS_ONE_WEI, 4, 0.5),
        (D2, 3, 3, 3, 15, 3, 1.0),
        (D3, 1, 1, None, 2, None, None),
    ]


def test_wallet_mart(warehouse):
    assert rows(warehouse.marts().wallets.drop("asset_name", "issuer")) == [
        ("ORVD", A, march_timestamp(1), march_timestamp(2), 3, 105, 35, 70, 2, False),
        ("ORVD", B, march_timestamp(1), march_timestamp(2), 2, 30, 10, 20, 2, True),
        (
            "QLRS",
            A,
            march_timestamp(1),
            march_timestamp(1),
            1,
            ONE_PLUS_ONE_WEI,
            0,
            ONE_PLUS_ONE_WEI,
            1,
            False,
        ),
        (
            "QLRS",
            B,
            march_timestamp(1),
            march_timestamp(1),
            1,
            0,
            ONE_PLUS_ONE_WEI,
            -ONE_PLUS_ONE_WEI,
            1,
            True,
        ),
        ("QLRS", C, march_timestamp(2), march_timestamp(2), 1, None, 0, None, 1, False),
    ]


def test_all_quality_checks_pass(warehouse):
    assert [check["passed"] for check in records(warehouse.read(QUALITY_REPORT))] == [
        True
    ] * 19


def test_top_holders_include_transfers_before_lookback_window(spark, ledger):
    assert rows(holdings.top_holders(spark, ledger, "orvd")) == [
        (1, A, 120),
        (2, B, 20),
        (3, ZERO, -140),
    ]


def test_share_is_estimated_only_for_proper_subset_of_assets(warehouse):
    subset_marts, is_estimated = reports.apply_scope(
        warehouse.marts(), Scope(symbols=("ORVD",), segment="Contracts")
    )
    assert is_estimated
    assert rows(
        subset_marts.share.select("block_date", "share_of_network_transactions")
    ) == [(D1, 2 / 4), (D2, 2 / 3)]
    assert rows(subset_marts.wallets.select("asset_symbol", "wallet_address")) == [
        ("ORVD", B)
    ]

    for symbols in [(), ("QLRS", "ORVD")]:
        all_asset_marts, is_estimated = reports.apply_scope(
            warehouse.marts(), Scope(start=D2, symbols=symbols)
        )
        assert not is_estimated
        assert rows(all_asset_marts.share.select("block_date")) == [(D2,), (D3,)]
        assert all_asset_marts.wallets.count() == 5


def test_wallet_types_and_rankings(warehouse):
    wallets_df = warehouse.marts().wallets
    assert rows(wallet_reports.count_wallet_types(wallets_df)) == [
        ("Contracts", 1),
        ("EOAs", 2),
    ]
    ranked_df = wallet_reports.rank_wallets(wallets_df, "gross_outflow", k=3)
    assert rows(ranked_df.select("rank_no", "wallet_address", "gross_outflow")) == [
        (1, A, 35),
        (2, B, 10),
        (3, B, ONE_PLUS_ONE_WEI),
    ]


@pytest.mark.parametrize(
    ("signed", "expected"), [(False, [A, B, A, B, C]), (True, [A, B, A, C, B])]
)
def test_null_net_flow_ranks_last_by_magnitude_and_as_zero_when_signed(
    warehouse, signed, expected
):
    review_df = brief.select_wallets_to_review(warehouse.marts().wallets, signed)
    assert [
        wallet for _, wallet in rows(review_df.select("rank_no", "wallet_address"))
    ] == expected


def test_brief_uses_latest_date_per_mart(spark, warehouse, tmp_path):
    exports.export_marts(spark, warehouse.location, str(tmp_path))
    briefs.write_brief(spark, str(tmp_path), str(tmp_path))

    context = json.loads(Path(tmp_path, briefs.CONTEXT_FILE).read_text())
    assert context["latest_day"] == "2025-03-03"
    assert list(context["network"].values()) == [3, 4, -1, 0, 0.00251, -0.00251]
    assert list(context["stablecoin_network_share"].values()) == [0, 0.75, -0.75, 1, 2]
    assert [list(asset.values()) for asset in context["asset_highlights"]] == [
        ["ORVD", "ORVD bank", 2, 0, 0]
    ]
    assert [wallet["wallet_address"] for wallet in context["top_wallets"]] == [
        A,
        B,
        A,
        B,
        C,
    ]

    markdown = Path(tmp_path, briefs.BRIEF_FILE).read_text()
    headings = [line for line in markdown.splitlines() if line.startswith("#")]
    assert headings == [
        section.splitlines()[0]
        for section in (
            brief.TITLE,
            *brief.HEADINGS.values(),
            brief.FOLLOW_UP_QUESTIONS,
        )
    ]
    assert f"| **ORVD** | `{A}` | 70.00 | 3 |\n" in markdown
    assert markdown.count("?\n") == 3


def test_saved_sql_runs_against_stored_marts(warehouse):
    query = "SELECT sum(net_issuance) FROM {stablecoin_daily_flows} WHERE asset_symbol = :symbol"
    assert rows(warehouse.sql(query, symbol="ORVD")) == [(90,)]


def test_catalog_views_match_stored_marts(spark, warehouse, tmp_path):
    spark.sql(f"CREATE DATABASE worked_example LOCATION '{tmp_path}'")
    warehouse.publish("worked_example")
    for name, mart_df in warehouse.marts().by_name().items():
        assert rows(spark.table(f"worked_example.{name}")) == rows(mart_df)


def test_point_in_time_balance_lookup(spark, ledger):
    history_df = holdings.wallet_daily_balances(spark, ledger).filter(
        "asset_symbol = 'ORVD'"
    )
    expected = {
        date(2025, 2, 27): [],
        date(2025, 2, 28): [50],
        D1: [120, 30],
        date(2030, 1, 1): [120, 20],
    }
    assert {
        day: [row[-1] for row in rows(get_balances_as_of(history_df, day))]
        for day in expected
    } == expected
