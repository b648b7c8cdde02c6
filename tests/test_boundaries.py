"""Boundary tests for reports, using small ledgers and hand-computed expected values."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pytest import approx

from pegflow.catalog import QUERIES
from pegflow.functions.addresses import ZERO_ADDRESS as ZERO
from pegflow.sources.schemas import FLOWS_MART, NETWORK_MART, SHARE_MART, WALLETS_MART
from tests.comparison import rows
from tests.ledgers import (
    SIX_PLACES,
    UNMONITORED,
    address,
    march_timestamp,
    make_transfer,
    write_ledger,
)

A, B, C, D, E = map(address, range(1, 6))
WEI = Decimal("1e-18")


def day(day_no: int) -> date:
    return march_timestamp(day_no).date()


def make_orvd_transfer(
    sender: str | None,
    receiver: str | None,
    amount: int = 1,
    day_no: float = 10,
    **columns: object,
) -> dict:
    return make_transfer(
        sender,
        receiver,
        day=day_no,
        address=SIX_PLACES,
        quantity=str(amount * 10**6),
        **columns,
    )


def label(wallet: str, category: str | None, day_no: int = 1) -> dict:
    return {
        "address": wallet,
        "category": category,
        "labeled_at": march_timestamp(day_no),
    }


def make_receipt(transaction: dict, gas_used: int | None, **columns: object) -> dict:
    return {
        **transaction,
        "gas_used": gas_used,
        "effective_gas_price": 10**18,
        "status": 1,
        **columns,
    }


@pytest.fixture
def ledger(spark, tmp_path) -> Callable[..., Callable[[str], DataFrame]]:
    def create_ledger(
        transfers: list[dict], **tables: list[dict]
    ) -> Callable[[str], DataFrame]:
        source = write_ledger(tmp_path, token_transfers=transfers, **tables)
        return lambda name: QUERIES[name](spark, source)

    return create_ledger


def test_unusual_wallet_days_require_z_score_strictly_above_three(ledger):
    transfers = []
    for i in range(200):
        step = 8_108_789 * 10**16 * (1 + i**5) + i
        for wallet, excess in ((address(1_000 + i), 0), (address(2_000 + i), 1)):
            daily_units = [0, step, 0, step, 2 * step + excess]
            transfers += [
                make_transfer(None, wallet, day=day_no, quantity=str(units))
                for day_no, units in enumerate(daily_units, 1)
            ]
    for wallet, last_amount in ((A, 10_001), (B, 10_001 + WEI)):
        transfers += [
            make_transfer(None, wallet, amount, day_no)
            for day_no, amount in enumerate([1, 1, 1, last_amount], -2)
        ]
    flagged = rows(
        ledger(transfers)("unusual_wallet_days").select(
            "wallet_address", "block_date", "z_score"
        )
    )
    assert flagged == [
        (B, day(1), None),
        *[(address(2_000 + i), day(5), approx(3)) for i in range(200)],
    ]


def test_constant_metrics_have_zero_kpi_deltas(ledger):
    transfers = [make_transfer(A, B, "0.1", day_no) for day_no in range(1, 9)]
    other_transactions = [
        make_transfer(A, B, day=day_no) for day_no in range(1, 9) for _ in range(4)
    ]
    kpis_df = ledger(
        [*transfers] * 7, chain_transactions=transfers + other_transactions
    )("overview_kpis")
    assert rows(kpis_df.select("delta_text", "delta")) == [
        ("+0", 0),
        ("+0", 0),
        ("+0.00", 0),
        ("+0.0000", 0),
    ]


def test_pass_through_requires_forwarding_95_to_100_percent_within_one_day(ledger):
    after_cutoff = march_timestamp(11) + timedelta(microseconds=1)
    outflows = [
        (95, march_timestamp(11)),
        (100, march_timestamp(10.5)),
        (95 - WEI, march_timestamp(11)),
        (100 + WEI, march_timestamp(11)),
    ]
    outflows += [(95, after_cutoff), (99, march_timestamp(10))]
    transfers = [make_transfer(A, address(10 + i), 100) for i in range(6)]
    transfers += [
        make_transfer(address(10 + i), B, amount, block_timestamp=sent_at)
        for i, (amount, sent_at) in enumerate(outflows)
    ]
    assert rows(ledger(transfers)("pass_through_transfers")) == [
        ("QLRS", address(10), march_timestamp(11), march_timestamp(10), 95, 100),
        ("QLRS", address(11), march_timestamp(10.5), march_timestamp(10), 100, 100),
    ]


def test_labels_and_counterparties(ledger):
    transfers = [
        make_transfer(ZERO, A, 20),
        make_transfer(A, B, 3),
        make_transfer(B, A, 1),
        make_transfer(A, None, 1, 11),
    ]
    transfers += [make_transfer(A, wallet, 2) for wallet in (C, D, E)]
    labels = [
        label(A, "bridge"),
        label(A, "treasury", 2),
        label(A.upper(), " Exchange", 2),
    ]
    labels += [label(A, " ", 3), label(E, "")]
    query = ledger(transfers, wallet_labels=labels)
    assert [row[2:] for row in rows(query("label_flow_matrix"))] == [
        ("exchange", "unlabeled", 4, 9),
        ("unlabeled", "exchange", 1, 1),
        ("zero", "exchange", 1, 20),
        ("exchange", "missing", 1, 1),
    ]
    expected_top_three = [
        (A, 1, B, 3, 1, 2, 0.4),
        (A, 2, C, 2, 0, 1, 0.2),
        (A, 3, D, 2, 0, 1, 0.2),
    ]
    assert [
        row for row in rows(query("top_counterparties")) if row[0] == A
    ] == expected_top_three
    expected_queue = [
        (1, B, 3, 1, 2),
        (2, C, 2, 0, 2),
        (3, D, 2, 0, 2),
        (4, E, 2, 0, 2),
    ]
    assert [row[:5] for row in rows(query("unlabeled_review_queue"))] == expected_queue
    assert rows(
        query("category_reserves").select(
            "category", "block_date", "net_flow", "reserves"
        )
    ) == [
        ("exchange", day(10), 12, 12),
        ("exchange", day(11), -1, 11),
        ("unlabeled", day(10), 8, 8),
        ("unlabeled", day(11), 0, 8),
    ]


def test_supply_and_holder_concentration(ledger):
    transfers = [
        make_transfer(ZERO, A, 10, 1),
        make_transfer(A, B, 5, 1),
        make_transfer(C, ZERO, 10, 3),
        make_transfer(B, None, 2, 3),
    ]
    query = ledger(
        [
            *transfers,
            make_transfer(None, D, 2, 3),
            make_transfer(None, C, 1, 3),
            make_transfer(A, B, day=3, quantity="?"),
        ]
    )
    # A holds exactly 50%, which does not count as a majority.
    assert rows(query("holder_concentration")) == [
        ("QLRS", 3, 10, 1.0, 2, approx(0.38), approx(0.2))
    ]
    expected_supply = [
        (day(1), 10, 10, 15, 1.5),
        (day(2), 0, 10, 0, 0.0),
        (day(3), -10, 0, 15, None),
    ]
    assert [row[1:] for row in rows(query("circulating_supply"))] == expected_supply
    assert rows(query("supply_reconciliation")) == [("QLRS", 0, 10, -9, 1, -1, 1)]


def test_holding_age_uses_fifo_and_respects_band_boundaries(ledger):
    transfers = [
        make_transfer(ZERO, A, 10, 1),
        make_transfer(ZERO, A, 4, 7),
        make_transfer(A, None, 7, 8),
        make_transfer(B, None, 1, 31),
    ]
    query = ledger([*transfers, make_transfer(A, A, 5, 40)])
    bands = rows(
        query("holding_age_bands").select("block_date", "age_band", "held_amount")
    )
    assert {
        day_no: [row[1:] for row in bands if row[0] == day(day_no)]
        for day_no in (1, 7, 8, 30, 31, 32)
    } == {
        1: [("0", 10)],
        7: [("0", 4), ("1-6", 10)],
        8: [("1-6", 4), ("7-29", 3)],
        30: [("7-29", 7)],
        31: [("30+", 3), ("7-29", 4)],
        32: [],
    }


def test_transfer_volume_splits_into_five_components(ledger):
    hops = [
        make_transfer(A, B, 10, transaction_hash="h"),
        make_transfer(B, C, 9, transaction_hash="h"),
    ]
    other_transfers = [
        make_transfer(ZERO, ZERO, 100),
        make_transfer(A, A, 3),
        make_transfer(None, A, 4),
        make_transfer(C, D, 9),
    ]
    query = ledger([*hops, hops[0], *other_transfers])
    assert rows(query("settled_transfer_volume")) == [
        (day(10), "QLRS", 145, 10, 100, 7, 9, 19)
    ]


def test_attribution_ties_and_missing_mart_dates(ledger):
    shared_transaction = {"transaction_hash": "both"}
    transfers = [
        make_transfer(A, B, 5, 8),
        make_transfer(A, B, 2, 9, **shared_transaction),
        make_orvd_transfer(B, C, 3, 9, **shared_transaction),
        make_orvd_transfer(A, B, 0, 9),
    ]
    transactions = [
        make_transfer(A, B, day=day_no) for day_no in (8, 8, 9, 9, 9, 9, 11, 11)
    ]
    query = ledger(
        [*transfers, make_orvd_transfer(A, B, 1, 29)],
        chain_transactions=transactions,
        chain_receipts=[make_receipt(transactions[0], 2)],
    )
    metric_columns = ("is_driver", "delta", "share_of_change")
    attribution_df = query("volume_change_attribution").select(
        "block_date", "asset_symbol", *metric_columns
    )
    assert rows(attribution_df) == [
        (day(9), "ORVD", True, 3, 0.5),
        (day(9), "QLRS", True, -3, 0.5),
        (day(29), "ORVD", False, -0.5, 0.125),
        (day(29), "QLRS", True, -3.5, 0.875),
    ]
    expected_growth = [
        (day(9), 4, 2, 2, 1, 1, "other"),
        (day(11), 2, 0, -1, -1.5, 0.5, "stablecoins"),
    ]
    assert rows(query("network_growth_split")) == expected_growth
    assert rows(query("network_trend")) == [
        (day(8), 1, 0.5, 2, 2),
        (day(9), 2, 0.5, 4, 0),
        (day(29), 1, 0, None, None),
    ]
    assert rows(query("exact_subset_share")) == [
        (day(8), 1, 1, 2, 5, 2, 0.5),
        (day(9), 3, 2, 3, 5, 4, 0.5),
    ]


def test_asset_panels_fill_nulls_and_issuance_report_preserves_them(ledger):
    transfers = [
        make_transfer(A, B if day_no > 16 else None, 1, day_no)
        for day_no in range(1, 22)
    ]
    malformed_mint = make_transfer(ZERO, None, day=25, address=SIX_PLACES, quantity="?")
    query = ledger([*transfers, make_transfer(A, ZERO, 2, 25), malformed_mint])
    assert [row[3:] for row in rows(query("asset_snapshot"))] == [
        (day(25), 0, 0, 0, 0, 0, 1, 0),
        (day(25), 2, -2, 0, 2, 1, 1, approx(12 / 7)),
    ]
    series = dict(
        row[-2:]
        for row in rows(query("asset_metric_series").filter("asset_symbol = 'ORVD'"))
    )
    amount_metrics = (
        "quantity_transferred",
        "minted_quantity",
        "burned_quantity",
        "net_issuance",
    )
    assert series == {"transfer_count": 1, **dict.fromkeys(amount_metrics, 0)}
    assert [
        row[:2] for row in rows(query("latest_asset_rows").filter("rank_no >= 20"))
    ] == [(20, day(3))]
    expected_issuance = [(1, "QLRS", 0, 2, -2, 0, 1), (2, "ORVD", None, 0, None, 1, 0)]
    assert (
        rows(query("latest_mint_burn_days").drop("block_date", "issuer"))
        == expected_issuance
    )


def test_multi_token_transaction(ledger):
    swap = {"transaction_hash": "swap", "block_number": 1}
    transfers = [
        make_transfer(A, B, 4, **swap),
        make_orvd_transfer(B, A, 3, **swap),
        make_transfer(ZERO, C, 7, 9),
    ]
    transfers += [make_transfer(ZERO, D, address=UNMONITORED, **swap)]
    transfers += [make_transfer(D, E, day=9, address=UNMONITORED, quantity="")]
    transactions = [
        make_transfer(signer, None, day=-20, **swap) for signer in (B, A.upper())
    ]
    receipts = [make_receipt(transactions[0], gas_used) for gas_used in (2, 6, None)]
    query = ledger(transfers, chain_transactions=transactions, chain_receipts=receipts)
    assert rows(query("cross_asset_swaps")) == [
        (day(10), "QLRS", "ORVD", 1, 1, 4, 3, 0.75)
    ]
    assert rows(query("asset_pair_overlap")) == [
        ("ORVD", "QLRS", 2, 3, 2, 1, approx(2 / 3))
    ]
    assert rows(query("registry_candidates")) == [(UNMONITORED, 2, 1, 2, 2, 2, 1, 1)]
    expected_fees = [
        (day(9), "QLRS", 1, 1, 0, 0),
        (day(10), "ORVD", 1, 0, 6, 3),
        (day(10), "QLRS", 1, 0, 6, 3),
    ]
    assert rows(query("stablecoin_gas_cost")) == expected_fees
    # March 9 is a Sunday, so it falls in the week starting March 3.
    weekly_totals_df = (
        query("issuer_weekly_rollup")
        .filter("rollup_level = 'total'")
        .drop("rollup_level", "issuer", "asset_symbol")
    )
    assert rows(weekly_totals_df) == [(day(3), 1, 1, 1, 7, 7), (day(10), 2, 1, 2, 7, 0)]


def test_rolling_window_and_cohort_date_boundaries(ledger):
    payments = [(A, None, 0), (B, None, 9), (B, C, 17), (D, None, 3)]
    query = ledger(
        [
            make_transfer(sender, receiver, day=day_no)
            for sender, receiver, day_no in payments
        ]
    )
    activity_by_day = {
        row[1].day: row[2:] for row in rows(query("rolling_active_wallets"))
    }
    expected = {
        6: (0, 2, 2, 0),
        7: (0, 1, 2, 0),
        17: (2, 2, 4, 1),
        29: (0, 0, 4, 0),
        30: (0, 0, 3, 0),
    }
    assert {day_no: activity_by_day[day_no] for day_no in expected} == expected
    expected_cohorts = [
        (day(-4), 0, 1, 1, 1),
        (day(3), 0, 2, 2, 1),
        (day(3), 2, 2, 1, 0.5),
        (day(17), 0, 1, 1, 1),
    ]
    assert [
        row[1:] for row in rows(query("wallet_cohort_retention"))
    ] == expected_cohorts


def test_audits_count_each_data_quality_issue_once(ledger):
    lags = (-1, 3_600.9, 3_601, 86_400)
    transactions = [
        make_transfer(A, B, ingested_at=march_timestamp(10) + timedelta(seconds=lag))
        for lag in lags
    ]
    receipts = [
        make_receipt(transactions[0], 1),
        *[make_receipt(transactions[1], 1)] * 2,
        make_receipt(transactions[2], 1, block_number=0),
    ]
    transfers = [transactions[0], make_transfer(A, B)]
    query = ledger(
        transfers,
        chain_transactions=transactions,
        chain_receipts=receipts,
        chain_blocks=transactions[:3],
    )
    assert rows(query("source_integrity_audit")) == [(day(10), 3, 4, 2, 1, 1, 1, 1, 1)]
    assert rows(query("late_arrival_report")) == [
        ("chain_transactions", day(10), 4, 2, 1, 3_600, 86_400, march_timestamp(11)),
        ("token_transfers", day(10), 2, 0, 0, -1, 0, march_timestamp(10)),
    ]


def test_malformed_uploads(ledger):
    # Deliberately corrupted report files.
    csv_files = [
        (
            1,
            SHARE_MART,
            "block_date,stablecoin_active_wallet_count\n2025-03-01,4\n2025-03-02,6\n",
        ),
        (1, NETWORK_MART, "transaction_count,block_date\r\n\r\n 1e1 ,2025-03-01"),
        (1, FLOWS_MART, 'block_date,asset_symbol,transfer_count\n2025-02-30,x,"1,000"'),
        (
            1,
            WALLETS_MART,
            'issuer,net_flow,is_contract\n"A ""B"", C",-.5,TRUE\n,NaN,yes\n',
        ),
        (2, WALLETS_MART, "issuer\nreplaced"),
        (2, WALLETS_MART, "issuer\n"),
        (2, FLOWS_MART.upper(), "a\nb"),
    ]
    uploads = [
        {
            "file_id": file_id,
            "upload_id": upload_id,
            "file_name": f"{mart}.csv",
            "csv_text": text,
        }
        for file_id, (upload_id, mart, text) in enumerate(csv_files)
    ]
    query = ledger([], report_uploads=uploads)
    missing_files = [f"{mart}.csv" for mart in (NETWORK_MART, FLOWS_MART, SHARE_MART)]
    assert rows(query("upload_validation")) == [
        (1, [], [], 6, True),
        (2, missing_files, [f"{WALLETS_MART}.csv"], 0, False),
    ]
    expected_daily = [
        (0, 1, day(1), None, 4),
        (0, 2, day(2), None, 6),
        (1, 1, day(1), None, 10),
        (2, 1, None, "x", 0),
    ]
    assert (
        rows(query("upload_daily_load").drop("metric", "upload_id")) == expected_daily
    )
    wallets_df = query("upload_wallet_load").select(
        "file_id", "row_no", "issuer", "net_flow", "is_contract"
    )
    assert rows(wallets_df) == [
        (3, 1, 'A "B", C', -0.5, True),
        (3, 2, None, 0, False),
        (4, 1, "replaced", None, None),
    ]
    kpi_df = query("upload_kpis").filter("metric = 'stablecoin_active_wallet_count'")
    assert rows(kpi_df.select("upload_id", "latest_value", "prior_mean", "delta")) == [
        (1, 6, 4, 2)
    ]


def test_duplicate_join_keys_are_weighted_to_avoid_join_explosion(ledger):
    low_fee_tx = make_transfer(A, B)
    high_fee_tx = make_transfer(A, B)
    transactions = [low_fee_tx] * 10_000 + [high_fee_tx] * 1_000
    receipts = [
        make_receipt(low_fee_tx, 1, effective_gas_price=10**9),
        make_receipt(high_fee_tx, 1, effective_gas_price=9 * 10**9),
    ] * 10_000
    quantiles_df = ledger([], chain_transactions=transactions, chain_receipts=receipts)(
        "approx_gas_price_quantiles"
    )
    assert rows(quantiles_df) == [(day(10), False, 110_000_000, 1, 9)]
