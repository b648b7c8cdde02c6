"""Check that approximate aggregates stay within their error bounds of exact, brute-force results."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from pegflow.functions.addresses import ZERO_ADDRESS
from pegflow.plans import estimates
from tests.comparison import records, run_reference_sql
from tests.ledgers import address, append_raw_file, make_transfer


@pytest.fixture(params=["large_source", "hostile_source", "empty_source"])
def ledger(request) -> str:
    return request.getfixturevalue(request.param)


def group_rows_by_keys(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def pair_estimates_with_exact_rows(
    estimated: list[dict], exact: list[dict], *keys: str
) -> list[tuple[dict, list[dict]]]:
    """Assert that both inputs have the same group keys, then pair each estimate with its group's exact rows."""
    exact_by_key = group_rows_by_keys(exact, *keys)
    estimated_by_key = group_rows_by_keys(estimated, *keys)
    assert estimated_by_key.keys() == exact_by_key.keys()
    return [(result, exact_by_key[key]) for key, (result,) in estimated_by_key.items()]


def get_wallet_addresses(transfers: list[dict]) -> set[str]:
    return {
        row[column] for row in transfers for column in ("from_address", "to_address")
    } - {None, ZERO_ADDRESS}


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def assert_quantile(estimate: float, values: list[float], quantile: float) -> None:
    sorted_values, size = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - 0.005) * size))
    max_rank = min(size, math.ceil((quantile + 0.005) * size) + 1)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_active_wallets(spark, ledger):
    transfers = [
        row
        for row in records(run_reference_sql("transfer_history", ledger))
        if row["token_address"] is not None
    ]
    estimated = records(estimates.approx_active_wallets(spark, ledger))
    for result, group in pair_estimates_with_exact_rows(
        estimated, transfers, "block_date", "token_address"
    ):
        assert result["transfer_count"] == len(group)
        assert result["approx_wallets"] == approx_count(
            len(get_wallet_addresses(group))
        )
        assert result["approx_transactions"] == approx_count(
            len({row["transaction_hash"] for row in group})
        )


def test_estimates_ignore_row_order_duplicates_and_address_case(spark, tmp_path):
    transfers = [make_transfer(address(1), address(i)) for i in range(2, 20_001)]
    noisy_transfers = [
        {**row, "to_address": row["to_address"].upper()} for row in transfers[::-1]
    ] + transfers[::3]
    estimated = []
    for name, input_rows in {"plain": transfers, "noisy": noisy_transfers}.items():
        append_raw_file(tmp_path / name, "token_transfers", input_rows)
        estimated.append(
            estimates.approx_active_wallets(spark, str(tmp_path / name)).first()[3:]
        )
    assert estimated[0] == estimated[1] == (approx_count(20_000), approx_count(19_999))


def test_range_wallets(spark, ledger):
    tracked = records(run_reference_sql("tracked_transfers", ledger))
    results = group_rows_by_keys(
        records(estimates.approx_range_wallets(spark, ledger)),
        "asset_choice",
        "start_date",
        "end_date",
    )
    transfers_by_choice = {
        "ALL": tracked,
        "ORVD+QLRS": [
            row for row in tracked if row["asset_symbol"] in ("ORVD", "QLRS")
        ],
    }
    days = [date(2025, 3, day) for day in range(1, 32)]
    assert len(results) == 992
    for asset_choice, transfers in transfers_by_choice.items():
        by_day = group_rows_by_keys(transfers, "block_date")
        for offset, start in enumerate(days):
            count, wallets = 0, set()
            for end in days[offset:]:
                count = count + len(by_day[end,])
                wallets = wallets | get_wallet_addresses(by_day[end,])
                (result,) = results[asset_choice, start, end]
                assert (result["transfer_count"], result["approx_wallets"]) == (
                    count,
                    approx_count(len(wallets)),
                )


def test_transfer_size_quantiles(spark, ledger):
    tracked = [
        row
        for row in records(run_reference_sql("tracked_transfers", ledger))
        if row["amount"] is not None
    ]
    estimated = records(estimates.approx_transfer_size_quantiles(spark, ledger))
    for result, group in pair_estimates_with_exact_rows(
        estimated, tracked, "block_date", "asset_symbol"
    ):
        amounts = [row["amount"] for row in group]
        assert (result["transfer_count"], result["max_amount"]) == (
            len(amounts),
            max(amounts),
        )
        for percentile in (50, 90, 99):
            assert_quantile(
                result[f"p{percentile}"], list(map(float, amounts)), percentile / 100
            )


def test_gas_price_quantiles(spark, ledger):
    stablecoin_hashes = set(
        run_reference_sql("tracked_transfers", ledger)["transaction_hash"].to_pylist()
    )
    priced_transactions = [
        {**row, "moves_stablecoin": row["transaction_hash"] in stablecoin_hashes}
        for row in records(run_reference_sql("transaction_fees", ledger))
        if row["effective_gas_price_wei"] is not None
    ]
    estimated = records(estimates.approx_gas_price_quantiles(spark, ledger))
    for result, group in pair_estimates_with_exact_rows(
        estimated, priced_transactions, "block_date", "moves_stablecoin"
    ):
        assert result["transaction_count"] == len(group)
        for percentile in (50, 95):
            prices = [float(row["effective_gas_price_wei"]) / 1e9 for row in group]
            assert_quantile(result[f"p{percentile}_gwei"], prices, percentile / 100)


def test_heavy_senders(spark, ledger):
    tracked = records(run_reference_sql("tracked_history", ledger))
    outflows = [
        row for row in tracked if row["from_address"] not in (None, ZERO_ADDRESS)
    ]
    results = group_rows_by_keys(
        records(estimates.approx_heavy_senders(spark, ledger)), "asset_symbol"
    )
    for symbol, transfers in group_rows_by_keys(outflows, "asset_symbol").items():
        counts, total_count = Counter(row["from_address"] for row in transfers), len(
            transfers
        )
        estimated, heavy_hitters = results.pop(symbol, []), {
            wallet for wallet in counts if counts[wallet] >= total_count / 100
        }
        assert {row["wallet_address"] for row in estimated} >= heavy_hitters
        for row in estimated:
            true_count = counts[row["wallet_address"]]
            assert row["symbol_transfer_count"] == total_count
            assert (
                true_count
                >= total_count / 200
                >= abs(row["approx_transfer_count"] - true_count)
            )
    assert not results
