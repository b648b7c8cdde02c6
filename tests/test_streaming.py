"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from pegflow.catalog import QUERIES
from pegflow.sources.tables import Table
from pegflow.streaming.aggregates import stream_holder_balances, stream_wallet_sessions
from pegflow.streaming.runner import Pace
from tests.comparison import assert_same_rows, rows, run_reference_sql
from tests.ledgers import (
    address,
    append_raw_file,
    make_adversarial_tables,
    march_timestamp,
    make_transfer,
    write_ledger,
)
from tests.settings import stopped_at

STREAMED_TABLES = ("token_transfers", "chain_transactions", "chain_receipts")

# The table each job commits last in a micro-batch. Failing that commit leaves its other tables one batch ahead.
LAST_COMMITTED_TABLE_BY_JOB = {
    "stream_transfer_dedup": "transfer_events",
    "stream_transaction_fees": "transaction_fees_state",
    "stream_large_transfer_alerts": "large_transfer_alerts",
    "stream_daily_flows": "stablecoin_daily_flows",
    "stream_holder_balances": "live_balances",
    "stream_sliding_volume": "sliding_volume",
    "stream_hourly_network_share": "hourly_network_share_state",
    "stream_wallet_sessions": "wallet_sessions",
}


@pytest.mark.parametrize("name", LAST_COMMITTED_TABLE_BY_JOB)
def test_matches_batch_after_out_of_order_data_and_mid_batch_failure(
    spark, tmp_path, target, name
):
    tables = make_adversarial_tables(seed=2)
    run_stream = QUERIES[name]
    streamed = {table: tables.pop(table) for table in STREAMED_TABLES}
    source = write_ledger(
        tmp_path,
        **tables,
        **{table: records[0::3] for table, records in streamed.items()},
    )
    assert_same_rows(run_stream(spark, source, target), run_reference_sql(name, source))

    for table, records in streamed.items():
        append_raw_file(source, table, records[1::3])
        append_raw_file(source, table, records[2::3])
    with stopped_at(f"/{LAST_COMMITTED_TABLE_BY_JOB[name]}/commits"):
        run_stream(spark, source, target, pace=Pace(files_per_batch=1))
    assert_same_rows(
        run_stream(spark, source, target, pace=Pace(files_per_batch=1)),
        run_reference_sql(name, source),
    )


def test_replayed_batch_is_not_double_counted(spark, tmp_path, target):
    source = write_ledger(
        tmp_path, token_transfers=[make_transfer(address(1), address(2), 5)]
    )
    stream_holder_balances(spark, source, target)
    for commit_file in Path(target, "live_balances_checkpoint", "commits").iterdir():
        commit_file.unlink()
    append_raw_file(
        source, "token_transfers", [make_transfer(address(2), address(2), 1, day=3)]
    )
    assert rows(stream_holder_balances(spark, source, target).drop("asset_symbol")) == [
        (address(1), -5, 1, march_timestamp(10)),
        (address(2), 5, 3, march_timestamp(10)),
    ]


def test_existing_table_without_checkpoint_raises(spark, empty_source, target):
    Table(spark, f"{target}/live_balances").replace(spark.range(1), load=0)
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        stream_holder_balances(spark, empty_source, target)


def test_late_transfer_merges_two_existing_sessions(spark, tmp_path, target):
    def make_transfers_at(*hours: float) -> list[dict]:
        return [make_transfer(address(1), None, day=10 + hour / 24) for hour in hours]

    def run_and_collect_sessions() -> list[tuple]:
        sessions_df = stream_wallet_sessions(spark, source, target).select(
            "session_start", "session_end", "leg_count"
        )
        return [
            (start.hour, end.hour, leg_count)
            for start, end, leg_count in rows(sessions_df)
        ]

    source = write_ledger(tmp_path, token_transfers=make_transfers_at(1, 2, 6, 8.001))
    assert run_and_collect_sessions() == [(1, 2, 2), (6, 6, 1), (8, 8, 1)]
    append_raw_file(source, "token_transfers", make_transfers_at(4))
    assert run_and_collect_sessions() == [(1, 6, 4), (8, 8, 1)]
