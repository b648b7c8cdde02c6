"""Check the I/O cost of full loads and of a five-row batch into a large table, using Spark task metrics."""

from __future__ import annotations

import shutil
from collections import Counter
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from pegflow.catalog import QUERIES
from pegflow.config import Load
from pegflow.defaults import LOADS, WINDOW
from pegflow.jobs.incremental import incremental_wallet_activity, update_marts
from pegflow.jobs.warehouse import build
from pegflow.sources import tables
from tests.ledgers import address, append_raw_file, march_timestamp, make_transfer


def measure_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and sum its stage metrics: row counts (``read``, ``shuffled``, ``wrote``) and ``bytes`` written to disk."""
    spark_context = spark.sparkContext._jsc.sc()

    def iter_stages():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    baseline_stage_id = iter_stages().next().stageId()
    metrics = Counter()
    action()
    stages_newest_first = iter_stages()
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            wrote=stage.outputRecords(),
        )
        metrics.update(
            bytes=stage.shuffleWriteBytes()
            + stage.diskBytesSpilled()
            + stage.outputBytes()
        )
    return metrics


@pytest.fixture
def growing(large_source, tmp_path) -> Callable[[], None]:
    """Copy the large sample to ``tmp_path`` and return a function that appends five late transfers, each on a different day."""
    (tmp_path / "token_transfers.parquet").mkdir()
    shutil.copy(
        f"{large_source}/token_transfers.parquet", tmp_path / "token_transfers.parquet"
    )
    for name in ("monitored_assets", "chain_accounts"):
        shutil.copy(f"{large_source}/{name}.parquet", tmp_path)
    token_address = pq.read_table(tmp_path / "monitored_assets.parquet")[
        "contract_address"
    ][0].as_py()
    late_transfers = [
        make_transfer(
            address(n),
            address(n + 1),
            day=5 * n,
            address=token_address,
            ingested_at=march_timestamp(60),
        )
        for n in range(1, 6)
    ]
    return lambda: append_raw_file(tmp_path, "token_transfers", late_transfers)


@pytest.mark.parametrize(
    "name", ["stream_daily_flows", "stream_holder_balances", "stream_wallet_sessions"]
)
def test_small_batch_io_is_bounded_even_with_compaction(
    spark, growing, tmp_path, target, monkeypatch, name
):
    QUERIES[name](spark, str(tmp_path), target)
    growing()
    if name != "stream_daily_flows":
        monkeypatch.setattr(tables, "MAX_PIECES", 2)
    metrics = measure_stage_metrics(
        spark, lambda: QUERIES[name](spark, str(tmp_path), target)
    )
    assert (
        metrics["read"] < 10_000
        and metrics["shuffled"] < 500
        and 0 < metrics["wrote"] < 100
    ), metrics


def test_small_incremental_load_io_is_bounded(spark, growing, tmp_path, target):
    loads = [
        Load(1, WINDOW, before=march_timestamp(50)),
        Load(2, WINDOW, march_timestamp(50), march_timestamp(70)),
    ]
    incremental_wallet_activity(spark, str(tmp_path), target, loads[:1])
    growing()
    metrics = measure_stage_metrics(
        spark, lambda: incremental_wallet_activity(spark, str(tmp_path), target, loads)
    )
    # The source accounts table is unsorted, so it still needs one full scan.
    assert (
        metrics["read"] < 25_000
        and metrics["shuffled"] < 500
        and 0 < metrics["wrote"] < 100
    ), metrics


def bytes_per_transfer(
    spark: SparkSession, source: str, action: Callable[[], object]
) -> float:
    transfer_count = spark.read.parquet(f"{source}/token_transfers.parquet").count()
    return measure_stage_metrics(spark, action)["bytes"] / transfer_count


def test_wallet_load_disk_writes_are_bounded(spark, large_source, target):
    cost = bytes_per_transfer(
        spark,
        large_source,
        lambda: incremental_wallet_activity(spark, large_source, target),
    )
    assert cost < 550


def test_build_and_update_disk_writes_are_bounded(spark, large_source, target):
    def build_and_update() -> None:
        build(spark, large_source, target, WINDOW, ingested_before=LOADS[-1].since)
        update_marts(spark, large_source, target, LOADS[-1])

    assert bytes_per_transfer(spark, large_source, build_and_update) < 700
