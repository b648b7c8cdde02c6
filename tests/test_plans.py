"""Test query plan properties that small results cannot reveal: scans, shuffles, broadcasts and hot key salting."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from pegflow.catalog import QUERIES
from pegflow.defaults import WINDOW
from pegflow.functions.dates import utc_date
from pegflow.graph.links import LinkTable
from pegflow.operators import marts, skew
from pegflow.operators.ranking import rank_all_rows
from pegflow.operators.transfers import explode_wallet_legs
from pegflow.plans.ledger import Ledger
from tests.comparison import assert_same_rows, rows, run_reference_sql
from tests.ledgers import address, make_transfer, write_ledger
from tests.settings import session_settings

BATCH_MODULES = (
    "staging",
    "reports",
    "uploads",
    "holdings",
    "assets",
    "wallets",
    "audits",
    "estimates",
)
BATCH_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.rpartition(".")[2] in BATCH_MODULES
]


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cross_join_python_udf_or_global_sort(spark, small_source, plan, name):
    physical_plan = plan(QUERIES[name](spark, small_source))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|rangepartitioning",
        physical_plan,
    )


def test_tracked_transfers_push_down_filters_and_avoid_shuffle(
    spark, small_source, plan
):
    physical_plan = plan(
        Ledger(spark, small_source, WINDOW).tracked.select("asset_symbol", "amount")
    )
    assert "GreaterThanOrEqual(block_timestamp" in physical_plan
    assert (
        "ReadSchema: struct<block_timestamp:timestamp,address:string,quantity:string>"
        in physical_plan
    )
    assert "BroadcastHashJoin" in physical_plan
    assert "hashpartitioning" not in physical_plan


def test_registry_above_threshold_is_not_broadcast(spark, small_source, plan):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in plan(Ledger(spark, small_source, WINDOW).tracked)


def test_block_range_is_pushed_down_to_receipts_scan(spark, small_source, plan):
    physical_plan = plan(Ledger(spark, small_source, WINDOW).share)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(block_number", physical_plan
    )


@pytest.mark.parametrize("name", ["subset_network_share", "exact_subset_share"])
def test_scope_date_bounds_are_pushed_down_to_both_scans(
    spark, small_source, plan, name
):
    pushed_filters = re.findall(
        r"PushedFilters: .*block_timestamp.*", plan(QUERIES[name](spark, small_source))
    )
    assert len(pushed_filters) >= 2
    for filters in pushed_filters:
        assert re.search(r"GreaterThanOrEqual\(block_timestamp,2025-03-0[78]", filters)
        assert re.search(r"LessThan\(block_timestamp,2025-03-2[89]", filters)


def test_top_n_limit_is_applied_before_shuffle(spark, small_source, plan):
    assert "TakeOrderedAndProject" in plan(QUERIES["top_holders"](spark, small_source))
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan(QUERIES["top_counterparties"](spark, small_source)),
    )


@pytest.mark.parametrize(("last_day", "expands"), [(64, False), (65, True)])
def test_active_days_use_bitmask_only_up_to_64_days(
    spark, tmp_path, plan, last_day, expands
):
    source = write_ledger(
        tmp_path,
        token_transfers=[
            make_transfer(address(1), None, day=n + 1) for n in range(last_day)
        ],
    )
    wallets_df = Ledger(spark, source, WINDOW).wallets
    assert ("Expand" in plan(wallets_df)) == expands
    assert rows(wallets_df.select("active_days")) == [(last_day,)]


def test_skew_aware_wallet_activity_covers_hot_and_cold_keys(spark, small_source):
    ledger = Ledger(spark, small_source, WINDOW)
    legs_df = explode_wallet_legs(ledger.tracked)
    with session_settings(spark, {skew.ROWS_PER_SALT_SETTING: "10"}):
        cold_legs_df = legs_df.where(~skew.may_be_hot_key(legs_df, "wallet_address"))
        mart_df = marts.skew_aware_wallet_activity(ledger.tracked, ledger.accounts)
    assert 0 < cold_legs_df.count() < legs_df.count()
    assert cold_legs_df.groupBy("wallet_address").count().where("count > 10").isEmpty()
    assert_same_rows(
        mart_df, run_reference_sql("stablecoin_wallet_activity", small_source)
    )


def test_date_partitioned_source_supports_pruning_and_streaming(
    spark, small_source, tmp_path, plan
):
    ledger = Ledger(spark, small_source)
    ledger.registry.write.parquet(f"{tmp_path}/monitored_assets.parquet")
    transfers_df = ledger.raw("token_transfers").withColumn(
        "block_date", utc_date("block_timestamp")
    )
    transfers_df.write.partitionBy("block_date").parquet(
        f"{tmp_path}/token_transfers.parquet"
    )

    assert re.search(
        r"PartitionFilters: .*>= 2025-03-01",
        plan(Ledger(spark, str(tmp_path), WINDOW).tracked),
    )
    for name in ("tracked_transfers", "stream_sliding_volume"):
        assert_same_rows(
            QUERIES[name](spark, str(tmp_path)), run_reference_sql(name, small_source)
        )


def test_catalog_tables_can_be_the_source(spark, small_source):
    for table in ("token_transfers", "monitored_assets"):
        Ledger(spark, small_source).raw(table).createOrReplaceGlobalTempView(table)
    assert_same_rows(
        QUERIES["top_holders"](spark, "catalog:global_temp"),
        run_reference_sql("top_holders", small_source),
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 3,000 rows, one third with key 0 and another third with a null key."""
    return spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


def test_salting_splits_hot_keys_into_small_buckets(spark, skewed):
    with session_settings(spark, {skew.ROWS_PER_SALT_SETTING: "100"}):
        hot_keys = skew.find_hot_keys(skewed, ["key"])
        max_bucket_size = (
            skew.spread(skewed, ["key"], hot_keys)
            .groupBy("key", skew.SALT)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        assert max_bucket_size < 150
        assert (
            skew.replicate_for_salts(
                spark.range(50).toDF("key"), ["key"], hot_keys
            ).count()
            == 49 + 10
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_above_hot_key_limit(
    spark, skewed, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    facts_df = skewed.withColumn("key", col("key") % 40)
    lookup_df = spark.range(30).selectExpr("id % 20 AS key", "id AS looked_up")
    assert_same_rows(
        skew.salted_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_salts_only_when_skewed_and_matches_plain_join(
    spark, as_if_large, plan, how
):
    def make_join_input(name: str, key_counts: dict[int | None, int]) -> DataFrame:
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        return spark.range(1).select(
            explode(lit(keys)).alias("key"), lit(name).alias(name)
        )

    left_df = make_join_input("left", {1: 30, 2: 1, 3: 20, 4: 25, 5: 1, None: 20})
    right_df = make_join_input("right", {1: 1, 2: 30, 3: 20, 6: 25, None: 20})
    joined_df = skew.skew_aware_join(left_df, right_df, ["key"], how)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    assert skew.SALT in plan(joined_df)
    assert skew.SALT not in plan(
        skew.skew_aware_join(left_df.distinct(), right_df.distinct(), ["key"], how)
    )


def test_large_graph_traversal_shuffles_only_vertex_state(
    spark, skewed, as_if_large, capsys
):
    with LinkTable(skewed.toDF("wallet", "other")) as edges:
        neighbours_df = edges.follow(spark.range(5).toDF("wallet"))
        neighbours_df.explain()
        assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1
        assert neighbours_df.count() == 1_002


def test_ranks_and_running_sums_continue_across_range_partitions(spark):
    input_df = spark.range(400).selectExpr(
        "id % 2 AS group", "id", "cast(id AS decimal(38,18)) AS amount"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = rank_all_rows(input_df, [desc("id")], ["group"], "amount")
    assert sorted(
        rows(ranked_df.select("id", "rank_no", "amount_before", "group_size"))
    ) == [
        (row_id, 200 - row_id // 2, sum(range(row_id + 2, 400, 2)), 200)
        for row_id in range(400)
    ]
