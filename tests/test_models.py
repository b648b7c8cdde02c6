"""Test models for holdout performance, data leakage and reuse after saving."""

import operator
import random
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from pegflow.jobs.warehouse import Warehouse
from pegflow.models import anomalies, classifiers, segments
from pegflow.models.features import build_wallet_features
from pegflow.models.storage import ModelStore
from pegflow.plans import predictions
from pegflow.plans.ledger import Ledger
from pegflow.sources.schemas import RAW_SCHEMAS
from tests.comparison import records, rows, run_reference_sql
from tests.ledgers import (
    SIX_PLACES,
    address,
    march_timestamp,
    make_transfer,
    write_ledger,
)


def copy_source_with_modified_holdout(
    source: str, output_dir: Path, table: str, column: str, transform
) -> str:
    """Copy the source, applying ``transform`` to non-null ``column`` values for holdout addresses."""
    tables = {
        name: pq.read_table(f"{source}/{name}.parquet").to_pylist()
        for name in RAW_SCHEMAS
    }
    for row in tables[table]:
        if row["address"][-1] in "0123" and row[column] is not None:
            row[column] = transform(row[column])
    return write_ledger(output_dir, **tables)


def test_label_classifier_beats_majority_baseline_without_leakage(
    spark, source, target, tmp_path
):
    predictions_df = predictions.wallet_label_classifier(spark, source, target)
    test_rows = records(predictions_df.filter("data_split = 'test'"))
    accuracy = np.mean(
        [row["predicted_category"] == row["known_category"] for row in test_rows]
    )
    baseline_accuracy = max(
        Counter(row["known_category"] for row in test_rows).values()
    ) / len(test_rows)
    assert len(test_rows) >= 50
    assert accuracy >= baseline_accuracy + 0.25
    assert ModelStore(spark, f"{target}/label_model").report()[
        "accuracy"
    ] == pytest.approx(accuracy)

    relabelled_source = copy_source_with_modified_holdout(
        source, tmp_path / "changed", "wallet_labels", "category", lambda _: "casino"
    )
    columns = ["wallet_address", "predicted_category", "confidence"]
    retrained_df = predictions.wallet_label_classifier(spark, relabelled_source)
    assert rows(retrained_df.select(columns)) == rows(predictions_df.select(columns))


def test_contract_classifier_meets_auc_threshold_without_leakage(
    spark, source, target, tmp_path
):
    scored_df = predictions.contract_flag_prediction(spark, source, target)
    test_rows = records(scored_df.filter("data_split = 'test'"))
    positive_scores = [row["contract_score"] for row in test_rows if row["known_flag"]]
    negative_scores = [
        row["contract_score"] for row in test_rows if not row["known_flag"]
    ]
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    store = ModelStore(spark, f"{target}/contract_model")
    assert min(len(positive_scores), len(negative_scores)) >= 30
    assert auc >= 0.75
    assert store.report()["area_under_roc"] == pytest.approx(auc, abs=0.01)

    relabelled_source = copy_source_with_modified_holdout(
        source, tmp_path / "changed", "chain_accounts", "is_contract", operator.not_
    )
    rescored_df = classifiers.score_contracts(
        store.load(), build_wallet_features(Ledger(spark, source).tracked)
    )
    columns = ["wallet_address", "contract_score"]
    for actual_df in (
        predictions.contract_flag_prediction(spark, relabelled_source),
        rescored_df,
    ):
        assert rows(actual_df.select(columns)) == rows(scored_df.select(columns))


def test_every_wallet_in_dirty_ledger_gets_split_and_label(spark, hostile_source):
    known_labels = {
        wallet: category
        for wallet, category, _ in rows(
            run_reference_sql("current_labels", hostile_source)
        )
    }
    wallets = set(
        run_reference_sql("wallet_days", hostile_source)["wallet_address"].to_pylist()
    )
    splits = {
        wallet: "test" if wallet[-1] in "0123" else "train" for wallet in known_labels
    }
    prediction_rows = rows(predictions.wallet_label_classifier(spark, hostile_source))
    assert [row[:3] for row in prediction_rows] == [
        (w, known_labels.get(w), splits.get(w, "unlabeled")) for w in sorted(wallets)
    ]
    train_categories = {
        category for _, category, split, *_ in prediction_rows if split == "train"
    }
    assert all(
        category in train_categories and 0 < confidence <= 1
        for *_, category, confidence in prediction_rows
    )


def test_classifiers_handle_zero_or_one_training_class(spark, tmp_path):
    train_wallet, test_wallet = address(4), address(1)
    source = write_ledger(
        tmp_path,
        token_transfers=[make_transfer(train_wallet, test_wallet, quantity=None)],
        wallet_labels=[
            {
                "address": test_wallet,
                "category": "bridge",
                "labeled_at": march_timestamp(1),
            }
        ],
        chain_accounts=[
            {
                "address": train_wallet,
                "is_contract": False,
                "ingested_at": march_timestamp(1),
            }
        ],
    )
    assert rows(predictions.wallet_label_classifier(spark, source)) == [
        (test_wallet, "bridge", "test", None, None),
        (train_wallet, None, "unlabeled", None, None),
    ]
    assert rows(predictions.contract_flag_prediction(spark, source)) == [
        (test_wallet, None, "unknown", 0.0),
        (train_wallet, False, "train", 0.0),
    ]


def test_segments_have_low_variance_and_profiles_are_saved(spark, source, target):
    wallets = records(predictions.wallet_segments(spark, source, target))
    features = np.log1p(
        [[float(row[column]) for column in segments.FEATURE_COLUMNS] for row in wallets]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assignments = np.array([row["segment"] for row in wallets])
    assert set(assignments) == set(range(6))
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.9
    assert ((features - centroids[assignments]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    profiles = np.array(rows(Warehouse(spark, target).read("wallet_segment_profiles")))
    assert profiles[:, 1:] == pytest.approx(
        np.column_stack([np.bincount(assignments), centroids])
    )


@pytest.mark.parametrize("kinds", [1, 3])
def test_identical_wallets_share_a_segment(spark, tmp_path, kinds):
    transfers = [
        make_transfer(address(number), address(number), f"{number % kinds}.1")
        for number in range(1, 10)
    ]
    wallets = records(
        predictions.wallet_segments(
            spark, write_ledger(tmp_path, token_transfers=transfers)
        )
    )
    assert Counter(row["segment"] for row in wallets) == dict.fromkeys(
        range(kinds), 9 // kinds
    )


def test_forecast_beats_the_flat_baseline(spark, large_source, target):
    forecast = records(predictions.transfer_count_forecast(spark, large_source, target))
    errors = {
        f"{name}_error": sum(
            abs(row[f"{name}_count"] - row["actual_count"]) for row in forecast
        )
        for name in ("forecast", "baseline")
    }
    report = ModelStore(spark, f"{target}/forecast_model").report()
    assert errors["forecast_error"] < errors["baseline_error"]
    assert report == pytest.approx(
        {"actual_transfers": sum(row["actual_count"] for row in forecast), **errors}
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_holdout(
    spark, tmp_path
):
    seasonal_counts = {
        day: 2 if march_timestamp(day).weekday() >= 5 else 6 for day in range(-4, 24)
    }
    counts = seasonal_counts | {12: 80, 25: 50}
    transfers = [
        make_transfer(address(1), None, day=day)
        for day, count in counts.items()
        for _ in range(count)
    ]
    transfers.append(make_transfer(address(1), None, day=26, address=SIX_PLACES))
    forecast_df = predictions.transfer_count_forecast(
        spark, write_ledger(tmp_path, token_transfers=transfers)
    )
    baseline = sum(counts[day] for day in seasonal_counts) / len(seasonal_counts)
    assert rows(forecast_df) == [
        (
            "QLRS",
            date(2025, 3, day),
            counts.get(day, 0),
            pytest.approx(baseline),
            pytest.approx(seasonal_counts[day - 7]),
        )
        for day in range(24, 31)
    ]


def test_peer_baselines_use_same_shrinkage_formula_for_all_group_sizes(spark):
    group_sizes = {"nineteen": 19, "twenty": 20, "crowd": 500}
    num_features = len(anomalies.FEATURES)
    feature_rows = [
        (group, *[float(group != "crowd")] * num_features)
        for group, size in group_sizes.items()
        for _ in range(size)
    ]
    baselines_df = anomalies.compute_peer_baselines(
        spark.createDataFrame(feature_rows, ["peer_group", *anomalies.FEATURES])
    )
    medians = dict(rows(baselines_df.select("peer_group", "size_norm.median")))
    assert medians == pytest.approx(
        {"nineteen": 19 / 39, "twenty": 20 / 40, "crowd": 0}
    )


def test_triage_ranks_injected_anomalies_first_with_reasons(spark, tmp_path):
    rng = random.Random(3)
    normal_wallets = [address(number) for number in range(100, 500)]
    whale = address(1)
    batch_sender = address(2)
    exchange = address(3)
    # The exchange makes normal transfers, but at 100 times the frequency of other wallets.
    normal_pairs = [rng.sample(normal_wallets, 2) for _ in range(4_000)] + [
        rng.sample([exchange, user], 2) for user in normal_wallets
    ] * 5
    transfers = [
        *[
            make_transfer(*pair, rng.randint(50, 150), rng.randint(1, 30))
            for pair in normal_pairs
        ],
        make_transfer(whale, None, 900_000_000),
        *[
            make_transfer(batch_sender, wallet, 100, transaction_hash="spray")
            for wallet in normal_wallets[:150]
        ],
        make_transfer(normal_wallets[0], normal_wallets[0], quantity="n/a"),
    ]
    triage_df = predictions.wallet_anomaly_triage(
        spark, write_ledger(tmp_path, token_transfers=transfers)
    )
    ranked = records(triage_df.orderBy("rank_no"))
    scores = [row["anomaly_score"] for row in ranked]
    assert [row["rank_no"] for row in ranked] == list(range(1, len(normal_wallets) + 4))
    assert scores == sorted(scores, reverse=True)
    reasons = {row["wallet_address"]: " / ".join(row["reasons"]) for row in ranked[:2]}
    assert "typical transfer size" in reasons[whale]
    assert "transfers per transaction" in reasons[batch_sender]
    assert exchange not in [row["wallet_address"] for row in ranked[:10]]


@pytest.mark.parametrize(
    "query",
    [
        predictions.wallet_label_classifier,
        predictions.contract_flag_prediction,
        predictions.wallet_segments,
        predictions.wallet_anomaly_triage,
        predictions.transfer_count_forecast,
    ],
)
def test_empty_ledger_returns_no_rows(spark, empty_source, query):
    assert rows(query(spark, empty_source)) == []
