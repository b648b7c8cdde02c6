"""Rank wallets by their deviation from a peer group baseline.

Peer groups are defined by account type (contract or ordinary account) and activity level. Each wallet feature is
compared with its group's median and spread, both of which are robust to outliers. Features are sizes, ratios and
shares rather than counts, so an exchange is not flagged for high activity alone. The features with the largest
deviations are reported as the reasons.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expm1,
    expr,
    format_string,
    greatest,
    isnull,
    lit,
    percentile_approx,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from pegflow.models.features import build_wallet_features
from pegflow.operators.accounts import attach_contract_flag
from pegflow.operators.ranking import rank_all_rows
from pegflow.operators.wallet_reports import wallet_type


class AnomalyFeature(NamedTuple):
    """A scored feature. ``min_spread`` stops small differences from scoring as extreme when peers have no variance."""

    wording: str
    formula: str
    min_spread: float


_LOGARITHM, _SHARE = 0.5, 0.2
FEATURES = {
    "size": AnomalyFeature("typical transfer size", "typical_size", _LOGARITHM),
    "peak": AnomalyFeature(
        "largest transfer relative to its typical one",
        "largest_transfer - typical_size",
        _LOGARITHM,
    ),
    # As in a random walk, net flow grows with the square root of the transfer count by chance alone.
    "net_flow": AnomalyFeature(
        "net flow for its number of transfers",
        "net_flow_size - transfers / 2",
        _LOGARITHM,
    ),
    "fan_out": AnomalyFeature(
        "ratio of payees to payers", "payees - payers", _LOGARITHM
    ),
    "batching": AnomalyFeature(
        "number of transfers per transaction", "transfers - transactions", _LOGARITHM
    ),
    "burst": AnomalyFeature(
        "share of transfers on its busiest day", "exp(busiest_day - transfers)", _SHARE
    ),
    "dependence": AnomalyFeature(
        "share of transfers with one counterparty", "main_counterparty_share", _SHARE
    ),
    "back_and_forth": AnomalyFeature(
        "share of counterparties that both pay it and are paid", "two_way_share", _SHARE
    ),
    "whole_amounts": AnomalyFeature(
        "share of transfers in whole tokens", "whole_amount_share", _SHARE
    ),
    "issuance": AnomalyFeature(
        "share of mints and burns", "mint_share + burn_share", _SHARE
    ),
}
# Activity level -> minimum transaction count.
ACTIVITY_LEVELS = {"busy": 16, "regular": 4, "occasional": 2, "one-off": 1}
# Group baselines are shrunk towards the global baseline, which is weighted as this many group members.
PRIOR_PEER_COUNT = 20
MAX_REASONS, MIN_REASON_DEPARTURE = 3, 2.0

# Between its 10th and 90th percentiles a normal distribution spans this many standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563


def assign_peer_groups(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each wallet with its anomaly features and ``peer_group``."""
    transaction_count = rint(expm1("transactions"))
    level = coalesce(
        *[
            when(transaction_count >= min_count, name)
            for name, min_count in ACTIVITY_LEVELS.items()
        ]
    )
    return attach_contract_flag(build_wallet_features(transfers), accounts).select(
        "wallet_address",
        "is_contract",
        concat_ws(" ", level, wallet_type()).alias("peer_group"),
        *[expr(feature.formula).alias(name) for name, feature in FEATURES.items()],
    )


def compute_peer_baselines(wallets: DataFrame) -> DataFrame:
    """Compute the ``median`` and ``spread`` of each feature per peer group.

    A group of n wallets gets weight n / (n + ``PRIOR_PEER_COUNT``) and the global baseline gets the rest. Small groups
    therefore rely mostly on the global baseline and large groups on their own, with no hard cutoff between the two.
    """
    deciles = [
        percentile_approx(name, [0.1, 0.5, 0.9], 1_000).alias(name) for name in FEATURES
    ]
    stats = wallets.rollup("peer_group").agg(count("*").alias("peers"), *deciles)
    weight = col("peers") / (col("peers") + PRIOR_PEER_COUNT)

    def build_baseline(name: str) -> Column:
        low, median, high = (
            weight * col(name)[i] + (1 - weight) * col("overall")[name][i]
            for i in range(3)
        )
        spread = greatest(
            (high - low) / _INTERDECILE_RANGE_SIGMAS, lit(FEATURES[name].min_spread)
        )
        return struct(median.alias("median"), spread.alias("spread")).alias(
            f"{name}_norm"
        )

    # The unpartitioned window is safe: there is one row per activity level and account type, plus the grand total.
    overall = F.max(when(isnull("peer_group"), struct(*FEATURES))).over(
        Window.partitionBy()
    )
    return (
        stats.withColumn("overall", overall)
        .dropna(subset="peer_group")
        .select("peer_group", *map(build_baseline, FEATURES))
    )


def _feature_deviation(name: str) -> Column:
    """Return the magnitude, in spreads, and the direction of a feature's deviation from the peer group median."""
    baseline = col(f"{name}_norm")
    z_score = (col(name) - baseline["median"]) / baseline["spread"]
    direction = when(z_score < 0, "below").otherwise("above")
    return struct(
        F.abs(z_score).alias("size"),
        lit(FEATURES[name].wording).alias("trait"),
        direction.alias("side"),
    )


def _format_reason(finding: Column) -> Column:
    return format_string(
        "%s is %.1f spreads %s its peers",
        finding["trait"],
        finding["size"],
        finding["side"],
    )


def rank_anomalies(wallets: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rank wallets by ``anomaly_score``, the Euclidean distance from the baseline in spreads, with the top ``reasons``."""
    findings = sort_array(array(*map(_feature_deviation, FEATURES)), asc=False)
    sum_of_squares = aggregate(
        "findings", lit(0.0), lambda acc, finding: acc + finding["size"] ** 2
    )
    top_findings = F.slice("findings", 1, MAX_REASONS)
    reasons = F.filter(
        top_findings,
        lambda finding, i: (i == 0) | (finding["size"] >= MIN_REASON_DEPARTURE),
    )
    scored = (
        wallets.join(baselines, "peer_group")
        .withColumn("findings", findings)
        .withColumns({"anomaly_score": sqrt(sum_of_squares), "reasons": reasons})
        .select(
            "wallet_address", "is_contract", "peer_group", "anomaly_score", "reasons"
        )
    )
    ranked = rank_all_rows(scored, [desc("anomaly_score"), "wallet_address"])
    return ranked.withColumn("reasons", transform("reasons", _format_reason)).drop(
        "group_size"
    )
