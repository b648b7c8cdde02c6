"""Check the node assignments and shuffle volume of one local-moving pass of community detection."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegflow.graph import communities
from pegflow.operators.skew import ROWS_PER_SALT_SETTING
from pegflow.sources.scratch import MaterializedFrame
from tests.settings import session_settings
from tests.test_batch_cost import measure_stage_metrics


def test_local_moving_finds_best_moves_without_shuffling_every_edge(spark, monkeypatch):
    monkeypatch.setattr(communities, "MOVING_PERCENT", 100)
    monkeypatch.setattr(communities, "TOLERANCE", math.inf)
    rng = random.Random(3)
    nodes = range(1, 81)
    weights = Counter()
    for src, dst in combinations(nodes, 2):
        weights[src, dst] = weights[dst, src] = rng.randint(1, 3) * (
            5 if src == 1 else 1
        )
    membership = {node: rng.choice(nodes) for node in nodes}
    strength = {
        node: sum(weights[node, neighbor] for neighbor in nodes) for node in nodes
    }

    def compute_gain(node: int, community: int) -> float:
        peers = [
            neighbor
            for neighbor in nodes
            if membership[neighbor] == community and neighbor != node
        ]
        expected_weight = (
            strength[node] / weights.total() * sum(map(strength.get, peers))
        )
        return sum(weights[node, neighbor] for neighbor in peers) - expected_weight

    expected = []
    for node in nodes:
        best_gain, _, best_community = max(
            (compute_gain(node, community), community == membership[node], community)
            for community in set(membership.values())
        )
        modularity_delta = (
            2 * (best_gain - compute_gain(node, membership[node])) / weights.total()
        )
        expected.append(
            (node, strength[node], best_community, pytest.approx(modularity_delta))
        )

    node_rows = [(node, strength[node], membership[node]) for node in nodes]
    nodes_df = spark.createDataFrame(
        node_rows, "wallet long, strength long, leader long"
    )
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "wallet long, other long, weight long",
    )
    advance = MaterializedFrame.advance
    pass_metrics = []

    def advance_with_metrics(
        materialized: MaterializedFrame, df: DataFrame, **aggregates
    ) -> MaterializedFrame:
        pass_metrics.append(measure_stage_metrics(spark, df.collect))
        return advance(materialized, df, **aggregates)

    monkeypatch.setattr(MaterializedFrame, "advance", advance_with_metrics)
    with session_settings(spark, {ROWS_PER_SALT_SETTING: "500"}):
        moves = communities._run_local_moving(
            MaterializedFrame(edges_df),
            MaterializedFrame(nodes_df, weight=F.sum("strength")),
            1,
        ).rows.collect()
    assert sorted(map(tuple, moves)) == expected
    assert pass_metrics[0]["shuffled"] < len(weights) / 8
