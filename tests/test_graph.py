"""Test the graph algorithms against brute-force implementations on a synthetic graph of edge cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from pegflow.functions.addresses import ZERO_ADDRESS
from pegflow.graph import communities, routes
from pegflow.plans import network
from tests.comparison import records, rows, run_reference_sql
from tests.ledgers import (
    SIX_PLACES,
    address,
    march_timestamp,
    make_transfer,
    write_ledger,
)

HUB_ADDRESS = address(1)


@pytest.fixture(scope="module")
def shapes(tmp_path_factory) -> str:
    rng = random.Random(7)
    wallets = [address(number) for number in range(100, 140)]
    chain = rng.sample([address(number) for number in range(200, 270)], 70)
    cycle = [address(number) for number in (300, 301, 302, 300)]
    clique = [address(number) for number in range(400, 405)]
    triangle_strip = clique[:2] + [address(number) for number in range(410, 414)]
    transfers = [
        *[
            make_transfer(ZERO_ADDRESS, receiver, 500)
            for receiver in (HUB_ADDRESS, wallets[0], wallets[1])
        ],
        *[
            make_transfer(HUB_ADDRESS, wallet, 10_000, rng.randint(5, 20))
            for wallet in wallets[:25]
        ],
        *[
            make_transfer(
                *rng.sample(wallets, 2), rng.randint(1, 900), rng.randint(1, 28)
            )
            for _ in range(60)
        ],
        *[
            make_transfer(
                *rng.sample(wallets, 2), day=9, address=SIX_PLACES, quantity="5"
            )
            for _ in range(10)
        ],
        # A long chain with tied timestamps and one out-of-order payment near the end.
        *[
            make_transfer(a, b, 50, day=2 if step == 60 else 2 + step // 4)
            for step, (a, b) in enumerate(pairwise([HUB_ADDRESS, *chain]))
        ],
        *[make_transfer(a, b) for a, b in pairwise(cycle)],
        *[make_transfer(a, b) for a, b in combinations(clique, 2)],
        # Pruning cascades: each wallet in the strip drops below degree 3 once the next one is removed.
        *[
            make_transfer(triangle_strip[index], triangle_strip[index - offset])
            for index in range(2, len(triangle_strip))
            for offset in (1, 2)
        ],
        make_transfer(address(500), address(500)),
        make_transfer(address(501), address(502), 0),
        make_transfer(address(503), None),
        make_transfer(None, address(504)),
        make_transfer(chain[3], ZERO_ADDRESS),
        make_transfer(address(505), address(506), quantity="n/a"),
        make_transfer(chain[5].upper(), address(507), day=-3),
    ]
    return write_ledger(
        tmp_path_factory.mktemp("shapes"),
        token_transfers=transfers + transfers[::9],
        chain_accounts=[
            {
                "address": HUB_ADDRESS.upper(),
                "is_contract": flag,
                "ingested_at": march_timestamp(1),
            }
            for flag in (False, True, None)
        ],
        wallet_labels=[
            {
                "address": wallets[2],
                "category": "Bridge ",
                "labeled_at": march_timestamp(1),
            },
            {
                "address": chain[30],
                "category": "exchange",
                "labeled_at": march_timestamp(1),
            },
            {
                "address": chain[30],
                "category": " Individual",
                "labeled_at": march_timestamp(2),
            },
        ],
    )


@pytest.fixture(params=["shapes", "small_source"])
def graph(request, monkeypatch) -> str:
    """Provide the synthetic graph with large-data settings, or the sample ledger with default settings."""
    if request.param == "shapes":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(routes, "MAX_SAVED_PASSES", 3)
    return request.getfixturevalue(request.param)


def get_payment_rows(source: str) -> list[tuple]:
    columns = ["from_address", "to_address", "amount", "block_timestamp"]
    return rows(run_reference_sql("payments", source).select(columns))


def build_adjacency_map(payments: list[tuple]) -> dict[str, set[str]]:
    neighbours = defaultdict(set)
    for sender, receiver, *_ in payments:
        neighbours[sender].add(receiver)
        neighbours[receiver].add(sender)
    return neighbours


def test_clusters_match_connected_components_excluding_services(spark, graph):
    services = {
        wallet
        for wallet, is_contract in rows(run_reference_sql("stage_accounts", graph))
        if is_contract
    }
    services |= {
        wallet
        for wallet, category, _ in rows(run_reference_sql("current_labels", graph))
        if category != "individual"
    }
    neighbours = build_adjacency_map(
        [
            payment
            for payment in get_payment_rows(graph)
            if services.isdisjoint(payment[:2])
        ]
    )
    expected = []
    for wallet in neighbours:
        cluster = {wallet}
        while (
            expanded := cluster.union(*(neighbours[member] for member in cluster))
        ) != cluster:
            cluster = expanded
        expected.append((wallet, min(cluster), len(cluster)))
    assert rows(network.wallet_clusters(spark, graph)) == sorted(expected)


def test_k_core_matches_iterative_pruning(spark, graph):
    neighbours = build_adjacency_map(get_payment_rows(graph))
    core = set(neighbours)
    while low_degree_wallets := {
        wallet for wallet in core if len(neighbours[wallet] & core) < 3
    }:
        core -= low_degree_wallets
    assert core
    expected = [
        (wallet, len(neighbours[wallet] & core), len(neighbours[wallet]))
        for wallet in core
    ]
    assert rows(network.wallet_core(spark, graph)) == sorted(expected)


def test_pagerank_is_within_one_percent_of_exact_solution(spark, graph):
    payments = get_payment_rows(graph)
    wallets = sorted(build_adjacency_map(payments))
    num_wallets = len(wallets)
    weights = np.zeros((num_wallets, num_wallets))
    for sender, receiver, amount, _ in payments:
        weights[wallets.index(sender), wallets.index(receiver)] += float(amount)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    exact_scores = np.linalg.solve(
        np.eye(num_wallets) - 0.85 * transition_matrix.T,
        np.full(num_wallets, 0.15 / num_wallets),
    )

    scores = dict(rows(network.wallet_influence_rank(spark, graph)))
    assert scores == pytest.approx(
        dict(zip(wallets, exact_scores, strict=True)), rel=0.01
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_mint_distance_matches_breadth_first_search(spark, graph):
    edges = {
        (
            (row["asset_symbol"], row["from_address"]),
            (row["asset_symbol"], row["to_address"]),
        )
        for row in records(run_reference_sql("tracked_history", graph))
        if row["amount"]
        and row["from_address"]
        and row["to_address"] not in (None, ZERO_ADDRESS, row["from_address"])
    }
    visited = frontier = {
        dst: (1, dst[1]) for src, dst in edges if src[1] == ZERO_ADDRESS
    }
    while frontier:
        candidates = [
            (dst, (frontier[src][0] + 1, frontier[src][1]))
            for src, dst in edges
            if src in frontier
        ]
        frontier = {
            dst: route
            for dst, route in sorted(candidates, reverse=True)
            if dst not in visited
        }
        visited = visited | frontier
    vertices = {
        vertex for edge in edges for vertex in edge if vertex[1] != ZERO_ADDRESS
    }
    assert rows(network.mint_distance(spark, graph)) == sorted(
        (*vertex, *visited.get(vertex, (None, None))) for vertex in vertices
    )


def test_tracing_finds_the_earliest_arrival_in_time_order(spark, graph):
    payments, expected = get_payment_rows(graph), []
    review_wallets = {
        row["wallet_address"]
        for row in records(run_reference_sql("top_net_flow_wallets", graph))
        if row["rank_no"] <= 5
    }
    for origin in review_wallets:
        arrivals, previous_arrivals = {origin: march_timestamp(-999)}, None
        while arrivals != previous_arrivals:
            previous_arrivals = dict(arrivals)
            for sender, receiver, _, timestamp in payments:
                if sender in arrivals and arrivals[sender] <= timestamp:
                    arrivals[receiver] = min(
                        timestamp, arrivals.get(receiver, timestamp)
                    )
        direct_receivers = {
            receiver for sender, receiver, *_ in payments if sender == origin
        }
        expected += [
            (origin, wallet, timestamp, wallet in direct_receivers)
            for wallet, timestamp in arrivals.items()
            if wallet != origin
        ]
    assert expected
    assert rows(network.review_wallet_tracing(spark, graph)) == sorted(expected)


def test_communities_recover_planted_groups_despite_a_hub(spark, tmp_path, as_if_large):
    groups = [
        [address(100 * group + member) for member in range(8)] for group in range(1, 6)
    ]
    transfers = [
        *[make_transfer(a, b) for group in groups for a, b in combinations(group, 2)],
        *[
            make_transfer(group[0], next_group[1])
            for group, next_group in pairwise(groups)
        ],
        *[make_transfer(HUB_ADDRESS, wallet) for group in groups for wallet in group],
        make_transfer(address(7), address(8)),
        make_transfer(address(9), None),
    ]
    assignments = records(
        network.wallet_communities(
            spark, write_ledger(tmp_path, token_transfers=transfers)
        )
    )

    members = defaultdict(set)
    for row in assignments:
        members[row["community_id"]].add(row["wallet_address"])
    assert sorted(sorted(group - {HUB_ADDRESS}) for group in members.values()) == [
        [address(7), address(8)],
        *groups,
    ]
    edge_counts = Counter((row["from_address"], row["to_address"]) for row in transfers)
    for row in assignments:
        wallet, community = row["wallet_address"], members[row["community_id"]]
        internal_payment_count = sum(
            edge_counts[wallet, member] + edge_counts[member, wallet]
            for member in community
        )
        assert (row["community_id"], row["community_size"]) == (
            min(community),
            len(community),
        )
        assert row["inside_share"] == pytest.approx(
            internal_payment_count / row["payment_count"]
        )


def test_community_detection_converges_at_every_level(spark, source, caplog):
    with caplog.at_level("INFO", communities.log.name):
        network.wallet_communities(spark, source)
    *levels, (modularity,) = [
        record.args for record in caplog.records if record.name == communities.log.name
    ]
    assert max(iterations for _, iterations, _ in levels) > 5
    assert all(
        remaining_gain < communities.TOLERANCE for _, _, remaining_gain in levels
    )
    assert modularity >= 0.466


def test_k_core_fully_prunes_long_triangle_strip(spark, tmp_path):
    wallets = [address(number) for number in range(24)]
    transfers = [make_transfer(a, b) for a, b in combinations(wallets[:4], 2)]
    transfers += [
        make_transfer(wallets[index], wallets[index - offset])
        for index in range(4, 24)
        for offset in (1, 2)
    ]
    core_df = network.wallet_core(
        spark, write_ledger(tmp_path, token_transfers=transfers)
    )
    assert rows(core_df) == [
        (wallet, 3, degree)
        for wallet, degree in zip(wallets[:4], (3, 3, 4, 5), strict=True)
    ]


def test_finds_one_cycle_per_intermediary_between_two_hubs(
    spark, tmp_path, as_if_large
):
    other_hub = address(2)
    intermediaries = [address(number) for number in range(100, 160)]
    transfers = [
        make_transfer(a, b)
        for wallet in intermediaries
        for a, b in ((other_hub, wallet), (wallet, HUB_ADDRESS))
    ]
    transfers.append(make_transfer(HUB_ADDRESS, other_hub))
    cycles_df = network.circular_flows(
        spark, write_ledger(tmp_path, token_transfers=transfers)
    )
    assert [cycle[2:5] for cycle in rows(cycles_df)] == [
        (HUB_ADDRESS, other_hub, wallet) for wallet in intermediaries
    ]


def test_cycle_through_hub_is_found_once_per_direction(spark, tmp_path, as_if_large):
    low, high = address(2), address(3)
    transfers = [
        *[make_transfer(HUB_ADDRESS, address(number)) for number in range(100, 150)],
        *[make_transfer(address(number), HUB_ADDRESS) for number in range(120, 170)],
        *[
            make_transfer(a, b, amount)
            for a, b, amount in [
                (HUB_ADDRESS, low, 5),
                (HUB_ADDRESS, low, 4),
                (low, high, 8),
                (high, HUB_ADDRESS, 30),
            ]
        ],
        *[
            make_transfer(a, b, 2)
            for a, b in pairwise([HUB_ADDRESS, high, low, HUB_ADDRESS])
        ],
        *[
            make_transfer(a, b, day=10 + step)
            for step, (a, b) in enumerate(
                pairwise([HUB_ADDRESS, address(4), address(5), HUB_ADDRESS])
            )
        ],
    ]
    cycles_df = network.circular_flows(
        spark, write_ledger(tmp_path, token_transfers=transfers)
    )
    assert [cycle[2:] for cycle in rows(cycles_df)] == [
        (HUB_ADDRESS, low, high, 8, 4),
        (HUB_ADDRESS, high, low, 2, 3),
    ]


@pytest.mark.parametrize(
    "query",
    [
        network.wallet_clusters,
        network.wallet_communities,
        network.wallet_core,
        network.wallet_influence_rank,
        network.mint_distance,
        network.review_wallet_tracing,
    ],
)
def test_empty_ledger_returns_no_rows(spark, empty_source, query):
    assert rows(query(spark, empty_source)) == []
