"""Community detection by modularity optimisation, using a parallel variant of Louvain (Blondel et al., 2008).

Modularity rewards intra-community payments in excess of those expected from wallet activity. An exchange
therefore does not collapse the whole network into one community, as it does under label propagation.
"""

from __future__ import annotations

import itertools
import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from pegflow.functions.amounts import zero_if_null, safe_ratio, total
from pegflow.graph.contraction import contract_graph, resolve_final_groups
from pegflow.graph.links import LinkTable, mutual_links
from pegflow.graph.moves import find_best_moves, build_adjacency_lists
from pegflow.operators.ranking import rank_all_rows
from pegflow.operators.reshape import union_by_name
from pegflow.operators.skew import find_hot_keys, salted_join
from pegflow.sources.scratch import MaterializedFrame

log = logging.getLogger(__name__)

# Percentage of nodes allowed to move per iteration. If all moved at once, neighbours would swap communities forever.
MOVING_PERCENT = 50
# Convergence threshold on modularity gain. There is no limit on the number of iterations or levels.
TOLERANCE = 0.001


def _init_communities(edges: MaterializedFrame) -> tuple[MaterializedFrame, float]:
    """Assign each node to a singleton community. Return the nodes with their ``strength``, and the modularity."""
    nodes_df = edges.rows.groupBy("wallet").agg(
        F.sum("weight").alias("strength"),
        total("weight", col("wallet") == col("other")).alias("inside"),
    )
    total_weight = F.sum("strength")
    expected_internal_weight = safe_ratio(F.sum(F.pow("strength", 2)), total_weight)
    modularity = zero_if_null(
        safe_ratio(F.sum("inside") - expected_internal_weight, total_weight)
    )
    materialized = MaterializedFrame(
        nodes_df.withColumn("leader", col("wallet")),
        weight=total_weight,
        modularity=modularity,
    )
    return materialized, materialized.stats["modularity"]


def _move_nodes(
    adjacency: LinkTable,
    edge_count: int,
    assignments: MaterializedFrame,
    total_weight: int,
    seed: str,
) -> DataFrame:
    """Move a sample of nodes to the neighbouring community with the highest modularity gain. Nodes stay on a tie."""
    strengths_df = assignments.rows.groupBy("leader").agg(
        F.sum("strength").alias("group_strength")
    )
    messages_df = salted_join(
        assignments.rows.select("wallet", "leader"),
        strengths_df,
        ["leader"],
        at_most=assignments.count,
    )
    best_moves_df = find_best_moves(
        adjacency.follow(messages_df), edge_count, total_weight
    ).withColumnRenamed("node", "wallet")
    can_move = pmod(xxhash64("wallet", lit(seed)), 100) < MOVING_PERCENT
    return best_moves_df.select(
        "wallet",
        "strength",
        when(can_move, col("best")).otherwise(col("current")).alias("leader"),
        "prospect",
    )


def _run_local_moving(
    edges: MaterializedFrame, nodes: MaterializedFrame, depth: int
) -> MaterializedFrame:
    """Run one level's local moving phase until the total potential modularity gain is below ``TOLERANCE``."""
    out_edges_df = salted_join(
        edges.rows.filter("wallet != other"),
        nodes.rows,
        ["wallet"],
        at_most=edges.count,
    )
    # Each edge sends the community of ``wallet`` to ``other``; a zero-weight self-loop sends a node its own community.
    message_edges_df = union_by_name(
        [
            out_edges_df,
            nodes.rows.withColumns({"other": col("wallet"), "weight": lit(0)}),
        ]
    ).select(
        col("other").alias("wallet"), col("wallet").alias("other"), "weight", "strength"
    )
    assignments = nodes
    total_weight = nodes.stats["weight"]
    edge_count = edges.count + nodes.count
    with LinkTable(
        build_adjacency_lists(message_edges_df, find_hot_keys(edges.rows, ["wallet"]))
    ) as adjacency:
        for iteration in itertools.count(1):
            moved_df = _move_nodes(
                adjacency, edge_count, assignments, total_weight, f"{depth}.{iteration}"
            )
            assignments = assignments.advance(moved_df, prospect=total("prospect"))
            if (potential_gain := assignments.stats["prospect"]) < TOLERANCE:
                log.info(
                    "Level %d settled after %d passes, with %.5f left to gain",
                    depth,
                    iteration,
                    potential_gain,
                )
                return assignments


def detect_communities(symmetric_edges: MaterializedFrame) -> DataFrame:
    """Return each ``wallet`` in a weighted symmetric edge list with its community's ``group_id`` and ``group_size``."""
    # The first level only maps addresses to compact integer ids, in an order that is independent of partitioning.
    ranked_df = rank_all_rows(
        symmetric_edges.rows.select("wallet").distinct(), ["wallet"]
    )
    levels = [
        MaterializedFrame(ranked_df.select("wallet", col("rank_no").alias("leader")))
    ]
    edges = MaterializedFrame(contract_graph(symmetric_edges, levels[0]))
    nodes, modularity = _init_communities(edges)
    gain = math.inf
    while gain >= TOLERANCE:
        level = _run_local_moving(edges, nodes, len(levels))
        edges = edges.advance(contract_graph(edges, level))
        nodes, new_modularity = _init_communities(edges)
        if (gain := new_modularity - modularity) > 0:
            levels.append(level)
            modularity = new_modularity
        else:
            level.discard()
    edges.discard()
    nodes.discard()
    log.info("Communities reached a modularity of %.3f", modularity)
    return resolve_final_groups(levels)


def wallet_communities(payments_df: DataFrame) -> DataFrame:
    """Return each sending or receiving wallet's community and the share of its payments within that community."""
    edges = MaterializedFrame(mutual_links(payments_df))
    communities = MaterializedFrame(detect_communities(edges))
    assignments_df = communities.rows
    community_counts_df = (
        salted_join(
            edges.rows,
            assignments_df.drop("group_size"),
            ["wallet"],
            at_most=edges.count,
        )
        .groupBy(col("other").alias("wallet"), "group_id")
        .agg(F.sum("weight").alias("inside"))
    )
    payment_counts_df = edges.rows.groupBy("wallet").agg(
        F.sum("weight").alias("payment_count")
    )
    result = edges.advance(
        assignments_df.join(community_counts_df, ["wallet", "group_id"], "left")
        .join(payment_counts_df, "wallet")
        .select(
            col("wallet").alias("wallet_address"),
            col("group_id").alias("community_id"),
            col("group_size").alias("community_size"),
            "payment_count",
            safe_ratio(zero_if_null("inside"), "payment_count").alias("inside_share"),
        )
    )
    communities.discard()
    return result.rows
