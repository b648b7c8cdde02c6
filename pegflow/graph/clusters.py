"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from pegflow.graph.contraction import contract_graph, resolve_final_groups
from pegflow.graph.links import mutual_links
from pegflow.operators.skew import salted_join
from pegflow.sources.scratch import MaterializedFrame

POINTER_JUMPS = 3


def _elect_leaders(edges: MaterializedFrame, draw: int) -> MaterializedFrame:
    """Assign each node a leader by pointer jumping, using ``draw`` as the hash seed.

    Each node points to the node with the lowest hash among itself and its neighbours. A few jumps along these pointers
    almost always reach a local minimum.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(node_col, lit(draw))

    min_neighbours_df = edges.rows.groupBy("wallet").agg(
        min_by("other", hash_node("other")).alias("other")
    )
    parent = when(hash_node("other") < hash_node("wallet"), col("other")).otherwise(
        col("wallet")
    )
    pointers = MaterializedFrame(
        min_neighbours_df.select("wallet", parent.alias("leader"))
    )
    leaders_df = pointers.rows
    for _ in range(POINTER_JUMPS):
        next_hop_df = salted_join(
            leaders_df,
            pointers.rows.toDF("leader", "next"),
            ["leader"],
            at_most=edges.count,
        )
        leaders_df = next_hop_df.select("wallet", col("next").alias("leader"))
    return pointers.advance(leaders_df)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``wallet`` in a symmetric edge list with its component's ``group_id`` and ``group_size``.

    Contracting nodes into random leaders removes a constant fraction of them regardless of graph topology, so
    the graph shrinks at every level and even a long chain needs only a few levels.
    """
    edges, levels = MaterializedFrame(edges_df), []
    while edges.count or not levels:
        levels.append(_elect_leaders(edges, draw=len(levels)))
        edges = edges.advance(
            contract_graph(edges, levels[-1]).filter("wallet != other")
        )
    edges.discard()
    return resolve_final_groups(levels)


def wallet_clusters(payments_df: DataFrame, services_df: DataFrame) -> DataFrame:
    """Cluster wallets connected by payments, excluding services, which would create one giant component."""
    endpoint_cols = ("from_address", "to_address")
    pairs = MaterializedFrame(payments_df.select(*endpoint_cols).distinct())
    non_service_df = pairs.rows
    for endpoint_col in endpoint_cols:
        non_service_df = salted_join(
            non_service_df,
            services_df.toDF(endpoint_col),
            [endpoint_col],
            "left_anti",
            at_most=pairs.count,
        )
    clusters_df = connected_components(mutual_links(non_service_df))
    pairs.discard()
    return clusters_df.toDF("wallet_address", "cluster_id", "cluster_size")
