"""Multilevel graph contraction for grouping wallets.

A level is a materialized mapping from ``wallet`` to ``leader``, the node it is merged into at the next level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from pegflow.operators.skew import salted_join
from pegflow.sources.scratch import MaterializedFrame


def contract_graph(edges: MaterializedFrame, level: MaterializedFrame) -> DataFrame:
    """Return the symmetric edges between leaders. Intra-group weight becomes a self-loop on the group's leader."""
    edges_df = edges.rows
    leaders_df = level.rows.select("wallet", "leader")
    for _ in ("wallet", "other"):
        # Relabel each edge's source and reverse the edge. Doing this twice relabels both endpoints.
        # Edges are symmetric, so no join key has more rows in the second iteration than in the first.
        relabelled_df = salted_join(
            edges_df, leaders_df, ["wallet"], at_most=edges.count, hot_in=edges.rows
        )
        reversed_edges = relabelled_df.groupBy(
            col("other").alias("wallet"), col("leader").alias("other")
        )
        edges_df = reversed_edges.agg(F.sum("weight").alias("weight"))
    return edges_df


def resolve_final_groups(levels: Sequence[MaterializedFrame]) -> DataFrame:
    """Resolve each wallet's final group through all levels, then discard the levels.

    Returns each first-level ``wallet`` with its ``group_id`` (the smallest wallet in the group) and ``group_size``.
    """
    assignments_df = levels[-1].rows.select("wallet", "leader")
    for level in reversed(levels[:-1]):
        final_leaders_df = assignments_df.toDF("leader", "final")
        joined_df = salted_join(
            level.rows.select("wallet", "leader"),
            final_leaders_df,
            ["leader"],
            "left",
            at_most=level.count,
        )
        assignments_df = joined_df.select(
            "wallet", coalesce("final", "leader").alias("leader")
        )
    materialized = MaterializedFrame(assignments_df)
    for level in levels:
        level.discard()
    groups_df = materialized.rows.groupBy("leader").agg(
        F.min("wallet").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(
        materialized.rows, groups_df, ["leader"], at_most=materialized.count
    ).drop("leader")
