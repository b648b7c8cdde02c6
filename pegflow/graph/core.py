"""The k-core of the payment network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pegflow.graph.links import LinkTable, mutual_links
from pegflow.operators.reshape import union_by_name
from pegflow.sources.scratch import MaterializedFrame, discard

# Compact the change sets once this many accumulate, to keep each iteration's query plan small.
_MAX_CHANGE_SETS = 16


def _latest(degrees_df: DataFrame, *keys: str) -> DataFrame:
    """Return each wallet's latest degree, which is its minimum because degrees only decrease."""
    return degrees_df.groupBy("wallet", *keys).agg(
        F.min("core_degree").alias("core_degree")
    )


def wallet_core(payments_df: DataFrame, k: int = 3) -> DataFrame:
    """Return the wallets and degrees of the k-core, the largest subgraph in which each has at least ``k`` neighbours.

    Wallets with degree below ``k`` are pruned until none remain. Each iteration traverses only the edges of pruned
    wallets and writes only the changed degrees, so a small frontier needs very little shuffle and output.
    """
    is_below_k = col("core_degree") < k
    with LinkTable(mutual_links(payments_df).drop("weight")) as edges:
        initial_degrees = MaterializedFrame(
            edges.rows.groupBy("wallet").agg(count("*").alias("core_degree")),
            weak=count_if(is_below_k),
        )
        change_sets = [initial_degrees]
        while change_sets[-1].stats["weak"]:
            removed_edges_df = edges.follow(
                change_sets[-1].rows.filter(is_below_k).select("wallet")
            )
            decrements_df = removed_edges_df.groupBy(col("other").alias("wallet")).agg(
                count("*").alias("lost")
            )
            # Materializing gives the decrements a known size, so a small set is joined without shuffling the degrees.
            decrements = MaterializedFrame(decrements_df)
            affected_df = union_by_name(
                change_set.rows for change_set in change_sets
            ).join(decrements.rows, "wallet")
            remaining_df = _latest(affected_df, "lost").filter(~is_below_k)
            updated_df = remaining_df.select(
                "wallet", (col("core_degree") - col("lost")).alias("core_degree")
            )
            change_sets.append(
                decrements.advance(updated_df, weak=count_if(is_below_k))
            )
            if len(to_compact := change_sets[1:-1]) >= _MAX_CHANGE_SETS:
                change_sets[1:-1] = [
                    MaterializedFrame(
                        _latest(
                            union_by_name(change_set.rows for change_set in to_compact)
                        )
                    )
                ]
                discard(*to_compact)
    members_df = _latest(
        union_by_name(change_set.rows for change_set in change_sets)
    ).filter(~is_below_k)
    core = MaterializedFrame(
        members_df.join(initial_degrees.rows.toDF("wallet", "total_degree"), "wallet")
    )
    discard(*change_sets)
    return core.rows.withColumnRenamed("wallet", "wallet_address")
