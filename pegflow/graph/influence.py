"""PageRank over the payment network, weighted by value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from pegflow.functions.amounts import zero_if_null, safe_ratio
from pegflow.graph.links import LinkTable, directed_links
from pegflow.operators.reshape import union_by_name
from pegflow.operators.skew import salted_join
from pegflow.sources.scratch import MaterializedFrame

CHECKPOINT_INTERVAL = 6


def _pagerank_step(links: LinkTable, scores: DataFrame, damping: float) -> DataFrame:
    score = col("score")
    return (
        links.follow(scores.select("wallet", "score"))
        .groupBy("other")
        .agg(
            (1 + damping * F.sum(score * col("share"))).alias("score"),
            F.max(when(col("wallet") == col("other"), score)).alias("previous"),
        )
        .withColumnRenamed("other", "wallet")
    )


def _build_transition_links(payments: DataFrame) -> tuple[MaterializedFrame, LinkTable]:
    """Return wallets with numeric IDs (``number``) and the links between them, weighted by ``share`` of payer outflow.

    Numeric IDs are much smaller than addresses, which reduces the size of each of the roughly 40 shuffles.
    """
    by_pair = directed_links(payments).groupBy("wallet", "other")
    pair_totals = MaterializedFrame(
        by_pair.agg(F.sum(col("amount").cast("double")).alias("paid"))
    )
    endpoints = union_by_name(
        [
            pair_totals.rows.drop("other"),
            pair_totals.rows.select(col("other").alias("wallet")),
        ]
    )
    outflows = endpoints.groupBy("wallet").agg(F.sum("paid").alias("spent"))
    wallets = MaterializedFrame(
        outflows.withColumn("number", monotonically_increasing_id())
    )

    payees = wallets.rows.select(
        col("wallet").alias("other"), col("number").alias("payee")
    )
    with_payer_ids = salted_join(
        pair_totals.rows, wallets.rows, ["wallet"], at_most=pair_totals.count
    )
    with_both_ids = salted_join(
        with_payer_ids, payees, ["other"], at_most=pair_totals.count
    )
    shares = with_both_ids.select("number", "payee", safe_ratio("paid", "spent"))
    # Zero-weight self-loops keep wallets with no inflow in the result and carry each wallet's previous score.
    self_loops = wallets.rows.select("number", col("number").alias("payee"), lit(0.0))
    links = LinkTable(shares.union(self_loops).toDF("wallet", "other", "share"))
    pair_totals.discard()
    return wallets, links


def wallet_influence_rank(
    payments: DataFrame, damping: float = 0.85, tolerance: float = 0.0099
) -> DataFrame:
    """Compute each wallet's PageRank within a relative ``tolerance`` of the exact solution. Scores sum to 1.

    Teleportation and dangling nodes contribute equally to all wallets, which only scales the solution. The loop
    therefore solves ``score = 1 + damping * inflow``, avoiding a global sum per iteration, and normalizes at the end.
    Scores never decrease, and each one's relative error is bounded by the largest increase in the last iteration.
    """
    wallets, links = _build_transition_links(payments)
    scores = MaterializedFrame(
        wallets.rows.select(col("number").alias("wallet"), lit(1.0).alias("score"))
    )
    metrics = {
        "rise": zero_if_null(F.max(col("score") - col("previous"))),
        "sum": F.sum("score"),
    }
    with links:
        remaining_steps = CHECKPOINT_INTERVAL
        while remaining_steps > 0:
            next_scores = scores.rows
            for _ in range(min(remaining_steps, CHECKPOINT_INTERVAL)):
                next_scores = _pagerank_step(links, next_scores, damping)
            scores = scores.advance(next_scores, **metrics)
            # Deltas decay by roughly the damping factor per step, which gives an estimate of the remaining steps.
            max_delta = scores.stats["rise"]
            remaining_steps = (
                math.ceil(math.log(tolerance / max_delta, damping))
                if max_delta > tolerance
                else 0
            )
    wallet_scores = wallets.rows.join(
        scores.rows.withColumnRenamed("wallet", "number"), "number"
    )
    normalized_score = safe_ratio("score", lit(scores.stats["sum"]))
    return wallet_scores.select(
        col("wallet").alias("wallet_address"), normalized_score.alias("score")
    )
