"""Detect three-wallet payment cycles in the same asset on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, least, when

from pegflow.operators.skew import salted_join
from pegflow.operators.transfers import explode_account_legs
from pegflow.sources.scratch import MaterializedFrame

_DAY_AND_SYMBOL = ["block_date", "asset_symbol"]


def _orient_links_by_degree(payments: DataFrame) -> DataFrame:
    """Return daily links between wallets that both send and receive; ``uphill`` if the receiver ranks higher by degree."""
    by_pair = payments.groupBy(*_DAY_AND_SYMBOL, "from_address", "to_address")
    links = MaterializedFrame(
        by_pair.agg(F.sum("amount").alias("amount"), count("*").alias("payments"))
    )
    degrees = (
        explode_account_legs(links.rows)
        .groupBy(*_DAY_AND_SYMBOL, "wallet_address")
        .agg(count("*").alias("degree"), count_if("sends").alias("outward"))
        .filter("outward > 0 AND outward < degree")
        .drop("outward")
    )
    with_degrees = links.rows
    for side in ("from", "to"):
        join_keys = [*_DAY_AND_SYMBOL, f"{side}_address"]
        with_degrees = salted_join(
            with_degrees,
            degrees.toDF(*join_keys, f"{side}_degree"),
            join_keys,
            at_most=links.count,
        )
    same_degree = col("from_degree") == col("to_degree")
    receiver_ranks_higher = when(
        same_degree, expr("from_address < to_address")
    ).otherwise(expr("from_degree < to_degree"))
    return links.advance(
        with_degrees.select(*links.rows.columns, receiver_ranks_higher.alias("uphill"))
    ).rows


def circular_flows(payments: DataFrame) -> DataFrame:
    """Return every three-wallet cycle per day and symbol, with the amount that circulated through all three links.

    Each cycle is enumerated from its lowest-degree wallet ``x``, using only links between ``x`` and higher-ranked
    wallets. With m links, a wallet has at most sqrt(2m) such neighbours and a hub has almost none. This avoids
    joining an exchange's senders to its receivers without missing any cycle.
    """
    links = _orient_links_by_degree(payments)

    def alias_links(df: DataFrame, src: str, dst: str) -> DataFrame:
        return df.drop("uphill").toDF(
            *_DAY_AND_SYMBOL, src, dst, f"amount_{src}", f"payments_{src}"
        )

    wedges = alias_links(links.filter("uphill"), "x", "y").join(
        alias_links(links.filter("NOT uphill"), "z", "x"), [*_DAY_AND_SYMBOL, "x"]
    )
    # Salt the join to handle skew: all wedges between the same two hubs join to the same closing link.
    cycles = salted_join(
        wedges, alias_links(links, "y", "z"), [*_DAY_AND_SYMBOL, "y", "z"]
    )
    canonical_rotation = least(
        array("x", "y", "z"), array("y", "z", "x"), array("z", "x", "y")
    )
    return cycles.select(
        *_DAY_AND_SYMBOL,
        *[
            canonical_rotation[index].alias(f"wallet_{letter}")
            for index, letter in enumerate("abc")
        ],
        least("amount_x", "amount_y", "amount_z").alias("circulated_amount"),
        (col("payments_x") + col("payments_y") + col("payments_z")).alias(
            "payment_count"
        ),
    )
