"""Best routes from a few starting wallets: the fewest hops from issuance, or the earliest arrival of funds.

A route is a struct, and of two routes the smaller is the better. ``extend(first, second)`` is the route made
by taking one after the other, or null if they do not connect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pegflow.functions.addresses import ZERO_ADDRESS, is_wallet
from pegflow.graph.links import LinkTable, directed_links
from pegflow.operators.reshape import union_by_name
from pegflow.operators.skew import get_rows_per_salt, salted_join
from pegflow.sources.scratch import MaterializedFrame

ExtendRouteFn = Callable[[Column, Column], Column]

# The results of this many passes are folded into one, so that plans stay small however long a search runs.
MAX_SAVED_PASSES = 8


def _find_relays(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The wallets that a single link leads to and that lead on, with that link's ``feeder`` and ``lead_in``."""
    incoming = links.withColumnsRenamed(
        {"wallet": "feeder", "other": "wallet", "route": "lead_in"}
    )
    feeds = count("feeder")
    return (
        union_by_name([incoming, links.select(*keys)])
        .groupBy(*keys)
        .agg(
            ((feeds == 1) & (count("*") > feeds)).alias("is_relay"),
            *[
                F.first(name, ignorenulls=True).alias(name)
                for name in ("feeder", "lead_in")
            ],
        )
        .filter("is_relay")
    )


def _bypass_relays(
    links: MaterializedFrame,
    starts: DataFrame,
    extend: ExtendRouteFn,
    network: Sequence[str],
) -> LinkTable:
    """Move the start of each link back past any relays.

    Funds are often passed down long chains of such single-use wallets. Doubling the distance of each relay's
    pointer skips a chain in a logarithmic number of passes, where walking it would take a pass per hop.
    """
    keys = [*network, "wallet"]
    relays = MaterializedFrame(
        _find_relays(links.rows, keys).join(starts, keys, "left_anti")
    )
    # Relays in a closed ring never run out of jumps, so the loop ends when the number of jumps stops falling.
    jumps, jumps_before = relays.count, None
    while jumps not in (0, jumps_before):
        upstream = relays.rows.select(*keys, "feeder", "lead_in").toDF(
            *network, "feeder", "further", "before"
        )
        moved = col("further").isNotNull()
        jumped = salted_join(
            relays.rows, upstream, [*network, "feeder"], "left", at_most=relays.count
        ).select(
            *keys,
            coalesce("further", "feeder").alias("feeder"),
            when(moved, extend(col("before"), col("lead_in")))
            .otherwise(col("lead_in"))
            .alias("lead_in"),
            moved.alias("moved"),
        )
        relays = relays.advance(jumped, jumps=count_if("moved"))
        jumps, jumps_before = relays.stats["jumps"], jumps
    route = when(col("feeder").isNull(), col("route")).otherwise(
        extend(col("lead_in"), col("route"))
    )
    shortcuts = salted_join(
        links.rows, relays.rows, keys, "left", at_most=links.count
    ).select(
        *network,
        coalesce("feeder", "wallet").alias("wallet"),
        "other",
        route.alias("route"),
    )
    bypassed = LinkTable(shortcuts.dropna(subset="route"), keys)
    relays.discard()
    return bypassed


def _merge_best_routes(
    found: Sequence[MaterializedFrame], keys: Sequence[str]
) -> DataFrame:
    return (
        union_by_name(routes.rows for routes in found)
        .groupBy(*keys)
        .agg(F.min("route").alias("route"))
    )


def _find_improved_routes(
    offers: DataFrame, found: Sequence[MaterializedFrame], keys: Sequence[str]
) -> MaterializedFrame:
    """The best offer for each wallet, where it beats all routes found so far."""

    def better(offered: DataFrame, known: DataFrame) -> DataFrame:
        both = union_by_name(
            [offered, known.withColumnRenamed("route", "known")]
        ).groupBy(*keys)
        compared = both.agg(
            F.min("route").alias("route"), F.min("known").alias("known")
        )
        return compared.filter("known IS NULL OR route < known").drop("known")

    known = union_by_name(routes.rows for routes in found)
    if sum(routes.count for routes in found) <= get_rows_per_salt(offers.sparkSession):
        return MaterializedFrame(better(offers, known))
    # Late passes have few offers. Once their size is known, the many known routes are only scanned for them.
    saved = MaterializedFrame(offers.groupBy(*keys).agg(F.min("route").alias("route")))
    return saved.advance(
        better(saved.rows, known.join(saved.rows, list(keys), "left_semi"))
    )


def find_best_routes(
    links: MaterializedFrame,
    starts: DataFrame,
    extend: ExtendRouteFn,
    network: Sequence[str] = (),
) -> DataFrame:
    """The best ``route`` from each ``source`` to every ``wallet`` it can reach, however far.

    ``starts`` holds each source as a ``wallet`` with its empty route. The ``network`` columns keep separate
    graphs apart. A pass extends, and writes, only the routes that have just improved.
    """
    keys = [*network, "source", "wallet"]
    found = [MaterializedFrame(starts.withColumn("source", col("wallet")))]
    with _bypass_relays(links, found[0].rows, extend, network) as graph:
        while found[-1].count:
            reached = graph.follow(found[-1].rows.withColumnRenamed("route", "so_far"))
            offers = reached.withColumns(
                {"wallet": col("other"), "route": extend(col("so_far"), col("route"))}
            )
            improved = _find_improved_routes(
                offers.select(*keys, "route").dropna(subset="route"), found, keys
            )
            if len(found) == MAX_SAVED_PASSES:
                found, folded = [
                    MaterializedFrame(_merge_best_routes(found, keys))
                ], found
                for routes in folded:
                    routes.discard()
            found.append(improved)
    return _merge_best_routes(found, keys)


def mint_distance(tracked: DataFrame) -> DataFrame:
    """Per symbol and wallet, the fewest transfers back to a mint and the mint's receiver; null if there are none."""

    def route(hops: Column, origin: Column) -> Column:
        return struct(
            hops.cast("long").alias("hops"),
            origin.cast("string").alias("origin_wallet"),
        )

    def extend(first: Column, second: Column) -> Column:
        return route(
            first["hops"] + second["hops"],
            coalesce(first["origin_wallet"], second["origin_wallet"]),
        )

    wallet, other = col("wallet"), col("other")
    links = MaterializedFrame(
        directed_links(tracked)
        .filter((col("amount") > 0) & is_wallet(other) & (wallet != other))
        .select("asset_symbol", wallet, other)
        .distinct()
        .withColumn("route", route(lit(1), when(wallet == ZERO_ADDRESS, other)))
    )
    issuers = (
        links.rows.filter(wallet == ZERO_ADDRESS)
        .select("asset_symbol", wallet)
        .distinct()
    )
    starts = issuers.withColumn("route", route(lit(0), lit(None)))
    wallets = links.rows.select(
        "asset_symbol", explode(array(wallet, other)).alias("wallet")
    ).distinct()
    return links.advance(
        wallets.filter(wallet != ZERO_ADDRESS)
        .join(
            find_best_routes(links, starts, extend, ["asset_symbol"]),
            ["asset_symbol", "wallet"],
            "left",
        )
        .select("asset_symbol", wallet.alias("wallet_address"), "route.*")
    ).rows


def trace_funds(payments: DataFrame, sources: DataFrame) -> DataFrame:
    """Every wallet that funds of the ``sources`` could have reached by payments in time order, and how soon."""

    def route(arrives: Column, departs: Column) -> Column:
        return struct(arrives.alias("arrives"), departs.alias("departs"))

    def extend(first: Column, second: Column) -> Column:
        return when(
            second["departs"] >= first["arrives"],
            route(second["arrives"], first["departs"]),
        )

    paid_at = unix_micros("block_timestamp")
    outset = lit(-(2**63))
    moments = (
        directed_links(payments).select("wallet", "other", "block_timestamp").distinct()
    )
    links = MaterializedFrame(
        moments.select("wallet", "other", route(paid_at, paid_at).alias("route"))
    )
    starts = MaterializedFrame(
        sources.select(col("wallet_address").alias("wallet")).distinct()
    ).rows
    reached = find_best_routes(
        links, starts.withColumn("route", route(outset, outset)), extend
    )
    direct = (
        links.rows.join(starts, "wallet", "left_semi")
        .select(
            col("wallet").alias("source"),
            col("other").alias("wallet"),
            lit(True).alias("is_direct"),
        )
        .distinct()
    )
    return links.advance(
        reached.filter("source != wallet")
        .join(direct, ["source", "wallet"], "left")
        .select(
            col("source").alias("source_wallet"),
            col("wallet").alias("wallet_address"),
            timestamp_micros("route.arrives").alias("first_reached_at"),
            col("is_direct").isNotNull().alias("is_direct"),
        )
    ).rows
