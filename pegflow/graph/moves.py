"""Find each node's best neighbouring community, joining and shuffling links as arrays instead of row by row.

A *candidate* holds the ``weight`` of a ``node``'s links to the community of a ``leader``. Candidates are pre-aggregated
map-side, shuffled into shards of bounded size, and aggregated again per shard. Node IDs are positive integers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when

from pegflow.operators.skew import SALT, get_rows_per_salt, spread

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MESSAGE_COLUMNS = ("wallet", "leader", "group_strength")
_CANDIDATE_COLUMNS = (
    "node",
    "leader",
    "strength",
    "group_strength",
    "weight",
    "is_own",
)
_SUM_COLUMNS = slice(_CANDIDATE_COLUMNS.index("weight"), None)
_BEST_MOVE_SCHEMA = (
    "node long, strength long, gain double, best long, own_gain double, current long"
)


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. Keys must be non-negative."""
    return np.flatnonzero(np.diff(keys, prepend=-1))


def _aggregate_candidates(options: np.ndarray) -> np.ndarray:
    """Sum candidates into one row per (node, leader), sorted by that key."""
    node, leader = options[:, 0], options[:, 1]
    keys = np.ravel_multi_index((node, leader), (node.max() + 1, leader.max() + 1))
    order = np.argsort(keys)
    key_offsets = _firsts(keys[order])
    sums = options.take(order[key_offsets], axis=0)
    sums[:, _SUM_COLUMNS] = np.add.reduceat(
        options[:, _SUM_COLUMNS].take(order, axis=0), key_offsets
    )
    return sums


def _expand_candidates(messages: pa.RecordBatch) -> np.ndarray:
    """Explode each ``wallet``'s adjacency list (``ties``), making its community a candidate for each neighbour."""
    sizes = messages["ties"].value_lengths().to_numpy()
    wallet, leader, group_strength = (
        np.repeat(messages[name].to_numpy(), sizes) for name in _MESSAGE_COLUMNS
    )
    node, weight, strength = (
        field.to_numpy() for field in messages["ties"].flatten().flatten()
    )
    return np.column_stack(
        (node, leader, strength, group_strength, weight, node == wallet)
    )


def _chunk_candidates(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    buffer, row_count = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            buffer.append(_expand_candidates(batch))
            row_count += len(buffer[-1])
        if row_count and (batch is None or row_count >= chunk_size):
            yield np.concatenate(buffer)
            buffer, row_count = [], 0


def _shard_candidates(
    batches: Iterable[pa.RecordBatch], shards: int, shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Serialize candidates into one row per chunk and shard. A hub's candidates are salted across shards by leader."""
    for candidates in map(
        _aggregate_candidates, _chunk_candidates(batches, shard_size)
    ):
        node, leader, strength = candidates.T[:3]
        shard_ids = (node + leader % (1 + 4 * strength // shard_size)) % shards
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        shard_offsets = _firsts(shard_ids[order])
        downcast = candidates.astype(np.min_scalar_type(candidates.max())).take(
            order, axis=0
        )
        parts = [part.tobytes() for part in np.split(downcast, shard_offsets[1:])]
        yield pa.record_batch(
            {
                "shard": shard_ids[order[shard_offsets]],
                "type": [downcast.dtype.str] * len(parts),
                "part": parts,
            }
        )


def _select_best_candidates(shard: pa.Table, total_weight: int) -> pa.Table:
    """Return each node's best candidate in the shard, plus its current community if the shard contains it."""
    parts = map(np.frombuffer, shard["part"].to_pylist(), shard["type"].to_pylist())
    candidates = np.concatenate(list(parts), dtype=np.int64).reshape(
        -1, len(_CANDIDATE_COLUMNS)
    )
    node, leader, strength, group_strength, weight, is_own = _aggregate_candidates(
        candidates
    ).T
    gain = weight - strength / total_weight * (group_strength - strength * is_own)
    node_offsets = _firsts(node)
    max_gain = np.maximum.reduceat(gain, node_offsets)
    is_best = gain == np.repeat(max_gain, np.diff(node_offsets, append=len(node)))
    return pa.table(
        {
            "node": node[node_offsets],
            "strength": strength[node_offsets],
            "gain": max_gain,
            "best": np.maximum.reduceat(leader * is_best, node_offsets),
            "own_gain": np.maximum.reduceat(
                np.where(is_own, gain, -np.inf), node_offsets
            ),
            "current": np.maximum.reduceat(leader * is_own, node_offsets),
        }
    )


def build_adjacency_lists(links: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Collect each ``wallet``'s links into a ``ties`` array, splitting ``hot_keys`` into rows of bounded size."""
    salted_groups = (
        spread(links, ["wallet"], hot_keys)
        .repartition("wallet", SALT)
        .groupBy("wallet", SALT)
    )
    return salted_groups.agg(
        collect_list(struct("other", "weight", "strength")).alias("ties")
    ).drop(SALT)


def find_best_moves(
    messages: DataFrame, max_links: int, total_weight: int
) -> DataFrame:
    """Return each ``node``'s ``current`` and ``best`` leader, and the modularity gain (``prospect``) of moving.

    ``messages`` holds adjacency lists with their wallet's community: at most ``max_links`` links in total, including
    a self-loop per node. On equal gain, a node prefers its current community, then the one with the highest leader ID.
    """
    shard_size = 2 * get_rows_per_salt(messages.sparkSession)
    shards = 1 + max_links // shard_size
    # Python task startup costs as much as processing many thousands of candidates, so give each task about one shard.
    coalesced = messages.select(*_MESSAGE_COLUMNS, "ties").coalesce(shards)
    sharded = coalesced.mapInArrow(
        lambda batches: _shard_candidates(batches, shards, shard_size),
        "shard long, type string, part binary",
    )
    by_shard = sharded.groupBy("shard").applyInArrow(
        lambda shard: _select_best_candidates(shard, total_weight), _BEST_MOVE_SCHEMA
    )
    by_node = (
        by_shard.repartition("node")
        .groupBy("node")
        .agg(
            F.max(struct("gain", "best")).alias("top"),
            *[F.max(name).alias(name) for name in ("strength", "own_gain", "current")],
        )
    )
    net_gain = col("top.gain") - col("own_gain")
    return by_node.select(
        "node",
        "strength",
        "current",
        when(net_gain > 0, col("top.best")).otherwise(col("current")).alias("best"),
        (2 * net_gain / total_weight).alias("prospect"),
    )
