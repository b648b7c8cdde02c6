"""Near-duplicate document clustering using MinHash with bottom-k sketches.

Documents with identical shingle sets form one *node*. Prefix filtering adds each node to the posting lists of its
rarest sketch values, enough to guarantee that any linked pair shares a list. Candidate pairs are filtered by the
estimate from their union sketch, and are linked only after verifying the exact Jaccard similarity of the full sets.

To avoid an all-pairs comparison within large clusters of near-duplicates, links are found in two phases:

1. Nodes whose posting lists mostly have the same head node form a *family*, partitioned into *cells* of bounded size.
   Each cell is clustered independently, and a few probe nodes are sent to all cells of a family to unify their labels.
2. The posting lists are searched in full, but only for nodes with different labels. Such a node probes each cell
   containing its candidates once. The first phase is only an optimization; the second finds any links it missed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from pegflow.graph.clusters import connected_components
from pegflow.llm.arrays import (
    to_list_array,
    slice_by_size,
    concat_ranges,
    find_runs,
    rebatch_by_bytes,
    rebatch_by_key,
)
from pegflow.llm.bottom_k import ComparisonCell, SimilarityConfig
from pegflow.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    deduplicate_by_row_key,
    save,
    join_findings,
)
from pegflow.operators.skew import salted_join_with_totals, salted_join
from pegflow.sources.scratch import MaterializedFrame, discard

_NUM_PROBE_NODES = 8
# A node joins a family if the family's representative heads at least this fraction of its posting lists.
_FAMILY_MIN_SHARE = 0.1
# Nodes with more shingles than this count as multiple slots when sizing cells.
_SHINGLES_PER_SLOT = 1_500
_PAIR_BATCH_SIZE = 1 << 16


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        shingle_sets = [similarity.hashes(text) for text in batch["text"].to_pylist()]
        sketches = [hashes[: similarity.sketch_size] for hashes in shingle_sets]
        sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*ROW_KEY, "doc_id")},
                "n_shingles": sizes,
                "needed": similarity.needed(sizes),
                "fingerprint": [
                    xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                ],
                "bitmap": [similarity.bitmap(sketch) for sketch in sketches],
                "sketch": to_list_array(
                    np.concatenate(sketches), np.minimum(sizes, similarity.sketch_size)
                ),
            }
        )


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Return each row's 128-bit shingle set fingerprint, and one node with a unique ID per distinct non-empty set."""
    schema = (
        "row_id long, row_hash long, doc_id long, n_shingles long, needed long, "
        "fingerprint binary, bitmap binary, sketch array<long>"
    )
    texts = select_keyed_texts(docs, col("doc_id").cast("long"))
    sketches = save(
        texts.mapInArrow(partial(_compute_sketches, similarity=similarity), schema)
    )
    representative = first(
        struct(*ROW_KEY, "n_shingles", "needed", "bitmap", "sketch")
    ).alias("one")
    by_fingerprint = sketches.rows.filter("n_shingles > 0").groupBy("fingerprint")
    distinct_sets = by_fingerprint.agg(F.min("doc_id").alias("doc_id"), representative)
    nodes = save(
        distinct_sets.select(
            monotonically_increasing_id().alias("node"),
            "fingerprint",
            "doc_id",
            "one.*",
        )
    )
    fingerprints = save(
        sketches.rows.select(*ROW_KEY, "n_shingles", "fingerprint").distinct()
    )
    sketches.discard()
    return fingerprints, nodes


def _overlap_upper_bounds(
    shared_values: pa.RecordBatch, starts: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each node's sketch overlap with any single other node.

    ``lots`` is a bitmask of the 64 node buckets containing a value. The other node's bucket has every shared value.
    """
    bucket_masks, nodes = (
        shared_values[name].to_numpy().view(np.uint64) for name in ("lots", "node")
    )
    own_bit = np.uint64(1) << nodes % 64
    collision_free = (
        np.bitwise_count(bucket_masks) == shared_values["holders"].to_numpy()
    )
    other_bits = np.unpackbits(
        np.where(collision_free, bucket_masks & ~own_bit, bucket_masks).view(np.uint8)
    ).reshape(-1, 64)
    return np.add.reduceat(other_bits, starts, dtype=np.uint16).max(axis=1)


def _assign_posting_lists(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the posting lists and their most common head for each node with enough shared values to link.

    Two sketches that share ``needed`` values still share one after each drops its ``needed`` - 1 most frequent
    values. This prefix filter keeps common phrases, whose posting lists cover much of the corpus, out of the index.
    """
    for batch in rebatch_by_key(batches, "node"):
        nodes, min_overlap, values, frequencies, heads = (
            batch[name].to_numpy()
            for name in ("node", "needed", "value", "holders", "head")
        )
        starts, sizes = find_runs(nodes)
        is_candidate = _overlap_upper_bounds(batch, starts) >= min_overlap[starts]
        posting_indices, top_heads = [], []
        for start, end in zip(
            starts[is_candidate], (starts + sizes)[is_candidate], strict=True
        ):
            posting_indices.append(
                start
                + np.lexsort((values[start:end], -frequencies[start:end]))[
                    min_overlap[start] - 1 :
                ]
            )
            top_heads += Counter(heads[posting_indices[-1]].tolist()).most_common(1)
        if posting_indices:
            postings = (
                batch.select(["value", "holders"])
                .take(np.concatenate(posting_indices))
                .to_struct_array()
            )
            columns = [
                nodes[starts[is_candidate]],
                to_list_array(postings, list(map(len, posting_indices))),
                *np.array(top_heads).T,
            ]
            yield pa.record_batch(columns, ["node", "lists", "favourite", "votes"])


def _build_inverted_index(nodes: DataFrame) -> MaterializedFrame:
    """Replace each node's sketch with its posting ``lists`` and assign it a ``family``."""
    values = nodes.select("node", "needed", explode("sketch").alias("value"))
    bucket_mask = bit_or(expr("shiftleft(1L, int(node % 64))")).alias("lots")
    value_stats = values.groupBy("value").agg(
        F.count("*").alias("holders"), F.min("node").alias("head"), bucket_mask
    )
    shared_values = save(value_stats.filter("holders > 1"))
    by_node = (
        salted_join_with_totals(values, shared_values.rows, ["value"], "holders")
        .repartition("node")
        .sortWithinPartitions("node")
    )
    schema = "node long, lists array<struct<value:long,holders:long>>, favourite long, votes long"
    joined = nodes.withColumn("spare", size("sketch") - col("needed")).join(
        by_node.mapInArrow(_assign_posting_lists, schema), "node", "left"
    )
    family = when(
        col("votes") > _FAMILY_MIN_SHARE * col("spare"), col("favourite")
    ).otherwise(col("node"))
    indexed = save(
        joined.withColumn("family", family).drop(
            "favourite", "votes", "needed", "sketch"
        )
    )
    shared_values.discard()
    return indexed


def _iter_cells(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[ComparisonCell, Iterator[dict]]]:
    """Yield an empty cell and its rows per cell ID. Members come first; probes are streamed and unbounded in number."""
    min_overlap = similarity.least_shared()
    rows = (row for batch in rebatch_by_bytes(batches) for row in batch.to_pylist())
    for _, cell_rows in groupby(rows, itemgetter("cell")):
        yield ComparisonCell(similarity, min_overlap), cell_rows


def _cluster_members(
    cell: ComparisonCell, rows: Iterable[dict]
) -> Iterator[tuple[int, int, int]]:
    """Yield the node ID, cluster label and cluster size of each member.

    Each row relabels the clusters it links to. Probes come last, so their labels take precedence.
    """
    members = []
    for row in rows:
        content = cell.read(row["text"])
        cell.relabel(cell.linked_labels(*content, row["label"]), row["label"])
        if not row["visits"]:
            cell.add(*content, row["label"])
            members.append(row["label"])
    cluster_sizes = Counter(cell.labels)
    yield from (
        (node, label, cluster_sizes[label])
        for node, label in zip(members, cell.labels, strict=True)
    )


def _link_probes_to_members(
    cell: ComparisonCell, rows: Iterable[dict]
) -> Iterator[tuple[int, int]]:
    """Yield the label pairs of matching probes and members."""
    for row in rows:
        content = cell.read(row["text"])
        if row["visits"]:
            yield from (
                (row["label"], member_label)
                for member_label in cell.linked_labels(*content, row["label"])
            )
        else:
            cell.add(*content, row["label"])


def _compare_in_cells(
    assignments: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    compare: Callable,
    columns: list[str],
) -> DataFrame:
    """Shuffle each text to its assigned cells and return the integer rows that ``compare`` yields for each cell."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for cell, rows in _iter_cells(batches, similarity)
            for result in compare(cell, rows)
        )
        while chunk := list(islice(results, _PAIR_BATCH_SIZE)):
            yield pa.record_batch(list(np.array(chunk, np.int64).T), columns)

    cells_by_row = assignments.groupBy(*ROW_KEY).agg(
        collect_list(struct("cell", "visits", "label")).alias("seats")
    )
    cell_texts = deduplicate_by_row_key(texts.join(cells_by_row, list(ROW_KEY))).select(
        "text", inline("seats")
    )
    ordered = cell_texts.repartition("cell").sortWithinPartitions(
        "cell", "visits", desc("label")
    )
    return ordered.mapInArrow(
        compare_partition, ", ".join(f"{name} long" for name in columns)
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _label_families(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, cell_size: int
) -> MaterializedFrame:
    """Phase 1: add each node's ``cell``, ``label``, and estimated count of other nodes with that label (``allies``)."""
    total_slots = F.sum(
        greatest(lit(1), col("n_shingles") / _SHINGLES_PER_SLOT).cast("long")
    )
    # Nodes in the most posting lists have the least unique text, so they are most likely to match the rest of the family.
    priority = struct(size("lists"), "node")
    bucket = pmod(xxhash64("node"), lit(_NUM_PROBE_NODES))
    probe_nodes = [
        max_by(struct(*ROW_KEY, "node"), when(bucket == i, priority))
        for i in range(_NUM_PROBE_NODES)
    ]
    family_stats = (
        nodes.dropna(subset="lists")
        .groupBy("family")
        .agg(
            F.count("*").alias("relatives"),
            ceil(total_slots / cell_size).alias("cells"),
            array_compact(array(*probe_nodes)).alias("scouts"),
        )
    )
    families = save(family_stats.filter("relatives > 1"))
    node_cells = salted_join_with_totals(
        nodes, families.rows.drop("scouts"), ["family"], "relatives", "left"
    )
    node_cells = node_cells.fillna(1, ["relatives", "cells"])
    node_cells = node_cells.withColumn(
        "cell", xxhash64("family", pmod(xxhash64("node"), col("cells")))
    )

    family_cells = families.rows.filter("cells > 1").select(
        "family", "scouts", _explode_range(col("cells")).alias("part")
    )
    probes = family_cells.select(
        inline("scouts"),
        xxhash64("family", "part").alias("cell"),
        lit(True).alias("visits"),
    )
    members = node_cells.filter("relatives > 1").select(
        *ROW_KEY, "node", "cell", lit(False).alias("visits")
    )
    assignments = members.unionByName(probes).withColumnRenamed("node", "label")
    labels = _compare_in_cells(
        assignments, texts, similarity, _cluster_members, ["node", "label", "allies"]
    )
    label_columns = {
        "label": coalesce("label", "node"),
        "allies": zeroifnull(col("allies") - 1) * col("cells"),
    }
    labelled = save(node_cells.join(labels, "node", "left").withColumns(label_columns))
    families.discard()
    return labelled


def _tile_posting_lists(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Split posting lists into bounded tiles, each pairing a probe side (``guest``) with a build side (``host``).

    A short list is a single tile. A long list is split on both sides, and nodes with its most common label are left
    off the probe side, so the tile count for a large near-duplicate cluster is linear rather than quadratic.
    """
    node_columns = ("node", "label", "cell", "allies", "n_shingles", "spare", "bitmap")
    postings = nodes.select(*node_columns, inline("lists"))
    short_lists = postings.filter(col("holders") <= tile_size).select(
        *node_columns, "value", lit(True), lit(True)
    )
    long_lists = postings.filter(col("holders") > tile_size)
    grids = long_lists.groupBy("value", "label").count().groupBy("value")
    grids = grids.agg(
        F.sum("count").alias("length"),
        F.max(struct("count", "label")).label.alias("common"),
        ceil(F.sum("count") / tile_size).alias("columns"),
        ceil((F.sum("count") - F.max("count")) / tile_size).alias("rows"),
    )

    def assign_tiles(count_column: str, is_build: bool) -> Column:
        def make_assignment(index: Column) -> Column:
            bucket = pmod(xxhash64("node"), col("columns" if is_build else "rows"))
            tile = xxhash64(
                "value", *((index, bucket) if is_build else (bucket, index))
            )
            return struct(
                tile.alias("tile"),
                lit(is_build).alias("host"),
                lit(not is_build).alias("guest"),
            )

        return transform(sequence(lit(0), col(count_column) - 1), make_assignment)

    build_tiles = assign_tiles("rows", True)
    probe_tiles = assign_tiles("columns", False)
    assignments = when(col("label") == col("common"), build_tiles).otherwise(
        concat(build_tiles, probe_tiles)
    )
    tiled = salted_join_with_totals(
        long_lists, grids.filter("rows > 0"), ["value"], "length"
    ).select(*node_columns, inline(assignments))
    return tiled.union(short_lists)


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe, build) row indices for same-tile pairs that pass the set size filter."""
    is_build, is_probe = (
        tiles[name].to_numpy(zero_copy_only=False) for name in ("host", "guest")
    )
    sizes = tiles["n_shingles"].to_numpy()
    labels = tiles["label"].to_numpy()
    starts, lengths = find_runs(tiles["tile"].to_numpy())
    has_mixed_labels = np.repeat(
        np.minimum.reduceat(labels, starts) < np.maximum.reduceat(labels, starts),
        lengths,
    )
    tile_offsets = np.repeat(starts, lengths) << 40
    build_rows = is_build.nonzero()[0]
    probe_rows = (is_probe & has_mixed_labels).nonzero()[0]
    build_keys = (tile_offsets + sizes)[build_rows]
    lower_bounds = np.searchsorted(
        build_keys, (tile_offsets - (-sizes * percent // 100))[probe_rows]
    )
    # When a tile's rows are on both sides (a self-join), each only needs comparing with the rows after it.
    lower_bounds = np.where(
        is_build[probe_rows],
        np.searchsorted(build_rows, probe_rows, "right"),
        lower_bounds,
    )
    counts = (
        np.searchsorted(
            build_keys, (tile_offsets + sizes * 100 // percent)[probe_rows], "right"
        )
        - lower_bounds
    )
    for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(probe_rows[chunk], counts[chunk]), build_rows[
            concat_ranges(lower_bounds[chunk], counts[chunk])
        ]


def _find_cell_probes(tiles: pa.RecordBatch, percent: int) -> Iterator[tuple[int, int]]:
    """For candidate pairs passing the bitmap filter, yield the node in the smaller cluster and the other's cell."""
    nodes, labels, cells, peer_counts, slack = (
        tiles[name].to_numpy() for name in ("node", "label", "cell", "allies", "spare")
    )
    bitmaps = np.frombuffer(b"".join(tiles["bitmap"].to_pylist()), np.uint64).reshape(
        len(tiles), -1
    )
    for left, right in _generate_candidate_pairs(tiles, percent):
        is_unresolved = (labels[left] != labels[right]) & (cells[left] != cells[right])
        left = left[is_unresolved]
        right = right[is_unresolved]
        may_match = (
            np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(axis=1)
            <= slack[left] + slack[right]
        )
        left, right = left[may_match], right[may_match]
        left_is_probe = np.where(
            peer_counts[left] == peer_counts[right],
            cells[left] < cells[right],
            peer_counts[left] < peer_counts[right],
        )
        probe_rows = np.where(left_is_probe, left, right)
        target_rows = np.where(left_is_probe, right, left)
        yield from set(
            zip(nodes[probe_rows].tolist(), cells[target_rows].tolist(), strict=True)
        )


def _collect_cell_probes(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Collect the cells each node must probe. Similar nodes share many posting lists, so most probes are duplicates."""
    probes = (
        probe
        for tiles in rebatch_by_key(batches, "tile")
        for probe in _find_cell_probes(tiles, percent)
    )
    while distinct_probes := set(islice(probes, _PAIR_BATCH_SIZE)):
        cells_by_node = defaultdict(list)
        for node, cell in distinct_probes:
            cells_by_node[node].append(cell)
        yield pa.record_batch(
            {"node": list(cells_by_node), "cells": list(cells_by_node.values())}
        )


def _find_cross_label_links(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> MaterializedFrame:
    """Phase 2: return the links between labels as a symmetric edge list for ``connected_components``."""
    tiles = (
        _tile_posting_lists(nodes, tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile", "n_shingles")
    )
    probe_targets = tiles.mapInArrow(
        partial(_collect_cell_probes, percent=similarity.percent),
        "node long, cells array<long>",
    )
    cells_by_node = probe_targets.groupBy("node").agg(
        array_distinct(flatten(collect_list("cells"))).alias("cells")
    )
    probes = save(cells_by_node.select("node", explode("cells").alias("cell")))
    node_cells = nodes.select(*ROW_KEY, "node", "label", "cell")
    # Replicate cells with many probes, and salt the probes so that each goes to one replica.
    probe_counts = probes.rows.groupBy("cell").agg(F.count("*").alias("crowd"))
    num_replicas = ceil(col("crowd") / tile_size)
    probe_nodes = salted_join_with_totals(
        probes.rows, probe_counts, ["cell"], "crowd"
    ).join(node_cells.drop("cell"), "node")
    probe_nodes = probe_nodes.withColumns(
        {"copy": pmod(xxhash64("node"), num_replicas), "visits": lit(True)}
    )
    members = node_cells.join(probe_counts, "cell").withColumns(
        {"copy": _explode_range(num_replicas), "visits": lit(False)}
    )
    assignments = members.unionByName(probe_nodes).withColumn(
        "cell", xxhash64("cell", "copy")
    )
    pairs = _compare_in_cells(
        assignments, texts, similarity, _link_probes_to_members, ["first", "second"]
    )
    symmetric_edges = pairs.select(
        stack(lit(2), "first", "second", "second", "first").alias("wallet", "other")
    )
    links = save(
        symmetric_edges.groupBy("wallet", "other").agg(F.count("*").alias("weight"))
    )
    probes.discard()
    return links


def _assign_component_ids(
    nodes: MaterializedFrame, links: MaterializedFrame
) -> MaterializedFrame:
    """Map each ``fingerprint`` to its connected component's key and minimum document ID."""
    groups = connected_components(links.rows).select(
        col("wallet").alias("label"), "group_id"
    )
    joined = salted_join(
        nodes.rows.select("fingerprint", "doc_id", "label"),
        groups,
        ["label"],
        "left",
        nodes.count,
    )
    members = save(
        joined.select(
            "fingerprint", "doc_id", coalesce("group_id", "label").alias("group_id")
        )
    )
    component_stats = members.rows.groupBy("group_id").agg(
        F.min("doc_id").alias("component_id"),
        F.min(xxhash64("fingerprint")).alias("key"),
        F.count("*").alias("sets"),
    )
    assignments = salted_join_with_totals(
        members.rows, component_stats, ["group_id"], "sets"
    )
    return members.advance(assignments.select("fingerprint", "component_id", "key"))


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_size: int = 256,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum ID in the connected component) and ``kept`` (true for that ID).

    Null or empty texts are never linked. Rows that share an ID are each clustered by their own text. A row with a
    null ID links like any other, but is kept only if every ID in its component is null. ``group_key`` distinguishes
    components when IDs cannot; it is null for texts with no words.
    ``cell_size`` controls how many texts a task compares at once and does not affect the result.
    """
    texts = select_keyed_texts(docs)
    fingerprints, distinct_sets = _deduplicate_shingle_sets(docs, similarity)
    indexed = _build_inverted_index(distinct_sets.rows)
    distinct_sets.discard()
    nodes = _label_families(indexed.rows, texts, similarity, cell_size)
    indexed.discard()
    links = _find_cross_label_links(
        nodes.rows, texts, similarity, tile_size=4 * cell_size
    )
    components = _assign_component_ids(nodes, links)
    row_components = save(
        salted_join(
            fingerprints.rows,
            components.rows,
            ["fingerprint"],
            at_most=fingerprints.count,
        ).drop("fingerprint")
    )
    discard(fingerprints, nodes, links, components)

    def build_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result.component_id, col("doc_id").cast("long"))
        return {
            "n_shingles": coalesce(result.n_shingles, lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("doc_id")),
            "group_key": result.key,
        }

    return join_findings(docs, row_components.rows, build_columns)
