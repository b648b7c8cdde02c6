"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

A *window* is the ``min_length`` bytes that start at some position. Shuffling one row per suffix would move many
times the corpus size, so the suffix array is sharded by content instead. A window's shard key is its *anchor*, or
minimizer: the smallest hash among its half-length substrings. Equal windows have equal anchors, so no match crosses
shards. Adjacent windows usually share an anchor, so they are shuffled together as one *segment* of text.

The job finds the unique windows and removes the bytes covered by all others. A unique window has a single location,
so results never need to be joined back to a passage's duplicates, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from pegflow.llm.arrays import (
    to_list_array,
    merge_intervals,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    rebatch_by_bytes,
    rebatch_by_key,
)
from pegflow.llm.corpus import (
    ROW_KEY,
    bind_once,
    select_keyed_texts,
    deduplicate_by_row_key,
    save,
    text_bytes,
    join_findings,
)
from pegflow.llm.suffix_array import SuffixSorter, compute_prefix_keys
from pegflow.operators.skew import salted_join_with_totals
from pegflow.sources.scratch import discard

# Long texts are segmented in chunks of this many windows to bound memory use.
_WINDOWS_PER_CHUNK = 1 << 18

_LOCATION_COLUMNS = (*ROW_KEY, "start", "windows")
_LOCATION_SCHEMA = "row_id long, row_hash long, start int, windows int"


def _substring_hashes(text: bytes, length: int) -> np.ndarray:
    hashes = mix64(compute_prefix_keys(text)[:-7])
    current_length = 8
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = (
            hashes[:-step] * (0x9E3779B97F4A7C15 + 2 * current_length) + hashes[step:]
        )
        current_length += step
    return hashes


def _leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` values, comparing high bits only."""
    index_mask = np.uint64((1 << 24) - 1)
    minima = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


def _compute_segments(
    text: bytes, offset: int, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, window count, anchor and fingerprint, and whether its anchor recurs within it."""
    hashes_per_window = min_length - min_length // 2 + 1
    hashes = _substring_hashes(text, min_length // 2)
    anchor_positions = _leftmost_minima(hashes, hashes_per_window)
    starts, sizes = find_runs(hashes[anchor_positions])
    if sizes.max() > hashes_per_window:
        # Periodic text keeps the same anchor indefinitely. Capping the length splits it into duplicate segments.
        n_splits = -(-sizes // hashes_per_window)
        starts = (
            np.repeat(starts, n_splits) + concat_ranges(0, n_splits) * hashes_per_window
        )
        sizes = np.diff(starts, append=len(anchor_positions))
    bounds = zip(
        starts.tolist(), (starts + sizes + min_length - 1).tolist(), strict=True
    )
    fingerprints = np.array(
        [xxh3_64_intdigest(text[start:end]) for start, end in bounds], np.uint64
    )
    first = anchor_positions[starts]
    last = anchor_positions[starts + sizes - 1]
    return (
        starts + offset,
        sizes,
        hashes[first].view(np.int64),
        fingerprints.view(np.int64),
        first != last,
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    chunk_bytes = _WINDOWS_PER_CHUNK + min_length - 1
    for batch in rebatch_by_bytes(batches):
        row_indices, chunks = [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            for offset in range(0, len(text) - min_length + 1, _WINDOWS_PER_CHUNK):
                row_indices.append(row_index)
                chunks.append(
                    _compute_segments(
                        text[offset : offset + chunk_bytes], offset, min_length
                    )
                )
        if chunks:
            keys = batch.select(ROW_KEY).take(
                np.repeat(row_indices, [len(chunk[0]) for chunk in chunks])
            )
            starts, sizes, *content_cols = map(
                np.concatenate, zip(*chunks, strict=True)
            )
            columns = [
                *keys.columns,
                starts.astype(np.int32),
                sizes.astype(np.int32),
                *content_cols,
            ]
            yield pa.record_batch(
                columns, [*_LOCATION_COLUMNS, "anchor", "fingerprint", "recurs"]
            )


def _find_unique_windows(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes in batches of complete shards and yield the runs of unique windows."""
    for batch in rebatch_by_key(batches, "anchor"):
        sizes = batch["windows"].to_numpy()
        offsets = sizes_to_offsets(sizes + (min_length - 1))
        positions = concat_ranges(offsets[:-1], sizes)
        is_unique = np.zeros(offsets[-1], bool)
        is_unique[positions] = np.repeat(batch["copies"].to_numpy() == 1, sizes)
        sorter = SuffixSorter(b"".join(batch["text"].to_pylist()), min_length)
        for order in sorter.buckets(positions):
            ties = sorter.ties(order)
            is_unique[order[ties]] = is_unique[order[ties + 1]] = False
        unique_positions = is_unique.nonzero()[0]
        starts, ends = merge_intervals(unique_positions, unique_positions + 1)
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        doc_offsets = (
            batch["start"].to_numpy()[segment_indices]
            + starts
            - offsets[segment_indices]
        )
        keys = batch.select(ROW_KEY).take(segment_indices)
        yield pa.record_batch(
            [
                *keys.columns,
                doc_offsets.astype(np.int32),
                (ends - starts).astype(np.int32),
            ],
            _LOCATION_COLUMNS,
        )


def _compute_removed_spans(
    sizes: pa.Array, unique_runs: pa.Array, min_length: int
) -> pa.Array:
    """Return each text's byte ranges covered by duplicate windows, given its sorted runs of unique windows."""
    run_starts, run_lengths = (
        field.to_numpy() for field in unique_runs.flatten().flatten()
    )
    list_offsets = sizes_to_offsets(unique_runs.value_lengths().fill_null(0).to_numpy())
    # Treat the texts as concatenated, one byte apart. Gaps before, between and after unique runs are duplicates.
    text_offsets = sizes_to_offsets(sizes.to_numpy().astype(np.int64) + 1)
    run_starts = run_starts + np.repeat(text_offsets[:-1], np.diff(list_offsets))
    gap_starts = np.insert(
        run_starts + run_lengths, list_offsets[:-1], text_offsets[:-1]
    )
    gap_ends = np.insert(run_starts, list_offsets[1:], text_offsets[1:] - min_length)
    is_nonempty = gap_starts < gap_ends
    starts, ends = merge_intervals(
        gap_starts[is_nonempty], gap_ends[is_nonempty] + min_length - 1
    )
    row_indices = np.searchsorted(text_offsets, starts, "right") - 1
    bounds = [
        (bound - text_offsets[row_indices]).astype(np.int32) for bound in (starts, ends)
    ]
    return to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        np.bincount(row_indices, minlength=len(sizes)),
    )


def _plan_segments_by_row(
    segments: DataFrame, shards: DataFrame, shard_size: int
) -> DataFrame:
    """Group each row's segments into ``alone`` (known to be unique) and ``wanted`` (text needed for suffix sorting)."""
    with_sizes = salted_join_with_totals(
        segments, shards, ["anchor"], "variants", "left"
    )
    is_unique = col("variants").isNull() & (col("copies") == 1) & ~col("recurs")
    is_oversized = (coalesce("variants", lit(1)) > shard_size).alias("crowded")
    marked = with_sizes.select(
        *_LOCATION_COLUMNS,
        when(~is_unique, struct("anchor", "copies", is_oversized)).alias("shard"),
    )
    # A row's segments are spread across partitions, so map-side aggregation would only increase the shuffle size.
    by_row = marked.repartition(*ROW_KEY).groupBy(*ROW_KEY)
    return by_row.agg(
        collect_list(when(isnull("shard"), struct("start", "windows"))).alias("alone"),
        collect_list(
            when(isnotnull("shard"), struct("start", "windows", "shard.*"))
        ).alias("wanted"),
    )


def _fetch(texts: DataFrame, plan: DataFrame, min_length: int) -> DataFrame:
    """Return one row per ``wanted`` segment, including its text bytes."""

    def attach_text(text: Column) -> Column:
        return transform(
            "wanted",
            lambda x: x.withField(
                "text", text.substr(x.start + 1, x.windows + tail_bytes)
            ),
        )

    tail_bytes = min_length - 1
    joined = deduplicate_by_row_key(
        texts.join(plan.filter(size("wanted") > 0).drop("alone"), list(ROW_KEY))
    )
    return joined.select(*ROW_KEY, inline(bind_once(col("text"), attach_text)))


def _split_oversized_shards(segments: DataFrame, min_length: int) -> DataFrame:
    """Explode oversized shards into windows, count each distinct window, and reshard by a hash of its full content."""
    exploded = segments.filter("crowded").withColumn(
        "step", explode(sequence(lit(0), col("windows") - 1))
    )
    windows = exploded.groupBy(
        substring("text", col("step") + 1, min_length).alias("text")
    ).agg(
        *(F.first(name).alias(name) for name in ROW_KEY),
        F.first(col("start") + col("step")).alias("start"),
        F.sum("copies").alias("copies"),
    )
    resharded = windows.withColumns({"windows": lit(1), "anchor": xxhash64("text")})
    return segments.filter("NOT crowded").drop("crowded").unionByName(resharded)


def _collect_unique_windows(
    docs: DataFrame, min_length: int, shard_size: int
) -> DataFrame:
    """Return each row's sorted runs of unique windows as ``singles``, omitting rows that have none."""
    texts = select_keyed_texts(docs)
    schema = f"{_LOCATION_SCHEMA}, anchor long, fingerprint long, recurs boolean"
    raw_segments = texts.mapInArrow(
        partial(_split_into_segments, min_length=min_length), schema
    )
    # Count and deduplicate segments before shuffling any text, so the suffix array holds one representative of each.
    first_aggs = [F.first(name).alias(name) for name in (*_LOCATION_COLUMNS, "recurs")]
    deduped = raw_segments.groupBy("anchor", "fingerprint").agg(
        count("*").alias("copies"), *first_aggs
    )
    segments = save(deduped.drop("fingerprint"))
    shards = save(
        segments.rows.groupBy("anchor")
        .agg(count("*").alias("variants"))
        .filter("variants > 1")
    )
    plan = save(_plan_segments_by_row(segments.rows, shards.rows, shard_size))
    discard(segments, shards)

    fetched = save(_fetch(texts, plan.rows, min_length))
    sharded = (
        _split_oversized_shards(fetched.rows, min_length)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    unique_runs = sharded.mapInArrow(
        partial(_find_unique_windows, min_length=min_length), _LOCATION_SCHEMA
    )
    all_runs = unique_runs.select(
        *ROW_KEY, array(struct("start", "windows")).alias("alone")
    ).union(plan.rows.drop("wanted"))
    runs_by_row = save(
        all_runs.groupBy(*ROW_KEY).agg(
            sort_array(flatten(collect_list("alone"))).alias("singles")
        )
    )
    discard(plan, fetched)
    return runs_by_row.rows


def remove_repeats(
    docs: DataFrame, min_length: int = 200, shard_size: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or lie in the same text, but never span two
    texts, and they are detected on the original input. Duplicate rows count as repeats; null, empty and short texts
    have nothing removed. A shard with more than ``shard_size`` distinct segments is split without changing the result.

    Adds ``removed_spans``, the maximal removed byte ranges with exclusive ends, and ``kept_bytes``, which is binary
    because a span may end inside a multi-byte character.
    """
    if not 16 <= min_length <= 1 << 20:
        raise ValueError("min_length must lie between 16 bytes and a mebibyte")

    @arrow_udf("array<struct<start:int,end:int>>")
    def removed_spans_udf(sizes: pa.Array, unique_runs: pa.Array) -> pa.Array:
        return _compute_removed_spans(sizes, unique_runs, min_length)

    with_spans = join_findings(
        docs,
        _collect_unique_windows(docs, min_length, shard_size),
        lambda findings: {
            "removed_spans": removed_spans_udf(
                octet_length(text_bytes()), findings.singles
            )
        },
    )
    slice_starts = concat(array(lit(0)), "removed_spans.end")
    slice_ends = concat("removed_spans.start", array(octet_length(text_bytes())))
    retained_slices = bind_once(
        text_bytes(),
        lambda text: zip_with(
            slice_starts, slice_ends, lambda a, b: substring(text, a + 1, b - a)
        ),
    )
    return with_spans.withColumn(
        "kept_bytes",
        array_join(retained_slices.cast("array<string>"), "").cast("binary"),
    )
