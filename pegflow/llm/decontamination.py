"""Detection of benchmark items in a corpus, including reformatted or lightly edited copies.

The benchmark is indexed in blocks of bounded size, and each block is broadcast to the tasks that scan the corpus. This
avoids shuffling the corpus, so even an item that leaked into a third of all documents does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    sort_array,
)

from pegflow.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges, find_runs
from pegflow.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    save,
    text_bytes,
    make_text_udf,
    join_findings,
)
from pegflow.llm.qgrams import WHOLE_PASSAGE, PassageIndex
from pegflow.operators.reshape import union_by_name

_LEAKS_SCHEMA = "array<struct<item_id:long,edits:long,start:long,end:long>>"
_SPACE = ord(" ")


@dataclass(frozen=True)
class LeakRule:
    """A text leaks an item if it contains one of its passages or excerpts with at most ``edit_percent`` percent edited.

    Both sides are lowercased, and each run of non-alphanumeric characters is collapsed to one space. An item is one
    passage, or is split into passages with 50% overlap if longer than ``passage_chars``. Items shorter than
    ``min_chars`` require an exact whole-word match, since clean texts can approximately match them by chance. ``q`` and
    ``block_chars`` do not affect the result.

    Excerpts of ``excerpt_chars`` are taken every ``excerpt_stride`` characters and at the end of a passage, to detect
    quotes that are partial or missing lines. By default any 47 consecutive characters (about eight words) are enough.
    """

    edit_percent: int = 10
    min_chars: int = 32
    passage_chars: int = 256
    q: int = 8
    block_chars: int = 250_000
    excerpt_chars: int = 48
    excerpt_stride: int = 8

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent < 50
            and 2 <= self.min_chars <= self.passage_chars
            and self.q > 0
        ):
            raise ValueError(
                "need an edit share under 50%, 2 <= min_chars <= passage_chars and a positive q"
            )
        if not 0 < self.excerpt_stride <= self.excerpt_chars:
            raise ValueError("need 0 < excerpt_stride <= excerpt_chars")


class _TextNormalizer:
    """Converts texts to normalized code points for comparison."""

    def __init__(self) -> None:
        # Beyond the first two planes, Unicode has neither case nor punctuation.
        characters = map(chr, range(0x20000))
        self._table = np.array(
            [ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters],
            np.uint32,
        )

    def join(
        self, texts: Sequence[bytes], gap: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalized texts padded with ``gap`` zeros, and the pre-normalization character and text offsets."""
        decoded = [text.decode(errors="replace") for text in texts]
        codes = np.frombuffer(
            (" " * gap).join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        normalized = np.where(
            codes < len(self._table), self._table.take(codes, mode="clip"), codes
        )
        gap_starts = sizes_to_offsets([len(text) + gap for text in decoded])
        normalized[concat_ranges(gap_starts, np.full(len(gap_starts), gap))] = 0
        is_extra_space = normalized == _SPACE
        is_extra_space[1:] &= is_extra_space[:-1]
        source_offsets = (~is_extra_space).nonzero()[0]
        return normalized[source_offsets], source_offsets, gap_starts + gap

    def passages(self, item: bytes, rule: LeakRule) -> list[np.ndarray]:
        normalized = self.join([b" " + item + b" "], gap=1)[0][2:-2]
        last_start = max(0, len(normalized) - rule.passage_chars)
        starts = (
            [*range(0, last_start, rule.passage_chars // 2), last_start]
            if len(normalized)
            else []
        )
        return [normalized[start : start + rule.passage_chars] for start in starts]


def _iter_passage_blocks(
    benchmark_df: DataFrame, normalizer: _TextNormalizer, rule: LeakRule
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield blocks of (item ID, passage) pairs, each exceeding ``block_chars`` characters by at most one passage."""
    block, n_chars = [], 0
    for item_id, text in benchmark_df.select(
        col("item_id").cast("long"), text_bytes()
    ).toLocalIterator():
        for passage in normalizer.passages(bytes(text), rule):
            block.append((item_id, passage))
            n_chars += len(passage)
            if n_chars >= rule.block_chars:
                yield block
                block, n_chars = [], 0
    if block:
        yield block


class _BlockIndex:
    """Matches passages within their maximum edit distance, or as exact whole words if shorter than ``min_chars``."""

    def __init__(self, passages: Sequence[np.ndarray], rule: LeakRule):
        is_short = np.array([len(passage) < rule.min_chars for passage in passages])
        self._long = (~is_short).nonzero()[0]
        self._short = is_short.nonzero()[0]
        long_passages = [passages[i] for i in self._long]
        padded_passages = [
            np.pad(passages[i], 1, constant_values=_SPACE) for i in self._short
        ]
        excerpt_args = rule.excerpt_chars, rule.excerpt_stride
        self._edited = (
            PassageIndex(long_passages, rule.edit_percent, rule.q, *excerpt_args)
            if long_passages
            else None
        )
        self._exact = (
            PassageIndex(padded_passages, 0, rule.q) if padded_passages else None
        )
        # Exact search treats a gap as spaces. Passages never contain consecutive spaces, so no match can span a gap.
        self.gap = max(2, self._edited.gap if self._edited else 0)

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return fuzzy and exact matches in the format of ``PassageIndex.search``."""
        matches = []
        if self._edited:
            passage_id, *other_fields = self._edited.search(text)
            matches.append(np.stack((self._long[passage_id], *other_fields)))
        if self._exact:
            passage_id, edits, start, end, excerpt = self._exact.search(
                np.where(text == 0, _SPACE, text)
            )
            matches.append(
                np.stack((self._short[passage_id], edits, start + 1, end - 1, excerpt))
            )
        return np.concatenate(matches, axis=1)


def _find_block_leaks(
    block: list[tuple[int, np.ndarray]], normalizer: _TextNormalizer, rule: LeakRule
) -> Column:
    item_ids = pa.array([item_id for item_id, _ in block], pa.int64())
    index = _BlockIndex([passage for _, passage in block], rule)

    def search(texts: list[bytes]) -> pa.Array:
        normalized, source_offsets, text_starts = normalizer.join(texts, index.gap)
        passage_id, edits, start, end, excerpt = index.search(normalized)
        start, end = (
            source_offsets.take(start, mode="clip"),
            source_offsets.take(end - 1, mode="clip") + 1,
        )
        text_id = np.searchsorted(text_starts, end, "left") - 1
        sort_order = np.lexsort((start, end, edits, excerpt, passage_id, text_id))
        best = sort_order[
            find_runs(text_id[sort_order], passage_id[sort_order], excerpt[sort_order])[
                0
            ]
        ]
        # A whole-passage match sorts before its excerpt matches and supersedes them.
        is_whole, (run_starts, run_sizes) = excerpt[best] == WHOLE_PASSAGE, find_runs(
            text_id[best], passage_id[best]
        )
        best = best[is_whole | ~np.repeat(is_whole[run_starts], run_sizes)]
        text_start = text_starts[text_id[best]]
        text_length = np.diff(text_starts)[text_id[best]] - index.gap
        span = [
            np.clip(bound[best] - text_start, 0, text_length) for bound in (start, end)
        ]
        fields = [item_ids.take(passage_id[best]), edits[best], *span]
        leaks = pa.StructArray.from_arrays(fields, ["item_id", "edits", "start", "end"])
        return to_list_array(leaks, np.bincount(text_id[best], minlength=len(texts)))

    return make_text_udf(search, _LEAKS_SCHEMA, batch_bytes=1 << 20)("text")


def find_leaks(
    docs: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id``, ``edits`` and span of the closest match for each passage found.

    If a text contains only part of a passage, each matching excerpt is reported in the same format.
    ``benchmark_df`` has ``item_id`` and ``text``. Spans are end-exclusive code point offsets into the original text.
    Texts and items with no letters or digits never match. Items without an ID are reported with a null ID, and
    duplicate items are reported once. Rows are searched independently. Each benchmark block requires one corpus scan.
    """
    normalizer = _TextNormalizer()
    leaks = array().cast(_LEAKS_SCHEMA)
    previous_dfs = []
    for block_index, block in enumerate(
        _iter_passage_blocks(benchmark_df, normalizer, rule)
    ):
        if block_index:
            previous_dfs.append(
                save(
                    select_keyed_texts(docs)
                    .select(*ROW_KEY, leaks.alias("leaks"))
                    .filter("size(leaks) > 0")
                ).rows
            )
        leaks = _find_block_leaks(block, normalizer, rule)
    docs = docs.withColumn("leaks", leaks)
    if previous_dfs:
        merged_df = (
            union_by_name(previous_dfs)
            .distinct()
            .groupBy(*ROW_KEY)
            .agg(flatten(collect_list("leaks")).alias("leaks"))
        )
        docs = join_findings(
            docs,
            merged_df,
            lambda finding: {
                "leaks": concat("leaks", coalesce(finding.leaks, array()))
            },
        )
    return docs.withColumn("leaks", sort_array(array_distinct("leaks")))
