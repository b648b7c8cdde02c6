from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pegflow.llm.queries import repeated_passages
from pegflow.llm.substring_dedup import remove_repeats
from pegflow.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpora import (
    Row,
    make_docs_df,
    edge_case_rows,
    random_text,
    perturb_words,
    read_stored_rows,
)


def brute_force(rows: list[Row], length: int) -> Counter:
    """Compute each document's removed spans and kept bytes by counting every sliding window of `length` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results[
            doc_id,
            spans,
            bytes(
                byte
                for byte, is_removed in zip(text, removal_mask, strict=True)
                if not is_removed
            ),
        ] += 1
    return results


def run_substring_dedup(spark, rows: list[Row], **options: int) -> Counter:
    result = remove_repeats(make_docs_df(spark, rows), **options).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"ab", b"aab", b"\xff", b"b\x01"]),
            st.integers(1, 150),
        ),
        max_size=6,
    )
)
def test_concatenated_buckets_equal_suffix_array(parts):
    text = b"".join(unit * repeats for unit, repeats in parts)
    buckets = list(
        SuffixSorter(text, len(text)).buckets(np.arange(len(text)), bucket_size=32)
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_removes_only_passages_of_at_least_min_length(spark):
    rng = random.Random(1)
    long, short = (
        bytes(rng.choices(range(97, 123), k=size)).decode() for size in (200, 199)
    )
    rows = [
        (1, f"A{long}B"),
        (2, f"CC{long}"),
        (3, f"D{short}E"),
        (4, f"F{short}G"),
        (5, long[:100]),
        (6, long[100:]),
    ]
    result = {
        doc_id: (spans, kept_bytes)
        for doc_id, spans, kept_bytes in run_substring_dedup(spark, rows)
    }
    assert result[1] == (((1, 201),), b"AB")
    assert result[2] == (((2, 202),), b"CC")
    assert [result[doc_id][0] for doc_id in (3, 4, 5, 6)] == [()] * 4


@pytest.mark.parametrize(("length", "shard_size"), [(200, 4096), (200, 2), (17, 3)])
def test_matches_brute_force(spark, as_if_large, length, shard_size):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    page = random_text(rng, 300)
    texts = [
        f"{random_text(rng, rng.randint(0, 50))} {passage} {random_text(rng, rng.randint(0, 50))}"
        for _ in range(30)
    ]
    texts += [perturb_words(rng, page, num_edits) for num_edits in (0, 0, 1, 3, 8, 30)]
    texts += [
        "y" * 200,
        "z" * 201,
        "ab" * 101,
        "q" + "abc" * 400 + "r",
        f"é{page[:230]}é",
        f"©{page[:230]}è",
    ]
    texts += [
        f"{text} - {text}" for text in (random_text(rng, 45), random_text(rng, 20))
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert run_substring_dedup(
        spark, rows, min_length=length, shard_size=shard_size
    ) == brute_force(rows, length)


def test_query_digests_match_brute_force(spark, small_source):
    expected = set()
    for doc_id, spans, kept_bytes in brute_force(read_stored_rows(small_source), 200):
        num_removed = sum(end - start for start, end in spans)
        expected.add(
            (
                doc_id,
                len(kept_bytes) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert set(map(tuple, repeated_passages(spark, small_source).collect())) == expected
