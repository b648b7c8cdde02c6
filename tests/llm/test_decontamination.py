from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from pegflow.llm.decontamination import LeakRule, find_leaks
from pegflow.llm.qgrams import PassageIndex
from pegflow.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    make_docs_df,
    edge_case_rows,
    random_text,
    read_stored_rows,
)


def normalize_text(text: str | None) -> str:
    return re.sub(r"[\W_]+", " ", (text or "").lower())


def to_code_points(text: str) -> np.ndarray:
    return np.array([ord(character) for character in text], np.uint32)


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the edit distance from the passage to the closest substring, using full dynamic programming."""
    code_points = to_code_points(text)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in to_code_points(passage):
        row = np.concatenate(
            (
                row[:1] + 1,
                np.minimum(row[1:] + 1, row[:-1] + (code_points != character)),
            )
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def expected_leak_distances(passage: str, text: str) -> set[int]:
    """Return the passage's edit distance if within budget, otherwise the distances of the excerpts within budget."""
    if len(passage) < 32:
        return {0} if f" {passage} " in f" {text} " else set()
    if (distance := min_substring_edit_distance(passage, text)) <= len(passage) // 10:
        return {distance}
    starts = (
        [*range(0, len(passage) - 48, 8), len(passage) - 48]
        if len(passage) > 48
        else []
    )
    return {
        distance
        for start in starts
        if (distance := min_substring_edit_distance(passage[start : start + 48], text))
        <= 4
    }


def corrupt_text(
    rng: random.Random, text: str, num_edits: int, operations: str = "ids"
) -> str:
    """Apply random character insertions (i), deletions (d) or substitutions (s) to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        operation = rng.choice(operations)
        text = (
            text[:pos]
            + ("" if operation == "d" else rng.choice("qwx"))
            + text[pos + (operation != "i") :]
        )
    return text


@pytest.mark.parametrize(("percent", "q"), [(10, 8), (25, 3), (0, 11)])
def test_filter_finds_all_alignments_within_edit_budget(percent, q):
    rng = random.Random(percent)
    passages = [random_text(rng, 60)[:length] for length in (32, 40, 79, 150, 256)]
    index = PassageIndex([to_code_points(passage) for passage in passages], percent, q)
    for trial in range(150):
        passage = passages[passage_id := trial % len(passages)]
        budget = len(passage) * percent // 100
        corrupted = corrupt_text(
            rng,
            passage,
            budget + rng.choice((-1, 0, 0, 1, 3)),
            rng.choice(("i", "d", "s", "ids")),
        )
        text = (
            random_text(rng, rng.randint(0, 20))
            + corrupted
            + random_text(rng, rng.randint(0, 3))
        )
        matches = index.search(np.pad(to_code_points(text), index.gap))
        min_distance = min_substring_edit_distance(passage, text)
        assert min(matches[1][matches[0] == passage_id], default=None) == (
            min_distance if min_distance <= budget else None
        )


@pytest.mark.parametrize(("percent", "q"), [(10, 8), (25, 3), (0, 11)])
def test_filter_finds_all_excerpts_within_edit_budget(percent, q):
    rng = random.Random(percent)
    passages = [random_text(rng, 60)[:length] for length in (49, 79, 150, 256)]
    index = PassageIndex(
        [to_code_points(passage) for passage in passages], percent, q, 48, 8
    )
    for trial in range(60):
        passage = passages[passage_id := trial % len(passages)]
        excerpt = passage[rng.randrange(len(passage) - 44) :][: rng.randint(44, 90)]
        text = (
            random_text(rng, rng.randint(0, 9))
            + corrupt_text(rng, excerpt, rng.randint(0, percent))
            + random_text(rng, trial % 3)
        )
        matches = index.search(np.pad(to_code_points(text), index.gap))
        for start in [*range(0, len(passage) - 48, 8), len(passage) - 48]:
            min_distance = min_substring_edit_distance(
                passage[start : start + 48], text
            )
            distances = matches[1][(matches[0] == passage_id) & (matches[4] == start)]
            assert min(distances, default=None) == (
                min_distance if min_distance <= 48 * percent // 100 else None
            )


def test_filter_yields_few_candidate_bands_for_unrelated_text():
    rng = random.Random(1)
    index = PassageIndex(
        [to_code_points(random_text(rng, 30)) for _ in range(50)], 10, 8
    )
    assert len(index.candidate_bands(to_code_points(random_text(rng, 20_000)))[0]) < 10


@pytest.mark.parametrize("block_chars", [250_000, 400])
def test_matches_brute_force(spark, block_chars):
    rng = random.Random(3)
    items = [(item_id, random_text(rng, 25)) for item_id in range(6)]
    items += [
        items[0],
        (None, random_text(rng, 20)),
        (7, None),
        (8, ""),
        (9, "too short"),
    ]
    texts = [
        f"{random_text(rng, 30)} {corrupt_text(rng, text, rng.randint(0, 25))}"
        for _, text in items[:8] * 4
    ]
    texts += [
        items[1][1].upper().replace(" ", ",\n"),
        items[2][1][:70],
        items[2][1][70:],
        "too short",
    ]
    rows = [
        *enumerate([*texts, " ".join(texts)]),
        *edge_case_rows()[:6],
        *edge_case_rows()[7:],
    ]
    passages = {
        (item_id, normalize_text(text).strip()) for item_id, text in items if text
    }
    expected = Counter()
    for doc_id, text in rows:
        leaks = (
            (item_id, distance)
            for item_id, passage in passages
            for distance in expected_leak_distances(passage, normalize_text(text))
        )
        expected[doc_id, frozenset(leaks)] += 1
    benchmark = make_docs_df(spark, items).toDF("item_id", "text")
    result = find_leaks(
        make_docs_df(spark, rows), benchmark, LeakRule(block_chars=block_chars)
    )
    assert (
        Counter(
            (row.doc_id, frozenset(leak[:2] for leak in row.leaks))
            for row in result.collect()
        )
        == expected
    )


def test_spans_use_original_offsets_and_long_items_match_partially(spark):
    rng = random.Random(4)
    short_item = random_text(rng, 20)
    long_item = random_text(rng, 400)
    prefix = "😀 -- " + random_text(rng, 50_000) + " ... "
    quoted = short_item.upper().replace(" ", " -- ")
    docs = make_docs_df(spark, [(1, f"{prefix}{quoted}!"), (2, long_item[900:1300])])
    benchmark = make_docs_df(spark, [(1, short_item), (2, long_item)]).toDF(
        "item_id", "text"
    )
    first, second = find_leaks(docs, benchmark).orderBy("doc_id").collect()
    assert [tuple(leak) for leak in first.leaks] == [
        (1, 0, len(prefix), len(prefix) + len(quoted))
    ]
    assert {leak.item_id for leak in second.leaks} == {2}


def test_detects_every_47_character_substring_of_an_item(spark):
    item = random_text(random.Random(5), 120)
    docs = make_docs_df(
        spark, [(start, item[start : start + 47]) for start in range(len(item) - 46)]
    )
    assert (
        find_leaks(docs, make_docs_df(spark, [(1, item)]).toDF("item_id", "text"))
        .filter("size(leaks) = 0")
        .isEmpty()
    )


@pytest.mark.parametrize("others", [[], [(4, random_text(random.Random(6), 30))]])
def test_short_items_require_exact_whole_word_match(spark, others):
    texts = [
        "Red fox",
        "😀 The RED -- fox!",
        "bred fox",
        "red foxes",
        "red fix",
        "a red",
        "fox",
        "7",
        "17 ?!",
        None,
    ]
    benchmark = make_docs_df(
        spark, [*others, (1, "red fox?"), (2, "7"), (3, "?!")]
    ).toDF("item_id", "text")
    result = find_leaks(
        make_docs_df(spark, enumerate(texts)).coalesce(1), benchmark
    ).collect()
    leaks_by_doc = {
        row.doc_id: [tuple(leak) for leak in row.leaks] for row in result if row.leaks
    }
    assert leaks_by_doc == {0: [(1, 0, 0, 7)], 1: [(1, 0, 6, 16)], 7: [(2, 0, 0, 1)]}


def test_query_flags_only_documents_containing_benchmark_items(spark, source):
    items = [
        (item_id, normalize_text(text).strip())
        for item_id, text in read_stored_rows(source, "benchmark", "item_id")
    ]
    texts = {doc_id: normalize_text(text) for doc_id, text in read_stored_rows(source)}
    expected = {
        doc_id: [item_id for item_id, passage in items if passage in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids for row in benchmark_leaks(spark, source).collect()
    } == expected
