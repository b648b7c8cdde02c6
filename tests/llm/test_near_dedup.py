from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pegflow.llm.bottom_k import SimilarityConfig, union_sketch_overlaps
from pegflow.llm.near_dedup import mark_near_duplicates
from pegflow.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    Row,
    make_docs_df,
    edge_case_rows,
    random_text,
    perturb_words,
    read_stored_rows,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None, width: int) -> set[str]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def brute_force(rows: list[Row], width: int) -> Counter:
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = list(range(len(rows)))
    for (i, first), (j, second) in combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if overlap and 100 * overlap >= 80 * (len(first) + len(second) - overlap):
            components = [
                components[i] if label == components[j] else label
                for label in components
            ]
    results = Counter()
    for (doc_id, _), label, doc_shingles in zip(
        rows, components, shingle_sets, strict=True
    ):
        ids = [
            other_id
            for (other_id, _), other_label in zip(rows, components, strict=True)
            if other_label == label and other_id is not None
        ]
        results[
            doc_id,
            len(doc_shingles),
            min(ids, default=None),
            doc_id == min(ids, default=None),
        ] += 1
    return results


def run_near_dedup(spark, rows: list[Row], width: int, cell_size: int = 256) -> Counter:
    marked_df = mark_near_duplicates(
        make_docs_df(spark, rows), SimilarityConfig(width), cell_size
    )
    return Counter(map(tuple, marked_df.select(*COLUMNS).collect()))


def test_overlap_is_counted_in_union_sketch():
    rng = np.random.default_rng(1)
    for _ in range(50):
        first, second = (
            np.sort(rng.choice(60, rng.integers(16, 50), replace=False))
            for _ in range(2)
        )
        union_sketch = np.union1d(first, second)[:16]
        overlaps, sizes = union_sketch_overlaps(first[:16], second[None, :16])
        assert (overlaps[0], sizes[0]) == (
            np.isin(union_sketch, np.intersect1d(first, second)).sum(),
            16,
        )


@pytest.mark.parametrize(("width", "cell_size"), [(2, 256), (2, 2), (5, 5)])
def test_matches_brute_force(spark, as_if_large, width, cell_size):
    rng = random.Random(width + cell_size)
    page = random_text(rng, 400)
    chained_text = random_text(rng, 300)
    texts = (
        [perturb_words(rng, page, rng.randint(0, 60 // width)) for _ in range(60)]
        + [page] * 10
        + [page.upper()]
    )
    for _ in range(25):
        chained_text = perturb_words(
            rng, chained_text, rng.randint(20 // width, 36 // width)
        )
        texts.append(chained_text)
    for size in (10, 100, 1000):
        # Prefixes exactly at the 80% similarity threshold, and one shingle below it.
        for prefix, overlap in (("a", size * 8 // 10), ("b", size * 8 // 10 - 1)):
            words = [f"{prefix}{size}w{i}" for i in range(size + width - 1)]
            texts += [" ".join(words), " ".join(words[: overlap + width - 1])]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    assert run_near_dedup(spark, rows, width, cell_size) == brute_force(rows, width)


def test_query_matches_brute_force(spark, source):
    assert Counter(
        map(tuple, near_duplicate_groups(spark, source).collect())
    ) == brute_force(read_stored_rows(source), 2)
