from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, sequence, transform, when

from pegflow.llm import class_lm
from pegflow.llm.class_lm import ClassModelConfig, learn_vocabulary, score_texts
from pegflow.llm.corpus import select_keyed_texts
from pegflow.llm.exchange import (
    BOUNDARY,
    NUM_FIXED_CLASSES,
    RARE,
    count_class_bigrams,
    exchange,
    log_likelihood,
)
from pegflow.llm.queries import language_model_scores
from tests.llm.corpora import (
    make_docs_df,
    edge_case_rows,
    read_stored_rows,
    write_corpus,
)
from tests.settings import session_settings


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def sentences(rng: random.Random, count: int) -> str:
    """Generate synthetic sentences in which a word's first letter is its part of speech."""
    return " ".join(f"{tag}{rng.randrange(12)}" for _ in range(count) for tag in "anv")


def test_exchange_converges_to_local_optimum():
    bigrams = np.random.default_rng(1).poisson(0.7, (30, 30)) ** 2
    classes = exchange(bigrams, 6)
    final_likelihood = log_likelihood(count_class_bigrams(bigrams, classes, 6))
    for word in range(NUM_FIXED_CLASSES, 30):
        for target in range(NUM_FIXED_CLASSES, 6):
            reassigned = np.where(np.arange(30) == word, target, classes)
            assert (
                log_likelihood(count_class_bigrams(bigrams, reassigned, 6))
                <= final_likelihood + 1e-6
            )


@pytest.mark.parametrize(
    "counts",
    [
        [[1, 0, 0, 1], [0, 4, 1, 0], [0, 4, 9, 1], [0, 1, 4, 1]],
        [[0, 0, 0, 12], [0, 0, 12, 12], [0, 3, 3, 12], [0, 12, 12, 3]],
    ],
)
def test_exchange_does_not_oscillate(counts):
    bigrams = np.array(counts)
    bincount = np.bincount
    steps = iter(range(100))

    def bincount_with_call_limit(*args):
        assert next(steps, None) is not None, "the exchange does not settle"
        return bincount(*args)

    with mock.patch.object(np, "bincount", bincount_with_call_limit):
        classes = exchange(bigrams, 4)
    best = max(
        log_likelihood(count_class_bigrams(bigrams, np.array([0, 1, 2, last]), 4))
        for last in (2, 3)
    )
    assert log_likelihood(count_class_bigrams(bigrams, classes, 4)) == pytest.approx(
        best
    )


def test_learns_parts_of_speech_and_scores_match_formula(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(class_lm, "_TOKENS_PER_SHARD", 1_500)
    monkeypatch.setattr(class_lm, "_BATCH_BYTES", 2_000)
    rng = random.Random(1)
    config = ClassModelConfig(classes=5, core_words=27, sent_words=10)
    rows = [(doc_id, sentences(rng, 20)) for doc_id in range(100)]
    rows += [
        (100, "a1 seldom v2"),
        (100, "a1 seldom v2"),
        (101, None),
        (None, "A1 unseen V2"),
    ]
    docs = make_docs_df(spark, rows)
    is_training = col("doc_id") >= 10
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        vocabulary = learn_vocabulary(
            select_keyed_texts(docs.filter(is_training)), config
        ).rows.collect()
    class_by_word = {bytes(row.word): row["class"] for row in vocabulary}
    classes_by_tag = {
        tag: {class_by_word[f"{tag}{i}".encode()] for i in range(12)} for tag in "anv"
    }
    assert sorted(map(sorted, classes_by_tag.values())) == [[2], [3], [4]]

    def to_classes(text: str | None) -> list[int]:
        return [BOUNDARY, *(class_by_word.get(word, RARE) for word in tokenize(text))]

    train_texts = [text for doc_id, text in rows if (doc_id or 0) >= 10]
    counts = Counter(word for text in train_texts for word in tokenize(text))
    assert {bytes(row.word): row["count"] for row in vocabulary} == counts
    class_bigrams = Counter(
        bigram for text in train_texts for bigram in pairwise(to_classes(text))
    )
    tokens_per_class = Counter(class_by_word[word] for word in counts.elements())
    words_per_class = Counter([*class_by_word.values(), RARE])

    def probability(prev_class: int, word: bytes) -> float:
        word_class = class_by_word.get(word, RARE)
        transition = (class_bigrams[prev_class, word_class] + 0.1) / (
            tokens_per_class[prev_class] + 0.1 * len(words_per_class)
        )
        return (
            transition
            * (counts[word] + 0.1)
            / (tokens_per_class[word_class] + 0.1 * words_per_class[word_class])
        )

    for prev_class in words_per_class:
        assert sum(
            probability(prev_class, word) for word in [*counts, b"unseen"]
        ) == pytest.approx(1)
    for row in score_texts(docs, is_training, config).collect():
        assert row.score == pytest.approx(
            sum(
                map(
                    math.log10,
                    map(probability, to_classes(row.text), tokenize(row.text)),
                )
            )
        )
        assert row.doc_id not in range(10) or row.perplexity < 14


def test_query_counts_match_brute_force_and_model_generalizes_to_held_out_text(
    spark, source, tmp_path
):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    rows = [*read_stored_rows(source), *edge_case_rows()]
    counts = Counter(
        word
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for word in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        train_counts = [counts[word] for word in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in train_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(train_counts),
                sum(map(bool, train_counts)),
                total,
                pytest.approx(base_score),
            )
        )
    result = language_model_scores(spark, write_corpus(tmp_path, rows)).collect()
    assert sorted((row[:6] for row in result), key=str) == sorted(expected, key=str)
    assert sum(row.score - row.base_score for row in result if not row.held_out) > 0
    held_out_rows = [row for row in result if row.held_out]
    assert sum(row.score for row in held_out_rows) > 1.01 * sum(
        row.base_score for row in held_out_rows
    )


def test_core_vocabulary_uses_global_counts_regardless_of_partitioning(spark):
    # "thin" is the most frequent word of the corpus, but rare within each text.
    unique_words = transform(
        sequence(lit(1), lit(200)), lambda i: concat_ws("_", "id", i)
    )
    text = concat_ws(" ", lit("thin"), unique_words, when(col("id") == 0, "burst " * 5))
    vocabularies = []
    for num_partitions in (1, 6):
        train_df = spark.range(0, 6, 1, num_partitions).select(
            text.cast("binary").alias("text")
        )
        with mock.patch.object(class_lm, "exchange", wraps=exchange) as exchange_spy:
            vocabularies.append(
                sorted(
                    learn_vocabulary(
                        train_df, ClassModelConfig(classes=4, core_words=1)
                    ).rows.collect()
                )
            )
        assert exchange_spy.call_args.args[0][NUM_FIXED_CLASSES:].sum(
            axis=1
        ).tolist() == [6]
    assert vocabularies[0] == vocabularies[1]


def test_scores_are_zero_without_training_text(spark):
    scored_df = score_texts(
        make_docs_df(spark, [(1, "a b"), (2, None)]), lit(False)
    ).orderBy("doc_id")
    metrics = scored_df.select(
        "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    assert [pytest.approx(tuple(row)) for row in metrics] == [
        (3, 0, 0, 0, 0),
        (1, 0, 0, 0, 0),
    ]
