from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col

from pegflow.llm.quality_rules import apply_quality_rules
from pegflow.llm.queries import document_quality, read_table
from pegflow.llm.risk_control import (
    RiskLimit,
    binomial_cdf,
    certify_levels,
    choose_levels,
)
from tests.llm.corpora import (
    edge_case_rows,
    random_text,
    read_stored_rows,
    write_corpus,
)

COUNTS_SCHEMA = "stratum string, rejected_from int, good long, bad long"


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    fails_base_rules = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        fails_base_rules,
    )


def test_metrics_match_brute_force_and_only_base_rules_apply_without_labels(
    spark, small_source, tmp_path
):
    def make_numbered_words(count: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    duplicate_lines = f"{make_numbered_words(15)}\n{make_numbered_words(15)}\n"
    texts = [
        make_numbered_words(19),
        make_numbered_words(20),
        duplicate_lines + make_numbered_words(70, "x"),
        duplicate_lines + make_numbered_words(69, "x"),
        "a " * 8,
        "a " * 9,
    ]
    texts += ["x\n \n \nx\nx\r\nx", "<#> 😀$ a|b&c*%"]
    rows = [
        *read_stored_rows(small_source),
        *edge_case_rows(),
        *enumerate(texts, 5_000),
    ]
    expected = Counter(
        (doc_id, *(metrics := reference_metrics(text or "")), not metrics[-1])
        for doc_id, text in rows
    )
    assert (
        Counter(
            row[:8]
            for row in document_quality(spark, write_corpus(tmp_path, rows)).collect()
        )
        == expected
    )


def test_binomial_tail_is_exact(spark):
    cases = [(0, 0), (0, 59), (3, 100), (100, 100), (950, 20_000)]
    tails = (
        spark.createDataFrame(cases, "k long, n long")
        .select(binomial_cdf(col("k"), col("n"), 0.05))
        .collect()
    )
    for (k, n), (tail,) in zip(cases, tails, strict=True):
        exact = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert tail == pytest.approx(float(exact), rel=1e-9)


def test_certification_requires_more_labels_with_more_strata(spark):
    def select_levels(**good_counts: int) -> dict:
        counts = [
            row
            for name, count in good_counts.items()
            for row in ((name, None, count, 0), (name, 2, 0, 9))
        ]
        return choose_levels(
            certify_levels(
                spark.createDataFrame(counts, COUNTS_SCHEMA), 3, RiskLimit(min_good=50)
            )
        )

    # With no false rejections, 0.95 ** n falls below 0.05 at n = 59, below 0.05 / 2 at 72 and below 0.05 / 3 at 80.
    # The fallback counts as a stratum.
    assert select_levels(a=58) == {"a": 0, None: 0}
    assert select_levels(a=29, b=29) == {None: 0}
    assert select_levels(a=30, b=29) == {None: 2}
    assert select_levels(a=71, b=72) == {"a": 0, "b": 0, None: 2}
    assert select_levels(a=79, b=80) == {"a": 0, "b": 2, None: 2}


def test_rules_apply_to_null_and_unlabelled_strata_when_no_labelled_strata_are_pooled(
    spark,
):
    rng = random.Random(3)
    doc_specs = (
        [("en", " ", 1)] * 150
        + [("en", " | ", 0)] * 10
        + [(None, " | ", None), ("xx", " | ", None)]
    )
    rows = [
        (doc_id, random_text(rng, 40).replace(" ", sep), lang, quality)
        for doc_id, (lang, sep, quality) in enumerate(doc_specs)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int"
    )
    result = apply_quality_rules(docs, docs.select("doc_id", "quality")).filter(
        "quality IS NULL"
    )
    assert {row.lang: row.failed_rules for row in result.collect()} == {
        None: ["symbols"],
        "xx": ["symbols"],
    }


def test_fallback_excludes_levels_ruled_out_by_small_strata_labels(spark):
    counts = [("a", None, 5_000, 0), ("a", 1, 0, 50), ("a", 2, 0, 50), ("b", 2, 20, 0)]
    assert choose_levels(
        certify_levels(spark.createDataFrame(counts, COUNTS_SCHEMA), 3)
    ) == {"a": 2, None: 1}


def test_overly_strict_levels_are_not_certified_by_chance(spark):
    # The true false rejection rates of the two levels are 1% and 6%, and only level 2 rejects the bad documents.
    rng, counts = random.Random(1), []
    for stratum in range(300):
        sampled_levels = Counter(rng.choices([1, 2, None], [1, 5, 94], k=800))
        counts += [
            (str(stratum), level, count, 500 * (level == 2))
            for level, count in sampled_levels.items()
        ]
    levels = Counter(
        choose_levels(
            certify_levels(spark.createDataFrame(counts, COUNTS_SCHEMA), 2)
        ).values()
    )
    assert levels == {1: 301}


def test_thresholds_are_calibrated_per_stratum(spark):
    rng = random.Random(2)
    doc_specs = (
        [("prose", " ", 1)] * 90
        + [("prose", " | ", 0)] * 10
        + [("tables", " | ", 1)] * 90
        + [(None, " | ", 0)]
    )
    rows = [
        (doc_id, random_text(rng, 40).replace(" ", sep), kind, quality)
        for doc_id, (kind, sep, quality) in enumerate(doc_specs)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, kind string, quality int"
    )
    noisy_labels = spark.createDataFrame(
        [(None, 0), (1, None), (2, 0), (10**6, 0)], "doc_id long, quality int"
    )
    result = apply_quality_rules(
        docs,
        docs.select("doc_id", "quality").union(noisy_labels),
        "kind",
        RiskLimit(min_good=80),
    )
    assert Counter(
        (row.kind, row.kept, *row.failed_rules) for row in result.collect()
    ) == {
        ("prose", True): 90,
        ("prose", False, "symbols"): 10,
        ("tables", True): 90,
        (None, True): 1,
    }


def test_accuracy_on_held_out_labels(spark, source):
    labels = read_table(spark, source, "labels")
    result = apply_quality_rules(
        read_table(spark, source, "documents"), labels.filter("doc_id % 2 = 0")
    )
    held_out_df = result.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.9
    assert pass_rates[0] < 0.15
