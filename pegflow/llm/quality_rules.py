"""Filter low-quality documents by simple text metrics, with cutoffs calibrated on labelled documents.

Two base rules always apply. The other rules' cutoffs scale together from mild to strict, and each stratum gets a
strictness level certified to have a low false rejection rate. Everything is computed by Spark's built-in functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    create_map,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from pegflow.llm.corpus import (
    ROW_KEY,
    bind_once,
    select_keyed_texts,
    save,
    text_or_empty,
    with_derived_columns,
    join_findings,
)
from pegflow.llm.risk_control import RiskLimit, certify_levels, choose_levels

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
STRICTNESS_LEVELS = 12

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_stutters",
)


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text in which ``count`` / ``per`` exceeds a cutoff between ``mild`` and ``strict``."""

    name: str
    count: str
    per: str
    mild: float
    strict: float

    def cutoff(self, level: Column | int) -> Column | float:
        return self.mild + (self.strict - self.mild) * (level - 1) / (
            STRICTNESS_LEVELS - 1
        )

    def rejects(self, level: Column) -> Column:
        return col(self.count) > self.cutoff(level) * col(self.per)


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.9, 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.7, 0.2),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.8, 0.35),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.8, 0.4),
    QualityRule("stutter", "n_stutters", "n_words", 0.7, 0.2),
    QualityRule("long_words", "word_chars", "n_words", 25.0, 10.0),
)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining the hashes of its halves, which is far cheaper than building its text."""

    def combine_halves(hashes: Column, width: int) -> Column:
        halves = (
            F.slice(hashes, start, size(hashes) - width) for start in (1, 1 + width)
        )
        return zip_with(
            *halves, lambda left, right: left.bitwiseXOR(shiftleft(right, width))
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = bind_once(hashes, partial(combine_halves, width=2**power))
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any window of ``REPEAT_WINDOW`` words that occurs more than once."""

    def count_covered(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.words == get(sorted_windows, i - 1).words) | (
                entry.words == get(sorted_windows, i + 1).words
            )

        def add_coverage(acc: Column, start: Column) -> Column:
            n_added = least(start + REPEAT_WINDOW - acc.end, lit(REPEAT_WINDOW))
            return struct(
                (acc.total + n_added).alias("total"),
                (start + REPEAT_WINDOW).alias("end"),
            )

        initial = struct(lit(0), lit(0)).cast("struct<total:int,end:int>")
        return aggregate(
            sort_array(F.filter(sorted_windows, is_duplicate).start),
            initial,
            add_coverage,
        ).total

    def build_window(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    windows = transform(sequence(lit(1), size(words) - REPEAT_WINDOW + 1), build_window)
    # Fast path for most texts: distinct hashes prove that no window repeats. Otherwise compare the actual words.
    all_unique = bind_once(
        _window_hashes(words),
        lambda hashes: size(array_distinct(hashes)) == size(hashes),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(all_unique, 0)
        .otherwise(bind_once(sort_array(windows), count_covered))
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` for each text; all are 0 for null or blank text.

    Only non-blank lines are counted, and ``n_dup_lines`` of them duplicate an earlier line. ``n_stutters`` counts the
    words that repeat the previous word. Words are split on ASCII whitespace, and characters are code points.
    """

    def compute_metrics(words: Column, lines: Column, special_chars: Column) -> Column:
        def count_chars(pattern: str) -> Column:
            return length(special_chars) - length(
                regexp_replace(special_chars, f"{pattern}+", "")
            )

        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(r"[^\p{L}\p{M}\s]"),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(values[name].cast("long").alias(name) for name in METRIC_COLUMNS)
        )

    text = text_or_empty()
    parsed_text = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # No counted pattern matches these characters, and stripping them leaves far less text to scan.
        regexp_replace(text, "[a-z ]+", "").alias("unusual"),
    )
    metrics = bind_once(
        parsed_text,
        lambda parts: compute_metrics(parts.words, parts.lines, parts.unusual),
    )
    return with_derived_columns(
        docs, metrics, lambda result: {name: result[name] for name in METRIC_COLUMNS}
    )


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def count_holdout_labels(
    metrics: DataFrame, labels: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count the labelled documents that pass the base rules, in the schema that ``certify_levels`` expects.

    Texts are deduplicated by ``text_hash`` because duplicates are not independent samples. A text is good if any label
    gives it a ``quality`` of 1. Labels with a null id or quality are ignored.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    rejection_levels = [
        get(F.filter(sequence(lit(1), lit(STRICTNESS_LEVELS)), rule.rejects), 0)
        for rule in rules
    ]
    passing = metrics.filter(~_fails_base_rules()).withColumn(
        "rejected_from", array_min(array(*rejection_levels))
    )
    labelled = passing.select("doc_id", "stratum", "text_hash", "rejected_from").join(
        doc_labels, "doc_id"
    )
    deduped = labelled.groupBy("stratum", "rejected_from", "text_hash").agg(
        (F.max("quality") == 1).alias("is_good")
    )
    by_level = deduped.groupBy("stratum", "rejected_from")
    return by_level.agg(
        count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad")
    )


def evaluate_rules(
    metrics: DataFrame,
    levels: Mapping[str | None, int],
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add ``base_failed``, the ``strictness`` of the row's ``stratum``, its ``failed_rules`` and ``kept``.

    A stratum missing from ``levels`` uses the fallback level, keyed by None. At level 0 only the base rules apply.
    """
    map_args = [
        lit(item)
        for stratum, level in levels.items()
        if stratum is not None
        for item in (stratum, level)
    ]
    level = try_element_at(
        create_map(*map_args).cast("map<string,int>"), col("stratum")
    )
    strictness = col("strictness")
    failed = array_compact(
        array(
            *(
                when((strictness > 0) & rule.rejects(strictness), rule.name)
                for rule in rules
            )
        )
    )
    return (
        metrics.withColumn("base_failed", _fails_base_rules())
        .withColumn("strictness", coalesce(level, lit(levels.get(None, 0))))
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Compute metrics, calibrate on the labelled documents, and add the ``measure`` and ``evaluate_rules`` columns.

    Null and empty texts fail the base rules. Rows with a null id are evaluated but never labelled, and a null stratum
    uses the fallback level. If no level is certified, for example with no ``labels``, only the base rules apply.
    """
    metadata_cols = (
        col("doc_id"),
        col(stratum).cast("string").alias("stratum"),
        xxhash64("text").alias("text_hash"),
    )
    texts = select_keyed_texts(docs, *metadata_cols).withColumn(
        "text", col("text").cast("string")
    )
    metrics = save(measure(texts).drop("text").distinct()).rows
    label_counts = save(count_holdout_labels(metrics, labels, rules))
    levels = choose_levels(certify_levels(label_counts.rows, STRICTNESS_LEVELS, limit))
    label_counts.discard()

    # Rows with the same id and text may differ in stratum, so each selects its stratum's result after the join.
    output_cols = (*METRIC_COLUMNS, "base_failed", "strictness", "failed_rules", "kept")
    by_row = evaluate_rules(metrics, levels, rules).groupBy(*ROW_KEY)
    results = by_row.agg(
        collect_list(struct("stratum", *output_cols)).alias("verdicts")
    )

    def extract_columns(findings: Column) -> dict[str, Column]:
        result = F.filter(
            findings.verdicts,
            lambda x: x.stratum.eqNullSafe(col(stratum).cast("string")),
        )[0]
        return {name: result[name] for name in output_cols}

    return join_findings(docs, results, extract_columns)
