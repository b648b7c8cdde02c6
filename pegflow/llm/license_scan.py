"""Sentence-based license detection (German, Manabe and Inoue, 2010), using only built-in Spark functions.

Each text is converted to a sequence of known license sentence IDs, with a placeholder for every other sentence. Rules
are then matched against that sequence in order. The scan is a single per-row expression, so it needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    regexp_instr,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from pegflow.llm.corpus import bind_once, text_or_empty, with_derived_columns
from pegflow.llm.license_rules import (
    CATEGORIES,
    PREAMBLE,
    RULES,
    SENTENCES,
    SentencePattern,
    LicenseRule,
)

_UNKNOWN_SENTENCE = "_"

# Lowercasing only Latin-1 avoids Spark's Unicode case tables, which are slow to initialize on each executor.
_LATIN_CAPITALS = "".join(filter(str.isupper, map(chr, range(0x100))))

# Matches terminal punctuation before whitespace (except in abbreviations and clause numbers), or a line with no words.
# A single newline is not a sentence boundary, because license texts are usually hard-wrapped.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b(?i:v|ver|inc|ltd)\.)(?<![\n*#/] {0,4}[0-9]\.)[^\p{L}\p{N}\s]{0,4}\s|\n[ \t\r*#/]{0,80}\n"


def normalize(sentence: Column) -> Column:
    """Lowercase Latin-1 letters, standardize "licence", and separate and pad the words with single spaces."""
    lowercased = translate(sentence, _LATIN_CAPITALS, _LATIN_CAPITALS.lower())
    padded = regexp_replace(
        concat(lit(" "), lowercased, lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    return replace(padded, lit("licence"), lit("license"))


def _has_cue(text: Column, known: Sequence[SentencePattern]) -> Column:
    return text.rlike(
        "(?i)" + "|".join(sorted({re.escape(sentence.cue) for sentence in known}))
    )


def _identify_sentences(text: Column, known: Sequence[SentencePattern]) -> Column:
    """Return sentence IDs in text order, with placeholders for unknown sentences. A run-on may yield several IDs."""

    def match_patterns(sentence: Column) -> Column:
        def locate_pattern(pattern: SentencePattern) -> Column:
            position = regexp_instr(sentence, lit(f" (?:{pattern.pattern}) "))
            return struct(
                when(sentence.contains(pattern.cue), position).alias("at"),
                lit(pattern.name).alias("id"),
            )

        names = sort_array(
            F.filter(array(*map(locate_pattern, known)), lambda match: match.at > 0)
        ).id
        return bind_once(names, lambda ids: when(size(ids) > 0, ids))

    def identify_sentence(sentence: Column) -> Column:
        matched_ids = when(
            _has_cue(sentence, known), bind_once(normalize(sentence), match_patterns)
        )
        return coalesce(matched_ids, array(lit(_UNKNOWN_SENTENCE)))

    return flatten(transform(split(text, _SENTENCE_END_PATTERN), identify_sentence))


def _rule_pattern(rule: LicenseRule) -> str:
    gap = f"(?: {_UNKNOWN_SENTENCE}){{0,{rule.max_gap}}} "
    return f"(?: {PREAMBLE})? {gap.join(rule.sentences)}(?= )"


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the indices of the matching rules. Each match replaces the sentences it consumes with a placeholder."""
    patterns = array(*(lit(_rule_pattern(rule)) for rule in rules))

    def apply_rule(acc: Column, rule_index: Column) -> Column:
        remaining = regexp_replace(
            acc.rest, patterns[rule_index], lit(f" {_UNKNOWN_SENTENCE}")
        )
        updated = struct(
            remaining.alias("rest"),
            array_append(acc.matched, rule_index).alias("matched"),
        )
        return when(regexp_like(acc.rest, patterns[rule_index]), updated).otherwise(acc)

    sequence = concat(lit(" "), array_join(sentence_ids, " "), lit(" "))
    initial = struct(
        sequence.alias("rest"), array().cast("array<int>").alias("matched")
    )
    return aggregate(
        F.sequence(lit(0), lit(len(rules) - 1)), initial, apply_rule
    ).matched


def find_licenses(
    docs: DataFrame,
    known: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Add each text's sorted ``licenses``, their most restrictive ``license_category``, and ``license_sentences``.

    ``license_sentences`` lists the recognized sentences in order. The category is "unknown" if they match no rule, and
    "none" if no sentence is recognized, as in a null or empty text. Each row is scanned independently.
    """
    license_names = array(*(lit(rule.license) for rule in rules))
    category_ranks = array(*(lit(CATEGORIES.index(rule.category)) for rule in rules))

    def build_scan_result(sentence_ids: Column) -> Column:
        sentences = array_remove(sentence_ids, _UNKNOWN_SENTENCE)
        matched_rules = when(
            size(sentences) > 0, _match_rules(sentence_ids, rules)
        ).otherwise(array())
        return struct(sentences.alias("sentences"), matched_rules.alias("matched"))

    def build_columns(result: Column) -> dict[str, Column]:
        highest_rank = array_max(transform(result.matched, lambda i: category_ranks[i]))
        strictest = get(array(*map(lit, CATEGORIES)), highest_rank)
        return {
            "licenses": sort_array(
                array_distinct(transform(result.matched, lambda i: license_names[i]))
            ),
            "license_category": coalesce(
                strictest, when(size(result.sentences) > 0, "unknown").otherwise("none")
            ),
            "license_sentences": result.sentences,
        }

    def scan_text(text: Column) -> Column:
        return when(_has_cue(text, known), _identify_sentences(text, known)).otherwise(
            array()
        )

    return with_derived_columns(
        docs,
        bind_once(bind_once(text_or_empty(), scan_text), build_scan_result),
        build_columns,
    )
