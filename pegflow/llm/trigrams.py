"""Trigram queries that prefilter texts for regex matching, and an inverted index to evaluate them (Cox, 2012)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

from pegflow.llm.arrays import sizes_to_offsets, find_runs

# Alternatives are only expanded up to these limits; beyond them, that part of the pattern adds no constraint.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 32


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())

# The exact set of strings a subpattern can match (None if there are too many), and any additional constraint.
_Analysis = tuple[set[bytes] | None, Query]


def all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, AllOf) else [query])
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def trigrams_in(query: Query) -> set[bytes]:
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.parts))
    )


def _require_trigrams(
    strings: set[bytes] | None, constraint: Query = MATCH_ALL
) -> Query:
    alternatives = (
        all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in strings or {b""}
    )
    return all_of([any_of(alternatives), constraint])


def _characters(members: Iterable[tuple]) -> set[bytes] | None:
    codes: set[int] = set()
    for opcode, value in members:
        if opcode is syntax.LITERAL and value < 128:
            codes.add(value)
        elif opcode is syntax.RANGE and value[1] < 128:
            codes.update(range(value[0], value[1] + 1))
        else:
            return None
    lowercased = {bytes([code]).lower() for code in codes}
    return lowercased if len(lowercased) <= _MAX_CHAR_CLASS_SIZE else None


def _analyse_element(opcode: int, value) -> _Analysis:
    if opcode in (syntax.LITERAL, syntax.IN):
        return (
            _characters(value if opcode is syntax.IN else [(opcode, value)]),
            MATCH_ALL,
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}, MATCH_ALL
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _analyse_sequence(value[3])
    if opcode is syntax.BRANCH:
        branches = [_analyse_sequence(branch) for branch in value[1]]
        if all(strings for strings, _ in branches):
            return set().union(*(strings for strings, _ in branches)), MATCH_ALL
        return None, any_of(_require_trigrams(*branch) for branch in branches)
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        strings, constraint = _analyse_sequence(body)
        if min_repeats:
            return None, _require_trigrams(strings, constraint)
        return (strings | {b""} if strings and max_repeats == 1 else None), MATCH_ALL
    return None, MATCH_ALL


def _analyse_sequence(elements: Iterable[tuple]) -> _Analysis:
    constraints, expanded, is_exact = [], {b""}, True
    for element in elements:
        strings, constraint = _analyse_element(*element)
        constraints.append(constraint)
        if strings and len(expanded) * len(strings) <= _MAX_EXACT_STRINGS:
            expanded = {prefix + suffix for prefix in expanded for suffix in strings}
        else:
            constraints.append(_require_trigrams(expanded))
            expanded, is_exact = strings or {b""}, False
    return (
        (expanded, all_of(constraints))
        if is_exact
        else (None, _require_trigrams(expanded, all_of(constraints)))
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` under ``re.ASCII`` satisfies after ASCII lowercasing."""
    return _require_trigrams(*_analyse_sequence(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """Inverted index from each requested trigram to the sorted indices of the texts that contain it."""

    def __init__(self, texts: Sequence[bytes], trigrams: Iterable[bytes]):
        self._all = np.arange(len(texts))
        joined = b"".join(texts).lower()
        codes = np.ndarray(len(joined), ">u4", joined + bytes(4), strides=(1,)) >> 8
        positions = np.isin(
            codes,
            np.array([int.from_bytes(trigram) for trigram in trigrams], np.uint32),
            kind="table",
        )
        positions = positions.nonzero()[0]
        offsets = sizes_to_offsets([len(text) for text in texts])
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + 3 <= offsets[text_ids + 1]
        entries = np.unique(
            codes[positions[in_bounds]].astype(np.int64) << 32 | text_ids[in_bounds]
        )
        self._postings = {
            int(entries[start] >> 32).to_bytes(3): entries[start : start + size]
            & 0xFFFFFFFF
            for start, size in zip(*find_runs(entries >> 32), strict=True)
        }

    def search(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy the query. ``MATCH_ALL`` matches every text."""
        if isinstance(query, bytes):
            return self._postings.get(query, self._all[:0])
        if isinstance(query, AnyOf):
            return reduce(np.union1d, map(self.search, query.parts))
        candidates = self._all
        for part in query.parts:
            candidates = np.intersect1d(
                candidates, self.search(part), assume_unique=True
            )
            if not len(candidates):
                break
        return candidates
