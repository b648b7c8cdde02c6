"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pegflow.llm.queries import document_secrets
from pegflow.llm.secret_scan import BASE_RULES, find_secrets
from pegflow.llm.trigrams import (
    MATCH_ALL,
    TrigramIndex,
    all_of,
    any_of,
    build_trigram_query,
    trigrams_in,
)
from tests.llm.corpora import (
    make_docs_df,
    edge_case_rows,
    read_stored_rows,
    write_corpus,
)

SAMPLE_SECRETS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nQUJD\n-----END TEST PRIVATE KEY-----",
    "jwt": ".".join(("eyJ" + "a" * 10, "eyJ" + "b" * 10, "z" * 20)),
    "bearer": "Authorization: Bearer " + "x" * 24,
    "url_password": "://user:made-up@",
    "github": "ghp_" + "X" * 36,
    "gitlab": "glpat-" + "X" * 20,
    "slack": "xoxb-" + "X" * 12,
    "stripe": "sk_live_" + "X" * 24,
    "google": "AIza" + "X" * 35,
}
EDGE_CASES = [
    '😀é PassWord\' :  "abcdefgh" api_key=1234567 APIKEY:12345678',
    "token=token=abc secret=secret:abcdefghi toKen = \tabcdefghij paſſword=abcdefghij",
    f"AKIA{'A' * 11} xAKIA{'B' * 12}c akia{'C' * 12}",
    f"{'a' * 31} g{'0' * 32}g {'F' * 40} secret={'b' * 33}",
]


def reference_spans(text: str) -> list[str]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_queries_contain_only_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == all_of([b"aki", b"kia"])
    assert build_trigram_query("ab(c|de)") == any_of([b"abc", all_of([b"abd", b"bde"])])
    assert build_trigram_query("(abc)+.*(xyz)?") == b"abc"
    assert (
        build_trigram_query("[0-9a-f]{32,}")
        == build_trigram_query("abc|de")
        == MATCH_ALL
    )


def test_index_returns_only_candidate_texts():
    query = build_trigram_query("ab(c|de)")
    index = TrigramIndex(
        [b"xABCx", b"abd", b"", b"bde abd", b"ab", b"c"], trigrams_in(query)
    )
    assert index.search(query).tolist() == [0, 3]
    assert index.search(MATCH_ALL).tolist() == list(range(6))


@pytest.mark.parametrize(
    "pattern",
    [
        BASE_RULES[0].pattern,
        r"a(bc)?d[ef]{2}(gh|i+j)klm",
        r"(?i)x[^y]zé(ab|)cd+",
        r"(?:ab.){0,2}cd\d|q[r-t]uv",
    ],
)
@settings(deadline=None, max_examples=30)
@given(st.data())
def test_matching_text_is_always_a_candidate(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    query = build_trigram_query(pattern)
    assert TrigramIndex([text.encode()], trigrams_in(query)).search(query).tolist() == [
        0
    ]


def test_detects_full_span_of_each_known_secret_format(spark):
    docs = make_docs_df(
        spark,
        [
            (doc_id, f"é {secret} end")
            for doc_id, secret in enumerate(SAMPLE_SECRETS.values())
        ],
    )
    actual = [
        [tuple(secret) for secret in row.secrets]
        for row in find_secrets(docs).orderBy("doc_id").collect()
    ]
    assert actual == [
        [(kind, 2, 2 + len(secret))] for kind, secret in SAMPLE_SECRETS.items()
    ]


def test_query_matches_full_scan(spark, source, tmp_path):
    rows = [
        *read_stored_rows(source),
        *edge_case_rows(),
        *enumerate([*EDGE_CASES, *SAMPLE_SECRETS.values()], 5_000),
    ]
    expected = Counter()
    for doc_id, text in rows:
        spans = reference_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected[
            doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()
        ] += 1
    result = document_secrets(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(row[:5] for row in result) == expected
    assert {row.doc_id: row.spans for row in result}[5_003] == ",".join(
        reference_spans(EDGE_CASES[3])
    )
