"""Scan texts for credentials, using a trigram index as a prefilter to skip most regex evaluations.

The index is partitioned by document: each task indexes the texts it reads, so postings are never shuffled and
frequent trigrams cause no skew. A rule's pattern runs only on the texts that satisfy the trigram query derived
from it. A rule with no required trigrams, such as a run of hex digits, runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from pegflow.llm.corpus import make_text_udf
from pegflow.llm.trigrams import TrigramIndex, build_trigram_query, trigrams_in


@dataclass(frozen=True)
class SecretRule:
    """Detects secrets as the leftmost non-overlapping matches whose ``group`` has at least ``min_length`` characters.

    The pattern is compiled with ``re.ASCII``. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield match.span()


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]+-----)?",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:@/]{1,128}:[^\s:@/]{3,256}@"),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{60,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
)

_SECRETS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Add ``secrets``: each finding's kind, start and exclusive end in code points, sorted by start, then rule order.

    Findings from different rules may overlap. Null or empty texts have none. Each row is scanned independently.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    query_trigrams = set().union(*map(trigrams_in, queries))

    def scan(texts: list[bytes]) -> pa.Array:
        index = TrigramIndex(texts, query_trigrams)
        findings = [[] for _ in texts]
        for rule, query in zip(rules, queries, strict=True):
            for candidate in index.search(query).tolist():
                text = texts[candidate].decode(errors="replace")
                findings[candidate] += [(rule.kind, *span) for span in rule.spans(text)]
        return pa.array(
            [sorted(secrets, key=lambda secret: secret[1]) for secrets in findings],
            _SECRETS_TYPE,
        )

    scan_udf = make_text_udf(
        scan, "array<struct<kind:string,start:int,end:int>>", batch_bytes=1 << 20
    )
    return docs.withColumn("secrets", scan_udf("text"))
