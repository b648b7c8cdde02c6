from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from importlib.resources import files

import duckdb
import numpy as np

from pegflow.llm.cuckoo import CuckooFilter
from pegflow.llm.line_dedup import LineIndex, LineDedupRule, remove_shared_lines
from pegflow.llm.queries import shared_lines
from tests.comparison import assert_same_rows
from tests.llm.corpora import Row, make_docs_df, edge_case_rows, random_text


def key(line: str) -> str:
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def brute_force(rows: list[Row]) -> Counter:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[key(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if canonical_doc_ids.get(key(line), doc_id) == doc_id
        ]
        results[
            doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)
        ] += 1
    return results


def collect_results(df) -> Counter:
    return Counter(
        (row.doc_id, row.n_lines, len(row.dropped_lines), row.kept_text)
        for row in df.collect()
    )


def test_overfull_filter_has_no_false_negatives_and_deletes_all_entries():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 150)
    cuckoo = CuckooFilter(32)
    for hash_value in hashes.tolist():
        cuckoo.insert(hash_value)
    assert cuckoo.stash
    cuckoo = CuckooFilter(32, cuckoo.table, cuckoo.stash)
    for num_deleted, hash_value in enumerate(hashes.tolist()):
        assert cuckoo.may_hold(hashes[num_deleted:]).all()
        cuckoo.delete(hash_value)
    assert (cuckoo.table, cuckoo.stash) == (CuckooFilter(32).table, [])


def test_filter_has_low_false_positive_rate():
    hashes = np.random.default_rng(2).integers(-(2**63), 2**63, 203_072)
    cuckoo = CuckooFilter(1024)
    for hash_value in hashes[:3072].tolist():
        cuckoo.insert(hash_value)
    assert not cuckoo.stash
    assert cuckoo.may_hold(hashes[3072:]).mean() < 3e-4


def test_thresholds_and_edge_cases_match_brute_force(spark, as_if_large):
    min_length_line = "Twenty code pöints!!"
    short_line = "é" * 19
    two_doc_line = "a line that only two documents have"
    rows = [
        (
            1,
            f"{min_length_line}\n{short_line}\n{two_doc_line}\n{two_doc_line}\n \t{min_length_line.lower()}\r",
        ),
        (2, f"{min_length_line}"),
        (3, f"{min_length_line}\n{min_length_line}\n{short_line}\n{two_doc_line}\n"),
        (3, f"{two_doc_line}"),
        (4, f"{short_line}\n{min_length_line.upper()}\n {min_length_line}"),
        (None, f"own\n{min_length_line}"),
        *edge_case_rows(),
    ]
    assert collect_results(
        remove_shared_lines(make_docs_df(spark, rows))
    ) == brute_force(rows)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(1)
    lines = [random_text(rng, 8) for _ in range(60)]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=4))) for doc_id in range(60)]
    initial_index = LineIndex.empty(spark, LineDedupRule(buckets_per_shard=4)).insert(
        make_docs_df(spark, rows[:20])
    )
    initial_index.insert(make_docs_df(spark, rows[15:])).store(str(tmp_path / "index"))
    full_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert full_index.shards > initial_index.shards
    assert collect_results(
        full_index.deduplicate(make_docs_df(spark, rows))
    ) == brute_force(rows)

    reverted_index = full_index.delete(make_docs_df(spark, [*rows[20:], (999, None)]))
    assert_same_rows(reverted_index.counts, initial_index.counts)
    assert collect_results(
        reverted_index.deduplicate(make_docs_df(spark, rows[:20]))
    ) == brute_force(rows[:20])
    entry_counts = [
        np.count_nonzero(np.frombuffer(row.slots, "<u2")) + len(row.stash)
        for row in reverted_index.filters.collect()
    ]
    assert (
        sum(entry_counts) == reverted_index.repeated_keys == initial_index.repeated_keys
    )
    changed_ids = {result[0] for result in brute_force(rows[:20]) - brute_force(rows)}
    assert changed_ids and changed_ids <= {
        row.doc_id for row in reverted_index.affected.collect()
    }


def test_query_matches_reference_sql(spark, source):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source}/documents.parquet").create_view("documents")
        expected = connection.sql(
            files("pegflow.llm").joinpath("sql/shared_lines.sql").read_text()
        ).to_arrow_table()
    assert_same_rows(shared_lines(spark, source), expected)
