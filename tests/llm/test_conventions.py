"""Contract tests for all operators: empty input is supported, and extra columns pass through regardless of name."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from pegflow.llm.class_lm import score_texts
from pegflow.llm.decontamination import find_leaks
from pegflow.llm.license_scan import find_licenses
from pegflow.llm.line_dedup import remove_shared_lines
from pegflow.llm.near_dedup import mark_near_duplicates
from pegflow.llm.quality_rules import apply_quality_rules, measure
from pegflow.llm.secret_scan import find_secrets
from pegflow.llm.substring_dedup import remove_repeats
from pegflow.llm.tokenizer import encode_pieces
from tests.llm.corpora import make_docs_df, edge_case_rows

# Operators keyed by one of their result columns.
OPERATORS = {
    "leaks": lambda docs: find_leaks(
        docs, docs.select(col("doc_id").alias("item_id"), "text")
    ),
    "licenses": find_licenses,
    "component_id": mark_near_duplicates,
    "piece_ids": encode_pieces,
    "score": score_texts,
    "secrets": find_secrets,
    "removed_spans": remove_repeats,
    "kept_text": remove_shared_lines,
    "kept": lambda docs: apply_quality_rules(
        docs, docs.select("doc_id", lit(1).alias("quality")), "stratum"
    ),
}
INTERNAL_COLUMN_NAMES = [
    "row_id",
    "row_hash",
    "stratum",
    "count",
    "node",
    "start",
    "word",
    "lines",
    "copy",
    "a.b",
    "C d",
]


def with_extra_columns(docs, names):
    return docs.select("*", *(lit("mine").alias(name) for name in names))


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(spark, result):
    output_df = OPERATORS[result](
        with_extra_columns(make_docs_df(spark, []), ["stratum"])
    )
    assert result in output_df.columns
    assert output_df.collect() == []


@pytest.mark.parametrize("result", OPERATORS)
def test_overwrites_result_column_and_preserves_other_columns(spark, result):
    rows = edge_case_rows()[8:]
    output_df = OPERATORS[result](
        with_extra_columns(make_docs_df(spark, rows), [*INTERNAL_COLUMN_NAMES, result])
    )
    assert len(set(output_df.columns)) == len(output_df.columns)
    records = output_df.collect()
    assert Counter((row.doc_id, row.text) for row in records) == Counter(rows)
    assert {row[name] for row in records for name in INTERNAL_COLUMN_NAMES} == {"mine"}
    assert all(row[result] != "mine" for row in records)


@pytest.mark.parametrize("operator", [find_licenses, measure])
def test_native_operators_avoid_python_udfs_and_shuffles(
    spark, small_source, operator, capsys
):
    operator(spark.read.parquet(f"{small_source}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
