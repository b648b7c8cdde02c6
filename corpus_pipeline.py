"""Corpus preprocessing pipeline: quality filtering, line and near deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one. All but the last preserve their input columns, regardless of column
names. An empty input produces an empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from pegflow.llm.corpus import save
from pegflow.llm.decontamination import find_leaks
from pegflow.llm.line_dedup import remove_shared_lines
from pegflow.llm.near_dedup import mark_near_duplicates
from pegflow.llm.quality_rules import apply_quality_rules
from pegflow.llm.queries import read_table
from pegflow.llm.tokenizer import encode_pieces


def _wrap_original_row(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs plus the full row as an ``original`` struct, safe from column name collisions."""
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("original"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    evaluated_df = apply_quality_rules(
        _wrap_original_row(docs, "lang"), read_table(spark, sf_dir, "labels")
    )
    return evaluated_df.filter("kept").select("original.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines that are retained in another document, and update ``n_chars``.

    Documents that lose lines and have no words left are dropped. Unmodified documents are kept, even with null text.
    """
    has_dropped_lines = size("dropped_lines") > 0
    updated_row = col("original").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    deduped_df = remove_shared_lines(_wrap_original_row(docs)).filter(
        ~has_dropped_lines | col("kept_text").rlike(r"\S")
    )
    return deduped_df.select(
        when(has_dropped_lines, updated_row).otherwise(col("original")).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (80% similarity on five-word shingles).

    Texts without words are not clustered, so only repeated copies of the same row are dropped.
    """
    retained_df = mark_near_duplicates(_wrap_original_row(docs)).filter("kept")
    return retained_df.dropDuplicates(["doc_id", "group_key"]).select("original.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    leaks_df = find_leaks(
        _wrap_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return leaks_df.filter(size("leaks") == 0).select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``piece_ids`` (none for null text), token count and round-trip decoding flag."""
    return (
        encode_pieces(docs)
        .withColumn("n_pieces", size("piece_ids").cast("long"))
        .drop("text")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = save(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs
