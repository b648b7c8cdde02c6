"""Queries that run each corpus operator on a full source with production settings and summarise it per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from pegflow.llm.bottom_k import SimilarityConfig
from pegflow.llm.class_lm import score_texts
from pegflow.llm.corpus import text_bytes
from pegflow.llm.decontamination import find_leaks
from pegflow.llm.license_scan import find_licenses
from pegflow.llm.line_dedup import remove_shared_lines
from pegflow.llm.near_dedup import mark_near_duplicates
from pegflow.llm.quality_rules import apply_quality_rules
from pegflow.llm.secret_scan import BASE_RULES, find_secrets
from pegflow.llm.substring_dedup import remove_repeats
from pegflow.llm.tokenizer import encode_pieces


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain benchmark items within 10% edit distance, with the item ids and match locations."""
    return find_leaks(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_distinct("leaks.item_id").alias("item_ids"),
        "leaks",
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive category, and the matching sentences."""
    licenses = find_licenses(read_table(spark, source, "documents"))
    return licenses.select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking documents that share at least 80% of word bigrams."""
    marked = mark_near_duplicates(
        read_table(spark, source, "documents"), SimilarityConfig(shingle_words=2)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def document_pieces(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(read_table(spark, source, "documents"), model_path)
    return encoded.select(
        "doc_id", _size("piece_ids").alias("n_pieces"), "piece_ids", "round_trip"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a class bigram model, with 10% of ids held out of training.

    Documents with a null id are also held out.
    """
    held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0, lit(True)
    )
    scored = score_texts(read_table(spark, source, "documents"), trains=~held_out)
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scored.select("doc_id", held_out.alias("held_out"), *metric_cols)


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, plus counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(secrets, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes covered by duplicated 200-byte passages, and hash the remaining bytes."""
    zero = lit(0).cast("long")
    return remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        octet_length(text_bytes()).cast("long").alias("n_bytes"),
        aggregate(
            "removed_spans", zero, lambda total, span: total + span.end - span.start
        ).alias("n_removed"),
        _size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shared_lines(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's lines dropped for occurring in three or more documents, and hash the remaining text."""
    return remove_shared_lines(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_lines",
        _size("dropped_lines").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using cutoffs calibrated per language on the labels."""
    evaluated = apply_quality_rules(
        read_table(spark, source, "documents"), read_table(spark, source, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "strictness", "failed_rules"
    )
