"""Shared helpers for reading corpus rows, materializing intermediate results and joining operator output back."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)

from pegflow.llm.arrays import slice_by_text_bytes
from pegflow.sources.scratch import MaterializedFrame

# IDs may be null or duplicated, so rows are keyed by ID and text. Rows that match on both get the same results.
ROW_KEY = ("row_id", "row_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    return text_or_empty(text).cast("binary")


def row_key_columns() -> list[Column]:
    """Return the column expressions for ``ROW_KEY``, which are never null."""
    doc_id = col("doc_id").cast("long")
    return [coalesce(doc_id, lit(0)), xxhash64(doc_id.isNull(), text_or_empty())]


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the row key, ``text`` as UTF-8 bytes, and any extra columns."""
    key_columns = [
        column.alias(name)
        for column, name in zip(row_key_columns(), ROW_KEY, strict=True)
    ]
    return docs.select(*key_columns, text_bytes().alias("text"), *extra_columns)


def deduplicate_by_row_key(joined_df: DataFrame) -> DataFrame:
    """Drop duplicate rows after a join on the row key, reusing the join's partitioning and sort order."""
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(lit(0)))
    return joined_df.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def with_derived_columns(
    docs: DataFrame, value: Column, build_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add columns derived from ``value``, computed once per row under a temporary name that avoids collisions."""
    temp_name = f"_{uuid4().hex}"
    return (
        docs.withColumn(temp_name, value)
        .withColumns(build_columns(col(temp_name)))
        .drop(temp_name)
    )


def join_findings(
    docs: DataFrame,
    findings_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``findings_df``, which must be unique by row key, and add the columns derived from it.

    ``build_columns`` receives the finding as a struct, which is null for unmatched rows.
    """
    struct_name, *temp_keys = (f"_{uuid4().hex}" for _ in range(3))
    packed_df = findings_df.select(struct(*findings_df.columns).alias(struct_name))
    # Precompute the join keys so that the text is shuffled only if it is used downstream.
    keyed_df = docs.withColumns(dict(zip(temp_keys, row_key_columns(), strict=True)))
    join_condition = [
        col(key) == col(struct_name)[field]
        for key, field in zip(temp_keys, ROW_KEY, strict=True)
    ]
    return (
        keyed_df.join(packed_df, join_condition, "left")
        .withColumns(build_columns(col(struct_name)))
        .drop(struct_name, *temp_keys)
    )


def make_text_udf(
    compute: Callable[[list[bytes]], pa.Array], return_type: str, batch_bytes: int
) -> Callable[..., Column]:
    """Wrap ``compute`` in an Arrow UDF. It receives about ``batch_bytes`` of texts and returns one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slice_by_text_bytes(texts, batch_bytes):
                yield compute(texts[part].to_pylist())

    # Prevent the optimizer from inlining the UDF into a filter on its result, which would evaluate it twice.
    udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda text="text": udf(text_bytes(text))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def save(df: DataFrame, **aggregates: Column) -> MaterializedFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files, bounding disk usage by the largest step."""
    conf = df.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return MaterializedFrame(df, **aggregates)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous)
