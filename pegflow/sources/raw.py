"""Readers for the raw ledger tables.

A *source* is either a folder on any Spark-supported file system, containing ``<table>.parquet`` as a file or a
folder of files, or ``catalog:<namespace>`` for tables with the same names in the session's catalog.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, least

from pegflow.sources import files
from pegflow.sources.schemas import RAW_SCHEMAS

CATALOG_PREFIX = "catalog:"


def _catalog_table_name(source: str, table_name: str) -> str | None:
    return (
        f"{source.removeprefix(CATALOG_PREFIX)}.{table_name}"
        if source.startswith(CATALOG_PREFIX)
        else None
    )


def read_source(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a raw table from the catalog, or from Parquet with its declared schema plus any partition columns."""
    if catalog_table := _catalog_table_name(source, table_name):
        return spark.table(catalog_table)
    return spark.read.schema(RAW_SCHEMAS[table_name]).parquet(
        f"{source}/{table_name}.parquet"
    )


def read_source_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a raw table as a stream that picks up newly added files."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if catalog_table := _catalog_table_name(source, table_name):
        return reader.table(catalog_table)
    # Without this, a file copied in with a modification time over a week old would be silently skipped.
    reader = reader.option("maxFileAge", "36500d")
    path = f"{source}/{table_name}.parquet"
    if files.is_file(spark, path):
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        path = f"{source}/{{{table_name}.parquet}}"
    return reader.schema(RAW_SCHEMAS[table_name]).parquet(path)


def require_columns(spark: SparkSession, source: str, table_name: str) -> None:
    """Raise if a raw table or any of its files is missing a declared column, which a scan would fill with nulls."""
    required_columns = RAW_SCHEMAS[table_name].names

    def validate_columns(df: DataFrame, location: str) -> None:
        actual_columns = {column.lower() for column in df.columns}
        if missing_columns := [
            column for column in required_columns if column not in actual_columns
        ]:
            raise ValueError(
                f"{location} lacks the columns {', '.join(missing_columns)}"
            )

    raw_df = read_source(spark, source, table_name)
    if catalog_table := _catalog_table_name(source, table_name):
        validate_columns(raw_df, catalog_table)
        return
    validate_columns(spark.read.parquet(f"{source}/{table_name}.parquet"), table_name)
    # Schema inference reads just one file. Of the rest, only files with an all-null column need checking.
    min_non_null_counts = raw_df.groupBy("_metadata.file_path").agg(
        least(*map(count, required_columns)).alias("fewest")
    )
    for row in min_non_null_counts.filter("fewest = 0").toLocalIterator():
        validate_columns(spark.read.parquet(unquote(row.file_path)), row.file_path)
