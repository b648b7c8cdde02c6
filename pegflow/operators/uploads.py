"""Validate and parse hand-edited CSV reports uploaded by users, stored as one file per row.

Each file has its own header, so Spark's CSV reader, which applies one schema to all files, is unsuitable. Headers
are resolved to column indexes once per file, and lines are then split and cast using column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    collect_list,
    create_map,
    desc,
    get,
    greatest,
    inline_outer,
    lit,
    max_by,
    nullif,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from pegflow.functions.amounts import total
from pegflow.functions.text import split_csv_cells, split_csv_lines, unquote
from pegflow.operators.exports import coerce_cell, file_name
from pegflow.operators.ranking import top_k_per_group
from pegflow.operators.reports import KPIS, PRIOR_ROWS, prior_week_comparison
from pegflow.sources.schemas import (
    DATE,
    DOUBLE,
    FLAG,
    MART_SCHEMAS,
    TEXT,
    WALLETS_MART,
    get_numeric_columns,
)

REQUIRED_FILES = sorted(file_name(mart) for mart in MART_SCHEMAS)
DAILY_METRICS = {
    file_name(mart): get_numeric_columns(schema)
    for mart, schema in MART_SCHEMAS.items()
    if mart != WALLETS_MART
}
WALLET_COLUMNS = {
    **dict.fromkeys(("asset_symbol", "issuer", "wallet_address"), TEXT),
    **dict.fromkeys(get_numeric_columns(MART_SCHEMAS[WALLETS_MART]), DOUBLE),
    "is_contract": FLAG,
}


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Report missing or empty required files per upload, using the latest file when names are duplicated."""
    required_name = when(col("file_name").isin(REQUIRED_FILES), col("file_name"))
    row_count = when(
        required_name.isNotNull(),
        greatest(size(split_csv_lines("csv_text")) - 1, lit(0)),
    )
    return (
        uploads.groupBy("upload_id", required_name.alias("name"))
        .agg(max_by(row_count, "file_id").alias("rows"))
        .groupBy("upload_id")
        .agg(
            array_except(lit(REQUIRED_FILES), collect_list("name")).alias(
                "missing_files"
            ),
            sort_array(collect_list(when(col("rows") == 0, col("name")))).alias(
                "empty_files"
            ),
            total("rows").alias("data_rows"),
        )
        .withColumn("is_usable", size("missing_files") + size("empty_files") == 0)
    )


def _load_files_by_name(uploads: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``lines`` and ``header`` to the named files. Repartition first, as parsing costs far more than a shuffle."""
    files = uploads.filter(col("file_name").isin(*names)).repartition("file_id")
    header = transform(split_csv_cells(get("lines", 0)), unquote)
    return files.withColumn("lines", split_csv_lines("csv_text")).withColumn(
        "header", header
    )


def _column_index(column: Column | str) -> Column:
    """Return the column's zero-based index in the header, or null if it is missing."""
    return nullif(array_position("header", column), lit(0)).cast("int") - 1


def _explode_data_rows(files: DataFrame, layout: Column) -> DataFrame:
    """Explode files into one row per data line, with its ``cells`` and the file's ``layout``."""
    return (
        files.withColumn("layout", layout)
        # With an inner explode, the optimizer would infer a filter that splits every file a second time.
        .select(
            "file_id",
            "upload_id",
            "layout",
            posexplode_outer("lines").alias("row_no", "line"),
        )
        .filter("row_no > 0")
        .withColumns(
            {"row_no": col("row_no").cast("long"), "cells": split_csv_cells("line")}
        )
    )


def _parse_cell(position: Column | str, data_type: DataType) -> Column:
    return coerce_cell(unquote(get("cells", position)), data_type)


def parse_daily_upload_metrics(uploads: DataFrame) -> DataFrame:
    """Parse the metrics in the three daily files into long format, skipping any that are missing from a file."""
    metrics_by_file = create_map(
        *[lit(item) for entry in DAILY_METRICS.items() for item in entry]
    )
    metrics = transform(
        metrics_by_file[col("file_name")],
        lambda name: struct(
            name.alias("metric"), _column_index(name).alias("position")
        ),
    )
    layout = struct(
        _column_index("block_date").alias("block_date"),
        _column_index("asset_symbol").alias("asset_symbol"),
        F.filter(metrics, lambda metric: metric["position"].isNotNull()).alias(
            "metrics"
        ),
    )
    data_rows = _explode_data_rows(
        _load_files_by_name(uploads, list(DAILY_METRICS)), layout
    ).withColumns(
        {
            "block_date": _parse_cell("layout.block_date", DATE),
            "asset_symbol": _parse_cell("layout.asset_symbol", TEXT),
        }
    )
    return (
        data_rows.select("*", inline_outer("layout.metrics"))
        .dropna(subset="metric")
        .select(
            "file_id",
            "row_no",
            "metric",
            "upload_id",
            "block_date",
            "asset_symbol",
            _parse_cell("position", DOUBLE).alias("metric_value"),
        )
    )


def parse_wallet_uploads(uploads: DataFrame) -> DataFrame:
    """Parse wallet files into typed rows. Columns missing from a file are filled with null."""
    layout = struct(*[_column_index(name).alias(name) for name in WALLET_COLUMNS])
    data_rows = _explode_data_rows(
        _load_files_by_name(uploads, [file_name(WALLETS_MART)]), layout
    )

    def parse_column(name: str) -> Column:
        position = col("layout")[name]
        return when(position.isNotNull(), _parse_cell(position, WALLET_COLUMNS[name]))

    return data_rows.select(
        "file_id",
        "row_no",
        "upload_id",
        *[parse_column(name).alias(name) for name in WALLET_COLUMNS],
    )


def upload_kpis(uploads: DataFrame) -> DataFrame:
    """Compute KPIs for each valid upload, using the latest file of each name.

    Rows without a valid date, such as a manually added total, are dropped. If two rows have the same date,
    the one that appears first in the file is treated as more recent.
    """
    latest_files = uploads.groupBy("upload_id", "file_name").agg(
        F.max("file_id").alias("file_id")
    )
    kpi_files = uploads.filter(col("file_name").isin(*map(file_name, KPIS)))
    kpi_values = (
        parse_daily_upload_metrics(kpi_files.join(latest_files, "file_id", "left_semi"))
        .filter(
            col("metric").isin(
                *[metric for metrics in KPIS.values() for metric in metrics]
            )
        )
        .dropna(subset="block_date")
    )
    group_keys = ["upload_id", "metric"]
    return (
        top_k_per_group(
            kpi_values,
            [desc("block_date"), "row_no"],
            PRIOR_ROWS + 1,
            within=group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            F.max("block_date").alias("latest_day"),
            prior_week_comparison("metric_value").alias("figure"),
        )
        .select(*group_keys, "latest_day", "figure.*")
        .withColumnsRenamed({"latest": "latest_value", "prior": "prior_mean"})
        .join(validate_uploads(uploads).filter("is_usable"), "upload_id", "left_semi")
    )
