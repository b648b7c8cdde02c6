"""Row selection and ordering for mart exports, and type coercion for reading back hand-edited copies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, nullif
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StructType

from pegflow.functions.text import date_or_null, flag_or_false, number_or_zero
from pegflow.operators.marts import Marts
from pegflow.operators.wallet_reports import (
    get_wallet_export_order,
    select_export_wallets,
)
from pegflow.sources.schemas import FLOWS_MART, WALLETS_MART


def file_name(mart: str) -> str:
    return f"{mart}.csv"


def get_export_sort_order(mart: str) -> list[Column | str]:
    """Return a mart's export sort order: date descending, or by net flow size for the wallets mart."""
    if mart == WALLETS_MART:
        return get_wallet_export_order()
    return [
        desc("block_date"),
        *(("asset_symbol", "asset_name", "issuer") if mart == FLOWS_MART else ()),
    ]


def select_export_rows(marts: Marts) -> Marts:
    """Select the rows to export: the daily marts in full and only the top wallets."""
    return replace(marts, wallets=select_export_wallets(marts.wallets))


def coerce_cell(column: Column, data_type: DataType) -> Column:
    """Cast a string column without raising: invalid values become 0 for numbers, false for booleans, otherwise null."""
    if isinstance(data_type, NumericType):
        return number_or_zero(column, data_type)
    if isinstance(data_type, BooleanType):
        return flag_or_false(column)
    if isinstance(data_type, DateType):
        return date_or_null(column)
    return nullif(column, lit("")).try_cast(data_type)


def coerce_mart(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a mart read as strings to ``schema``. Columns are matched by name; missing columns are filled with null."""
    return raw_df.withColumns(
        {
            field.name: (
                coerce_cell(col(field.name), field.dataType)
                if field.name in raw_df.columns
                else lit(None).cast(field.dataType)
            )
            for field in schema
        }
    ).select(*schema.names)
