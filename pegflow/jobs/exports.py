"""Export the stored marts as CSV files and read them back."""

from __future__ import annotations

from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pegflow.config import Lookback
from pegflow.defaults import WINDOW
from pegflow.jobs.concurrency import run_concurrently
from pegflow.jobs.warehouse import MAIN_AMOUNT_COLUMNS, Warehouse, replace_marts
from pegflow.operators.exports import (
    coerce_mart,
    select_export_rows,
    file_name,
    get_export_sort_order,
)
from pegflow.operators.marts import Marts
from pegflow.operators.reshape import union_by_name
from pegflow.sources import files
from pegflow.sources.csv_files import (
    read_csv,
    read_numbered_csv,
    write_csv,
    write_ordered_csv,
)
from pegflow.sources.schemas import MART_SCHEMAS, WALLETS_MART
from pegflow.sources.scratch import resolve_target

# The amount column that represents each mart's rows in the export listing.
_EXPORT_AMOUNT_COLUMNS = {**MAIN_AMOUNT_COLUMNS, WALLETS_MART: "net_flow"}


def reports_folder(target: str) -> str:
    """Return the default reports directory for the warehouse at ``target``."""
    return f"{target}/reports"


def export_marts(spark: SparkSession, location: str, output: str) -> None:
    """Write the marts stored at ``location`` as four sorted CSV files in the ``output`` directory."""
    exports = select_export_rows(Warehouse(spark, location).marts()).by_name()
    writes = [
        partial(
            write_csv, df, f"{output}/{file_name(mart)}", get_export_sort_order(mart)
        )
        for mart, df in exports.items()
    ]
    run_concurrently(spark, *writes)


def export_saved_queries(
    spark: SparkSession, queries: str, location: str, output: str
) -> list[str]:
    """Run each ``export_*.sql`` in ``queries`` against the marts at ``location``, and return the output file names.

    Queries run in name order. Each writes one CSV file to ``output``, named after the query without "export_".
    """
    query_files = [
        name
        for name in files.list_names(spark, queries)
        if fnmatchcase(name, "export_*.sql")
    ]
    csv_files = [
        name.removesuffix(".sql").replace("export_", "") + ".csv"
        for name in query_files
    ]
    if not query_files:
        raise FileNotFoundError(f"no export_*.sql in {queries}")
    for query_file, csv_file in zip(query_files, csv_files, strict=True):
        df = Warehouse(spark, location).sql(
            files.read_text(spark, f"{queries}/{query_file}")
        )
        write_ordered_csv(df, f"{output}/{csv_file}")
    return csv_files


def read_exports(spark: SparkSession, folder: str) -> Marts:
    """Read the four exports with strict schemas, adding ``row_no``. Missing or malformed files raise an error."""
    return Marts.load(
        lambda mart: read_numbered_csv(
            spark, f"{folder}/{file_name(mart)}", MART_SCHEMAS[mart]
        )
    )


def read_edited_exports(spark: SparkSession, folder: str) -> Marts:
    """Read the four exports, allowing for manual edits. Missing files raise an error; invalid values are coerced."""
    return Marts.load(
        lambda mart: coerce_mart(
            read_csv(spark, f"{folder}/{file_name(mart)}"), MART_SCHEMAS[mart]
        )
    )


def refresh_exports(
    spark: SparkSession, source: str, target: str | None, window: Lookback
) -> str:
    """Rebuild the marts, export them, and return the output directory."""
    target = resolve_target(spark, target, "warehouse")
    replace_marts(Warehouse(spark, target).ledger(source, window), target)
    export_marts(spark, target, reports_folder(target))
    return reports_folder(target)


def mart_csv_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
) -> DataFrame:
    """Rebuild and export the marts, then read the four files back and list their rows."""
    exports = read_exports(spark, refresh_exports(spark, source, target, window))
    listing = union_by_name(
        df.withColumns(
            {
                "file_name": lit(file_name(mart)),
                "main_amount": col(_EXPORT_AMOUNT_COLUMNS[mart]),
            }
        )
        for mart, df in exports.by_name().items()
    )
    return listing.select(
        "file_name",
        "row_no",
        "block_date",
        "asset_name",
        "asset_symbol",
        "wallet_address",
        "main_amount",
    )
