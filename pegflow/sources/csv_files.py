"""Readers and writers for standalone, user-editable CSV files: the asset registry and the mart exports."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from pegflow.functions.amounts import to_plain_string
from pegflow.sources import files
from pegflow.sources.schemas import (
    LONG,
    RAW_SCHEMAS,
    REGISTRY_TABLE,
    TEXT,
    build_schema,
)
from pegflow.sources.scratch import MaterializedFrame

# Use RFC 4180 quoting instead of Spark's backslash escapes, no trimming, and microsecond UTC timestamps.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_CELL_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file. With a schema, fail on a header mismatch or malformed value; otherwise read all as strings."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True)
    if schema:
        reader = reader.schema(schema).options(enforceSchema=False, mode="FAILFAST")
    return reader.csv(path)


def read_numbered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file and add a 1-based ``row_no`` in file order. Relies on ``multiLine`` reads using a single task."""
    return read_csv(spark, path, schema).withColumn(
        "row_no", monotonically_increasing_id() + 1
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse each record of an exported CSV file into string ``cells`` and a ``row_no`` (0 for the header).

    Input splits are read in parallel. A line ends a record when the cumulative quote count is even, so a few
    aggregates per split determine each split's starting record offset, even when cells contain line breaks.
    """
    quote_parity = regexp_count("value", lit('"')) % 2
    position_columns = col("_metadata.file_block_start").alias(
        "split"
    ), monotonically_increasing_id().alias("line")
    raw_lines = spark.read.text(path, lineSep="\n").select(
        "value", quote_parity.alias("odd"), *position_columns
    )
    running_window = (
        Window.partitionBy("split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lines_with_parity = raw_lines.withColumn(
        "flipped", (F.sum("odd").over(running_window) - col("odd")) % 2
    )
    lines = MaterializedFrame(
        lines_with_parity.withColumns(
            {
                "lines": count("*").over(running_window),
                "flips": F.sum("flipped").over(running_window),
            }
        )
    )

    split_offsets = []
    in_quotes = False
    record_count = 0
    split_totals = lines.rows.groupBy("split").agg(
        count("*"), F.sum("flipped"), F.sum("odd") % 2 == 1
    )
    for split, line_count, odd_parity_count, toggles_quote_state in sorted(
        split_totals.collect()
    ):
        split_offsets.append((split, in_quotes, record_count))
        in_quotes, record_count = in_quotes != toggles_quote_state, record_count + (
            odd_parity_count if in_quotes else line_count - odd_parity_count
        )
    offsets_df = spark.createDataFrame(
        split_offsets, "split long, quoted boolean, records long"
    )
    records_started = when(col("quoted"), col("flips")).otherwise(
        col("lines") - col("flips")
    )
    lines_by_record = lines.rows.join(offsets_df, "split").groupBy(
        (col("records") + records_started - 1).alias("row_no")
    )
    record_text = array_join(
        sort_array(collect_list(struct("split", "line", "value"))).value, "\n"
    )

    def unquote_cell(cell: Column) -> Column:
        return replace(regexp_replace(cell, r'\A"|"\z', ""), lit('""'), lit('"'))

    cells = regexp_extract_all(concat("record", lit(",")), lit(_CSV_CELL_PATTERN), 1)
    return lines_by_record.agg(record_text.alias("record")).select(
        "row_no", transform(cells, unquote_cell).alias("cells")
    )


def write_csv_folder(frame: DataFrame, folder: str, header: bool = True) -> None:
    """Write a new folder of CSV files, with decimals in plain notation and nulls as empty cells."""
    formatted_decimals = {
        f.name: to_plain_string(frame[f.name])
        for f in frame.schema
        if isinstance(f.dataType, DecimalType)
    }
    writer = frame.withColumns(formatted_decimals).write
    writer.options(**CSV_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT).csv(
        folder, header=header
    )


def write_csv(frame: DataFrame, path: str, order: Sequence[Column | str]) -> None:
    """Write a report of bounded size as one ordered file, in place of an earlier edition."""
    write_ordered_csv(frame.repartition(1).sortWithinPartitions(*order), path)


def write_ordered_csv(frame: DataFrame, path: str) -> None:
    """Write a single CSV file of any size, preserving row order. Tasks write part files, which are then concatenated."""
    spark = frame.sparkSession
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator="\n").writerow(frame.columns)
    temp_folder = files.TempFolder(spark, path.rpartition("/")[0] or ".", ".draft")
    try:
        write_csv_folder(
            frame.toDF(*map(str, range(len(frame.columns)))),
            temp_folder.path,
            header=False,
        )
        part_names = [
            name
            for name in files.list_names(spark, temp_folder.path)
            if name.startswith("part-")
        ]
        part_names.sort(key=lambda name: int(name.split("-")[1]))
        files.write_text(spark, f"{temp_folder.path}/header", header_buffer.getvalue())
        temp_folder.join(["header", *part_names], path)
    finally:
        temp_folder.remove()


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained registry, accepting any column order. Fail on non-integer ``decimals`` values."""
    expected_schema = RAW_SCHEMAS[REGISTRY_TABLE]
    header = read_csv(spark, path).columns
    if missing_columns := [
        name for name in expected_schema.names if name not in header
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    schema = build_schema(
        **{name: LONG if name == "decimals" else TEXT for name in header}
    )
    return read_csv(spark, path, schema).select(*expected_schema.names)
