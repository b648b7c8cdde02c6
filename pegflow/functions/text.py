"""Expressions for parsing hand-edited CSV text and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    format_number,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType

from pegflow.functions import as_column
from pegflow.functions.amounts import AMOUNT_TYPE

_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Possessive quantifiers prevent a stack overflow in the regex engine on long cells.
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'


def split_csv_lines(text: Column | str) -> Column:
    """Split file contents into non-empty lines. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\r?\n"), "")


def split_csv_cells(line: Column | str) -> Column:
    """Split a CSV line into any number of cells, preserving their quotes."""
    line = as_column(line)
    cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_CELL_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), cells).otherwise(split(line, ","))


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its doubled quotes."""
    unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(
        cell.startswith('"') & cell.rlike(rf"\A{_QUOTED_CELL_PATTERN}\z"), unescaped
    ).otherwise(cell)


def number_or_zero(cell: Column | str, data_type: DataType = DoubleType()) -> Column:
    """Parse a number with optional sign, fraction and exponent, or return 0 if invalid. ``LongType`` truncates."""
    cell = as_column(cell)
    number = when(cell.rlike(_NUMBER_PATTERN), trim(cell))
    if isinstance(data_type, LongType):
        number = number.try_cast(AMOUNT_TYPE)
    return coalesce(number.try_cast(data_type), lit(0).cast(data_type))


def date_or_null(cell: Column | str) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date, else null. A plain cast would also accept a bare year or a trailing time."""
    cell = as_column(cell)
    return when(cell.rlike(_ISO_DATE_PATTERN), cell.try_cast("date"))


def flag_or_false(cell: Column | str) -> Column:
    """Return true only for ``true`` (case-insensitive) or ``1``. A plain cast would also accept ``yes`` and ``t``."""
    return coalesce(lower(cell).isin("true", "1"), lit(False))


def _format_unsigned(magnitude: Column, places: int) -> Column:
    """Apply ``format_number`` to a non-negative double, correcting cases where it ignores the exact binary value.

    This affects a value of half a unit in the last decimal place, and large values, which are rebuilt as exact decimals.
    """
    half_unit = float(f"5e-{places + 1}")
    exact_decimal = (magnitude / 16).cast("long").cast("decimal(19,0)") * 16 + (
        magnitude % 16
    ).cast("decimal(15,13)")
    return (
        when(magnitude == half_unit, f"{half_unit:.{places}f}")
        .when(magnitude.between(1e12, 1e20), format_number(exact_decimal, places))
        .otherwise(format_number(magnitude, places))
    )


def format_metric(
    value: Column | str, places: int, *, grouped: bool = False, signed: bool = False
) -> Column:
    """Cast to double and format as fixed-point, rounding half to even, with optional thousands separators and plus sign."""
    value = as_column(value).cast("double")
    digits = _format_unsigned(F.abs(value), places)
    if not grouped:
        digits = replace(digits, lit(","), lit(""))
    return concat(when(value < 0, "-").otherwise("+" if signed else ""), digits)
