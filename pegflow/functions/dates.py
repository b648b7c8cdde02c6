"""UTC date and time expressions.

These use epoch time instead of ``to_date`` and ``date_trunc``, so a row's date does not depend on the
session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    count_distinct,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# Maximum number of consecutive days that fit in a 64-bit bitmask.
SHORT_SPAN_DAYS = 64


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return trunc(day, "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def count_distinct_days(day: Column | str, short_span: bool = False) -> Column:
    """Return an aggregate expression for the exact number of distinct dates.

    Combined with another distinct count, ``count_distinct`` makes Spark triple the rows before the shuffle. Set
    ``short_span`` to use a bitmask instead when all dates are known to fall within ``SHORT_SPAN_DAYS`` days.
    """
    if not short_span:
        return count_distinct(day)
    day_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(unix_date(day), SHORT_SPAN_DAYS)
    )
    return bit_count(bit_or(day_bit)).cast("long")


def dates_between(start: Column | date, end: Column | date) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if the range is empty."""
    start = unix_date(lit(start))
    end = unix_date(lit(end))
    return when(start <= end, transform(sequence(start, end), date_from_unix_date))
