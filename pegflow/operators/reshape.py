"""General-purpose DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    inline,
    isnull,
    map_from_entries,
    struct,
    transform,
)

from pegflow.functions.amounts import zero_if_null

# Maximum number of values in an IN filter, which is pushed down so the Parquet reader can skip non-matching pages.
MAX_IN_LIST_VALUES = 200
# Probing this many rows is nearly always enough to tell whether that limit is exceeded, without a shuffle.
_PROBE_ROW_LIMIT = 5_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def filter_to_range_of(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to the min/max range of the integer ``column`` in ``other``; rows outside it cannot match.

    The bounds are collected eagerly because both are pushed down to the Parquet reader only if they are literals.
    """
    min_value, max_value = other.agg(F.min(column), F.max(column)).first()
    return df.filter(col(column).between(min_value, max_value))


def collect_keys_if_few(df: DataFrame, key: str) -> list | None:
    """Collect the distinct values of ``key``, or return ``None`` if there are more than ``MAX_IN_LIST_VALUES``."""
    keys_df = df.select(key)
    probe_rows = keys_df.take(_PROBE_ROW_LIMIT)
    key_values = list({repr(value): value for (value,) in probe_rows}.values())
    if len(probe_rows) == _PROBE_ROW_LIMIT and len(key_values) <= MAX_IN_LIST_VALUES:
        key_values = [
            value for (value,) in keys_df.distinct().take(MAX_IN_LIST_VALUES + 1)
        ]
    return key_values if len(key_values) <= MAX_IN_LIST_VALUES else None


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` occurs in ``keys_df``, using null-safe equality.

    Small key sets use an IN filter. Larger ones need a scan and a semi join, which shuffles only if the keys
    are too large to broadcast.
    """
    key_values = collect_keys_if_few(keys_df, key)
    if key_values is None:
        distinct_keys = keys_df.select(col(key).alias("_wanted")).distinct()
        return df.join(distinct_keys, col(key).eqNullSafe(col("_wanted")), "left_semi")
    in_filter = col(key).isin([value for value in key_values if value is not None])
    return df.filter(in_filter | isnull(key) if None in key_values else in_filter)


def find_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``, using null-safe equality.

    ``existing`` is pre-filtered by key to avoid shuffling all of it for a small batch.
    """
    return incoming.distinct().subtract(
        filter_by_keys(existing, incoming, key).select(*incoming.columns)
    )


def fill_dates(
    daily: DataFrame, keys: Sequence[str], dates: Column, metric_cols: Sequence[str]
) -> DataFrame:
    """Return one row per series and date in ``dates``, filling missing metrics with 0.

    ``dates`` is an array and may be an aggregate over the series. Each series is collected into a map to avoid
    recomputing ``daily`` for its keys. With one row per day, the map size is bounded by the number of dates.
    """
    metrics_by_date = map_from_entries(
        collect_list(struct("block_date", struct(*metric_cols)))
    )
    series = daily.groupBy(*keys).agg(
        metrics_by_date.alias("by_date"), dates.alias("dates")
    )
    filled_rows = transform(
        "dates",
        lambda day: struct(
            day.alias("block_date"),
            *[
                zero_if_null(col("by_date")[day][name]).alias(name)
                for name in metric_cols
            ],
        ),
    )
    return series.select(*keys, inline(filled_rows))
