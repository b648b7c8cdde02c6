"""Skew handling for joins in which one key, such as an exchange wallet, has a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which an aggregated
lookup does not. It also measures compressed size, which hides skew caused by duplicates. This module detects and
salts hot keys instead: their rows are distributed across salt buckets, and only the matching rows on the other
side are replicated, once per bucket. The result is the same as an unsalted join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from pegflow.operators.reshape import union_by_name

ROWS_PER_SALT_SETTING = "spark.pegflow.rowsPerPiece"
DEFAULT_ROWS_PER_SALT = 250_000
SALT = "_salt"

# Caps the hot key table, the only explicit broadcast in this library. Any key beyond the cap has under 1/10,000
# of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
_SKEW_CHECK_BUCKETS = 16_384


def get_rows_per_salt(spark: SparkSession) -> int:
    """Return the maximum number of rows of a single key that one task should process."""
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))


class SkewProfile(NamedTuple):
    flooded: bool
    lowest: object
    highest: object


def profile_skew(key: str, *dfs: DataFrame) -> SkewProfile:
    """Check a high-cardinality column for oversized hash buckets and compute its range in one cheap pass."""
    keys_df = union_by_name(df.select(key) for df in dfs)
    # Only numeric ranges are needed, and min/max on strings would force a sort-based aggregation.
    range_col = (
        col(key)
        if isinstance(keys_df.schema[key].dataType, NumericType)
        else lit(None).cast("long")
    )
    buckets = keys_df.groupBy(pmod(xxhash64(key), _SKEW_CHECK_BUCKETS))
    stats = buckets.agg(
        count("*").alias("rows"),
        F.min(range_col).alias("lowest"),
        F.max(range_col).alias("highest"),
    )
    excess_rows = F.max("rows") - 2 * F.sum("rows") / _SKEW_CHECK_BUCKETS
    skewed = coalesce(excess_rows > get_rows_per_salt(stats.sparkSession), lit(False))
    return SkewProfile(*stats.agg(skewed, F.min("lowest"), F.max("highest")).first())


def is_skewed(key: str, *dfs: DataFrame) -> bool:
    return profile_skew(key, *dfs).flooded


def may_be_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching every hot value of ``key``, plus the few others in the same hash buckets."""
    bucket = pmod(xxhash64(key), _SKEW_CHECK_BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = (
        get_rows_per_salt(df.sparkSession)
        + 2 * sum(bucket_sizes.values()) / _SKEW_CHECK_BUCKETS
    )
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def with_row_weights(df: DataFrame, collapse: bool = True) -> DataFrame:
    """Add a ``copies`` weight column. Collapsing duplicates may not be worth the shuffle unless the data is skewed."""
    if collapse:
        return df.groupBy(*df.columns).agg(count("*").alias("copies"))
    return df.withColumn("copies", lit(1))


def collapse_duplicates_if_skewed(df: DataFrame, key: str) -> DataFrame:
    return with_row_weights(df, collapse=is_skewed(key, df))


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salt buckets (``_pieces``) each needs."""
    return _select_hot_keys(
        facts.groupBy(*keys).agg(count("*").alias("_rows")), keys, "_rows"
    )


def _select_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    rows_per_salt = get_rows_per_salt(key_counts.sparkSession)
    hot_keys = (
        key_counts.filter(col(count_col) > rows_per_salt)
        .orderBy(desc(count_col), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(
        struct(*keys).alias("_hot_key"),
        ceil(col(count_col) / rows_per_salt).alias("_pieces"),
    )


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    # Struct comparison is null-safe, so a null key can also match as a hot key.
    return df.join(broadcast(hot_keys), struct(*keys) == col("_hot_key"), "left").drop(
        "_hot_key"
    )


def spread(
    facts: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt_col: str = SALT
) -> DataFrame:
    """Add a salt column: 1 or greater for rows with a hot key, and 0 for all others.

    The salt hashes the row's content and partition ID, so it also splits exact duplicates and is stable on retry.
    """
    salt = pmod(xxhash64(*facts.columns, spark_partition_id()), col("_pieces")) + 1
    return (
        _with_salt_count(facts, keys, hot_keys)
        .withColumn(salt_col, coalesce(salt, lit(0)))
        .drop("_pieces")
    )


def replicate_for_salts(
    lookup: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt_col: str = SALT
) -> DataFrame:
    """Replicate each row once per salt value that ``spread`` can assign to its key."""
    salts = coalesce(sequence(lit(1), "_pieces"), lit([0]))
    return (
        _with_salt_count(lookup, keys, hot_keys)
        .withColumn(salt_col, explode(salts))
        .drop("_pieces")
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join of ``facts`` with a lookup of any size that has few rows per key.

    ``at_most`` is an upper bound on the row count of ``facts``, used to skip hot key detection for small inputs.
    Detection recomputes ``facts``, unless ``hot_in`` provides a cheaper DataFrame with the same hot keys.
    """
    if at_most is not None and at_most <= get_rows_per_salt(facts.sparkSession):
        return facts.join(lookup, list(keys), how)
    return _join_with_salt(
        facts,
        lookup,
        keys,
        how,
        find_hot_keys(facts if hot_in is None else hot_in, keys),
    )


def salted_join_with_totals(
    facts: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join of ``facts`` with its per-key totals, using their ``count_col`` to identify hot keys."""
    return _join_with_salt(
        facts, totals, keys, how, _select_hot_keys(totals, keys, count_col)
    )


def _join_with_salt(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    return (
        spread(facts, keys, hot_keys)
        .join(replicate_for_salts(lookup, keys, hot_keys), [*keys, SALT], how)
        .drop(SALT)
    )


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed: bool | None = None,
) -> DataFrame:
    """Run an inner or left join on keys that should be unique but may be heavily duplicated on either side.

    Salts both sides if ``skewed``, and uses a regular join otherwise. Skew is detected on the first join key,
    unless the caller passes ``skewed`` after checking the upstream data.
    """
    if not (is_skewed(keys[0], left, right) if skewed is None else skewed):
        return left.join(right, list(keys), how)
    right = right.dropna(subset=list(keys)).withColumn("_matched", lit(True))
    hot_left = find_hot_keys(left, keys)
    hot_right = find_hot_keys(right, keys)
    joined = replicate_for_salts(
        spread(left, keys, hot_left), keys, hot_right, "_right_salt"
    ).join(
        replicate_for_salts(
            spread(right, keys, hot_right, "_right_salt"), keys, hot_left
        ),
        [*keys, SALT, "_right_salt"],
        how,
    )
    # Left rows are replicated only if their key has matches, so drop replicas with no match in their salt bucket.
    return joined.filter("_matched OR _right_salt = 0").drop(
        SALT, "_right_salt", "_matched"
    )
