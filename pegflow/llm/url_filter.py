"""Check web page captures against the blocklists and allowlists in effect at fetch time.

A list entry is a domain, which also matches its subdomains, with an optional path, which also matches its subpaths.
Timestamped add and remove events are converted to validity intervals, and an as-of join finds the interval, if any,
that contains each capture of a matching URL. Lists can be arbitrarily large and are never broadcast without a size check.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    every,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    lower,
    max_by,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from pegflow.llm.corpus import bind_once, save
from pegflow.operators.skew import salted_join_with_totals, get_rows_per_salt
from pegflow.sources.scratch import discard

_ENTRY_KEY = ["pattern", "list_name", "allows"]
_CAPTURE_KEY = ["address", "fetched_at"]

# Optional scheme and user, the host, an optional port, and the path without query and fragment.
_URL_PATTERN = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?(/[^?#\s]*+)?"


def normalize_url(url: Column | str) -> Column:
    """Return the lowercased host plus the path, dropping empty labels and segments, or null if the URL has no host."""
    host = array_join(
        array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""), "."
    )
    return when(
        host != "",
        concat_ws(
            "/",
            host,
            array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), ""),
        ),
    )


def build_validity_intervals(events: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` intervals in which each entry is active. ``valid_to`` is null if open-ended.

    ``events`` has ``list_name``, ``verdict`` (block or allow), ``pattern``, ``action`` (add or remove),
    ``effective_at`` and a nullable ``expires_at``. The latest event takes precedence. Timestamp ties go to a removal,
    then to the later expiry. Contiguous renewals are merged into one interval. Events without a timestamp, a host or a
    recognized verdict or action are ignored.
    """
    verdict, action = (lower(trim(name)) for name in ("verdict", "action"))
    normalized = events.filter(
        verdict.isin("block", "allow") & action.isin("add", "remove")
    ).select(
        normalize_url("pattern").alias("pattern"),
        coalesce("list_name", lit("")).alias("list_name"),
        (verdict == "allow").alias("allows"),
        (action == "add").alias("adds"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        col("expires_at").cast("timestamp"),
    )
    grouped_events = normalized.dropna(subset=["pattern", "valid_from"]).groupBy(
        *_ENTRY_KEY, "valid_from"
    )
    deduplicated = grouped_events.agg(
        every("adds").alias("adds"),
        when(every(isnotnull("expires_at")), F.max("expires_at")).alias("expires_at"),
    )
    entry_window = Window.partitionBy(*_ENTRY_KEY).orderBy("valid_from")
    intervals = deduplicated.withColumn(
        "valid_to", least("expires_at", lead("valid_from").over(entry_window))
    )
    intervals = intervals.filter("adds AND (valid_to IS NULL OR valid_to > valid_from)")
    flagged = intervals.withColumn(
        "opens", ~lag("valid_to").over(entry_window).eqNullSafe(col("valid_from"))
    )
    periods = flagged.withColumn(
        "period", count_if("opens").over(entry_window)
    ).groupBy(*_ENTRY_KEY, "period")
    bounds = F.min("valid_from").alias("valid_from"), max_by(
        "valid_to", "valid_from"
    ).alias("valid_to")
    return periods.agg(*bounds).drop("period")


def _covering_patterns(address: Column, max_labels: int, max_segments: int) -> Column:
    """Return all patterns that match an address, up to ``max_labels`` host labels and ``max_segments`` path segments."""

    def combine(labels: Column, parts: Column) -> Column:
        def expand_paths(num_labels: Column) -> Column:
            domain = array_join(F.slice(labels, -num_labels, num_labels), ".")
            depths = sequence(lit(0), least(size(parts) - 1, lit(max_segments)))
            return transform(
                depths, lambda depth: concat_ws("/", domain, F.slice(parts, 2, depth))
            )

        return flatten(
            transform(
                sequence(lit(1), least(size(labels), lit(max_labels))), expand_paths
            )
        )

    return bind_once(
        split(address, "/"),
        lambda parts: bind_once(
            split(parts[0], r"\."), lambda labels: combine(labels, parts)
        ),
    )


def _as_of_join(
    probes: DataFrame, probe_counts: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Join each probe to the validity interval containing its timestamp, for every entry with the same pattern.

    Probes and intervals are merged in time order, which takes one pass regardless of how often an entry changed. To
    handle skew, the probes of a hot pattern are salted and its intervals are replicated for each salt.
    """
    num_salts = ceil(col("probes") / get_rows_per_salt(probes.sparkSession))
    salt_counts = probe_counts.withColumn("pieces", num_salts)
    salted_probes = salted_join_with_totals(
        probes, salt_counts, ["pattern"], "probes"
    ).select(
        "address",
        "pattern",
        inline("lists"),
        col("fetched_at").alias("at"),
        pmod(xxhash64(*_CAPTURE_KEY), col("pieces")).alias("piece"),
    )
    replicated_intervals = intervals.join(salt_counts, "pattern").select(
        *_ENTRY_KEY,
        col("valid_from").alias("at"),
        struct("valid_from", "valid_to").alias("period"),
        explode(sequence(lit(0), col("pieces") - 1)).alias("piece"),
    )
    window = Window.partitionBy(*_ENTRY_KEY, "piece").orderBy("at", isnull("period"))
    latest_period = last("period", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = salted_probes.unionByName(
        replicated_intervals, allowMissingColumns=True
    ).withColumn("period", latest_period)
    matches = merged.filter(
        "address IS NOT NULL AND period IS NOT NULL AND coalesce(at < period.valid_to, true)"
    )
    return matches.select(
        "address", col("at").alias("fetched_at"), *_ENTRY_KEY, "period.*"
    )


def filter_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``blocked``, the number of ``active_entries`` matching ``url`` at ``fetched_at``, and the entry that applies.

    Precedence goes to the most specific domain, then the deepest path, then block over allow, then the list name that
    sorts last. That entry is returned as ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``. A capture without
    a host or timestamp matches nothing and is not blocked. Duplicate captures are preserved.
    See ``build_validity_intervals`` for the ``events`` schema.
    """
    num_labels = size(split(substring_index("pattern", "/", 1), r"\."))
    num_segments = size(split("pattern", "/")) - 1
    intervals = save(
        build_validity_intervals(events),
        labels=F.max(num_labels),
        segments=F.max(num_segments),
    )
    capture_key = struct(
        normalize_url("url").alias("address"),
        col("fetched_at").cast("timestamp").alias("fetched_at"),
    )
    distinct_captures = captures.select(inline(array(capture_key))).dropna().distinct()
    patterns = _covering_patterns(
        col("address"), intervals.stats["labels"] or 1, intervals.stats["segments"] or 0
    )
    probes = save(distinct_captures.withColumn("pattern", explode(patterns)))

    lists_by_pattern = intervals.rows.groupBy("pattern").agg(
        collect_set(struct("list_name", "allows")).alias("lists")
    )
    probe_counts = save(
        probes.rows.groupBy("pattern")
        .agg(count("*").alias("probes"))
        .join(lists_by_pattern, "pattern")
    )
    precedence = struct(num_labels, num_segments, ~col("allows"), "list_name")
    top_entry = max_by(struct(*_ENTRY_KEY, "valid_from", "valid_to"), precedence).alias(
        "entry"
    )
    matches = _as_of_join(probes.rows, probe_counts.rows, intervals.rows).groupBy(
        struct(*_CAPTURE_KEY).alias("capture")
    )
    decisions = save(matches.agg(count("*").alias("active"), top_entry)).rows
    discard(intervals, probes, probe_counts)

    key_col, decision_col = (f"_{uuid4().hex}" for _ in range(2))
    lookup = decisions.select(
        col("capture").alias(key_col), struct("active", "entry.*").alias(decision_col)
    )
    decision = col(decision_col)
    columns = {
        "blocked": coalesce(~decision.allows, lit(False)),
        "active_entries": coalesce(decision.active, lit(0)),
        **{
            field: decision[field]
            for field in ("list_name", "pattern", "valid_from", "valid_to")
        },
    }
    return (
        captures.withColumn(key_col, capture_key)
        .join(lookup, key_col, "left")
        .withColumns(columns)
        .drop(key_col, decision_col)
    )
