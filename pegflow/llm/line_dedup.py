"""Cross-document line deduplication, backed by an incremental index that supports document inserts and deletes.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased; the tables store its 128-bit digest. Exact
tables track which documents reference each key, and how many. Sharded cuckoo filters hold the currently repeated keys,
and only lines that pass them are looked up in the exact counts. Unlike Bloom filters, cuckoo filters support deletion,
so a key is removed when its count falls below the threshold. Deleting documents therefore undoes their effect.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    nullif,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from pegflow.llm.arrays import find_runs, rebatch_by_bytes
from pegflow.llm.corpus import (
    ROW_KEY,
    bind_once,
    select_keyed_texts,
    save,
    text_or_empty,
    join_findings,
)
from pegflow.llm.cuckoo import CuckooFilter
from pegflow.operators.skew import salted_join_with_totals, salted_join
from pegflow.sources import files

_KEY_COLUMNS = ["key_high", "key_low"]
_TABLE_SCHEMAS = {
    "references": "key_high long, key_low long, holder long",
    "counts": "key_high long, key_low long, holders long, keeper long",
    "filters": "shard long, slots binary, stash array<long>",
}
_LINES_SCHEMA = (
    "row_id long, row_hash long, holder long, line int, key_high long, key_low long"
)

# Rows with a null ID are treated as a single document that sorts before all others.
_NULL_DOC_ID = -(2**63)
# Maximum average load per four-slot bucket. The shard count doubles before this is exceeded.
_KEYS_PER_BUCKET = 3
# Lookups are salted across this many replicas of each shard's filter to reduce skew from very common lines.
_FILTER_COPIES = 64


@dataclass(frozen=True)
class LineDedupRule:
    """Keys of at least ``min_chars`` code points in at least ``min_docs`` documents are kept only in the highest ID."""

    min_chars: int = 20
    min_docs: int = 3
    buckets_per_shard: int = 1 << 15


def _hash_lines(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        row_indices, line_numbers, digests = [], [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    row_indices.append(row_index)
                    line_numbers.append(line_number)
                    digests.append(xxh3_128_digest(key))
        source_rows = batch.select([*ROW_KEY, "holder"]).take(
            pa.array(row_indices, pa.int32())
        )
        digest_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        columns = [
            *source_rows.columns,
            pa.array(line_numbers, pa.int32()),
            *digest_halves,
        ]
        yield pa.record_batch(
            columns, [*source_rows.column_names, "line", *_KEY_COLUMNS]
        )


def _update_filter(
    shard_key: tuple, stored: pa.Table, changes: pa.Table, buckets: int
) -> pa.Table:
    state = stored.to_pylist()[0] if len(stored) else {}
    cuckoo = CuckooFilter(buckets, state.get("slots"), state.get("stash"))
    for is_repeated, key_hash in sorted(
        zip(
            changes["repeated"].to_pylist(), changes["key_low"].to_pylist(), strict=True
        )
    ):
        (cuckoo.insert if is_repeated else cuckoo.delete)(key_hash)
    stash = pa.array([cuckoo.stash], pa.list_(pa.int64()))
    return pa.table(
        {"shard": [shard_key[0].as_py()], "slots": [cuckoo.table], "stash": stash}
    )


def _probe_filter(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that may be repeated. Each group must start with its filter row, if the shard has one."""
    cuckoo, filter_group = None, None
    for batch in batches:
        groups = batch["group"].to_numpy()
        hashes = batch["key_low"].fill_null(0).to_numpy()
        is_candidate = np.zeros(len(batch), bool)
        for start, size in zip(
            *find_runs(
                groups, batch["slots"].is_valid().to_numpy(zero_copy_only=False)
            ),
            strict=True,
        ):
            if batch["slots"][start].is_valid:
                cuckoo = CuckooFilter(
                    buckets,
                    batch["slots"][start].as_py(),
                    batch["stash"][start].as_py(),
                )
                filter_group = groups[start]
            elif groups[start] == filter_group:
                is_candidate[start : start + size] = cuckoo.may_hold(
                    hashes[start : start + size]
                )
        yield batch.drop_columns(["group", "slots", "stash"]).filter(is_candidate)


def _doc_id_or_sentinel() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_NULL_DOC_ID)).alias("holder")


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the lines in a set of documents. Each update returns a new index and leaves this one valid.

    Updates write only their deltas to the shared folder. ``store`` writes the full tables for a later job to
    ``load``. ``affected`` holds the ``doc_id`` of each indexed document whose result the last update may have changed.
    """

    rule: LineDedupRule
    shards: int
    repeated_keys: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    affected: DataFrame | None = None

    @classmethod
    def empty(
        cls, spark: SparkSession, rule: LineDedupRule = LineDedupRule()
    ) -> LineIndex:
        return cls(
            rule,
            1,
            0,
            *(
                spark.createDataFrame([], schema).limit(0)
                for schema in _TABLE_SCHEMAS.values()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        metadata = json.loads(files.read_text(spark, f"{path}/index.json"))
        tables = (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(
            LineDedupRule(**metadata["rule"]),
            metadata["shards"],
            metadata["repeated_keys"],
            *tables,
        )

    def store(self, path: str) -> None:
        """Write the index to a new directory. Metadata is written last, so a partial index cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        metadata = {
            "rule": asdict(self.rule),
            "shards": self.shards,
            "repeated_keys": self.repeated_keys,
        }
        files.write_text(
            self.counts.sparkSession, f"{path}/index.json", json.dumps(metadata)
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        return select_keyed_texts(docs, _doc_id_or_sentinel()).mapInArrow(
            partial(_hash_lines, min_chars=self.rule.min_chars), _LINES_SCHEMA
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Index the lines of ``docs``. Rows that share an ID count as one document, so inserts are idempotent."""
        incoming_refs = self._lines(docs).select(*_KEY_COLUMNS, "holder").distinct()
        new_refs = save(
            incoming_refs.join(self.references, [*_KEY_COLUMNS, "holder"], "left_anti")
        ).rows
        deltas = new_refs.groupBy(*_KEY_COLUMNS).agg(
            count("*").alias("gained"), F.max("holder").alias("largest")
        )
        old_counts = self.counts.toDF(*_KEY_COLUMNS, "old_holders", "old_keeper")
        count_updates = deltas.join(old_counts, _KEY_COLUMNS, "left").fillna(
            0, "old_holders"
        )
        new_columns = {
            "holders": col("old_holders") + col("gained"),
            "keeper": greatest("old_keeper", "largest"),
        }
        return self._advance(
            self.references.union(new_refs), count_updates.withColumns(new_columns)
        )

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove the documents with the given ``doc_id`` values from the index. Unknown IDs are ignored."""
        deleted_ids = save(doc_ids.select(_doc_id_or_sentinel()).distinct()).rows
        affected_keys = save(
            self.references.join(deleted_ids, "holder", "left_semi")
            .select(*_KEY_COLUMNS)
            .distinct()
        )
        remaining_refs = self.references.join(
            deleted_ids, "holder", "left_anti"
        ).select(*_KEY_COLUMNS, "holder")
        new_counts = salted_join(
            remaining_refs, affected_keys.rows, _KEY_COLUMNS, "left_semi"
        ).groupBy(*_KEY_COLUMNS)
        new_counts = new_counts.agg(
            count("*").alias("holders"), F.max("holder").alias("keeper")
        )
        old_counts = self.counts.toDF(*_KEY_COLUMNS, "old_holders", "old_keeper").join(
            affected_keys.rows, _KEY_COLUMNS, "left_semi"
        )
        index = self._advance(
            remaining_refs,
            old_counts.join(new_counts, _KEY_COLUMNS, "left").fillna(0, "holders"),
        )
        affected_keys.discard()
        return index

    def _advance(self, references: DataFrame, count_updates: DataFrame) -> LineIndex:
        """Merge in the new counts and update the filters for keys that crossed ``min_docs`` in either direction."""
        is_repeated, was_repeated = (
            col(name) >= self.rule.min_docs for name in ("holders", "old_holders")
        )
        updates = save(
            count_updates.select(
                *_KEY_COLUMNS, "holders", "keeper", "old_holders", "old_keeper"
            ),
            growth=count_if(is_repeated) - count_if(was_repeated),
        )
        counts = self.counts.join(updates.rows, _KEY_COLUMNS, "left_anti")
        counts = counts.union(
            updates.rows.filter("holders > 0").select(*self.counts.columns)
        )
        changed_keys = updates.rows.filter(
            (is_repeated != was_repeated)
            | is_repeated & (col("keeper") != col("old_keeper"))
        )
        affected = salted_join_with_totals(
            references, changed_keys, _KEY_COLUMNS, "holders", "left_semi"
        )
        affected = affected.select(
            nullif("holder", lit(_NULL_DOC_ID)).alias("doc_id")
        ).distinct()

        repeated_keys = self.repeated_keys + updates.stats["growth"]
        shards = self.shards
        while repeated_keys > shards * self.rule.buckets_per_shard * _KEYS_PER_BUCKET:
            shards *= 2
        if shards == self.shards:
            filters = self._refiltered(
                self.filters, updates.rows.filter(is_repeated != was_repeated), shards
            )
        else:
            filters = self._refiltered(
                self.filters.limit(0), counts.filter(is_repeated), shards
            )
        tables = {
            "references": references,
            "counts": counts,
            "filters": filters,
            "affected": affected,
        }
        return replace(self, shards=shards, repeated_keys=repeated_keys, **tables)

    def _refiltered(
        self, filters: DataFrame, changed_keys: DataFrame, shards: int
    ) -> DataFrame:
        is_repeated = col("holders") >= self.rule.min_docs
        buckets = self.rule.buckets_per_shard
        shard = pmod("key_high", lit(shards)).alias("shard")
        changes = changed_keys.select(shard, "key_low", is_repeated.alias("repeated"))
        affected_filters = filters.join(
            changes.select("shard").distinct(), "shard", "left_semi"
        )
        by_shard = affected_filters.groupBy("shard").cogroup(changes.groupBy("shard"))
        updates = by_shard.applyInArrow(
            lambda key, old, new: _update_filter(key, old, new, buckets),
            _TABLE_SCHEMAS["filters"],
        )
        updated_filters = save(updates).rows
        return filters.join(updated_filters, "shard", "left_anti").union(
            updated_filters
        )

    def _surplus_lines(self, docs: DataFrame) -> DataFrame:
        """For each row with duplicates, return the sorted indices of the ``lines`` retained in another document."""
        salt = pmod(
            xxhash64("row_hash", "line", spark_partition_id()), lit(_FILTER_COPIES)
        )
        probes = self._lines(docs).withColumn(
            "group", pmod("key_high", lit(self.shards)) * _FILTER_COPIES + salt
        )
        first_group = col("shard") * _FILTER_COPIES
        replicas = self.filters.withColumn(
            "group", explode(sequence(first_group, first_group + _FILTER_COPIES - 1))
        )
        partitioned = probes.unionByName(
            replicas.drop("shard"), allowMissingColumns=True
        ).repartition("group")
        ordered = partitioned.sortWithinPartitions("group", isnull("slots"))
        candidates = ordered.mapInArrow(
            partial(_probe_filter, buckets=self.rule.buckets_per_shard), _LINES_SCHEMA
        )
        confirmed = salted_join_with_totals(
            candidates,
            self.counts.filter(col("holders") >= self.rule.min_docs),
            _KEY_COLUMNS,
            "holders",
        )
        by_row = confirmed.filter("holder != keeper").groupBy(*ROW_KEY)
        return save(by_row.agg(sort_array(collect_set("line")).alias("lines"))).rows

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``dropped_lines`` (zero-based indices), and ``kept_text`` (the remaining lines, rejoined).

        A null or empty text counts as one empty line. ``text`` is left unchanged so a later index can restore lines.
        """
        lines = split(text_or_empty(), "\n")

        def build_columns(result: Column) -> dict[str, Column]:
            def build_kept_text(all_lines: Column) -> Column:
                kept_indices = array_except(
                    sequence(lit(0), F.size(all_lines) - 1), result.lines
                )
                return array_join(transform(kept_indices, lambda i: all_lines[i]), "\n")

            return {
                "n_lines": F.size(lines).cast("long"),
                "dropped_lines": coalesce(result.lines, array()),
                "kept_text": when(result.isNull(), text_or_empty()).otherwise(
                    bind_once(lines, build_kept_text)
                ),
            }

        return join_findings(docs, self._surplus_lines(docs), build_columns)


def remove_shared_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Index and deduplicate a corpus in a single call; see ``LineIndex.insert`` and ``LineIndex.deduplicate``."""
    return LineIndex.empty(docs.sparkSession, rule).insert(docs).deduplicate(docs)
