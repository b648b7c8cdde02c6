"""Parquet output tables with atomic commits and idempotent loads.

Overwriting a plain Parquet directory deletes the old rows before the new ones exist, and retrying an append
duplicates rows. Here every write goes to a new directory under ``data/`` and becomes visible only when a small
numbered file under ``commits/`` references it. The commit file also records which loads have been applied, so
replays can be detected. Files are never deleted, and each table supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from pegflow.sources import files
from pegflow.sources.schemas import FLAG, LONG, build_schema
from pegflow.sources.scratch import COMPRESSION_CODEC, resolve_target

# Compact a partition once it spans this many data directories, to keep reads of a long-lived table cheap.
MAX_PIECES = 16

# Small Parquet pages let a reader skip most of a table when filtering on its sort column.
_ROWS_PER_PAGE = 512

_UNPARTITIONED = ""
_CHANGE_COLUMNS = build_schema(_version=LONG, _deleted=FLAG)


@dataclass
class _Commit:
    version: int = 0
    schema: dict | None = None
    # Partition value -> its data directories.
    pieces: dict[str, list[str]] = field(default_factory=dict)
    # Set while the table has deltas that must be merged into the base data on read.
    merge_keys: list[str] = field(default_factory=list)
    # Applied load IDs as inclusive [first, last] ranges.
    loads: list[list[int]] = field(default_factory=list)
    # Writer-supplied metadata, valid only for this snapshot of the data.
    note: dict = field(default_factory=dict)

    def has_load(self, load: int) -> bool:
        return any(first <= load <= last for first, last in self.loads)


class Table:
    """A versioned Parquet table, optionally partitioned by a date or integer column.

    With a declared ``schema``, a table that was never written reads as empty. Writes that pass a ``load``
    ID are skipped if that load was already applied. Files are sorted by ``sort_by`` for cheap lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._known = _Commit()

    @property
    def note(self) -> dict:
        return self._latest().note

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._latest().version

    def exists(self) -> bool:
        return self.version > 0

    def has_load(self, load: int | None) -> bool:
        return load is not None and self._latest().has_load(load)

    def partitions(self) -> list[str]:
        """Return the table's partition values as strings."""
        return sorted(self._latest().pieces)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as strings."""
        return [
            str(row[0]) for row in df.select(self.partition_by).distinct().collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect it."""
        return self._rows(self._latest(), partitions)

    def read_after(self, load: int) -> DataFrame:
        """Read the snapshot as of the commit that applied ``load``."""
        version = 1 + bisect_left(
            range(1, self.version + 1),
            True,
            key=lambda n: self._fetch(n).has_load(load),
        )
        return self._rows(self._fetch(version))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``df``."""
        return self.read(self.partitions_of(df) if self.partitions() else [])

    def replace(
        self, df: DataFrame, load: int | None = None, note: dict | None = None
    ) -> None:
        """Overwrite the entire table with ``df``."""
        if not self.has_load(load):
            self._commit(df.schema, self._write(df), load, note)

    def replace_partitions(
        self, df: DataFrame, drop: Collection[str] = (), note: dict | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and remove any others listed in ``drop``."""
        self._commit(df.schema, self._pieces_without(drop) | self._write(df), note=note)

    def append(
        self,
        df: DataFrame,
        load: int | None = None,
        drop: Collection[str] = (),
        note: dict | None = None,
        gathered: bool = False,
    ) -> None:
        """Remove the partitions in ``drop``, then append ``df``.

        Set ``gathered`` to skip the shuffle when ``df`` is already clustered by the partition column.
        """
        if self.has_load(load):
            return
        partition_dirs = self._pieces_without(drop)
        for partition, new_dirs in self._write(df, gathered).items():
            partition_dirs[partition] = partition_dirs.get(partition, []) + new_dirs
        self._commit(df.schema, partition_dirs, load, note)
        if to_compact := [
            partition
            for partition, dirs in partition_dirs.items()
            if len(dirs) >= MAX_PIECES
        ]:
            self.replace_partitions(self.read(to_compact), note=note)

    def merge(
        self,
        upserts: DataFrame,
        keys: Sequence[str],
        deletes: DataFrame | None = None,
        load: int | None = None,
        note: dict | None = None,
    ) -> None:
        """Delete the keys in ``deletes``, then upsert the rows in ``upserts``.

        Only the changes are written, as deltas. These are compacted as they accumulate, and the whole table is
        rewritten only once they reach half the size of the base data, so cost scales with the changes rather than
        the table.
        """
        if self.partition_by:
            raise ValueError("a partitioned table is changed by replacing partitions")
        if self.has_load(load):
            return
        if not self.exists():
            self.replace(upserts, load, note)
            return
        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        new_dirs = self._write(
            changes.withColumn("_version", lit(self.version).cast(LONG))
        )
        base_dir, *delta_dirs = (
            self._latest().pieces[_UNPARTITIONED] + new_dirs[_UNPARTITIONED]
        )
        if needs_compaction := 1 + len(delta_dirs) >= MAX_PIECES:
            delta_dirs = self._write(
                self._newest_changes(upserts.schema, delta_dirs, keys)
            )[_UNPARTITIONED]
        self._commit(
            upserts.schema, {_UNPARTITIONED: [base_dir, *delta_dirs]}, load, note, keys
        )
        if needs_compaction and 2 * self._size(delta_dirs[0]) >= self._size(base_dir):
            self.replace(self.read(), note=note)

    def plain_folder(self) -> str:
        """Return a plain Parquet directory with an unpartitioned table's current rows, for external tools."""
        if len(self._latest().pieces.get(_UNPARTITIONED, ())) != 1:
            self.replace(self.read(), note=self.note)
        return f"{self.path}/{self._latest().pieces[_UNPARTITIONED][0]}"

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted data directories, for a retention job to delete while no writer runs."""
        referenced = {
            data_dir.split("/")[1]
            for dirs in self._latest().pieces.values()
            for data_dir in dirs
        }
        names = files.list_names(self.spark, f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    def _rows(
        self, commit: _Commit, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema) if commit.schema else self.schema
        if schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        selected_partitions = commit.pieces if partitions is None else partitions
        data_dirs = [
            data_dir
            for partition in selected_partitions
            for data_dir in commit.pieces.get(partition, ())
        ]
        if not commit.merge_keys:
            return self._scan(schema, data_dirs)
        changes = self._newest_changes(schema, data_dirs[1:], commit.merge_keys)
        changed_keys = self._scan(schema, data_dirs[1:]).select(
            struct(*commit.merge_keys).alias("_changed")
        )
        base = self._scan(schema, data_dirs[:1])
        unchanged = base.join(
            changed_keys, struct(*commit.merge_keys) == col("_changed"), "left_anti"
        )
        return unchanged.union(changes.filter("NOT _deleted").select(*schema.names))

    def _newest_changes(
        self, schema: StructType, delta_dirs: list[str], keys: Sequence[str]
    ) -> DataFrame:
        changes = self._scan(StructType([*schema, *_CHANGE_COLUMNS]), delta_dirs)
        latest_first = Window.partitionBy(*keys).orderBy(desc("_version"), "_deleted")
        return (
            changes.withColumn("_age", row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _scan(self, schema: StructType, data_dirs: list[str]) -> DataFrame:
        if not data_dirs:
            return (
                self.spark.range(0)
                .select([lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        paths = [f"{self.path}/{data_dir}" for data_dir in data_dirs]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _size(self, data_dir: str) -> int:
        return files.size(self.spark, f"{self.path}/{data_dir}")

    def _write(self, df: DataFrame, gathered: bool = False) -> dict[str, list[str]]:
        path = files.TempFolder(self.spark, f"{self.path}/data", "write").path
        data_dir = path.removeprefix(f"{self.path}/")
        partition_cols = []
        options = {}
        if self.partition_by:
            df = df.withColumn("part", col(self.partition_by))
            partition_cols = ["part"]
            # Rebalancing writes few files per partition, while splitting any partition too large for one task.
            df = df if gathered else df.hint("rebalance", "part")
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, self.sort_by)
            options = {"parquet.page.row.count.limit": _ROWS_PER_PAGE}
        df.write.options(**options).partitionBy(*partition_cols).parquet(
            path, compression=COMPRESSION_CODEC
        )
        if not self.partition_by:
            return {_UNPARTITIONED: [data_dir]}
        names = [
            name
            for name in files.list_names(self.spark, path)
            if name.startswith("part=")
        ]
        return {name.removeprefix("part="): [f"{data_dir}/{name}"] for name in names}

    def _pieces_without(self, drop: Collection[str]) -> dict[str, list[str]]:
        return {
            partition: dirs
            for partition, dirs in self._latest().pieces.items()
            if partition not in drop
        }

    def _commit(
        self,
        schema: StructType,
        partition_dirs: dict[str, list[str]],
        load: int | None = None,
        note: dict | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        previous = self._latest()
        load_ranges = list(previous.loads)
        if load is not None:
            is_consecutive = load_ranges and load_ranges[-1][1] == load - 1
            load_ranges.append([load_ranges.pop()[0] if is_consecutive else load, load])
        commit = _Commit(
            previous.version + 1,
            schema.jsonValue(),
            partition_dirs,
            list(keys),
            load_ranges,
            note or {},
        )
        files.write_text(
            self.spark, self._commit_path(commit.version), json.dumps(asdict(commit))
        )
        self._known = commit

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _fetch(self, version: int) -> _Commit:
        return _Commit(
            **json.loads(files.read_text(self.spark, self._commit_path(version)))
        )

    def _latest(self) -> _Commit:
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        # Versions are contiguous, so exponential search finds the latest commit without listing them all.
        upper_bound = self._known.version + 1
        if not is_missing(upper_bound):
            while not is_missing(upper_bound):
                upper_bound *= 2
            self._known = self._fetch(
                bisect_left(range(1, upper_bound), True, key=is_missing)
            )
        return self._known


def store(df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` under ``target`` with ``df`` and return the stored rows."""
    spark = df.sparkSession
    table = Table(spark, f"{resolve_target(spark, target, name)}/{name}")
    table.replace(df)
    return table.read()
