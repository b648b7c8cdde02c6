"""Table storage: atomic writes, idempotent loads and retention of obsolete data files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, raise_error, struct

from pegflow.sources import scratch, tables
from pegflow.sources.tables import Table
from tests.comparison import rows
from tests.settings import stopped_at


@pytest.fixture
def pairs(spark):
    def make_df(*key_values):
        structs = [
            struct(lit(key).cast("long").alias("key"), lit(value).alias("value"))
            for key, value in key_values
        ]
        return spark.range(1).select(inline(array(*structs)))

    return make_df


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, target, pairs):
    assert rows(Table(spark, target, pairs((1, "a")).schema).read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, target).read()


def test_failed_write_preserves_existing_rows(spark, target, pairs):
    table = Table(spark, target)
    table.replace(pairs((1, "old")))
    with stopped_at("commits/"):
        table.replace(pairs((1, "uncommitted")))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            pairs((1, "x")).withColumn("value", raise_error("bad row").cast("string"))
        )
    assert rows(Table(spark, target).read()) == [(1, "old")]


def test_previous_snapshot_stays_readable_after_replace(spark, target, pairs):
    table = Table(spark, target)
    table.replace(pairs((1, "old")))
    previous_df = table.read()
    table.replace(pairs((2, "new")))
    (obsolete_folder,) = table.obsolete_folders()
    assert rows(table.read()) == [(2, "new")]
    assert (
        rows(previous_df) == rows(spark.read.parquet(obsolete_folder)) == [(1, "old")]
    )


def test_loads_are_idempotent_in_any_order(spark, target, pairs):
    for load_id in (1, 2, 2, 5, 3, 1, 5):
        Table(spark, target).append(pairs((load_id, "row")), load_id)
    table = Table(spark, target)
    assert [key for key, _ in rows(table.read())] == [1, 2, 3, 5]
    assert not table.has_load(4)


def test_partitions_are_replaced_and_dropped_independently(spark, target, pairs):
    table = Table(spark, target, partition_by="key")
    table.replace(pairs((-1, "a"), (2, "b"), (3, "c")))
    untouched_files = table.read(["-1"]).inputFiles()
    table.replace_partitions(pairs((2, "B"), (4, "D")), drop=["3"])
    assert rows(table.read()) == [(-1, "a"), (2, "B"), (4, "D")]
    assert table.read_near(pairs((-1, "x"), (9, "y"))).inputFiles() == untouched_files


def test_merge_handles_upserts_deletes_and_null_keys(spark, target, pairs):
    table = Table(spark, target)
    table.merge(pairs((1, "a"), (2, "b"), (3, "c"), (None, "n")), ["key"])
    table.merge(
        pairs((2, "B"), (None, "N"), (4, "d")),
        ["key"],
        deletes=pairs((1, ""), (2, ""), (3, "")),
    )
    table.merge(pairs((1, "back")), ["key"])
    assert rows(Table(spark, target).read()) == [
        (1, "back"),
        (2, "B"),
        (4, "d"),
        (None, "N"),
    ]


def test_small_writes_are_compacted(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PIECES", 3)
    append_table = Table(spark, f"{tmp_path}/a", partition_by="key")
    merge_table = Table(spark, f"{tmp_path}/m")
    for load_id in range(7):
        append_table.append(pairs((1, str(load_id))), load_id)
        merge_table.merge(
            pairs((load_id, "kept")),
            ["key"],
            deletes=pairs((load_id - 2, "")),
            load=load_id,
        )
    assert [value for _, value in rows(append_table.read())] == list("0123456")
    assert rows(merge_table.read()) == [(5, "kept"), (6, "kept")]
    for table in (append_table, merge_table):
        assert len({Path(path).parent for path in table.read().inputFiles()}) < 3
        assert all(table.has_load(load_id) for load_id in range(7))


def test_materialized_frame_collects_stats_and_deletes_files_on_advance(spark):
    materialized = scratch.MaterializedFrame(spark.range(10), largest=F.max("id"))
    files = materialized.rows.inputFiles()
    assert materialized.stats == {"count": 10, "largest": 9}
    assert materialized.advance(materialized.rows.filter("id < 3")).count == 3
    assert all(
        scratch.get_scratch_root(spark).removeprefix("file:") in path for path in files
    )
    assert not any(Path(path.removeprefix("file://")).exists() for path in files)


def test_scratch_root_requires_checkpoint_dir_on_cluster(monkeypatch):
    def make_fake_session(master: str, **conf: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_scratch_root(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work/pegflow"
    )
    monkeypatch.setenv(scratch.LOCAL_SCRATCH_ENV_VAR, "/scratch")
    assert scratch.get_scratch_root(make_fake_session("local[2]")) == "/scratch/pegflow"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_fake_session("yarn"))
