"""Working space in the shared folder named by ``spark.checkpoint.dir``, which outlives any executor."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pegflow.sources.files import TempFolder

# The checkpoint directory cannot be configured on a running session, so local mode can fall back to this variable.
LOCAL_SCRATCH_ENV_VAR = "PEGFLOW_LOCAL_SCRATCH"

# Unlike the default codec, zstd compresses hex strings to half their size.
COMPRESSION_CODEC = "zstd"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root under the session's checkpoint directory.

    There is no default location, and the environment variable fallback applies only in local mode.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        root = os.environ.get(LOCAL_SCRATCH_ENV_VAR)
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{root.rstrip('/')}/pegflow"


def resolve_target(spark: SparkSession, target: str | None, label: str) -> str:
    """Return a job's output directory: ``target`` if given, otherwise a new temporary one for a trial run."""
    return target or TempFolder(spark, get_scratch_root(spark), label).path


class MaterializedFrame:
    """An intermediate DataFrame, computed once and written to shared scratch storage.

    This truncates lineage like ``checkpoint()``. It also gives the optimizer accurate size statistics, whereas
    a checkpoint inherits an estimate that multiplies with every join in a loop. Set ``compact`` to use zstd
    compression when the data is mostly hashes and addresses.
    """

    def __init__(self, df: DataFrame, *, compact: bool = False, **aggregates: Column):
        spark = df.sparkSession
        self._aggregates = {"count": F.count("*"), **aggregates}
        self._folder = TempFolder(spark, get_scratch_root(spark), "step")
        df.write.parquet(
            self._folder.path, compression=COMPRESSION_CODEC if compact else None
        )
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)

    @cached_property
    def stats(self) -> dict:
        """The row count and requested aggregates, computed from the materialized rows on first access."""
        agg_exprs = [column.alias(name) for name, column in self._aggregates.items()]
        return self.rows.agg(*agg_exprs).first().asDict()

    @property
    def count(self) -> int:
        return self.stats["count"]

    def advance(self, df: DataFrame, **aggregates: Column) -> MaterializedFrame:
        """Materialize the next iteration's result, then discard this one."""
        next_frame = MaterializedFrame(df, **aggregates)
        self.discard()
        return next_frame

    def discard(self) -> None:
        self._folder.remove()


def discard(*frames: MaterializedFrame) -> None:
    for frame in frames:
        frame.discard()
