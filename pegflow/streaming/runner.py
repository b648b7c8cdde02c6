"""Run streaming queries that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pegflow.config import Lookback
from pegflow.plans.ledger import Ledger
from pegflow.sources import files
from pegflow.sources.raw import read_source_stream
from pegflow.sources.scratch import MaterializedFrame, resolve_target
from pegflow.sources.tables import Table


@dataclass(frozen=True)
class Pace:
    """Trigger settings: run until caught up or, given an ``interval`` such as "1 minute", until stopped.

    A backlog is processed ``files_per_batch`` files at a time, which limits the scratch space used per micro-batch.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """Manages the inputs, tables and checkpoint of a named streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        name: str,
        pace: Pace,
    ):
        self.spark = spark
        self.source = source
        self.pace = pace
        self.path = f"{resolve_target(spark, target, 'stream')}/{name}"
        self.checkpoint = f"{self.path}_checkpoint"
        if files.exists(spark, self.path) and not files.exists(spark, self.checkpoint):
            # Batch IDs would restart at 0, and the tables would skip the new batches as replays.
            raise FileNotFoundError(
                f"{self.path} has lost its checkpoint; restore it or choose a new target"
            )

    def raw(self, table: str) -> DataFrame:
        return read_source_stream(
            self.spark, self.source, table, self.pace.files_per_batch
        )

    def tracked(self, window: Lookback | None = None) -> DataFrame:
        return Ledger(self.spark, self.source, window).track(
            self.raw("token_transfers")
        )

    def output(
        self,
        schema: StructType,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> Table:
        return Table(self.spark, self.path, schema, partition_by, sort_by)

    def state(self, schema: StructType, partition_by: str) -> Table:
        """Return the state table of rows from earlier batches. Commit it after the output, which is derived from it."""
        return Table(self.spark, f"{self.path}_state", schema, partition_by)

    def run(
        self,
        stream: DataFrame,
        batch_handler: Callable[[MaterializedFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``batch_handler`` with each micro-batch and its ID, which it must use as the load ID for writes.

        On restart, Spark replays the unfinished batch with the same ID, and tables that already committed it
        skip it. Materializing the batch evaluates it exactly once, which its stateful operators require even
        when the writes are skipped.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = MaterializedFrame(batch_df)
            try:
                batch_handler(batch, batch_id)
            finally:
                batch.discard()

        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(self, aggregate: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sync the output table with a streaming aggregate by upserting each micro-batch's updated rows."""
        table = self.output(aggregate.schema)
        self.run(
            aggregate,
            lambda batch, batch_id: table.merge(batch.rows, keys, load=batch_id),
            mode="update",
        )
        return table.read()
