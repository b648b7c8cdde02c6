"""Link tables (edge lists) and skew-aware graph traversal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, stack

from pegflow.operators.skew import (
    SALT,
    find_hot_keys,
    replicate_for_salts,
    get_rows_per_salt,
    spread,
)
from pegflow.sources.scratch import MaterializedFrame


def directed_links(transfers: DataFrame) -> DataFrame:
    """Convert transfers to directed links from sender to receiver."""
    return transfers.withColumnsRenamed(
        {"from_address": "wallet", "to_address": "other"}
    )


def mutual_links(payments: DataFrame) -> DataFrame:
    """Return links in both directions for each wallet pair with a payment; ``weight`` is the pair's payment count."""
    both_directions = stack(
        lit(2), "from_address", "to_address", "to_address", "from_address"
    ).alias("wallet", "other")
    return (
        payments.select(both_directions)
        .groupBy("wallet", "other")
        .agg(count("*").alias("weight"))
    )


class LinkTable:
    """Links materialized for repeated joins on their source ``keys``. Use as a context manager.

    A large graph is partitioned and sorted once, with hot keys salted across partitions, so that each
    iteration shuffles only the per-wallet state.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str] = ("wallet",)):
        self._keys = list(keys)
        self._saved = MaterializedFrame(df)
        self.rows = self._saved.rows
        self._hot: MaterializedFrame | None = None
        if self._saved.count > get_rows_per_salt(df.sparkSession):
            self._hot = MaterializedFrame(find_hot_keys(self.rows, keys))
            salted = spread(self.rows, keys, self._hot.rows)
            self._placed = (
                salted.repartition(*keys, SALT)
                .sortWithinPartitions(*keys, SALT)
                .persist()
            )
            # Materialize the cache: the planner only knows its partitioning once it has been computed.
            self._placed.count()

    def follow(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state`` to its outgoing links."""
        if self._hot is None:
            return self.rows.join(state, self._keys)
        return self._placed.join(
            replicate_for_salts(state, self._keys, self._hot.rows), [*self._keys, SALT]
        ).drop(SALT)

    def __enter__(self) -> LinkTable:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._hot is not None:
            self._placed.unpersist()
            self._hot.discard()
        self._saved.discard()
