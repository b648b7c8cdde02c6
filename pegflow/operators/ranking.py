"""Top-k rankings and running totals that avoid shuffling a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id
from pyspark.sql.window import WindowSpec

from pegflow.functions.amounts import exact_sum, zero_if_null
from pegflow.sources.scratch import MaterializedFrame


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Prepend ``rank_no``, a 1-based row number per group. Use only on small inputs or before a top-k filter."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.select(row_number.alias("rank_no"), "*")


def top_k_per_group(
    df: DataFrame, order_by: Sequence[Column | str], k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group, with ``rank_no``. Each task emits only its local top ``k``."""
    candidates = df if within else df.orderBy(*order_by).limit(k)
    top_rows = with_row_number(candidates, order_by, within).filter(col("rank_no") <= k)
    return top_rows.withColumn("rank_no", col("rank_no").cast("long"))


def rank_all_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    amount: str | None = None,
) -> DataFrame:
    """Rank all rows within groups of any size. ``order_by`` must define a total order.

    Adds ``rank_no`` and ``group_size``. If ``amount`` is given, also adds ``amount_before`` (the exact sum over
    preceding rows) and ``group_amount``. Rows are range-partitioned and each partition is ranked independently;
    offsets are computed from just one summary row per partition and group.
    """
    # Range boundaries are sampled, so materialize the result to give both branches the same partitioning.
    partitioned = MaterializedFrame(
        df.repartitionByRange(*within, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    ).rows
    range_keys = [*within, "range_no"]

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return zero_if_null(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    group_window = Window.partitionBy(*within)
    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    agg_exprs = {"size": count("*")} | ({"amount": F.sum(amount)} if amount else {})
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(
            *range_keys,
            *[
                sum_preceding(name, group_window.orderBy("range_no")).alias(
                    f"{name}_offset"
                )
                for name in agg_exprs
            ],
            *[
                F.sum(name).over(group_window).alias(f"group_{name}")
                for name in agg_exprs
            ],
        )
    )
    rank_cols = [
        (col("size_offset") + F.row_number().over(range_window)).alias("rank_no"),
        "group_size",
    ]
    if amount:
        rank_cols += [
            exact_sum("amount_offset", sum_preceding(amount, range_window)).alias(
                "amount_before"
            ),
            "group_amount",
        ]
    return partitioned.join(offsets, range_keys).select(*rank_cols, *df.columns)
