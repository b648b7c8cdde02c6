"""Active wallet counts and cohort retention per asset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from pegflow.config import Lookback
from pegflow.functions.addresses import wallet_or_null
from pegflow.functions.amounts import safe_ratio, total
from pegflow.functions.dates import dates_between, week_start
from pegflow.operators.holdings import HOLDING_KEY
from pegflow.operators.reshape import fill_dates
from pegflow.operators.transfers import explode_account_legs, get_distinct_wallets

ROLLING_DAYS = (1, 7, 30)


def rolling_active_wallets(transfers: DataFrame, lookback: Lookback) -> DataFrame:
    """Compute exact counts of new and 1-, 7- and 30-day active wallets per symbol for each date in ``lookback``.

    Each active day starts an interval that ends at the wallet's next active day. Counting intervals by length
    makes the rolling counts additive, which avoids exploding each wallet into every window it falls in.
    """
    max_days = max(ROLLING_DAYS)
    wallet_window = Window.partitionBy(*HOLDING_KEY).orderBy("block_date")
    interval_counts = (
        # Map non-wallet addresses to null, which is not counted, so symbols with no wallets still appear.
        explode_account_legs(transfers)
        .select(
            "asset_symbol",
            wallet_or_null("wallet_address").alias("wallet_address"),
            "block_date",
        )
        .distinct()
        .withColumns(
            {
                "stands_for": least(
                    datediff(lead("block_date").over(wallet_window), "block_date"),
                    lit(max_days),
                ),
                "newcomer": when(
                    row_number().over(wallet_window) == 1, col("wallet_address")
                ),
            }
        )
        .groupBy("asset_symbol", "block_date", "stands_for")
        .agg(
            count("wallet_address").alias("wallets"),
            count("newcomer").alias("newcomers"),
        )
    )
    age = col("age")
    metrics = {f"active_{days}d": total("wallets", age < days) for days in ROLLING_DAYS}
    metrics["new_wallets"] = total("newcomers", age == 0)
    daily = (
        interval_counts.withColumn(
            "age", explode(sequence(lit(0), col("stands_for") - 1))
        )
        .groupBy("asset_symbol", date_add("block_date", age).alias("block_date"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    return fill_dates(
        daily,
        ["asset_symbol"],
        dates_between(lookback.start, lookback.as_of),
        list(metrics),
    )


def wallet_cohort_retention(transfers: DataFrame) -> DataFrame:
    """Compute weekly retention per symbol, grouping wallets into cohorts by their first active week."""
    first_week = F.min("week").over(Window.partitionBy(*HOLDING_KEY))
    # Every wallet is active in its cohort's first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_wallets").over(
        Window.partitionBy("asset_symbol", "cohort_week")
    )
    return (
        get_distinct_wallets(
            transfers.withColumn("week", week_start("block_date")),
            ["asset_symbol", "week"],
        )
        .withColumn("cohort_week", first_week)
        .withColumn("week_offset", (datediff("week", "cohort_week") / 7).cast("long"))
        .groupBy("asset_symbol", "cohort_week", "week_offset")
        .agg(count("*").alias("active_wallets"))
        .select(
            "asset_symbol",
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_wallets",
        )
        .withColumn("retention", safe_ratio("active_wallets", "cohort_size"))
    )
