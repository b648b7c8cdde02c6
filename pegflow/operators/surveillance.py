"""Detect suspicious wallet activity that net flow alone does not reveal, for analyst review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    collect_list,
    date_add,
    explode,
    get,
    last,
    lit,
    size,
    sqrt,
    transform,
    try_multiply,
    when,
)

from pegflow.functions.amounts import (
    MAX_DECIMALS,
    to_approx_tokens,
    to_base_units,
    exact_difference,
    safe_ratio,
    sign_of_weighted_squares,
)
from pegflow.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, micros_between
from pegflow.operators.holdings import HOLDING_KEY, wallet_days
from pegflow.operators.transfers import explode_account_legs

BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3


def unusual_wallet_days(
    tracked: DataFrame, start: date, min_deviation: int = 10_000, sigmas: int = 3
) -> DataFrame:
    """Find days from ``start`` onward on which a holding's net flow is an outlier versus its previous active days.

    An outlier differs from the mean by more than both ``min_deviation`` tokens and ``sigmas`` standard deviations.
    Both checks use integer arithmetic without division or square roots, avoiding rounding errors at the thresholds.
    """
    baseline_window = (
        Window.partitionBy(*HOLDING_KEY)
        .orderBy("block_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    daily_flows = (
        wallet_days(tracked)
        .withColumn("net_flow", exact_difference("inflow", "outflow"))
        .withColumns(
            {
                "baseline": collect_list("net_flow").over(baseline_window),
                "prior_net_flow": F.sum("net_flow").over(baseline_window),
            }
        )
        .withColumn("prior_days", size("baseline").cast("long"))
        .filter((col("block_date") >= start) & (col("prior_days") >= MIN_BASELINE_DAYS))
    )

    def sum_offset_powers(power: int) -> Column:
        return aggregate("offsets", lit(0.0), lambda acc, offset: acc + offset**power)

    count = col("prior_days")
    deviation = col("deviation")
    scaled_stddev = col("spread")
    threshold = count * lit(f"{min_deviation}E{MAX_DECIMALS}").cast("decimal(38,0)")
    # Shifting by the first value gives exactly 0 for a constant baseline and avoids cancellation with large values.
    offsets = transform(
        "baseline",
        lambda flow: exact_difference(flow, get("baseline", 0)).cast("double"),
    )
    # With all deviations from the mean scaled by n, the check is n * deviation^2 > sigmas^2 * sum(residuals^2).
    residuals = transform(
        "baseline",
        lambda flow: count * to_base_units(flow) - to_base_units("prior_net_flow"),
    )
    weights = array_append(
        array_repeat(lit(-(sigmas**2)).cast("long"), size("baseline")), count
    )
    return (
        daily_flows.withColumn(
            "deviation",
            count * to_base_units("net_flow") - to_base_units("prior_net_flow"),
        )
        .filter(~deviation.between(0 - threshold, threshold))
        .filter(
            sign_of_weighted_squares(array_append(residuals, deviation), weights) > 0
        )
        .withColumns({"deviation": to_approx_tokens(deviation), "offsets": offsets})
        .withColumn(
            "spread", sqrt(count * sum_offset_powers(2) - sum_offset_powers(1) ** 2)
        )
        .withColumn("z_score", safe_ratio(deviation, scaled_stddev))
        .select(
            *HOLDING_KEY,
            "block_date",
            "net_flow",
            "prior_days",
            "prior_net_flow",
            "z_score",
        )
    )


def pass_through_transfers(payments: DataFrame) -> DataFrame:
    """Find outflows that are 95% to 100% of the wallet's most recent prior inflow and within 24 hours of it.

    The as-of join uses a window partitioned by holding and day, which distributes hot wallets such as exchanges
    across many tasks. Inflows are also replicated to the next day, the only other day on which they can match.
    """
    flows = (
        explode_account_legs(payments)
        .groupBy(*HOLDING_KEY, "block_date", "block_timestamp", "sends")
        .agg(F.sum("amount").alias("amount"))
    )
    is_outflow = col("sends")
    day = col("block_date")
    partition_days = when(is_outflow, array(day)).otherwise(
        array(day, date_add(day, 1))
    )
    # Outflows sort before inflows with the same timestamp, so they match only strictly earlier inflows.
    daily_window = Window.partitionBy(*HOLDING_KEY, "day").orderBy(
        "block_timestamp", is_outflow.desc()
    )
    running_window = daily_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def get_latest_inflow(column: str) -> Column:
        return last(when(~is_outflow, col(column)), ignorenulls=True).over(
            running_window
        )

    matched = flows.withColumn("day", explode(partition_days)).select(
        *HOLDING_KEY,
        "sends",
        col("block_timestamp").alias("sent_at"),
        get_latest_inflow("block_timestamp").alias("received_at"),
        col("amount").alias("sent_amount"),
        get_latest_inflow("amount").alias("received_amount"),
    )
    received_units = to_base_units("received_amount")
    retained_units = received_units - to_base_units("sent_amount")
    return matched.filter(
        is_outflow
        & (
            micros_between("received_at", "sent_at")
            <= SECONDS_PER_DAY * MICROS_PER_SECOND
        )
        & (col("sent_amount") <= col("received_amount"))
        & (try_multiply(retained_units, lit(20)) <= received_units)
    ).drop("sends")
