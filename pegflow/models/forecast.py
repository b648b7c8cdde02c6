"""Forecast daily transfer counts as a linear trend per symbol, multiplied by a weekday seasonality shared by all symbols.

Both components are fitted to medians, so a one-day spike does not inflate the next week's forecast. After the first
aggregation the data has one row per symbol and day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    median,
    regr_avgx,
    regr_slope,
    weekday,
    when,
)

from pegflow.functions.amounts import zero_if_null, safe_ratio, total
from pegflow.functions.dates import dates_between
from pegflow.operators.reshape import fill_dates


def _daily_counts(
    transfers: DataFrame, train_end_date: date, end_date: date
) -> DataFrame:
    """Count transfers per symbol for every day since its first transfer, for symbols first seen by ``train_end_date``."""
    daily = (
        transfers.filter(col("block_date") <= end_date)
        .groupBy("asset_symbol", "block_date")
        .agg(count("*").alias("actual_count"))
    )
    start_date = F.min("block_date")
    date_range = when(start_date <= train_end_date, dates_between(start_date, end_date))
    return fill_dates(daily, ["asset_symbol"], date_range, ["actual_count"])


def _with_weekday_seasonality(daily: DataFrame) -> DataFrame:
    """Add ``pattern``, the seasonal index: the weekday's median ratio of daily total to weekly mean, or 1 if unknown."""
    day_window, week_window, weekday_window = map(
        Window.partitionBy, ("block_date", "week_no", weekday("block_date"))
    )
    return (
        daily.withColumn("day_total", F.sum("known_count").over(day_window))
        .withColumn(
            "against_week", safe_ratio("day_total", avg("day_total").over(week_window))
        )
        .withColumn(
            "pattern", coalesce(median("against_week").over(weekday_window), lit(1.0))
        )
    )


def _with_trend(daily: DataFrame) -> DataFrame:
    """Add ``trend``: the least-squares line through the weekly medians of each symbol's deseasonalized counts."""
    symbol_window = Window.partitionBy("asset_symbol")
    symbol_week_window = Window.partitionBy("asset_symbol", "week_no")
    with_levels = daily.withColumns(
        {
            "level": median(safe_ratio("known_count", "pattern")).over(
                symbol_week_window
            ),
            "midweek": avg("day_no").over(symbol_week_window),
        }
    )
    slope = zero_if_null(regr_slope("level", "midweek").over(symbol_window))
    days_from_centre = col("day_no") - regr_avgx("level", "midweek").over(symbol_window)
    return with_levels.withColumn(
        "trend", avg("level").over(symbol_window) + slope * days_from_centre
    )


def forecast_transfer_counts(
    transfers: DataFrame, train_end_date: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast counts per symbol and day after ``train_end_date``, alongside the actual count and a mean baseline."""
    day_offset = datediff("block_date", lit(train_end_date))
    daily = _daily_counts(
        transfers, train_end_date, train_end_date + timedelta(days=horizon_days)
    ).withColumns(
        {
            "day_no": day_offset,
            "week_no": ceil(day_offset / 7),
            "known_count": when(day_offset <= 0, col("actual_count")),
        }
    )
    training_days = 1 - F.min("day_no").over(Window.partitionBy())
    baseline = (
        F.sum("known_count").over(Window.partitionBy("asset_symbol")) / training_days
    )
    forecast = greatest(col("trend") * col("pattern"), lit(0.0))
    return (
        _with_trend(_with_weekday_seasonality(daily))
        .withColumns({"baseline_count": baseline, "forecast_count": forecast})
        .filter("day_no > 0")
        .select(
            "asset_symbol",
            "block_date",
            "actual_count",
            "baseline_count",
            "forecast_count",
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> dict[str, float]:
    """Return the total actual count and the total absolute errors of the forecast and the mean baseline."""
    actual = col("actual_count")
    errors = [
        total(F.abs(col(f"{name}_count") - actual)).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return (
        forecast.agg(total("actual_count").alias("actual_transfers"), *errors)
        .first()
        .asDict()
    )
