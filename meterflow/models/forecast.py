"""Hourly demand forecasting per meter."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    countDistinct,
    desc,
    explode,
    floor,
    map_from_entries,
    median,
    percentile,
    row_number,
    struct,
    try_element_at,
)

from meterflow.analytics.demand import TIME_PROFILE_KEY, with_time_profile_key
from meterflow.functions.times import (
    HOUR,
    day_of,
    timestamp_literal,
    slot_grid,
    time_bucket,
    within,
)


def hourly_power(readings: DataFrame) -> DataFrame:
    """Return each meter's mean ``kw`` for every clock hour that has a power reading."""
    return (
        readings.filter("power_total IS NOT NULL")
        .groupBy("meter_id", time_bucket("ts", HOUR).alias("hour_start"))
        .agg(avg("power_total").alias("kw"))
    )


def fit_baselines(
    history: DataFrame, decay: float = 0.7, min_days: int = 7
) -> DataFrame:
    """Fit a baseline for each meter that has power readings on at least ``min_days`` dates.

    ``usual`` maps each day type and hour to the exponentially weighted median of its past values,
    where each value has ``decay`` times the weight of the next newer one. This adapts quickly to
    level shifts and is robust to a single outage or spike. ``level`` is the fallback for hours
    with no history.
    """
    hourly = with_time_profile_key(hourly_power(history), "hour_start")
    newest_first = Window.partitionBy("meter_id", *TIME_PROFILE_KEY).orderBy(
        desc("hour_start")
    )
    # percentile requires integer weights; adding 1 keeps even the oldest value's weight positive.
    weight = floor(F.pow(decay, row_number().over(newest_first)) * 2**40) + 1
    day_counts = hourly.groupBy("meter_id").agg(
        countDistinct(day_of("hour_start")).alias("n_days")
    )
    entry = struct(struct(*TIME_PROFILE_KEY), "kw")
    return (
        hourly.withColumn("weight", weight)
        .groupBy("meter_id", *TIME_PROFILE_KEY)
        .agg(percentile("kw", 0.5, col("weight")).alias("kw"))
        .groupBy("meter_id")
        .agg(
            map_from_entries(collect_list(entry)).alias("usual"),
            median("kw").alias("level"),
        )
        .join(day_counts.filter(col("n_days") >= min_days), "meter_id", "left_semi")
    )


def forecast(baselines: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Return each meter's ``forecast_kw`` for ``hours`` clock hours beginning at ``start``."""
    horizon = slot_grid(
        timestamp_literal(start), timestamp_literal(start + HOUR * (hours - 1)), HOUR
    )
    forecast_kw = coalesce(try_element_at("usual", struct(*TIME_PROFILE_KEY)), "level")
    grid = with_time_profile_key(
        baselines.withColumn("hour_start", explode(horizon)), "hour_start"
    )
    return grid.select("meter_id", "hour_start", forecast_kw.alias("forecast_kw"))


def backtest(readings: DataFrame, start: datetime, hours: int = 168) -> DataFrame:
    """Forecast using only the readings before ``start``, and join the actual values."""
    baselines = fit_baselines(readings.filter(col("ts") < timestamp_literal(start)))
    actual = hourly_power(readings.filter(within(start, start + HOUR * hours)))
    return (
        forecast(baselines, start, hours)
        .join(actual, ["meter_id", "hour_start"], "left")
        .selectExpr("meter_id", "hour_start", "kw AS actual_kw", "forecast_kw")
    )
