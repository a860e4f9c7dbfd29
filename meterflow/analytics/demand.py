"""Demand reports in kW, per meter and for the fleet.

Windows and arrays that span a meter's full history contain slots, buckets or days, never raw
readings, so their size is bounded by the date range regardless of reporting frequency.
"""

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    hour,
    lead,
    max_by,
    median,
    min_by,
    pandas_udf,
    percentile,
    percentile_approx,
    sort_array,
    struct,
)

from meterflow.defaults import SLOT_INTERVAL
from meterflow.functions.kernels import find_change_points
from meterflow.functions.times import (
    DAY,
    HOUR,
    day_of,
    day_type,
    interval_literal,
    month_of,
    seconds_between,
    time_bucket,
)
from meterflow.operators.fleet import join_meter_setting
from meterflow.operators.resample import first_per_bucket, resample_thinned
from meterflow.schema import METER_DAY, READING_KEY

TIME_PROFILE_KEY = ("day_type", "hour_of_day")

_SLOTS_PER_DAY = DAY // SLOT_INTERVAL
_NOISE_KW = 0.001


def _select_power(readings: DataFrame) -> DataFrame:
    return readings.select(*READING_KEY, "power_total")


def _resample_power(readings: DataFrame) -> DataFrame:
    return resample_thinned(_select_power(readings))


def _drop_null_power(df: DataFrame) -> DataFrame:
    return df.where("power_total IS NOT NULL")


def with_time_profile_key(df: DataFrame, ts_col: str) -> DataFrame:
    """Add the ``day_type`` and ``hour_of_day`` grouping columns, derived from ``ts_col``."""
    return df.withColumns({"day_type": day_type(ts_col), "hour_of_day": hour(ts_col)})


def downsample_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate power per meter and clock hour.

    ``weighted_kw`` is a time-weighted mean in which each value holds until the next reading.
    """
    hour_window = Window.partitionBy("meter_id", "hour_start").orderBy("ts")
    end_ts = coalesce(
        lead("ts").over(hour_window), col("hour_start") + interval_literal(HOUR)
    )
    return (
        _drop_null_power(_select_power(readings))
        .withColumn("hour_start", time_bucket("ts", HOUR))
        .withColumn("held", seconds_between("ts", end_ts))
        .groupBy("meter_id", "hour_start")
        .agg(
            count("*").alias("n_readings"),
            min_by("power_total", "ts").alias("first_kw"),
            max_by("power_total", "ts").alias("last_kw"),
            F.min("power_total").alias("min_kw"),
            F.max("power_total").alias("max_kw"),
            expr("sum(power_total * held) / sum(held) AS weighted_kw"),
        )
    )


def rolling_demand(readings: DataFrame, duration: timedelta = DAY) -> DataFrame:
    """Compute each meter's rolling mean and peak over the slots in ``(ts - duration, ts]``."""
    seconds = (duration - SLOT_INTERVAL).total_seconds()
    window_sql = f"(PARTITION BY meter_id ORDER BY ts RANGE INTERVAL '{seconds}' SECOND PRECEDING)"
    return _resample_power(readings).selectExpr(
        *READING_KEY,
        f"count(power_total) OVER {window_sql} AS n_values",
        f"avg(power_total) OVER {window_sql} AS mean_kw",
        f"max(power_total) OVER {window_sql} AS max_kw",
    )


def daily_load_vectors(readings: DataFrame) -> DataFrame:
    """Build a 48-value load curve per meter-day.

    ``quality`` flags each slot as read (R), filled (F) or missing (-).
    """
    slot_sql = "struct(ts, power_total, if(is_interpolated, 'F', 'R') AS mark)"
    padding_sql = f"array_repeat(double(NULL), {_SLOTS_PER_DAY} - size(slots))"
    return (
        _resample_power(readings)
        .groupBy(*METER_DAY)
        .agg(expr(f"sort_array(collect_list({slot_sql})) AS slots"))
        .selectExpr(
            *METER_DAY,
            f"concat(slots.power_total, {padding_sql}) AS power_kw",
            f"rpad(array_join(slots.mark, ''), {_SLOTS_PER_DAY}, '-') AS quality",
        )
    )


def monthly_peak_demand(readings: DataFrame) -> DataFrame:
    """Compute each meter's monthly peak, peak time and load factor, excluding filled slots."""
    return (
        _drop_null_power(_resample_power(readings))
        .where("NOT is_interpolated")
        .groupBy("meter_id", month_of("day").alias("month"))
        .agg(
            count("*").alias("n_slots"),
            F.max("power_total").alias("peak_kw"),
            expr("min(struct(-power_total, ts)).ts AS peak_ts"),
            avg("power_total").alias("mean_kw"),
        )
        .withColumn("load_factor", expr("if(peak_kw > 0, mean_kw / peak_kw, NULL)"))
    )


def fleet_load_curve(readings: DataFrame) -> DataFrame:
    """Compute total fleet demand per half hour and the portion that comes from filled slots."""
    return (
        _drop_null_power(_resample_power(readings))
        .groupBy("ts")
        .agg(
            count("*").alias("n_meters"),
            count_if("is_interpolated").alias("n_filled"),
            expr("round(sum(power_total), 2) AS total_kw"),
            expr("round(sum(if(is_interpolated, power_total, 0)), 2) AS filled_kw"),
        )
    )


def coincident_peak(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each customer's demand and share at the daily peak slot of the listed meters."""
    customer_demand = (
        _drop_null_power(_resample_power(readings))
        .join(meters.select("meter_id", "customer_code"), "meter_id")
        .groupBy(col("ts").alias("peak_ts"), "customer_code")
        .agg(F.sum("power_total").alias("kw"))
    )
    daily_peaks = (
        customer_demand.groupBy("peak_ts")
        .agg(expr("round(sum(kw), 2) AS fleet_kw"))
        .groupBy(day_of("peak_ts").alias("day"))
        .agg(
            expr("min(struct(-fleet_kw, peak_ts)).peak_ts AS peak_ts"),
            F.max("fleet_kw").alias("fleet_kw"),
        )
    )
    # Safe to broadcast: there is one peak per calendar day, regardless of fleet size.
    return (
        customer_demand.join(broadcast(daily_peaks), "peak_ts")
        .selectExpr(
            "day", "customer_code", "peak_ts", "fleet_kw", "round(kw, 2) AS customer_kw"
        )
        .withColumn("share", expr("if(fleet_kw > 0, customer_kw / fleet_kw, NULL)"))
    )


def typical_load_profile(readings: DataFrame) -> DataFrame:
    """Compute exact percentiles of each meter's half-hourly demand, by day type and hour."""
    quantiles = percentile("power_total", [0.1, 0.5, 0.9])
    return (
        with_time_profile_key(
            _drop_null_power(first_per_bucket(_select_power(readings))), "bucket"
        )
        .groupBy("meter_id", *TIME_PROFILE_KEY)
        .agg(count("*").alias("n_values"), quantiles.alias("kw"))
        .selectExpr(
            "* EXCEPT (kw)", "kw[0] AS p10_kw", "kw[1] AS median_kw", "kw[2] AS p90_kw"
        )
    )


def detect_load_anomalies(
    readings: DataFrame, threshold: float = 6, min_samples: int = 8
) -> DataFrame:
    """Return half hours more than ``threshold`` median absolute deviations from the baseline.

    The baseline is the meter's median demand for the same day type and hour.
    """
    window = Window.partitionBy("meter_id", *TIME_PROFILE_KEY)
    baseline = {
        "median_kw": median("power_total").over(window),
        "n": count("*").over(window),
    }
    deviation = expr("abs(power_total - median_kw)")
    mad = col("mad_kw")
    return (
        with_time_profile_key(
            _drop_null_power(first_per_bucket(_select_power(readings))), "bucket"
        )
        .withColumns(baseline)
        .where(col("n") >= min_samples)
        .withColumn("mad_kw", median(deviation).over(window))
        .where((mad > _NOISE_KW) & (deviation - threshold * mad > _NOISE_KW))
        .select("meter_id", "bucket", "power_total", "median_kw", "mad_kw")
    )


def detect_load_level_shifts(
    readings: DataFrame,
    min_buckets: int = 12,
    min_days: int = 3,
    max_spread: float = 0.5,
    min_shift: float = 0.2,
) -> DataFrame:
    """Segment each meter's weekday means at sustained level shifts; see ``find_change_points``."""

    @pandas_udf("array<int>")
    def change_points_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: find_change_points(values, min_days, max_spread, min_shift)
        )

    weekday_means = (
        _drop_null_power(
            first_per_bucket(_select_power(readings).where(day_type("ts") == "weekday"))
        )
        .groupBy("meter_id", day_of("bucket").alias("day"))
        .agg(avg("power_total").alias("kw"), count("*").alias("n"))
        .where(col("n") >= min_buckets)
        .groupBy("meter_id")
        .agg(sort_array(collect_list(struct("day", "kw"))).alias("days"))
    )
    segments_sql = """transform(starts, (start, i) ->
        slice(days, start + 1, coalesce(get(starts, i + 1), size(days)) - start))"""
    return (
        weekday_means.withColumn("starts", change_points_udf("days.kw"))
        .selectExpr("meter_id", f"explode({segments_sql}) AS days")
        .selectExpr(
            "meter_id",
            "array_min(days.day) AS first_day",
            "array_max(days.day) AS last_day",
            "bigint(size(days)) AS n_days",
            "aggregate(days.kw, 0D, (total, kw) -> total + kw) / size(days) AS mean_kw",
        )
    )


def approx_power_quantiles(
    readings: DataFrame, meters: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p95 and p99 power per sector and day, within ``1 / accuracy`` rank error."""
    quantiles = percentile_approx("power_total", [0.5, 0.95, 0.99], accuracy)
    return (
        join_meter_setting(_drop_null_power(_select_power(readings)), meters, "sector")
        .groupBy("sector", "day")
        .agg(count("*").alias("n_values"), quantiles.alias("kw"))
        .selectExpr(
            "* EXCEPT (kw)", "kw[0] AS p50_kw", "kw[1] AS p95_kw", "kw[2] AS p99_kw"
        )
    )
