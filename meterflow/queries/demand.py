"""Queries for power demand."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import demand
from meterflow.sources.inputs import read_readings, read_tables


def downsample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each meter's power to hourly values, with a time-weighted mean."""
    return demand.downsample_hourly(read_readings(spark, data_dir))


def rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's rolling 24-hour mean and peak demand at 30-minute intervals."""
    return demand.rolling_demand(read_readings(spark, data_dir))


def day_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one 48-element load vector per meter-day."""
    return demand.daily_load_vectors(read_readings(spark, data_dir))


def monthly_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's monthly peak demand and load factor."""
    return demand.monthly_peak_demand(read_readings(spark, data_dir))


def fleet_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide demand per 30-minute interval."""
    return demand.fleet_load_curve(read_readings(spark, data_dir))


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fleet peak and each customer's share of it."""
    return demand.coincident_peak(
        *read_tables(spark, data_dir, "readings_raw", "meters")
    )


def typical_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's typical hourly demand for weekdays and weekends."""
    return demand.typical_load_profile(read_readings(spark, data_dir))


def load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 30-minute intervals where demand is far from the meter's baseline for that time."""
    return demand.detect_load_anomalies(read_readings(spark, data_dir))


def load_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each meter's history at sustained level shifts in its weekday demand."""
    return demand.detect_load_level_shifts(read_readings(spark, data_dir))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate demand quantiles per sector and day."""
    return demand.approx_power_quantiles(
        *read_tables(spark, data_dir, "readings_raw", "meters")
    )
