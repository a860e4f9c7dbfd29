"""Power quality queries."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import supply
from meterflow.sources.inputs import read_readings, read_tables


def phase_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's daily voltage and current imbalance."""
    return supply.phase_imbalance(read_readings(spark, data_dir))


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undervoltage, overvoltage and voltage loss events."""
    return supply.voltage_excursions(
        *read_tables(spark, data_dir, "readings_raw", "meters")
    )


def monthly_power_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's load-weighted power factor per month."""
    return supply.monthly_power_factor(read_readings(spark, data_dir))


def area_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return area outages: periods when several meters in an area all stopped reporting."""
    return supply.find_area_outages(
        *read_tables(spark, data_dir, "readings_raw", "meters")
    )


def voltage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of meters in each area that appear to share a feeder."""
    return supply.group_meters_by_voltage(
        *read_tables(spark, data_dir, "readings_raw", "meters")
    )
