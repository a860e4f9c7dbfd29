"""Queries for consumption and billing."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import energy
from meterflow.operators.merge import compute_upsert_changes
from meterflow.sources.inputs import read_table, read_tables
from meterflow.workspace import materialize


def billing_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings with their registers scaled to kWh."""
    return energy.scale_registers_to_kwh(
        *read_tables(spark, data_dir, "readings_raw", "meters")
    )


def interval_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kWh per meter and 30-minute interval."""
    return energy.interval_consumption(
        *read_tables(spark, data_dir, "readings_raw", "meters")
    )


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kWh per meter and day, in total and per tariff band."""
    return energy.daily_consumption(
        *read_tables(spark, data_dir, "readings_raw", "meters")
    )


def monthly_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's monthly energy by tariff band and its cost."""
    meters, tariffs = read_tables(spark, data_dir, "meters", "tariffs")
    return energy.monthly_bill(daily_consumption(spark, data_dir), meters, tariffs)


def customer_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up consumption by customer and month, with subtotals and a grand total."""
    meters = read_table(spark, data_dir, "meters")
    return energy.customer_rollup(daily_consumption(spark, data_dir), meters)


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten consumers per sector and week."""
    meters = read_table(spark, data_dir, "meters")
    return energy.top_consumers(daily_consumption(spark, data_dir), meters)


def net_energy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute import, export and net kWh per meter and day."""
    return energy.net_energy_daily(*read_tables(spark, data_dir, "payloads", "meters"))


def estimate_gap_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly energy in each long gap by distributing the gap's total across its hours."""
    return energy.estimate_gap_energy(
        *read_tables(spark, data_dir, "readings_raw", "meters")
    )


def rebill_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the credit or extra charge for each monthly bill changed by the staged readings."""
    table_names = ("staged_readings", "readings_raw", "meters", "tariffs")
    staged, stored, meters, tariffs = read_tables(spark, data_dir, *table_names)
    changes = materialize(compute_upsert_changes(staged, stored, "arrival_id"))
    return energy.bill_adjustments(stored, changes, meters, tariffs)
