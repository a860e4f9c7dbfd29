"""Data quality queries that check the completeness and validity of the stored data."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import coverage, validation
from meterflow.defaults import INITIAL_DATE
from meterflow.operators.merge import find_key_violations
from meterflow.queries.dates import TODAY, YESTERDAY
from meterflow.sources.inputs import read_readings, read_table, read_tables
from meterflow.workspace import materialize, new_temp_path

_KEYED_TABLES = ("readings_raw", "readings_30min", "staged_readings", "legacy_readings")


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the four readings tables."""
    violations = [
        find_key_violations(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in _KEYED_TABLES
    ]
    return reduce(DataFrame.unionByName, violations)


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each 30-minute slot to its source readings."""
    return coverage.fill_provenance(read_readings(spark, data_dir))


def reconcile_30min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored 30-minute table against a fresh rebuild."""
    return coverage.reconcile_slots(
        *read_tables(spark, data_dir, "readings_30min", "readings_raw")
    )


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each meter-day is measured, filled or missing slots."""
    return coverage.daily_completeness(read_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long gaps in each meter's time series."""
    return coverage.reading_gaps(read_readings(spark, data_dir))


def missing_days(
    spark: SparkSession,
    data_dir: str,
    last_day: date = YESTERDAY,
    requests_dir: str | None = None,
) -> DataFrame:
    """Find the meter-days that loads have missed.

    Those not yet requested are written as repair requests to the new directory ``requests_dir``.
    """
    tables = read_tables(spark, data_dir, "meters", "readings_raw", "repair_requests")
    missing = materialize(coverage.find_missing_days(*tables, INITIAL_DATE, last_day))
    requests = coverage.build_repair_requests(missing)
    requests.write.parquet(requests_dir or new_temp_path(spark, "repair_requests"))
    return missing


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion delay of each meter-day's readings."""
    return coverage.late_arrivals(read_readings(spark, data_dir))


def meter_status(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Report meter status by comparing the configured meters with the stored readings."""
    return coverage.meter_status(
        *read_tables(spark, data_dir, "meters", "readings_raw"), today
    )


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct meters reporting per day and over the trailing week."""
    return coverage.approx_active_meters(read_readings(spark, data_dir))


def register_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in the cumulative energy registers."""
    return validation.find_register_regressions(read_readings(spark, data_dir))


def balance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose totals do not match the sum of their components."""
    return validation.find_balance_violations(read_readings(spark, data_dir))


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that repeatedly report identical values while under load."""
    return validation.find_stuck_readings(read_readings(spark, data_dir))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage and value range of each measure per day."""
    return validation.profile_measures(read_readings(spark, data_dir))


def energy_power_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare register energy with the energy derived from the power readings."""
    return validation.energy_power_mismatch(
        *read_tables(spark, data_dir, "readings_raw", "meters")
    )
