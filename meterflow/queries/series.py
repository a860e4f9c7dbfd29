"""Queries that deduplicate, resample and look up meter time series."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.times import DAY, start_of_day
from meterflow.operators import days, merge, registers, resample, sequence
from meterflow.queries.dates import MONTH_END, TODAY
from meterflow.schema import READING_COLUMNS, READING_KEY
from meterflow.sources.inputs import read_readings, read_table, read_tables


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of each meter's next load."""
    resume_points = days.resume_points(
        *read_tables(spark, data_dir, "meters", "readings_raw")
    )
    return resume_points.select("meter_id", "latest_date", "resume_date")


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the legacy table, keeping the first reading per meter and timestamp."""
    return merge.dedup_first(read_table(spark, data_dir, "legacy_readings"))


def days_to_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter-days whose slots are invalidated by the staged readings."""
    staged, stored = read_tables(spark, data_dir, "staged_readings", "readings_raw")
    staged_keys = merge.filter_valid_rows(staged).select(*READING_KEY).distinct()
    return days.days_to_rebuild(merge.anti_join_existing(staged_keys, stored), stored)


def first_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's earliest reading per 30-minute bucket."""
    return resample.first_per_bucket(read_readings(spark, data_dir))


def asof_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each staged reading to the meter's latest stored reading before it."""
    staged, stored = read_tables(spark, data_dir, "staged_readings", "readings_raw")
    joined = sequence.asof_previous(
        staged.select("arrival_id", *READING_KEY),
        stored.select("id", *READING_KEY, "power_total", "energy_kwh"),
    )
    return joined.select(
        "arrival_id",
        *READING_KEY,
        "prev_id",
        "prev_ts",
        "prev_power_total",
        "prev_energy_kwh"
    )


def latest_before(
    spark: SparkSession, data_dir: str, cutoff: datetime = MONTH_END
) -> DataFrame:
    """Return each meter's latest reading before ``cutoff``, as a period-end snapshot."""
    readings = read_readings(spark, data_dir).selectExpr(*READING_COLUMNS)
    return sequence.latest_before(readings, cutoff)


def resample_max_age(
    spark: SparkSession,
    data_dir: str,
    step: timedelta = timedelta(minutes=15),
    max_age: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Resample power and energy to a complete grid, forward-filling for at most ``max_age``."""
    readings = read_readings(spark, data_dir).select(
        *READING_KEY, "power_total", "energy_kwh"
    )
    return resample.resample_max_age(readings, step, max_age)


def interpolate_registers(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Linearly interpolate the energy register every 30 minutes through the end of ``today``."""
    return registers.interpolate_register(
        read_readings(spark, data_dir), start_of_day(today + DAY)
    )
