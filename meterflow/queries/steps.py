"""Queries for the individual steps of a load, used to trace values from source to storage."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from meterflow.functions import numbers, times
from meterflow.operators import clean, days, merge, resample, responses
from meterflow.plans.append import append_if_absent
from meterflow.queries.dates import REBUILD_END, REBUILD_START, TODAY
from meterflow.queries.working_copy import create_working_store
from meterflow.schema import (
    MEASURE_FIELDS,
    MEASURE_SOURCES,
    MEASURES,
    METER_DAY,
    READING_KEY,
    TIME_FIELDS,
)
from meterflow.sources.inputs import read_readings, read_table, read_tables

_ITEM_KEY = ("payload_id", "pos")


def _read_items(spark: SparkSession, data_dir: str, fields: Sequence[str]) -> DataFrame:
    return responses.scan_items(read_table(spark, data_dir, "payloads"), fields)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each item's 20 measurement fields to double."""
    items = _read_items(spark, data_dir, MEASURE_FIELDS)
    return clean.cast_numeric_fields(items, MEASURE_FIELDS).selectExpr(
        *_ITEM_KEY, *MEASURE_FIELDS
    )


def phase_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's four three-phase averages, without rounding."""
    averages = [
        numbers.phase_average(*fields).alias(measure)
        for measure, fields in MEASURE_SOURCES.items()
        if len(fields) == 3
    ]
    return coerce_numeric(spark, data_dir).select(*_ITEM_KEY, *averages)


def map_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each item's source fields to the 21 measure columns, without rounding."""
    return clean.map_fields(coerce_numeric(spark, data_dir))


def round_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ingest rounding to each item's 21 measures."""
    return clean.round_columns(map_fields(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw and parsed event time."""
    items = _read_items(spark, data_dir, ["ngaygio"])
    return items.select(
        *_ITEM_KEY, "ngaygio", times.parse_event_time("ngaygio").alias("ts")
    )


def parse_fallback_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw and parsed display time, the fallback for its event time."""
    items = _read_items(spark, data_dir, ["gio"])
    return items.select(*_ITEM_KEY, "gio", times.parse_fallback_time("gio").alias("ts"))


def drop_untimed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item its timestamp and drop the items that have none."""
    timestamped = clean.drop_untimed(
        clean.with_timestamp(_read_items(spark, data_dir, TIME_FIELDS))
    )
    return timestamped.select(*_ITEM_KEY, *READING_KEY)


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each meter's latest stored reading, including unconfigured meters."""
    return days.latest_dates(read_readings(spark, data_dir))


def day_range(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Build one fetch request per meter and day, from the meter's resume date to ``today``."""
    resume_points = days.resume_points(
        *read_tables(spark, data_dir, "meters", "readings_raw")
    )
    return days.build_fetch_requests(days.plan_fetch_days(resume_points, today))


def days_with_data(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Filter ``day_range`` to requests that returned items, whose days are loaded and rebuilt."""
    non_empty_payloads = read_table(spark, data_dir, "payloads").filter(
        responses.item_count() > 0
    )
    request_keys = non_empty_payloads.select(*responses.REQUEST_KEY).distinct()
    return day_range(spark, data_dir, today).join(
        request_keys, request_keys.columns, "left_semi"
    )


def day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rebuild time range for each stored meter-day."""
    start, end = times.day_bounds("day")
    meter_days = days.populated_days(read_readings(spark, data_dir))
    return meter_days.select(*METER_DAY, start.alias("from_ts"), end.alias("to_ts"))


def anti_join_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged readings whose key is not already stored, including duplicates."""
    staged, stored = read_tables(spark, data_dir, "staged_readings", "readings_raw")
    return merge.anti_join_existing(staged, stored, repeats=True).selectExpr(
        *staged.columns
    )


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged readings to an empty store and return their IDs and load timestamps."""
    store = create_working_store(spark, data_dir)
    append_if_absent(
        store, read_table(spark, data_dir, "staged_readings"), ["arrival_id"]
    )
    return store.raw.read().select("id", *READING_KEY, "created_at")


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-minute bucket of each stored reading."""
    bucket = times.time_bucket("ts").alias("bucket")
    return read_readings(spark, data_dir).select(*READING_KEY, bucket)


def range_horizon(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REBUILD_START,
    end: datetime = REBUILD_END,
) -> DataFrame:
    """Return the reading time at which each meter's grid ends when ``[start, end)`` is rebuilt."""
    return resample.range_horizon(read_readings(spark, data_dir), start, end)


def slot_grid(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REBUILD_START,
    end: datetime = REBUILD_END,
) -> DataFrame:
    """Generate each meter's slots from ``start`` up to its ``range_horizon``."""
    slots = explode(times.slot_grid(times.timestamp_literal(start), col("horizon")))
    return range_horizon(spark, data_dir, start, end).select(
        "meter_id", slots.alias("ts")
    )


def join_slots(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REBUILD_START,
    end: datetime = REBUILD_END,
) -> DataFrame:
    """Join each slot in ``slot_grid`` to its bucket's reading, without filling gaps."""
    readings = read_readings(spark, data_dir).filter(times.within(start, end))
    return resample.join_slots(slot_grid(spark, data_dir, start, end), readings)


def fill_from_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily slot's forward-filled measures and the previous reading's timestamp."""
    slots = resample.fill_from_previous(
        resample.daily_slots(read_readings(spark, data_dir))
    )
    return slots.selectExpr(*READING_KEY, "prev_ts", *MEASURES)


def flag_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily slot's ``is_interpolated`` flag and its bucket reading's timestamp."""
    slots = resample.flag_interpolated(
        resample.daily_slots(read_readings(spark, data_dir))
    )
    return slots.select(*READING_KEY, "reading_ts", "is_interpolated")


def round_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rebuild rounding to the legacy table's unrounded measures."""
    legacy_readings = read_table(spark, data_dir, "legacy_readings")
    return legacy_readings.withColumns(
        {name: numbers.round_measure(name) for name in MEASURES}
    )
