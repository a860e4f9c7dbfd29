"""Determine which meter-days a job has to load or rebuild.

These functions need only ``meter_id`` and ``day`` from the stored readings, so
``Store.populated_days`` can be used in place of the raw table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    lag,
    last,
    last_day,
    lit,
    max_by,
    row_number,
    sequence,
    when,
)

from meterflow.defaults import INITIAL_DATE, LOOKBACK_DAYS
from meterflow.functions.times import day_range, month_of
from meterflow.operators.sequence import with_day
from meterflow.schema import METER_DAY, READING_KEY


def populated_days(readings: DataFrame) -> DataFrame:
    """Return the distinct meter-days that have a reading."""
    return with_day(readings).select(*METER_DAY).distinct()


def pack_day_bitmaps(readings: DataFrame, existing_bitmaps: DataFrame) -> DataFrame:
    """Merge the readings' days into ``(meter_id, month, days, latest_ts)`` rows, a bit per day."""
    new_bitmaps = with_day(readings).select(
        "meter_id",
        month_of("day").alias("month"),
        expr("shiftleft(1L, day(day)) AS days"),
        col("ts").alias("latest_ts"),
    )
    by_month = new_bitmaps.unionByName(existing_bitmaps).groupBy("meter_id", "month")
    return by_month.agg(
        bit_or("days").alias("days"), F.max("latest_ts").alias("latest_ts")
    )


def unpack_day_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Expand ``pack_day_bitmaps`` rows into meter-days."""
    calendar_days = bitmaps.withColumn(
        "day", explode(sequence("month", last_day("month")))
    )
    return calendar_days.filter("bit_get(days, day(day)) = 1").select(*METER_DAY)


def latest_populated_days(populated: DataFrame, n_days: int) -> DataFrame:
    """Return each meter's latest ``n_days`` populated days."""
    row_num = row_number().over(Window.partitionBy("meter_id").orderBy(desc("day")))
    return (
        populated.withColumn("place", row_num)
        .filter(col("place") <= n_days)
        .drop("place")
    )


def latest_dates(readings: DataFrame) -> DataFrame:
    """Return the date of each meter's latest reading, even if it is empty or future-dated."""
    return with_day(readings).groupBy("meter_id").agg(F.max("day").alias("latest_date"))


def resume_date(
    latest_date: Column | str,
    initial_date: date = INITIAL_DATE,
    lookback_days: int = LOOKBACK_DAYS,
) -> Column:
    return coalesce(date_sub(latest_date, lookback_days), lit(initial_date))


def resume_points(
    meters: DataFrame,
    readings: DataFrame,
    initial_date: date = INITIAL_DATE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Add each meter's ``latest_date`` and the ``resume_date`` at which its next load starts."""
    joined = meters.join(latest_dates(readings), "meter_id", "left")
    return joined.withColumn(
        "resume_date", resume_date("latest_date", initial_date, lookback_days)
    )


def plan_fetch_days(points: DataFrame, today: date) -> DataFrame:
    """Explode each resume point into one row per ``day`` up to ``today``. Skip future points."""
    return points.withColumn("day", explode(day_range(col("resume_date"), lit(today))))


def build_fetch_requests(plan: DataFrame) -> DataFrame:
    """Return the source request parameters for each planned day."""
    return plan.selectExpr("customer_code", "meter_id", "day AS fetch_date")


def with_adjacent_days(meter_days: DataFrame, populated: DataFrame) -> DataFrame:
    """Add ``previous_day`` and ``next_day``, the nearest ``populated`` days on either side."""

    def nearest_populated_day(order: Column) -> Column:
        window = Window.partitionBy("meter_id").orderBy(order, "populated_day")
        return last("populated_day", ignorenulls=True).over(window)

    markers = populated.selectExpr(*METER_DAY, "day AS populated_day")
    return (
        meter_days.unionByName(markers, allowMissingColumns=True)
        .withColumns(
            {
                "previous_day": nearest_populated_day(asc("day")),
                "next_day": nearest_populated_day(desc("day")),
            }
        )
        .filter("populated_day IS NULL")
        .drop("populated_day")
    )


def required_input_days(meter_days: DataFrame) -> DataFrame:
    """Return the meter-days that must be read to rebuild the given ``with_adjacent_days`` rows."""
    return meter_days.selectExpr("meter_id", "stack(2, day, previous_day) AS day")


def days_to_rebuild(new_readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the meter-days whose slots can change once ``new_readings`` are stored.

    ``reason`` is 'new_reading' for a day that contains one, and 'new_predecessor' for a later day
    whose leading slots are now forward-filled from one.
    """
    combined = new_readings.selectExpr(*READING_KEY, "true AS is_new").unionByName(
        stored.selectExpr(*READING_KEY, "false AS is_new")
    )
    days = (
        with_day(combined)
        .groupBy(*METER_DAY)
        .agg(
            count_if("is_new").alias("n_new"),
            max_by("is_new", "ts").alias("ends_with_new"),
        )
    )
    follows_new = lag("ends_with_new").over(
        Window.partitionBy("meter_id").orderBy("day")
    )
    reason = when(col("n_new") > 0, "new_reading").when(follows_new, "new_predecessor")
    return days.select(*METER_DAY, reason.alias("reason"), "n_new").filter(
        "reason IS NOT NULL"
    )
