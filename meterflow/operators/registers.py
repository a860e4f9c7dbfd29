"""Operators on cumulative registers, in the registers' native units."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, explode, expr, last, least, when

from meterflow.defaults import SLOT_INTERVAL
from meterflow.functions.times import (
    MICROSECOND,
    timestamp_literal,
    interval_literal,
    seconds_between,
    slot_grid,
    time_bucket,
)
from meterflow.operators.sequence import with_day, with_previous
from meterflow.schema import METER_DAY, READING_KEY


def daily_advance(readings: DataFrame, registers: Sequence[str]) -> DataFrame:
    """Sum each register's deltas per meter-day that has a reading; null if there are no deltas.

    A delta is the difference between consecutive non-null values, attributed to the earlier one's
    day. A negative delta counts as 0, because registers reset when a device is replaced.
    """
    preceding_rows_window = (
        Window.partitionBy(*METER_DAY)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_days_window = (
        Window.partitionBy("meter_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def delta_sql(start: str, end: str) -> str:
        return f"if({end} < {start}, 0D, {end} - {start})"

    agg_exprs = [
        expr(agg_sql)
        for name in registers
        for agg_sql in (
            f"sum({delta_sql(f'prev_{name}', name)}) AS within_{name}",
            f"min_by({name}, if({name} IS NULL, NULL, ts)) AS first_{name}",
            f"max_by({name}, if({name} IS NULL, NULL, ts)) AS last_{name}",
        )
    ]
    return (
        with_day(readings.select(*READING_KEY, *registers))
        .withColumns(
            {f"prev_{c}": last(c, True).over(preceding_rows_window) for c in registers}
        )
        .groupBy(*METER_DAY)
        .agg(*agg_exprs)
        .withColumns(
            {
                f"next_{c}": last(f"first_{c}", True).over(later_days_window)
                for c in registers
            }
        )
        .withColumns(
            {f"over_{c}": expr(delta_sql(f"last_{c}", f"next_{c}")) for c in registers}
        )
        .selectExpr(
            *METER_DAY,
            *(
                f"coalesce(within_{c} + over_{c}, within_{c}, over_{c}) AS {c}"
                for c in registers
            ),
        )
    )


def interpolate_register(
    readings: DataFrame,
    end: datetime,
    register: str = "energy_kwh",
    step: timedelta = SLOT_INTERVAL,
) -> DataFrame:
    """Interpolate the register at each clock-aligned step before ``end``.

    The output spans each meter's first to last value. Values between readings are linearly
    interpolated and flagged ``is_estimated``; they are null where the register decreases.
    """
    pairs = with_previous(
        readings.select(*READING_KEY, register).dropna(subset=register)
    )
    exclusive_start = coalesce("prev_ts", col("ts") - interval_literal(MICROSECOND))
    timestamps = slot_grid(
        time_bucket(exclusive_start, step) + interval_literal(step),
        least("ts", timestamp_literal(end - MICROSECOND)),
        step,
    )
    prev_value = col(f"prev_{register}")
    next_value = col(register)
    fraction = seconds_between("prev_ts", "instant") / seconds_between("prev_ts", "ts")
    is_estimated = col("instant") != col("ts")
    value = when(~is_estimated, next_value).when(
        next_value >= prev_value, prev_value + (next_value - prev_value) * fraction
    )
    return pairs.withColumn("instant", explode(timestamps)).select(
        "meter_id",
        col("instant").alias("ts"),
        value.alias(register),
        is_estimated.alias("is_estimated"),
    )
