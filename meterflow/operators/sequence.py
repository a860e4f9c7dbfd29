"""Skew-resistant lag and as-of lookups that avoid shuffling a meter's whole series to one task.

One meter may account for a large share of all readings, so windows over readings are partitioned by
meter and day. State from earlier days is passed to each partition as one extra *seed* row, computed
from daily aggregates, which are bounded at one row per meter and calendar day.

The inputs have ``meter_id``, a ``ts`` that is unique within the meter, and any value columns.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, expr, greatest

from meterflow.functions.aggregates import last_row
from meterflow.functions.times import day_of, timestamp_literal
from meterflow.operators.hot_keys import salted_join
from meterflow.schema import METER_DAY, READING_KEY

_METER_DAY_WINDOW = "PARTITION BY meter_id, day ORDER BY ts"
_SHARDED_METER_DAY_WINDOW = "PARTITION BY day, shard, meter_id ORDER BY ts"
_METER_WINDOW = "PARTITION BY meter_id ORDER BY day"


def _carried_columns(readings: DataFrame) -> list[str]:
    return [name for name in readings.columns if name not in (*METER_DAY, "known_from")]


def with_day(readings: DataFrame) -> DataFrame:
    return (
        readings if "day" in readings.columns else readings.withColumn("day", day_of())
    )


def filter_to_meter_days(readings: DataFrame, meter_days: DataFrame) -> DataFrame:
    """Return the readings that fall on one of ``meter_days``."""
    return with_day(readings).join(
        meter_days.select(*METER_DAY), list(METER_DAY), "left_semi"
    )


def latest_before(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each meter's latest row strictly before ``cutoff``, with no lookback limit."""
    earlier_readings = readings.filter(col("ts") < timestamp_literal(cutoff))
    return earlier_readings.groupBy("meter_id").agg(
        *last_row(_carried_columns(readings), "ts")
    )


def daily_seeds(readings: DataFrame) -> DataFrame:
    """For each meter-day that has a reading, return the meter's latest reading before that day."""
    last_per_day = (
        with_day(readings)
        .groupBy(*METER_DAY)
        .agg(*last_row(_carried_columns(readings), "ts"))
    )
    next_day = expr(f"lead(day) OVER ({_METER_WINDOW})")
    return last_per_day.withColumn("day", next_day).filter("day IS NOT NULL")


def seeds_for_days(meter_days: DataFrame, readings: DataFrame) -> DataFrame:
    """For each of the distinct ``meter_days``, return the meter's latest reading before that day.

    If the readings have a ``known_from`` date, each is ignored for days before that date.
    """
    carried_cols = _carried_columns(readings)
    usable_from = date_add(day_of(), 1)
    if "known_from" in readings.columns:
        usable_from = greatest(usable_from, "known_from")
    candidates = (
        readings.groupBy("meter_id", usable_from.alias("day"))
        .agg(*last_row(carried_cols, "ts"))
        .selectExpr(*METER_DAY, f"struct({', '.join(carried_cols)}) AS reading")
    )
    return (
        candidates.unionByName(meter_days.select(*METER_DAY), allowMissingColumns=True)
        .selectExpr("*", f"max_by(reading, reading.ts) OVER ({_METER_WINDOW}) AS seed")
        .filter("reading IS NULL AND seed IS NOT NULL")
        .selectExpr(*METER_DAY, "seed.*")
    )


def _apply_seeded_window(
    readings: DataFrame,
    seeds: DataFrame,
    window_exprs: list[str],
    shard: Column | None = None,
) -> DataFrame:
    seeded = with_day(readings).unionByName(seeds)
    if shard is not None:
        seeded = seeded.withColumn("shard", shard).repartitionByRange(
            "day", "shard", "meter_id"
        )
    return seeded.selectExpr("*", *window_exprs).filter(day_of() == col("day"))


def with_previous(
    readings: DataFrame, seeds: DataFrame | None = None, shard: Column | None = None
) -> DataFrame:
    """Add ``day`` and the meter's previous reading as ``prev_*`` columns, preserving its nulls.

    Pass ``seeds`` (see ``seeds_for_days``) when ``readings`` contains only some days of the series.
    If ``shard`` (an expression on the meter) is given, the output is clustered by day and shard.
    """
    window = _METER_DAY_WINDOW if shard is None else _SHARDED_METER_DAY_WINDOW
    window_exprs = [
        f"lag({name}) OVER ({window}) AS prev_{name}"
        for name in _carried_columns(readings)
    ]
    return _apply_seeded_window(
        readings, daily_seeds(readings) if seeds is None else seeds, window_exprs, shard
    )


def with_previous_values(readings: DataFrame) -> DataFrame:
    """Like ``with_previous``, but each ``prev_*`` is the previous non-null value of its column."""
    carried_cols = _carried_columns(readings)
    last_per_day = (
        with_day(readings)
        .groupBy(*METER_DAY)
        .agg(
            *(
                expr(f"max_by({c}, if({c} IS NULL, NULL, ts)) AS {c}")
                for c in carried_cols
            )
        )
    )
    seeds = last_per_day.selectExpr(
        "meter_id",
        f"lead(day) OVER ({_METER_WINDOW}) AS day",
        *(
            f"last({name}, true) OVER ({_METER_WINDOW}) AS {name}"
            for name in carried_cols
        ),
    ).filter("day IS NOT NULL")
    preceding_rows_window = (
        f"{_METER_DAY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    window_exprs = [
        f"last({name}, true) OVER ({preceding_rows_window}) AS prev_{name}"
        for name in carried_cols
    ]
    return _apply_seeded_window(readings, seeds, window_exprs)


def find_adjacent_readings(lookup_keys: DataFrame, readings: DataFrame) -> DataFrame:
    """Find the previous and next reading for each of the distinct ``(meter_id, ts)`` lookup keys.

    ``prev_*`` is the latest reading strictly before ``ts``, with no lookback limit, and ``next_*``
    is the first at or after it on the same day. Only the requested days are sorted; every other
    day is aggregated to one row.
    """
    carried_cols = _carried_columns(readings)
    lookup_keys = with_day(lookup_keys.select(*READING_KEY))
    meter_days = lookup_keys.select(*METER_DAY).distinct()
    candidates = filter_to_meter_days(readings, meter_days).unionByName(
        seeds_for_days(meter_days, readings)
    )
    reading_structs = candidates.selectExpr(
        *METER_DAY, "ts", f"struct({', '.join(carried_cols)}) AS reading"
    )
    over_clause = f"IGNORE NULLS OVER ({_METER_DAY_WINDOW}, reading IS NOT NULL)"
    field_exprs = (
        f"{prefix}.{name} AS {prefix}_{name}"
        for prefix in ("prev", "next")
        for name in carried_cols
    )
    return (
        lookup_keys.unionByName(reading_structs, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"lag(reading) {over_clause} AS prev",
            f"lead(reading) {over_clause} AS next",
        )
        .filter("reading IS NULL")
        .selectExpr(*READING_KEY, *field_exprs)
    )


def asof_previous(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Left as-of join each row to the meter's latest reading strictly before it, as ``prev_*``.

    Rows may have duplicate or null keys. Each distinct key is looked up once.
    """
    adjacent = find_adjacent_readings(
        df.select(*READING_KEY).dropna().distinct(), readings
    )
    previous = adjacent.selectExpr(
        *READING_KEY, *(f"prev_{name}" for name in _carried_columns(readings))
    )
    return salted_join(df, previous, READING_KEY, "left")
