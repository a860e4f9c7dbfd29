"""Resample irregular readings onto a regular time grid.

Two readings determine a slot. Its *bucket reading* is the earliest in ``[slot, slot + step)``, and
its *predecessor* is the latest strictly before it, with no lookback limit. Each measure comes from
the bucket reading, falling back to the predecessor (forward fill). Nothing is averaged.

Every slot in ``(previous reading, reading]`` is determined by that pair, so the grid is generated
from the pairs without a join. The functions operate on whichever measure columns their input
has, and ``step`` must divide a day evenly.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from meterflow.defaults import SLOT_INTERVAL
from meterflow.functions.aggregates import first_row
from meterflow.functions.numbers import round_measure
from meterflow.functions.times import (
    DAY,
    MICROSECOND,
    day_of,
    timestamp_literal,
    interval_literal,
    truncate_to_day,
    slot_grid,
    time_bucket,
    within,
)
from meterflow.operators.sequence import (
    daily_seeds,
    filter_to_meter_days,
    find_adjacent_readings,
    seeds_for_days,
    with_day,
    with_previous,
)
from meterflow.schema import MEASURES, METER_DAY, READING_KEY


def _measures(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in MEASURES]


def _series(readings: DataFrame, *extra_cols: str) -> DataFrame:
    return readings.selectExpr(*READING_KEY, *_measures(readings), *extra_cols)


def _round_measures(readings: DataFrame) -> DataFrame:
    """Round the measures to 2 decimal places.

    This runs before the forward fill, which only copies values. Rounding afterwards would make the
    generated method that produces the slots too large for the JVM to compile.
    """
    return readings.withColumns(
        {name: round_measure(name) for name in _measures(readings)}
    )


def first_per_bucket(readings: DataFrame, step: timedelta = SLOT_INTERVAL) -> DataFrame:
    """Return the earliest row of each clock-aligned ``bucket``, with the bucket's ``n_readings``.

    Most buckets contain a single reading, so partial aggregation before the shuffle would only make
    each task buffer its entire input. The readings are repartitioned by bucket and sorted instead.
    """
    bucketed = _series(readings).withColumn("bucket", time_bucket("ts", step))
    window = Window.partitionBy("meter_id", "bucket").orderBy(asc_nulls_last("ts"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "place": row_number().over(window),
        "n_readings": count("*").over(unbounded_window),
    }
    earliest = (
        bucketed.repartition("meter_id", "bucket")
        .withColumns(window_cols)
        .filter("place = 1")
    )
    return earliest.select(
        "meter_id", "bucket", "ts", *_measures(readings), "n_readings"
    )


def range_horizon(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return each meter's latest timestamp in ``[start, end)``; a rebuild creates no slots after it."""
    return (
        readings.filter(within(start, end))
        .groupBy("meter_id")
        .agg(F.max("ts").alias("horizon"))
    )


def _first_slot(origin: Column, step: timedelta) -> Column:
    slot_after_previous = time_bucket("prev_ts", step, origin) + interval_literal(step)
    return when(col("prev_ts") >= origin, slot_after_previous).otherwise(origin)


def _expand_slots(pairs: DataFrame, origin: Column, step: timedelta) -> DataFrame:
    """Explode ``with_previous`` rows into the slots they determine, on a grid starting at ``origin``."""
    measures = _measures(pairs)
    bounds = {
        "first_slot": _first_slot(origin, step),
        "bucket": time_bucket("ts", step),
    }
    return (
        pairs.withColumns(bounds)
        .withColumn("slot", explode(slot_grid(col("first_slot"), col("ts"), step)))
        .selectExpr(
            *METER_DAY,
            "slot AS ts",
            "if(slot = bucket, ts, NULL) AS reading_ts",
            *(f"if(slot = bucket, {name}, NULL) AS {name}" for name in measures),
            *(f"prev_{name}" for name in ("ts", *measures)),
        )
    )


def daily_slots(readings: DataFrame, step: timedelta = SLOT_INTERVAL) -> DataFrame:
    """Generate each day's slots from midnight to its last reading, without forward filling.

    ``reading_ts`` and the measures come from the bucket reading, and ``prev_*`` from the predecessor.
    """
    return _expand_slots(with_previous(_series(readings)), truncate_to_day("day"), step)


def join_slots(
    slots: DataFrame, readings: DataFrame, step: timedelta = SLOT_INTERVAL
) -> DataFrame:
    """Left join each ``(meter_id, ts)`` slot to its bucket reading's ``reading_ts`` and measures."""
    bucket_readings = first_per_bucket(readings, step).selectExpr(
        "meter_id", "bucket AS ts", "ts AS reading_ts", *_measures(readings)
    )
    return slots.join(bucket_readings.hint("merge"), list(READING_KEY), "left")


def fill_from_previous(slots: DataFrame) -> DataFrame:
    """Fill each null measure with the predecessor's value, which may also be null."""
    return slots.withColumns(
        {c: expr(f"coalesce({c}, prev_{c})") for c in _measures(slots)}
    )


def flag_interpolated(slots: DataFrame) -> DataFrame:
    """Flag slots without a bucket reading. A reading whose nulls were filled is not flagged."""
    return slots.withColumn("is_interpolated", isnull("reading_ts"))


def _finalize_slots(slots: DataFrame) -> DataFrame:
    filled = with_day(flag_interpolated(fill_from_previous(slots)))
    return filled.selectExpr(*READING_KEY, *_measures(slots), "is_interpolated", "day")


def _resample_by_day(
    series: DataFrame, seeds: DataFrame, step: timedelta, shard: Column | None = None
) -> DataFrame:
    pairs = with_previous(_round_measures(series), _round_measures(seeds), shard)
    return _finalize_slots(_expand_slots(pairs, truncate_to_day("day"), step))


def resample_daily(
    readings: DataFrame, step: timedelta = SLOT_INTERVAL, shard: Column | None = None
) -> DataFrame:
    """Resample every meter-day that has a reading, from midnight up to its last reading.

    Each slot has ``meter_id``, ``ts``, the rounded measures, ``is_interpolated`` and ``day``.
    If ``shard`` (an expression on the meter) is given, the output is clustered by day and shard.
    """
    series = _series(readings)
    return _resample_by_day(series, daily_seeds(series), step, shard)


def resample_thinned(readings: DataFrame, step: timedelta = SLOT_INTERVAL) -> DataFrame:
    """Like ``resample_daily``, but pre-aggregate each bucket to its first and last readings.

    Task size is then independent of a meter's reporting rate, and each meter's slots end up in one
    partition. It shuffles more bytes but scans only once, so it suits few measures or dense series.
    """
    carried_cols = ("ts", *_measures(readings))
    bucket_endpoints = readings.groupBy("meter_id", time_bucket("ts", step)).agg(
        *first_row(carried_cols, "ts"),
        *(max_by(c, "ts").alias(f"last_{c}") for c in carried_cols),
    )
    window = Window.partitionBy("meter_id").orderBy("ts")
    prev_cols = (lag(f"last_{c}").over(window).alias(f"prev_{c}") for c in carried_cols)
    pairs = with_day(bucket_endpoints.select("meter_id", *carried_cols, *prev_cols))
    return _round_measures(
        _finalize_slots(_expand_slots(pairs, truncate_to_day("day"), step))
    )


def resample_days(
    readings: DataFrame, meter_days: DataFrame, step: timedelta = SLOT_INTERVAL
) -> DataFrame:
    """Like ``resample_daily``, but only for ``meter_days``, which must be distinct.

    If the readings have a ``known_from`` date, each is ignored for days before that date. This gives
    the point-in-time result of loading and rebuilding day by day, in a single pass.
    """
    history = same_day_readings = _series(readings)
    if "known_from" in readings.columns:
        history = _series(readings, "known_from")
        same_day_readings = _series(
            readings.filter("known_from IS NULL OR known_from <= date(ts)")
        )
    return _resample_by_day(
        filter_to_meter_days(same_day_readings, meter_days),
        seeds_for_days(meter_days, history),
        step,
    )


def resample_range(
    readings: DataFrame, start: datetime, end: datetime, step: timedelta = SLOT_INTERVAL
) -> DataFrame:
    """Resample ``[start, end)`` as one continuous range, up to each meter's last reading in it.

    Gaps at the end of a day and empty days inside the range also get slots. Slots are aligned to
    ``start`` and buckets to the clock, so an unaligned ``start`` makes every slot forward-filled.
    """
    series = with_day(_series(readings).filter(col("ts") < timestamp_literal(end)))
    from_first_day = col("day") >= day_of(timestamp_literal(start))
    range_readings = series.filter(from_first_day)
    seeds = daily_seeds(series).filter(from_first_day)
    pairs = with_previous(
        _round_measures(range_readings), _round_measures(seeds)
    ).filter(within(start, end))
    return _finalize_slots(
        _expand_slots(pairs, timestamp_literal(start), step).drop("day")
    )


def resample_at(
    slots: DataFrame, readings: DataFrame, step: timedelta = SLOT_INTERVAL
) -> DataFrame:
    """Resample at arbitrary distinct ``(meter_id, ts)`` slots, which need not be clock-aligned."""
    in_bucket = time_bucket("next_ts", step) == col("ts")
    bucket_measures = {
        name: expr(f"if(in_bucket, next_{name}, NULL)") for name in _measures(readings)
    }
    return _finalize_slots(
        find_adjacent_readings(slots, _round_measures(_series(readings)))
        .withColumns(
            {"in_bucket": in_bucket, "reading_ts": when(in_bucket, col("next_ts"))}
        )
        .withColumns(bucket_measures)
    )


def resample_max_age(
    readings: DataFrame, step: timedelta, max_age: timedelta
) -> DataFrame:
    """Generate every slot of each day that has a reading, forward filling for at most ``max_age``.

    ``origin`` is 'read' if the slot has a bucket reading, 'filled' if it has only a predecessor
    within ``max_age``, and 'missing' otherwise.
    """
    measures = _measures(readings)
    is_last_of_day = (
        lead("ts").over(Window.partitionBy(*METER_DAY).orderBy("ts")).isNull()
    )
    day_end = truncate_to_day("day") + interval_literal(DAY - MICROSECOND)
    bounds = {
        "first_slot": _first_slot(truncate_to_day("day"), step),
        "last_slot": when(is_last_of_day, day_end).otherwise(col("ts")),
        "bucket": time_bucket("ts", step),
    }
    # Slots after the day's last reading use that reading as their predecessor.
    predecessor_cols = {
        f"prev_{c}": expr(f"if(slot > ts, {c}, prev_{c})") for c in ("ts", *measures)
    }
    slots = (
        with_previous(_series(readings))
        .withColumns(bounds)
        .withColumn(
            "slot", explode(slot_grid(col("first_slot"), col("last_slot"), step))
        )
        .withColumns(predecessor_cols)
    )
    has_reading = col("slot") == col("bucket")
    is_recent = col("prev_ts") >= col("slot") - interval_literal(max_age)
    values = [
        coalesce(when(has_reading, col(c)), when(is_recent, col(f"prev_{c}"))).alias(c)
        for c in measures
    ]
    origin = when(has_reading, "read").when(is_recent, "filled").otherwise("missing")
    return slots.select(
        "meter_id", col("slot").alias("ts"), *values, origin.alias("origin")
    )
