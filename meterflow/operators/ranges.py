"""Compute the net effect of a queue of rebuild requests without applying them sequentially.

A request deletes its meter's rows in ``[from_ts, to_ts)`` and inserts new slots, so a row
is retained if and only if no later request covers it.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
)

from meterflow.defaults import SLOT_INTERVAL
from meterflow.functions.aggregates import last_row
from meterflow.functions.times import (
    MICROSECOND,
    day_bounds,
    date_array_literal,
    day_of,
    day_range,
    interval_literal,
    slot_grid,
    time_bucket,
)
from meterflow.operators.sequence import asof_previous
from meterflow.schema import METER_DAY, READING_KEY


def split_requests_by_day(
    requests: DataFrame, latest_dates: DataFrame, stored_days: Collection[date]
) -> DataFrame:
    """Split the requests at midnight into ``[piece_start, piece_end)`` segments.

    Identical segments are deduplicated, keeping the latest request, so overlapping requests yield
    one row for a day they fully cover. Null, empty and reversed ranges yield no rows. Nothing is
    inserted after a meter's ``latest_date``, so only ``stored_days`` are generated beyond it,
    and an effectively open-ended request costs no more than any other.
    """
    first_day = day_of("from_ts")
    last_day = day_of(col("to_ts") - interval_literal(MICROSECOND))
    read_days = day_range(
        first_day, least(last_day, coalesce("latest_date", first_day))
    )
    deleted_days = F.filter(
        date_array_literal(stored_days), lambda day: day.between(first_day, last_day)
    )
    day_start, day_end = day_bounds("day")
    return (
        requests.filter("from_ts < to_ts")
        .join(latest_dates, "meter_id", "left")
        .withColumn(
            "day", explode(array_union(coalesce(read_days, array()), deleted_days))
        )
        .groupBy(
            *METER_DAY,
            greatest("from_ts", day_start).alias("piece_start"),
            least("to_ts", day_end).alias("piece_end"),
        )
        .agg(*last_row(["request_id", "from_ts", "to_ts"], "request_id"))
    )


def drop_covered_rows(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Drop rows covered by a segment. Rows with a ``request_id`` are dropped only by later requests."""
    join_condition = """slot.meter_id = piece.meter_id AND slot.day = piece.day
                AND slot.ts >= piece.piece_start AND slot.ts < piece.piece_end"""
    if "request_id" in df.columns:
        join_condition += " AND piece.request_id > slot.request_id"
    return df.alias("slot").join(
        segments.alias("piece"), expr(join_condition), "left_anti"
    )


def surviving_slots(
    segments: DataFrame, readings: DataFrame, step: timedelta = SLOT_INTERVAL
) -> DataFrame:
    """Return the ``(meter_id, ts)`` slots that a request inserts and no later request deletes.

    A request's slots are aligned to its ``from_ts`` and end at the last reading before ``to_ts``.
    """
    request_ends = segments.withColumn("ts", col("to_ts"))
    first_slot = time_bucket(
        col("piece_start") + interval_literal(step - MICROSECOND), step, col("from_ts")
    )
    upper_bound = least("prev_ts", col("piece_end") - interval_literal(MICROSECOND))
    slots = (
        asof_previous(request_ends, readings.select(*READING_KEY))
        .filter("prev_ts >= piece_start")
        .select(
            *METER_DAY,
            "request_id",
            explode(slot_grid(first_slot, upper_bound, step)).alias("ts"),
        )
    )
    return drop_covered_rows(slots, segments).select(*READING_KEY)
