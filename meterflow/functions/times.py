"""Parsing and arithmetic for timestamps without a time zone.

Meters report local time without a zone. Everything here stays in ``timestamp_ntz``, because
``date_trunc``, ``to_timestamp`` and ``timestampdiff`` convert through the session time zone and
would shift a reading that falls on a daylight-saving transition.
"""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_add,
    expr,
    find_in_set,
    format_string,
    lit,
    regexp_extract,
    sequence,
    trunc,
    upper,
    weekday,
    when,
)

from meterflow.defaults import SLOT_INTERVAL

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)

# The source uses two timestamp formats, e.g. "2026-01-04T07:30:00" and "04 Jan 2026 07:30".
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_EVENT_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?[Tt]\d\d?:\d\d?:\d\d?\z"
_FALLBACK_TIME_PATTERN = r"^(?U:\s*)(\d\d?)(?U:\s+)(\w{3})(?U:\s+)((?!0000)\d{4})(?U:\s+)(\d\d?:\d\d?)(?U:\s*)\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(value: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def parse_event_time(text: Column | str) -> Column:
    """Parse an ISO timestamp in whole seconds; null if invalid or with fraction, zone or padding."""
    text = _to_column(text)
    return when(text.rlike(_EVENT_TIME_PATTERN), upper(text).try_cast("timestamp_ntz"))


def parse_fallback_time(text: Column | str) -> Column:
    """Parse a display time such as ``04 Jan 2026 07:30``; the month name is case-sensitive."""
    text = _to_column(text)
    day, month_name, year, hh_mm = (
        regexp_extract(text, _FALLBACK_TIME_PATTERN, i) for i in (1, 2, 3, 4)
    )
    month = find_in_set(month_name, lit(",".join(_MONTHS)))
    return format_string("%s-%s-%s %s", year, month, day, hh_mm).try_cast(
        "timestamp_ntz"
    )


def parse_reading_time(event_time: Column | str, display_time: Column | str) -> Column:
    """Parse the event time, falling back to the display time if it is malformed but not missing."""
    parsed = coalesce(parse_event_time(event_time), parse_fallback_time(display_time))
    return when(_to_column(event_time) != "", parsed)


def day_of(ts: Column | str = "ts") -> Column:
    return _to_column(ts).cast("date")


def month_of(ts_or_day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(ts_or_day), "month")


def truncate_to_day(ts_or_day: Column | str) -> Column:
    """Return midnight at the start of the day."""
    return day_of(ts_or_day).cast("timestamp_ntz")


def day_bounds(day: Column | str) -> tuple[Column, Column]:
    """Return the half-open range of a day, from its midnight to the next."""
    return truncate_to_day(day), truncate_to_day(date_add(day, 1))


def day_range(first: Column, last: Column) -> Column:
    """Return the dates from ``first`` to ``last`` inclusive, or null if ``first`` is later."""
    return when(first <= last, sequence(first, last))


def time_bucket(
    ts: Column | str, step: timedelta = SLOT_INTERVAL, origin: Column | None = None
) -> Column:
    """Floor a timestamp to a ``step`` bucket aligned to ``origin`` (default: that day's midnight)."""
    if origin is None:
        if step <= timedelta(0) or DAY % step:
            raise ValueError(f"A step on the clock must divide a day: {step}")
        origin = truncate_to_day(ts)
    return origin + interval_literal(step) * call_function(
        "div", _to_column(ts) - origin, interval_literal(step)
    )


def half_hour_bit(ts: str = "ts") -> Column:
    """Return the bit for the timestamp's half hour in a 48-bit mask of the day."""
    return expr(f"shiftleft(1L, hour({ts}) * 2 + int(minute({ts}) >= 30))")


def slot_grid(first: Column, last: Column, step: timedelta = SLOT_INTERVAL) -> Column:
    """Return timestamps ``step`` apart from ``first`` to ``last`` inclusive, or null if none."""
    return when(first <= last, sequence(first, last, interval_literal(step)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (
        call_function(
            "div", _to_column(end) - _to_column(start), interval_literal(MICROSECOND)
        )
        / 1e6
    )


def within(start: datetime, end: datetime, ts: str = "ts") -> Column:
    """Return true if ``ts`` is in the half-open range ``[start, end)``."""
    return (col(ts) >= timestamp_literal(start)) & (col(ts) < timestamp_literal(end))


def _format_date_literals(days: Collection[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in sorted(days))


def date_array_literal(days: Collection[date]) -> Column:
    """Build an ``array<date>`` literal, which may be empty."""
    return expr(f"CAST(array({_format_date_literals(days)}) AS ARRAY<DATE>)")


def is_in_days(days: Collection[date], column: str = "day") -> Column:
    """Return true if ``column`` is in ``days``. Enables partition pruning on a partition column."""
    return expr(f"{column} IN ({_format_date_literals(days)})" if days else "false")


def day_type(ts: Column | str) -> Column:
    return when(weekday(day_of(ts)) >= 5, "weekend").otherwise("weekday")


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)
