"""Pure-Python reference implementation that resamples one meter's power readings slot by slot."""

from datetime import date, datetime, timedelta

Series = dict[datetime, float | None]
Slots = dict[datetime, tuple[float | None, bool]]

HALF_HOUR = timedelta(minutes=30)


def rebuild_range(
    slots: Slots, series: Series, start: datetime, end: datetime
) -> Slots:
    """Return a copy of ``slots`` with the range ``[start, end)`` rebuilt from ``series``."""
    slots = {ts: row for ts, row in slots.items() if not start <= ts < end}
    timestamps_in_range = [ts for ts in series if start <= ts < end]
    slot = start
    while timestamps_in_range and slot <= max(timestamps_in_range):
        is_aligned = (slot - datetime.min) % HALF_HOUR == timedelta(0)
        first_ts = min(
            (
                ts
                for ts in timestamps_in_range
                if is_aligned and slot <= ts < slot + HALF_HOUR
            ),
            default=None,
        )
        previous_ts = max((ts for ts in series if ts < slot), default=None)
        value = series.get(first_ts)
        slots[slot] = (
            series.get(previous_ts) if value is None else value,
            first_ts is None,
        )
        slot += HALF_HOUR
    return slots


def rebuild_day(slots: Slots, series: Series, day: date) -> Slots:
    start = datetime.combine(day, datetime.min.time())
    return rebuild_range(slots, series, start, start + timedelta(days=1))


def resample_series(series: Series) -> Slots:
    slots = {}
    for day in {ts.date() for ts in series}:
        slots = rebuild_day(slots, series, day)
    return slots


def to_sorted_rows(slots_by_meter: dict[str, Slots]) -> list[tuple]:
    """Return sorted ``(meter_id, ts, power_total, is_interpolated)`` rows."""
    return sorted(
        (meter_id, ts, *row)
        for meter_id, slots in slots_by_meter.items()
        for ts, row in slots.items()
    )
