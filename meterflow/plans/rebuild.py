"""Jobs that rewrite parts of the 30-minute table ``grid`` from the raw readings ``raw``.

A predecessor may be arbitrarily old, but these jobs never scan the measures of the full history.
They first find the day of each meter's predecessor, and read only that meter's readings from it.
Pass ``Store.populated_days`` as ``day_index`` to find those days without scanning ``raw``.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, lit, localtimestamp, when

from meterflow.functions.times import (
    DAY,
    MICROSECOND,
    is_in_days,
    timestamp_literal,
    start_of_day,
    within,
)
from meterflow.operators.days import (
    latest_dates,
    required_input_days,
    populated_days,
    with_adjacent_days,
)
from meterflow.operators.ranges import (
    split_requests_by_day,
    drop_covered_rows,
    surviving_slots,
)
from meterflow.operators.resample import (
    resample_at,
    resample_daily,
    resample_days,
    resample_range,
)
from meterflow.operators.sequence import filter_to_meter_days, with_day
from meterflow.operators.sieve import bloom_filter_days, bloom_exclude_days
from meterflow.schema import METER_DAY
from meterflow.sources.store import ReadingTable, Store
from meterflow.workspace import distinct_values, materialize, scratch


def _with_created_at(slots: DataFrame) -> DataFrame:
    return slots.withColumn("created_at", localtimestamp())


def _partially_covered_days(
    days: list[date], start: datetime, end: datetime
) -> list[date]:
    return [
        day
        for day in days
        if start > start_of_day(day) or end - start_of_day(day) < DAY
    ]


def _filter_day_range(raw: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Filter on ``day`` for partition pruning and on ``ts`` for pushdown to unpartitioned scans."""
    ts_in_range = col("ts").between(
        timestamp_literal(start_of_day(first_day)),
        timestamp_literal(start_of_day(last_day) + (DAY - MICROSECOND)),
    )
    return with_day(raw).filter(col("day").between(first_day, last_day) & ts_in_range)


def readings_to_rebuild(
    store: Store, meter_days: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the readings needed to rebuild ``with_adjacent_days`` rows, and their grid cells.

    The readings may include Bloom filter false positives, which do not affect ``resample_days``.
    """
    cell_exprs = (store.grid.cell(), store.raw.cell(), store.raw.cell("previous_day"))
    grid_cells, raw_cells, previous_cells = meter_days.agg(
        *map(collect_set, cell_exprs)
    ).first()
    return (
        bloom_filter_days(
            store.raw.read_cells({*raw_cells, *previous_cells}),
            required_input_days(meter_days),
        ),
        grid_cells,
    )


def readings_for_range(
    raw: DataFrame, start: datetime, end: datetime, day_index: DataFrame | None = None
) -> DataFrame:
    """Return the readings on days overlapping ``[start, end)`` and on each meter's predecessor day."""
    day = col("day")
    first_day = start.date()
    last_day = (end - MICROSECOND).date()
    before_range = day < lit(first_day)
    in_range = day.between(first_day, last_day)
    seed_meter_days = materialize(
        with_day(raw if day_index is None else day_index)
        .groupBy("meter_id")
        .agg(
            F.max(when(before_range, day)).alias("day"),
            bool_or(in_range).alias("active"),
        )
        .filter("active")
    )
    days = distinct_values(seed_meter_days, "day")
    earlier_readings = _filter_day_range(
        raw, min(days, default=first_day), max(days, default=first_day)
    )
    seeds = filter_to_meter_days(
        earlier_readings.filter(is_in_days(days)), seed_meter_days
    )
    return _filter_day_range(raw, first_day, last_day).unionByName(seeds)


def delete_range(grid: ReadingTable, start: datetime, end: datetime) -> None:
    """Delete the slots in ``[start, end)``. Only partially covered boundary days are rewritten."""
    days = grid.days(start, end)
    boundary_days = _partially_covered_days(days, start, end)
    if boundary_days:
        grid.replace(
            grid.read(boundary_days).filter(~within(start, end)), boundary_days
        )
    grid.drop_partitions(set(days).difference(boundary_days))


def replace_range(
    grid: ReadingTable, slots: DataFrame, start: datetime, end: datetime
) -> None:
    """Overwrite ``[start, end)`` for all meters with the ``slots`` that fall in that range."""
    days = grid.days(start, end)
    retained = grid.read(_partially_covered_days(days, start, end)).filter(
        ~within(start, end)
    )
    grid.replace(
        retained.unionByName(_with_created_at(slots.filter(within(start, end)))), days
    )


def replace_meter_days(
    grid: ReadingTable, slots: DataFrame, meter_days: DataFrame, cells: list[str]
) -> None:
    """Overwrite the meter-days with ``slots``, preserving the other rows in their ``cells``."""
    existing = grid.read_cells(cells)
    replaced_keys = meter_days.select(*METER_DAY)
    retained = bloom_filter_days(existing, replaced_keys).join(
        replaced_keys, list(METER_DAY), "left_anti"
    )
    grid.replace_cells(
        retained.unionByName(_with_created_at(slots)),
        cells,
        bloom_exclude_days(existing, replaced_keys),
    )


def rebuild_all(grid: ReadingTable, raw: DataFrame) -> None:
    """Rebuild the entire table, resampling each day separately."""
    grid.replace(resample_daily(raw, shard=grid.shard()), grid.days(), grouped=True)


def rebuild_range(
    grid: ReadingTable,
    raw: DataFrame,
    start: datetime,
    end: datetime,
    day_index: DataFrame | None = None,
) -> None:
    """Rebuild ``[start, end)`` as one range. A meter with no readings in it loses its rows there."""
    readings = readings_for_range(raw, start, end, day_index)
    replace_range(grid, resample_range(readings, start, end), start, end)


def rebuild_yesterday(
    grid: ReadingTable, raw: DataFrame, today: date, day_index: DataFrame | None = None
) -> None:
    """Run the nightly rebuild of the day before ``today``."""
    rebuild_range(grid, raw, start_of_day(today - DAY), start_of_day(today), day_index)


def rebuild_after_change(store: Store, changed_readings: DataFrame) -> None:
    """Rebuild the meter-days of ``changed_readings``, and each one's next day with readings.

    That next day is affected regardless of the gap, because its leading slots are forward-filled
    from the last reading before it.
    """
    current_and_next_expr = (
        "stack(2, day, previous_day, next_day, day) AS (day, before)"
    )
    changed_days = populated_days(changed_readings)
    day_index = store.populated_days().join(changed_days, "meter_id", "left_semi")
    affected_days = (
        with_adjacent_days(changed_days, day_index)
        .selectExpr("meter_id", current_and_next_expr)
        .filter("day IS NOT NULL")
        .groupBy(*METER_DAY)
        .agg(F.min("before").alias("previous_day"))
    )
    with scratch(store.spark) as workspace:
        affected_days = workspace.keep(affected_days)
        readings, cells = readings_to_rebuild(store, affected_days)
        replace_meter_days(
            store.grid, resample_days(readings, affected_days), affected_days, cells
        )


def rebuild_requested(
    grid: ReadingTable,
    raw: DataFrame,
    requests: DataFrame,
    day_index: DataFrame | None = None,
) -> None:
    """Apply ``(request_id, meter_id, from_ts, to_ts)`` rebuild requests as if run sequentially."""
    grid_days = set(grid.days())
    day_index = populated_days(raw) if day_index is None else day_index
    with scratch(grid.spark) as workspace:
        day_index, raw_days = workspace.keep_batch(day_index, "day")
        segments = workspace.keep(
            split_requests_by_day(requests, latest_dates(day_index), grid_days)
        )
        meter_days = workspace.keep(
            with_adjacent_days(populated_days(segments), day_index)
        )
        agg_exprs = map(collect_set, (grid.cell(), "day", "previous_day"))
        cells, days, previous_days = meter_days.agg(*agg_exprs).first()
        pruned_raw = with_day(raw).filter(
            is_in_days({*days, *previous_days}.intersection(raw_days))
        )
        readings = filter_to_meter_days(pruned_raw, required_input_days(meter_days))
        slots = resample_at(
            workspace.keep(surviving_slots(segments, readings)), readings
        )
        existing_cells = set(grid.cells()).intersection(cells)
        retained = drop_covered_rows(grid.read_cells(existing_cells), segments)
        grid.replace_cells(
            retained.unionByName(_with_created_at(slots)), existing_cells
        )
