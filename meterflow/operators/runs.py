"""Detect runs of consecutive rows (gaps and islands) per day, then merge them across days."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from meterflow.functions.times import interval_literal
from meterflow.operators.sequence import with_day


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    group_cols: Sequence[str],
    max_gap: timedelta | None,
    extremes: Sequence[str],
) -> DataFrame:
    """Merge adjacent partial runs in each group. A run with a non-null ``next_ts`` is closed."""
    window = Window.partitionBy(*group_cols).orderBy("start_ts")
    previous_end = lag("end_ts").over(window)
    continues_run = (
        previous_end.isNotNull()
        & lag("next_ts").over(window).isNull()
        & lag("state").over(window).eqNullSafe(col("state"))
    )
    if max_gap is not None:
        continues_run &= col("start_ts") <= previous_end + interval_literal(max_gap)
    next_ts = coalesce("next_ts", lead("start_ts").over(window))
    return (
        partial_runs.withColumns({"starts_run": ~continues_run, "next_ts": next_ts})
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy(*group_cols, "run", "state")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            max_by("next_ts", "end_ts").alias("next_ts"),
            F.sum("n_readings").alias("n_readings"),
            *(
                expr(f"{agg}({agg}_{c}) AS {agg}_{c}")
                for c in extremes
                for agg in ("min", "max")
            ),
        )
    )


def find_runs(
    df: DataFrame,
    key: str = "meter_id",
    *,
    max_gap: timedelta | None = None,
    extremes: Sequence[str] = (),
    keep: str = "true",
) -> DataFrame:
    """Find the maximal runs of rows with the same ``state``, ordered by ``ts`` within ``key``.

    ``ts`` must be unique within the key. ``state`` may be of any type and is compared with null-safe
    equality. A gap over ``max_gap`` between consecutive rows also ends a run. Each run has ``state``,
    ``start_ts``, ``end_ts``, the following row's ``next_ts``, ``n_readings``, and ``min_*`` and
    ``max_*`` of the ``extremes`` columns. Only runs matching the SQL predicate ``keep`` are returned.

    Only the first and last run of each day enter a window partition that spans the whole key.
    """
    single_row_runs = with_day(df).select(
        key,
        "day",
        "state",
        col("ts").alias("start_ts"),
        col("ts").alias("end_ts"),
        lit(None).cast("timestamp_ntz").alias("next_ts"),
        lit(1).alias("n_readings"),
        *(col(c).alias(f"{agg}_{c}") for c in extremes for agg in ("min", "max")),
    )
    is_interior_run = expr("run > 1 AND next_ts IS NOT NULL")
    daily_runs = (
        _merge_adjacent_runs(single_row_runs, [key, "day"], max_gap, extremes)
        .filter(~is_interior_run | expr(keep))
        .withColumn("own_group", when(is_interior_run, col("start_ts")))
    )
    merged_runs = _merge_adjacent_runs(
        daily_runs, [key, "own_group"], max_gap, extremes
    )
    return merged_runs.filter(keep).drop("own_group", "run")


def merge_periods(
    periods: DataFrame, max_gap: timedelta, *group_cols: str
) -> DataFrame:
    """Merge each group's periods that overlap or are at most ``max_gap`` apart, summing their counts."""
    window = Window.partitionBy(*group_cols).orderBy("start_ts", "end_ts")
    max_previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "after_gap", col("start_ts") > max_previous_end + interval_literal(max_gap)
        )
        .withColumn("period", count_if("after_gap").over(window))
        .groupBy(*group_cols, "period")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_readings").alias("n_readings"),
        )
        .drop("period")
    )
