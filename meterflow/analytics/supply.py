"""Reports on power quality, outages and network topology inferred from meter readings."""

from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    struct,
    when,
)

from meterflow.analytics.coverage import reading_gaps
from meterflow.defaults import MAX_READING_GAP
from meterflow.functions.kernels import find_correlation_links
from meterflow.functions.times import (
    day_of,
    day_range,
    timestamp_literal,
    truncate_to_day,
    month_of,
    seconds_between,
)
from meterflow.operators.components import connected_components
from meterflow.operators.fleet import join_meter_setting
from meterflow.operators.hot_keys import salted_join
from meterflow.operators.resample import first_per_bucket
from meterflow.operators.runs import find_runs
from meterflow.operators.sequence import with_day
from meterflow.operators.tiles import explode_tiles, meter_tile_id, tile_counts
from meterflow.schema import METER_DAY, READING_KEY

# Supply voltage thresholds, as a percentage of nominal voltage.
OFF_BELOW, LOW_BELOW, HIGH_ABOVE = 10, 95, 105

_PHASE_COLUMNS = {
    "voltage": ("voltage_ab", "voltage_bc", "voltage_ca"),
    "current": ("current_a", "current_b", "current_c"),
}


def _imbalance_percent(a: str, b: str, c: str) -> Column:
    """Return the maximum deviation of three columns from their mean, as a percentage of it.

    The result is null unless the mean is positive.
    """
    mean = f"(({a} + {b} + {c}) / 3)"
    low = f"least({a}, {b}, {c})"
    high = f"greatest({a}, {b}, {c})"
    deviation = f"if({low} = {high}, 0, greatest({high} - {mean}, {mean} - {low}))"
    return expr(f"if({mean} > 0, {deviation} / {mean} * 100, NULL)")


def phase_imbalance(readings: DataFrame) -> DataFrame:
    """Compute the mean and maximum line voltage and current imbalance per meter-day."""
    agg_exprs = [
        agg_expr
        for name in _PHASE_COLUMNS
        for agg_expr in (
            count(name).alias(f"n_{name}"),
            avg(name).alias(f"mean_{name}_pct"),
            F.max(name).alias(f"max_{name}_pct"),
        )
    ]
    imbalances = {
        name: _imbalance_percent(*phases) for name, phases in _PHASE_COLUMNS.items()
    }
    return (
        with_day(readings).withColumns(imbalances).groupBy(*METER_DAY).agg(*agg_exprs)
    )


def voltage_excursions(
    readings: DataFrame, meters: DataFrame, max_gap: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Return periods of 'off', 'low' or 'high' voltage for meters that have a nominal voltage."""
    voltage = col("voltage")
    nominal = col("nominal_voltage").cast("double")
    # Divide last to get the double nearest the exact threshold, so boundary values compare equal.
    state = (
        when(voltage < nominal * OFF_BELOW / 100, "off")
        .when(voltage < nominal * LOW_BELOW / 100, "low")
        .when(voltage > nominal * HIGH_ABOVE / 100, "high")
    )
    voltages = readings.selectExpr(*READING_KEY, "voltage_ll_avg AS voltage").dropna()
    with_nominal = join_meter_setting(voltages, meters, "nominal_voltage").where(
        nominal > 0
    )
    states = with_nominal.withColumn("state", state)
    excursions = find_runs(
        states, max_gap=max_gap, extremes=["voltage"], keep="state IS NOT NULL"
    )
    return excursions.select(
        "meter_id",
        "start_ts",
        "end_ts",
        "state",
        "n_readings",
        "min_voltage",
        "max_voltage",
    )


def monthly_power_factor(readings: DataFrame, low_threshold: float = 0.9) -> DataFrame:
    """Compute each meter's monthly load-weighted power factor over half hours of positive load."""
    return (
        first_per_bucket(readings.select(*READING_KEY, "power_total", "power_factor"))
        .where("power_total > 0 AND power_factor IS NOT NULL")
        .groupBy("meter_id", month_of("bucket").alias("month"))
        .agg(
            count("*").alias("n_buckets"),
            count_if(col("power_factor") < low_threshold).alias("n_low"),
            F.min("power_factor").alias("min_pf"),
            expr("sum(power_factor * power_total) / sum(power_total) AS weighted_pf"),
        )
    )


def find_phase_losses(readings: DataFrame) -> DataFrame:
    """Return one row per reading and phase whose voltage is below half of the highest phase's."""
    unpivot_sql = "stack(3, 'A', voltage_an, 'B', voltage_bn, 'C', voltage_cn) AS (phase, voltage)"
    return (
        with_day(readings)
        .dropna(subset=["voltage_an", "voltage_bn", "voltage_cn"])
        .selectExpr(
            "*", "greatest(voltage_an, voltage_bn, voltage_cn) AS highest", unpivot_sql
        )
        .where("highest > 0 AND voltage < highest / 2")
        .select(*METER_DAY, "phase", "id", "ts", "voltage")
    )


def _select_meter_areas(meters: DataFrame) -> DataFrame:
    return meters.where("area_code IS NOT NULL").select("meter_id", "area_code")


def find_area_outages(
    readings: DataFrame, meters: DataFrame, min_meters: int = 3
) -> DataFrame:
    """Return periods when at least ``min_meters`` meters in an area had concurrent reading gaps.

    Gaps are split at midnight so that the running count can be partitioned by day.
    """
    gap_days = (
        reading_gaps(readings)
        .join(_select_meter_areas(meters), "meter_id")
        .withColumn("day", explode(day_range(day_of("gap_start"), day_of("gap_end"))))
        .withColumn("gap_start", greatest("gap_start", truncate_to_day("day")))
    )
    running_window = Window.partitionBy("area_code", "day").orderBy("ts")
    gap_counts = (
        gap_days.selectExpr(
            "area_code", "day", "stack(2, gap_start, 1, gap_end, -1) AS (ts, step)"
        )
        .where(day_of() == col("day"))
        .groupBy("area_code", "day", "ts")
        .agg(F.sum("step").alias("step"))
        .withColumn("silent", F.sum("step").over(running_window))
        .withColumn("state", col("silent") >= min_meters)
    )
    return find_runs(
        gap_counts, "area_code", extremes=["silent"], keep="state"
    ).selectExpr(
        "area_code", "start_ts", "next_ts AS end_ts", "max_silent AS peak_meters"
    )


def group_meters_by_voltage(
    readings: DataFrame,
    meters: DataFrame,
    min_overlap: int = 48,
    min_correlation: float = 0.9,
    tile_size: int = 128,
    chunk: timedelta = timedelta(days=32),
) -> DataFrame:
    """Group each area's meters into connected components of strongly correlated voltages.

    Each task compares two tiles of one area using matrix products, accumulated over one time
    ``chunk`` after another, and emits at most one edge per meter. The result is exact, and task
    memory does not grow with the size of the area or the length of its history.
    """

    def find_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return find_correlation_links(batches, min_overlap, min_correlation)

    areas = _select_meter_areas(meters)
    tiles = tile_counts(areas, "area_code", tile_size, "tiles")
    tiled_areas = salted_join(areas, tiles, ["area_code"])
    bucket = seconds_between(timestamp_literal(datetime(2000, 1, 1)), "bucket").alias(
        "bucket"
    )
    edges = (
        first_per_bucket(readings.select(*READING_KEY, "voltage_ll_avg"))
        .where("voltage_ll_avg > 0")
        .groupBy("meter_id", floor(bucket / chunk.total_seconds()).alias("chunk"))
        .agg(collect_list(struct(bucket, "voltage_ll_avg")).alias("points"))
        .join(tiled_areas.hint("merge"), "meter_id")
        .select(
            "*",
            meter_tile_id("tiles").alias("tile"),
            explode_tiles("tiles").alias("partner"),
        )
        .selectExpr(
            "concat_ws(' ', least(tile, partner), greatest(tile, partner), hex(area_code)) block",
            *(
                "chunk",
                "meter_id",
                "tile <= partner AS is_left",
                "tile >= partner AS is_right",
            ),
            *("points.bucket AS buckets", "points.voltage_ll_avg AS values"),
        )
        .repartition("block")
        .sortWithinPartitions("block", "chunk")
        .mapInPandas(find_edges, "meter_id STRING, linked_id STRING")
    )
    components = connected_components(edges).toDF("meter_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    meter_groups = meters.join(components, "meter_id", "left").selectExpr(
        "meter_id", "area_code", "coalesce(group_id, meter_id) AS group_id"
    )
    return salted_join(meter_groups, group_sizes, ["group_id"], "left").selectExpr(
        *meter_groups.columns, "coalesce(group_size, 1) AS group_size"
    )
