"""Completeness and timeliness reports for meter readings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from meterflow.defaults import LOOKBACK_DAYS, MAX_READING_GAP
from meterflow.functions.numbers import all_null
from meterflow.functions.times import (
    DAY,
    day_of,
    day_range,
    half_hour_bit,
    timestamp_literal,
    interval_literal,
    seconds_between,
)
from meterflow.operators.resample import daily_slots, resample_daily
from meterflow.operators.sequence import with_day, with_previous
from meterflow.schema import MEASURES, METER_DAY, READING_KEY


def daily_completeness(readings: DataFrame) -> DataFrame:
    """Count the observed, filled and trailing empty slots among each meter-day's 48 half hours."""
    empty_runs_sql = "split(lpad(bin(read), 48, '0'), '1')"
    return (
        with_day(readings)
        .groupBy(*METER_DAY)
        .agg(
            count("*").alias("n_readings"),
            count_if(all_null(MEASURES)).alias("n_blank"),
            bit_or(half_hour_bit()).alias("read"),
        )
        .selectExpr(
            "* EXCEPT (read)",
            "bigint(bit_count(read)) AS n_real",
            "bigint(length(bin(read)) - bit_count(read)) AS n_filled",
            "48L - length(bin(read)) AS n_tail",
            f"bigint(length(array_max({empty_runs_sql}))) AS longest_empty",
        )
    )


def count_stored_rows_per_day(readings: DataFrame, slots: DataFrame) -> DataFrame:
    """Count the rows in the raw and 30-minute tables for each meter-day present in either."""
    reading_counts = (
        with_day(readings).groupBy(*METER_DAY).agg(count("*").alias("n_readings"))
    )
    slot_counts = (
        with_day(slots)
        .groupBy(*METER_DAY)
        .agg(
            count("*").alias("n_slots"),
            count_if("is_interpolated").alias("n_interpolated"),
            F.max("ts").alias("last_slot"),
        )
    )
    return reading_counts.join(slot_counts, list(METER_DAY), "full").fillna(0)


def reading_gaps(
    readings: DataFrame, max_gap: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Return gaps between readings longer than ``max_gap``, with the register change over each."""
    pairs = with_previous(readings.select(*READING_KEY, "energy_kwh"))
    return pairs.filter(col("ts") - col("prev_ts") > interval_literal(max_gap)).select(
        "meter_id",
        col("prev_ts").alias("gap_start"),
        col("ts").alias("gap_end"),
        seconds_between("prev_ts", "ts").alias("gap_seconds"),
        expr("round(energy_kwh - prev_energy_kwh, 2) AS register_change"),
    )


def find_missing_days(
    meters: DataFrame,
    readings: DataFrame,
    repairs: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the meter-days from ``start_date`` to ``end_date`` that were not loaded.

    Days before a meter's first reading are excluded. A reading exactly at midnight does not mark
    its day as loaded, because the source also returns it with the previous day. ``run_days`` is
    the length of the run of consecutive missing days, and ``requested`` is true if the day is
    already in ``repairs``.
    """
    loaded_days = (
        with_day(readings)
        .groupBy(*METER_DAY)
        .agg(expr("if(max(ts) > CAST(day AS TIMESTAMP_NTZ), day, NULL) AS loaded_day"))
        .groupBy("meter_id")
        .agg(F.min("day").alias("since"), collect_list("loaded_day").alias("loaded"))
    )
    expected_days = day_range(greatest("since", lit(start_date)), lit(end_date))
    missing_days = array_except(expected_days, coalesce("loaded", array()))
    run_window = Window.partitionBy("meter_id", date_sub("day", "place"))
    requested = repairs.selectExpr(
        "meter_id", "fetch_date AS day", "true AS requested"
    ).distinct()
    return (
        meters.join(loaded_days, "meter_id", "left")
        .select("meter_id", posexplode(missing_days).alias("place", "day"))
        .select(*METER_DAY, count("*").over(run_window).alias("run_days"))
        .join(requested, list(METER_DAY), "left")
        .fillna(False, ["requested"])
    )


def build_repair_requests(missing_days: DataFrame) -> DataFrame:
    """Build the repair job's input from the ``find_missing_days`` rows not yet requested."""
    return missing_days.filter("NOT requested").selectExpr(
        "meter_id", "day AS fetch_date"
    )


def late_arrivals(readings: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Count late and out-of-order readings per meter-day.

    A reading is late if it was stored after the lookback period, and out of order if it was stored
    after a newer reading.
    """
    arrivals = with_day(readings.select(*READING_KEY, "created_at"))
    same_day_window = Window.partitionBy(*METER_DAY).orderBy(desc("ts"))
    later_days_window = (
        Window.partitionBy("meter_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_loads = (
        arrivals.groupBy(*METER_DAY)
        .agg(F.min("created_at").alias("loaded"))
        .select(
            *METER_DAY,
            F.min("loaded").over(later_days_window).alias("later_days_loaded"),
        )
    )
    newer_loaded_at = least(
        F.min("created_at").over(same_day_window), "later_days_loaded"
    )
    return (
        arrivals.join(first_loads, list(METER_DAY), "left")
        .withColumn("overtaken", newer_loaded_at < col("created_at"))
        .groupBy(*METER_DAY)
        .agg(
            count("*").alias("n_readings"),
            count_if(isnull("created_at")).alias("n_undated"),
            count_if(datediff(day_of("created_at"), "day") > lookback_days).alias(
                "n_late"
            ),
            count_if("overtaken").alias("n_out_of_order"),
            F.max(seconds_between("ts", "created_at")).alias("max_delay_seconds"),
        )
    )


def meter_status(meters: DataFrame, readings: DataFrame, today: date) -> DataFrame:
    """Classify each meter as 'unlisted', 'future_dated', 'never_read', 'silent' or 'current'."""
    is_future = col("ts") >= timestamp_literal(today + DAY)
    activity = readings.groupBy("meter_id").agg(
        F.max(when(~is_future, col("ts"))).alias("last_ts"),
        count_if(is_future).alias("n_future"),
    )
    status = (
        when(isnull("listed"), "unlisted")
        .when(col("n_future") > 0, "future_dated")
        .when(isnull("last_ts"), "never_read")
        .when(col("last_ts") < timestamp_literal(today - DAY), "silent")
        .otherwise("current")
    )
    return (
        activity.join(
            meters.selectExpr("meter_id", "true AS listed"), "meter_id", "full"
        )
        .fillna(0, ["n_future"])
        .select("meter_id", "last_ts", "n_future", status.alias("status"))
    )


def fill_provenance(readings: DataFrame) -> DataFrame:
    """Return each 30-minute slot's source readings and its number of forward-filled values."""
    filled_sql = " + ".join(
        f"int({name} IS NULL AND prev_{name} IS NOT NULL)" for name in MEASURES
    )
    null_sql = " + ".join(
        f"int({name} IS NULL AND prev_{name} IS NULL)" for name in MEASURES
    )
    has_reading = isnotnull("reading_ts")
    origin = (
        when(has_reading & (col("n_carried") == 0), "read")
        .when(has_reading, "patched")
        .when(isnotnull("prev_ts"), "filled")
        .otherwise("no_history")
    )
    fill_counts = daily_slots(readings).selectExpr(
        *READING_KEY,
        "reading_ts",
        "prev_ts",
        f"{filled_sql} AS n_carried",
        f"{null_sql} AS n_null",
    )
    return fill_counts.withColumn("origin", origin)


def reconcile_slots(
    stored_slots: DataFrame, readings: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare a stored 30-minute table with a fresh rebuild and count differences per meter-day."""
    value_changed = " OR ".join(
        f"isnull(old.{name}) != isnull(new.{name}) OR abs(old.{name} - new.{name}) > {tolerance}D"
        for name in MEASURES
    )
    old = stored_slots.withColumn("in_old", lit(True)).alias("old")
    new = resample_daily(readings).withColumn("in_new", lit(True)).alias("new")
    checks = {
        "n_missing": "in_old IS NULL",
        "n_orphan": "in_new IS NULL",
        "n_matched": "in_old AND in_new",
        "n_value_changed": f"in_old AND in_new AND ({value_changed})",
        "n_flag_changed": "in_old AND in_new AND NOT (old.is_interpolated <=> new.is_interpolated)",
    }
    return (
        old.join(new, list(READING_KEY), "full")
        .groupBy("meter_id", day_of().alias("day"))
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in checks.items()
            )
        )
    )


def approx_active_meters(readings: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate the number of distinct meters reporting on each day and in its trailing window.

    Each day is reduced to one HyperLogLog sketch, with a standard error of about 0.8%.
    """
    sketch = hll_sketch_agg(xxhash64("meter_id"), 14)
    is_same_day = col("ahead") == 0
    return (
        readings.groupBy(day_of().alias("read_on"))
        .agg(count("*").alias("n"), sketch.alias("sketch"))
        .withColumn("ahead", explode(sequence(lit(0), lit(trailing_days - 1))))
        .groupBy(date_add("read_on", "ahead").alias("day"))
        .agg(
            F.max(when(is_same_day, col("n"))).alias("n_readings"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("meters_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("meters_week"),
        )
        .filter("n_readings IS NOT NULL")
    )
