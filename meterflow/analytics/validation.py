"""Data quality checks on the values of stored readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide

from meterflow.defaults import MAX_READING_GAP
from meterflow.functions.numbers import round_ingest
from meterflow.functions.times import day_of, interval_literal, seconds_between
from meterflow.operators.fleet import with_setting
from meterflow.operators.runs import find_runs
from meterflow.operators.sequence import with_day, with_previous, with_previous_values
from meterflow.schema import MEASURES, METER_DAY, READING_KEY, REGISTERS

# Rule name -> (SQL for the total minus its components, tolerance for a healthy meter).
BALANCE_RULES = {
    "bands": ("energy_kwh - (energy_bt + energy_cd + energy_td)", 0.02),
    "phases": ("power_total - (power_a + power_b + power_c)", 24.0),
}


def find_register_regressions(readings: DataFrame) -> DataFrame:
    """Find register decreases: a 'restart' if below half the previous value, else a 'dip'."""
    registers_df = readings.selectExpr(
        *READING_KEY,
        *REGISTERS,
        *(f"if({r} IS NULL, NULL, ts) AS {r}_ts" for r in REGISTERS),
    )
    stack_args = ", ".join(f"'{r}', prev_{r}_ts, prev_{r}, {r}" for r in REGISTERS)
    return (
        with_previous_values(registers_df)
        .filter(" OR ".join(f"{r} < prev_{r}" for r in REGISTERS))
        .selectExpr(
            *READING_KEY,
            f"stack({len(REGISTERS)}, {stack_args}) AS (register, prev_ts, prev_value, new_value)",
        )
        .filter("new_value < prev_value")
        .select("meter_id", "register", "ts", "prev_ts", "prev_value", "new_value")
        .withColumn("kind", expr("if(new_value < prev_value / 2, 'restart', 'dip')"))
    )


def find_balance_violations(readings: DataFrame) -> DataFrame:
    """Find readings whose totals and components differ beyond the ``BALANCE_RULES`` tolerance."""
    rules = [
        f"'{name}', {diff_sql}, {limit}D"
        for name, (diff_sql, limit) in BALANCE_RULES.items()
    ]
    stack_expr = (
        f"stack({len(rules)}, {', '.join(rules)}) AS (rule, difference, allowed)"
    )
    return (
        readings.selectExpr(*READING_KEY, stack_expr)
        .withColumn("difference", round_ingest(col("difference")))
        .filter("abs(difference) > allowed")
        .drop("allowed")
    )


def find_stuck_readings(
    readings: DataFrame,
    min_readings: int = 3,
    min_duration: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find long runs of readings with identical measures while the meter is under load."""
    # Readings without load can only end a run, so their measures need not be shuffled.
    state_expr = f"if(power_total != 0, struct({', '.join(MEASURES)}), NULL) AS state"
    is_stuck = f"""state IS NOT NULL AND n_readings >= {min_readings}
                   AND end_ts - start_ts >= INTERVAL '{min_duration.total_seconds()}' SECOND"""
    stuck_df = find_runs(readings.selectExpr(*READING_KEY, state_expr), keep=is_stuck)
    return stuck_df.select(
        "meter_id", "start_ts", "end_ts", "n_readings", "state.power_total"
    )


def profile_measures(readings: DataFrame) -> DataFrame:
    """Compute daily counts, min, max and mean of each measure across all meters."""
    value = col("value")
    return (
        with_day(readings)
        .unpivot("day", list(MEASURES), "measure", "value")
        .groupBy("day", "measure")
        .agg(
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_null"),
            count_if(value == 0).alias("n_zero"),
            count_if(value < 0).alias("n_negative"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )
    )


def energy_power_mismatch(
    readings: DataFrame, meters: DataFrame, max_gap: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Compare register energy with the integral of imported power for each meter and day.

    A ``ratio`` far from 1 indicates a slow register or a wrong multiplier. Consecutive readings
    are excluded if they are more than ``max_gap`` apart or the register decreases between them.
    """
    pairs_df = with_previous(
        readings.select(*READING_KEY, "power_total", "energy_kwh").dropna()
    )
    hours = seconds_between("prev_ts", "ts") / 3600
    mean_import_kw = expr(
        "(greatest(prev_power_total, 0D) + greatest(power_total, 0D)) / 2"
    )
    daily_df = (
        pairs_df.filter(col("ts") - col("prev_ts") <= interval_literal(max_gap))
        .filter("energy_kwh >= prev_energy_kwh")
        .groupBy("meter_id", day_of("prev_ts").alias("day"))
        .agg(
            count("*").alias("n_pairs"),
            expr("sum(energy_kwh - prev_energy_kwh) AS advance"),
            F.sum(hours * mean_import_kw).alias("power_kwh"),
        )
    )
    return (
        with_setting(daily_df, meters, "multiplier")
        .selectExpr(
            *METER_DAY, "n_pairs", "advance * multiplier AS register_kwh", "power_kwh"
        )
        .withColumn("ratio", try_divide("register_kwh", "power_kwh"))
    )
