"""Consumption and billing reports. Registers are stored unscaled and converted to kWh only here."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    least,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
)

from meterflow.analytics.coverage import reading_gaps
from meterflow.analytics.demand import (
    TIME_PROFILE_KEY,
    typical_load_profile,
    with_time_profile_key,
)
from meterflow.defaults import SLOT_INTERVAL
from meterflow.functions.numbers import any_not_finite
from meterflow.functions.times import (
    HOUR,
    MICROSECOND,
    interval_literal,
    month_of,
    seconds_between,
    slot_grid,
    time_bucket,
)
from meterflow.operators.clean import drop_untimed, round_columns, parse_typed_items
from meterflow.operators.days import populated_days
from meterflow.operators.fleet import fits_broadcast, join_meter_setting, with_setting
from meterflow.operators.merge import LOAD_ORDER, anti_join_existing, first_per_key
from meterflow.operators.registers import daily_advance
from meterflow.operators.resample import resample_thinned
from meterflow.operators.sequence import filter_to_meter_days
from meterflow.schema import MEASURES, METER_DAY, READING_KEY, REGISTERS
from meterflow.workspace import materialize

TARIFF_BANDS = ("bt", "cd", "td")
"""Suffixes of the normal, peak and off-peak tariff bands."""

_BILL_KEY = ("meter_id", "month", "customer_code")
_FLOW_FIELDS = ("importkwh", "exportkwh")
_IDLE_KW = 0.001


def scale_registers_to_kwh(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Scale the four registers to kWh by the meter multiplier. Other measures are never scaled."""
    measure_exprs = [
        f"{c} * multiplier AS {c}" if c in REGISTERS else c for c in MEASURES
    ]
    joined = join_meter_setting(readings, meters, "multiplier")
    return joined.selectExpr(*READING_KEY, "multiplier", *measure_exprs)


def interval_consumption(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute kWh between adjacent 30-minute slots; ``is_estimated`` if either slot was filled."""
    slots = resample_thinned(readings.select(*READING_KEY, "energy_kwh"))
    window = Window.partitionBy("meter_id").orderBy("ts")
    leads = {
        f"next_{c}": lead(c).over(window)
        for c in ("ts", "energy_kwh", "is_interpolated")
    }
    intervals = slots.withColumns(leads).filter(
        col("next_ts") == col("ts") + interval_literal(SLOT_INTERVAL)
    )
    return with_setting(intervals, meters, "multiplier").selectExpr(
        *READING_KEY,
        "if(next_energy_kwh < energy_kwh, NULL, next_energy_kwh - energy_kwh) * multiplier AS kwh",
        "is_interpolated OR next_is_interpolated AS is_estimated",
    )


def daily_consumption(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute kWh per meter-day, in total and per tariff band.

    A reading at midnight is the closing reading of the previous day.
    """
    return with_setting(
        daily_advance(readings, REGISTERS), meters, "multiplier"
    ).selectExpr(
        *METER_DAY,
        "energy_kwh * multiplier AS kwh",
        *(f"energy_{band} * multiplier AS kwh_{band}" for band in TARIFF_BANDS),
    )


def monthly_bill(
    consumption: DataFrame, meters: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Bill the listed meters' ``daily_consumption`` by month, at the prices valid on each day."""
    valid_to = lead("valid_from").over(Window.partitionBy("code").orderBy("valid_from"))
    prices = tariffs.withColumnRenamed("tariff_code", "code").withColumn(
        "valid_to", valid_to
    )
    join_cond = "tariff_code = code AND day >= valid_from AND (valid_to IS NULL OR day < valid_to)"
    cost_sql = " + ".join(f"kwh_{band} * price_{band}" for band in TARIFF_BANDS)
    return (
        consumption.fillna(0.0, [f"kwh_{band}" for band in TARIFF_BANDS])
        .join(meters.select("meter_id", "customer_code", "tariff_code"), "meter_id")
        .join(
            broadcast(prices) if fits_broadcast(tariffs) else prices,
            expr(join_cond),
            "left",
        )
        .groupBy("meter_id", month_of("day").alias("month"), "customer_code")
        .agg(
            *(F.sum(f"kwh_{band}").alias(f"kwh_{band}") for band in TARIFF_BANDS),
            expr(f"sum({cost_sql}) AS amount"),
            count_if(isnull("code")).alias("n_unpriced_days"),
        )
    )


def bill_adjustments(
    readings: DataFrame, changes: DataFrame, meters: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Compute the credit (negative) or extra charge for each monthly bill altered by ``changes``.

    ``changes`` holds complete readings to upsert. Only the affected meters are rebilled, but for
    all months, because a register delta is attributed to the earlier of its two readings.
    """
    columns = (*READING_KEY, *REGISTERS)
    affected_days = populated_days(readings).join(
        changes.select("meter_id").distinct(), "meter_id"
    )
    before = materialize(filter_to_meter_days(readings, affected_days).select(*columns))
    after = anti_join_existing(before, changes).union(changes.select(*columns))

    def compute_bills(df: DataFrame, prefix: str) -> DataFrame:
        bills = monthly_bill(daily_consumption(df, meters), meters, tariffs)
        totals = (
            f"amount AS {prefix}_amount",
            f"kwh_bt + kwh_cd + kwh_td AS {prefix}_kwh",
        )
        return bills.selectExpr(*_BILL_KEY, *totals)

    joined = (
        compute_bills(before, "old")
        .join(compute_bills(after, "new"), list(_BILL_KEY), "full")
        .fillna(0.0)
    )
    return joined.filter("abs(new_amount - old_amount) > 0.005").selectExpr(
        *_BILL_KEY,
        *("old_amount", "new_amount", "new_amount - old_amount AS adjustment"),
        "round(new_kwh - old_kwh, 2) AS kwh_change",
    )


def customer_rollup(consumption: DataFrame, meters: DataFrame) -> DataFrame:
    """Sum the listed meters' ``daily_consumption`` by customer and month, with all subtotals."""
    meter_months = (
        consumption.filter("kwh IS NOT NULL")
        .groupBy("meter_id", month_of("day").alias("month"))
        .agg(F.sum("kwh").alias("kwh"), count("*").alias("n_days"))
        .join(meters.select("meter_id", "customer_code"), "meter_id")
    )
    totals = meter_months.cube("customer_code", "month").agg(
        expr(
            "array('customer_month', 'customer', 'month', 'fleet')[grouping_id()] AS level"
        ),
        F.sum("kwh").alias("kwh"),
        countDistinct("meter_id").alias("n_meters"),
        F.sum("n_days").alias("n_meter_days"),
    )
    return totals.select(
        "level", "customer_code", "month", "kwh", "n_meters", "n_meter_days"
    )


def top_consumers(
    consumption: DataFrame, meters: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` consumers per sector and week, with their previous week's kWh."""
    week_window = Window.partitionBy("meter_id").orderBy(unix_date("week_start"))
    rank_window = Window.partitionBy("sector", "week_start").orderBy(
        desc("kwh"), "meter_id"
    )
    weekly_totals = (
        consumption.filter("kwh IS NOT NULL")
        .groupBy("meter_id", trunc("day", "week").alias("week_start"))
        .agg(F.round(F.sum("kwh"), 2).alias("kwh"))
        .withColumn("previous_kwh", F.max("kwh").over(week_window.rangeBetween(-7, -7)))
    )
    return (
        with_setting(weekly_totals, meters, "sector")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("sector", "week_start", "rank", "meter_id", "kwh", "previous_kwh")
    )


def net_energy_daily(responses: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute daily import, export and net kWh from raw responses, as exports are not stored."""
    items = first_per_key(
        drop_untimed(parse_typed_items(responses, _FLOW_FIELDS)), LOAD_ORDER
    )
    valid_items = items.dropna(subset=list(_FLOW_FIELDS)).filter(
        ~any_not_finite(_FLOW_FIELDS)
    )
    deltas = daily_advance(round_columns(valid_items, _FLOW_FIELDS), _FLOW_FIELDS)
    return with_setting(
        deltas.filter("importkwh IS NOT NULL"), meters, "multiplier"
    ).selectExpr(
        *METER_DAY,
        "round(importkwh * multiplier, 2) AS import_kwh",
        "round(exportkwh * multiplier, 2) AS export_kwh",
        "round((importkwh - exportkwh) * multiplier, 2) AS net_kwh",
    )


def estimate_gap_energy(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Allocate each long gap's kWh to its hours, weighted by the meter's typical load profile.

    If the typical load is zero for all of those hours, the energy is allocated evenly over time.
    """
    gaps = with_setting(
        reading_gaps(readings).filter("register_change >= 0"), meters, "multiplier"
    )
    hours = slot_grid(
        time_bucket("gap_start", HOUR),
        col("gap_end") - interval_literal(MICROSECOND),
        HOUR,
    )
    overlap = seconds_between(
        greatest("hour_start", "gap_start"),
        least(col("hour_start") + interval_literal(HOUR), "gap_end"),
    )
    typical_kw = when(col("median_kw") >= _IDLE_KW, col("median_kw")).otherwise(0.0)
    total_weight = F.sum("weight").over(Window.partitionBy("meter_id", "gap_start"))
    share = coalesce(try_divide("weight", total_weight), overlap / col("gap_seconds"))
    return (
        with_time_profile_key(
            gaps.withColumn("hour_start", explode(hours)), "hour_start"
        )
        .join(typical_load_profile(readings), ["meter_id", *TIME_PROFILE_KEY], "left")
        .withColumn("weight", overlap * typical_kw)
        .withColumn("kwh", share * col("register_change") * col("multiplier"))
        .select("meter_id", "gap_start", "hour_start", "kwh")
    )
