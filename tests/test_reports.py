"""Test reports on small datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

from pytest import approx

from meterflow.analytics import (
    coverage,
    demand,
    energy,
    source_audit,
    supply,
    validation,
)
from meterflow.operators import merge, registers, resample
from tests.support.build import (
    at,
    make_meters_df,
    make_payload_item,
    december_date,
    make_payloads_df,
    raw,
    reading,
    make_response,
    collect_sorted_rows,
    table,
)


def make_measure_df(spark, measure: str, values: dict):
    return raw(spark, *(reading(ts) | {measure: value} for ts, value in values.items()))


def make_power_df(spark, values: dict):
    return make_measure_df(spark, "power_total", values)


def make_tariffs_df(spark, normal_prices: dict):
    prices = {"tariff_code": "T", "price_cd": 10, "price_td": 100}
    rows = [
        prices | {"valid_from": day, "price_bt": price}
        for day, price in normal_prices.items()
    ]
    return table(spark, "tariffs", rows)


def test_multiplier_applies_only_to_energy_registers(spark):
    readings = raw(
        spark, *(reading("01", 3, meter, energy_kwh=1.5) for meter in ("M", "unlisted"))
    )
    scaled_df = energy.scale_registers_to_kwh(
        readings, make_meters_df(spark, "M", multiplier=10)
    )
    assert collect_sorted_rows(scaled_df, "energy_kwh", "power_total") == [
        (15, 3),
        (6000, 3),
    ]


def test_daily_consumption_assigns_midnight_to_previous_day_and_ignores_resets(spark):
    values = {"01 06:00": 10, "01 12:00": None, "02": 13, "02 08:00": 1, "04 08:00": 5}
    readings = make_measure_df(spark, "energy_kwh", values)
    meters = make_meters_df(spark, "M", multiplier=2)
    consumption = collect_sorted_rows(
        energy.daily_consumption(readings, meters), "day", "kwh", "kwh_bt"
    )
    assert consumption == [
        (december_date(1), 6, None),
        (december_date(2), 8, None),
        (december_date(4), None, None),
    ]


def test_interval_consumption_assigns_gap_energy_to_last_interval_of_gap(spark):
    readings = make_measure_df(
        spark, "energy_kwh", {"01": 1, "01 00:30": 2, "01 01:30": 6, "01 02:00": 0}
    )
    consumption_df = energy.interval_consumption(
        readings, make_meters_df(spark, "M", multiplier=10)
    )
    assert [row[2:] for row in collect_sorted_rows(consumption_df)] == [
        (10, False),
        (0, True),
        (40, True),
        (None, False),
    ]


def test_monthly_bill_uses_tariff_in_effect_on_each_day(spark):
    meters = make_meters_df(spark, "M", multiplier=1, tariff_code="T")
    readings = make_measure_df(
        spark, "energy_bt", {"01": 0, "02": 1, "03": 11, "04": 111}
    )
    tariffs = make_tariffs_df(
        spark, {december_date(2): 2, december_date(3): 3, december_date(20): 9}
    )
    bills = energy.monthly_bill(
        energy.daily_consumption(readings, meters), meters, tariffs
    )
    assert collect_sorted_rows(bills) == [
        ("M", december_date(1), "C", 111, 0, 0, 10 * 2 + 100 * 3, 1)
    ]


def test_correction_at_month_boundary_adjusts_both_bills(spark):
    new_year = datetime(2026, 1, 1)
    next_day = datetime(2026, 1, 2)
    readings = make_measure_df(
        spark, "energy_bt", {"31": 0, new_year: 10, next_day: 30}
    )
    corrections = make_measure_df(spark, "energy_bt", {new_year: 14})
    meters = make_meters_df(spark, "M", multiplier=1, tariff_code="T")
    tariffs = make_tariffs_df(spark, {december_date(1): 2, new_year.date(): 3})
    assert collect_sorted_rows(
        energy.bill_adjustments(readings, corrections, meters, tariffs)
    ) == [
        ("M", december_date(1), "C", 20, 28, 8, 4),
        ("M", date(2026, 1, 1), "C", 60, 48, -12, -4),
    ]


def test_customer_rollup_and_top_consumers_with_tie(spark):
    daily_rows = [
        ("A", december_date(1), 5.0),
        ("A", december_date(8), 2.0),
        ("A", december_date(9), 1.0),
        ("B", december_date(8), 3.0),
    ]
    daily_rows.append(("B", december_date(9), None))
    consumption_df = spark.createDataFrame(
        daily_rows, "meter_id string, day date, kwh double"
    )
    meters = make_meters_df(spark, "A", "B")
    assert {
        row[3:]
        for row in collect_sorted_rows(energy.customer_rollup(consumption_df, meters))
    } == {(11, 2, 4)}
    assert [
        row[1:]
        for row in collect_sorted_rows(energy.top_consumers(consumption_df, meters))
    ] == [
        (december_date(1), 1, "A", 5, None),
        (december_date(8), 1, "A", 3, 5),
        (december_date(8), 2, "B", 3, None),
    ]


def test_exports_are_netted_against_imports(spark):
    items = make_payload_item("01", importkwh=1, exportkwh=5), make_payload_item(
        "02", importkwh=2, exportkwh=8
    )
    meters = make_meters_df(spark, "M", multiplier=10)
    net_df = energy.net_energy_daily(
        make_payloads_df(spark, make_response(1, *items)), meters
    )
    assert collect_sorted_rows(net_df) == [("M", december_date(1), 10, 30, -20)]


def test_gaps_over_ninety_minutes_are_detected_and_prorated_by_hour(spark):
    readings = make_measure_df(
        spark, "energy_kwh", {"01": 0, "01 01:30": 1, "01 03:30": 9}
    )
    gaps = coverage.reading_gaps(readings)
    assert collect_sorted_rows(gaps) == [("M", at("01 01:30"), at("01 03:30"), 7200, 8)]
    estimates = energy.estimate_gap_energy(
        readings, make_meters_df(spark, "M", multiplier=1)
    )
    assert [row[-1] for row in collect_sorted_rows(estimates)] == [2, 4, 2]


def test_hourly_power_is_time_weighted(spark):
    readings = make_power_df(spark, {"01 00:20": 8, "01 00:30": 4, "01 00:40": None})
    assert collect_sorted_rows(demand.downsample_hourly(readings)) == [
        ("M", at("01"), 2, 8, 4, 4, 8, 5)
    ]


def test_filled_slots_count_in_load_curves_but_not_in_peak_demand(spark):
    readings = make_power_df(
        spark, {"01": 6, "01 00:10": 9, "01 01:00": 6, "01 01:30": 3}
    )
    [(curve, quality)] = collect_sorted_rows(
        demand.daily_load_vectors(readings), "power_kw", "quality"
    )
    assert (curve, quality) == ([6, 9, 6, 3] + [None] * 44, "RFRR" + "-" * 44)
    rolling = collect_sorted_rows(demand.rolling_demand(readings, timedelta(hours=1)))
    assert [row[2:] for row in rolling] == [
        (1, 6, 6),
        (2, 7.5, 9),
        (2, 7.5, 9),
        (2, 4.5, 6),
    ]
    totals = collect_sorted_rows(demand.fleet_load_curve(readings))
    assert [row[1:] for row in totals[:2]] == [(1, 0, 6, 0), (1, 1, 9, 9)]
    assert collect_sorted_rows(demand.monthly_peak_demand(readings)) == [
        ("M", december_date(1), 3, 6, at("01"), 5, 5 / 6)
    ]


def test_coincident_peak_breaks_ties_by_earliest_timestamp(spark):
    values = [
        ("01", 1, "A"),
        ("01", 3, "B"),
        ("01 00:30", 2, "A"),
        ("01 00:30", 2, "B"),
    ]
    readings = raw(
        spark, *(reading(*row) for row in values), reading("01 00:30", 99, "unlisted")
    )
    meters = table(
        spark, "meters", [{"meter_id": code, "customer_code": code} for code in "AB"]
    )
    assert collect_sorted_rows(demand.coincident_peak(readings, meters)) == [
        (december_date(1), "A", at("01"), 4, 1, 0.25),
        (december_date(1), "B", at("01"), 4, 3, 0.75),
    ]


def test_typical_load_profile_and_exclusive_anomaly_threshold(spark):
    weekdays = ("01", "02", "03", "04", "05", "08", "09", "10", "11")
    readings = make_power_df(
        spark, dict(zip(weekdays, (4, 9, 9, 10, 10, 10, 11, 11, 17)))
    )
    profile = demand.typical_load_profile(readings)
    assert collect_sorted_rows(profile) == [("M", "weekday", 0, 9, 8, 10, approx(12.2))]
    assert collect_sorted_rows(demand.detect_load_anomalies(readings)) == [
        ("M", at("11"), 17, 10, 1)
    ]


def test_sustained_level_shift_splits_weekdays_into_two_segments(spark):
    levels = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20, 6: 999, 8: 20}
    values = {
        f"0{day} {hour:02}:00": kw for day, kw in levels.items() for hour in range(12)
    }
    segments = collect_sorted_rows(
        demand.detect_load_level_shifts(make_power_df(spark, values))
    )
    assert segments == [
        ("M", december_date(1), december_date(3), 3, 10),
        ("M", december_date(4), december_date(8), 3, 20),
    ]


def test_completeness_lineage_and_reconciliation_for_one_day(spark):
    readings = make_power_df(spark, {"01 00:30": 1, "01 00:40": 2, "01 01:30": None})
    assert collect_sorted_rows(coverage.daily_completeness(readings)) == [
        ("M", december_date(1), 3, 1, 2, 2, 44, 44)
    ]
    origins = [
        row[-1] for row in collect_sorted_rows(coverage.fill_provenance(readings))
    ]
    assert origins == ["no_history", "read", "filled", "patched"]
    slots = [
        reading(*row, is_interpolated=True)
        for row in (("01 00:30", 1), ("01 01:00", 7))
    ]
    stored_df = table(spark, "readings_30min", [*slots, reading("01 09:00")])
    assert collect_sorted_rows(coverage.reconcile_slots(stored_df, readings)) == [
        ("M", december_date(1), 2, 1, 2, 1, 1)
    ]


def test_day_with_only_a_midnight_reading_counts_as_missing(spark):
    meters = make_meters_df(spark, "M")
    readings = make_power_df(spark, {"02 08:00": 1, "03": 1, "09 08:00": 1})
    repairs = table(
        spark, "repair_requests", [{"meter_id": "M", "fetch_date": december_date(4)}]
    )
    missing_days = coverage.find_missing_days(
        meters, readings, repairs, december_date(1), december_date(4)
    )
    assert collect_sorted_rows(missing_days) == [
        ("M", december_date(3), 2, False),
        ("M", december_date(4), 2, True),
    ]
    failed_responses = [make_response(day, http_status=500) for day in (2, 3, 3, 4, 8)]
    skipped_days = source_audit.find_skipped_failed_days(
        meters, readings, make_payloads_df(spark, *failed_responses, make_response(4))
    )
    assert collect_sorted_rows(skipped_days) == [
        ("M", december_date(3), 2, at("03 23:00"))
    ]


def test_detects_late_and_out_of_order_readings(spark):
    load_times = {
        "01 01:00": at("03 01:00"),
        "01 02:00": at("02 23:00"),
        "01 03:00": None,
    }
    late_arrivals = coverage.late_arrivals(
        make_measure_df(spark, "created_at", load_times)
    )
    assert collect_sorted_rows(late_arrivals) == [
        ("M", december_date(1), 3, 1, 1, 1, 2 * 86_400)
    ]


def test_meter_status_at_threshold_boundaries(spark):
    last_ts_by_status = {
        "current": "09",
        "silent": "08 23:59:59",
        "future_dated": "11",
        "unlisted": "10",
    }
    readings = raw(
        spark, *(reading(ts, meter=status) for status, ts in last_ts_by_status.items())
    )
    meters = make_meters_df(spark, "current", "silent", "future_dated", "never_read")
    statuses = collect_sorted_rows(
        coverage.meter_status(meters, readings, december_date(10)), "meter_id", "status"
    )
    assert statuses == [
        (status, status) for status in sorted([*last_ts_by_status, "never_read"])
    ]


def test_register_drop_to_exactly_half_is_classified_as_dip(spark):
    readings = make_measure_df(
        spark, "energy_cd", {"01": 100, "02": None, "03": 50, "04": 24, "05": 24}
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(validation.find_register_regressions(readings))
    ] == [
        (at("03"), at("01"), 100, 50, "dip"),
        (at("04"), at("03"), 50, 24, "restart"),
    ]


def test_balance_difference_at_tolerance_is_not_a_violation(spark):
    bands = {"energy_bt": 0.1, "energy_cd": 0.2, "energy_td": 0.3}
    totals = {"01": 0.62, "02": 0.57}
    readings = raw(
        spark, *(reading(ts, energy_kwh=kwh, **bands) for ts, kwh in totals.items())
    )
    assert collect_sorted_rows(validation.find_balance_violations(readings)) == [
        ("M", at("02"), "bands", -0.03)
    ]


def test_stuck_readings_span_midnight_and_exclude_zero_load(spark):
    values = {
        "01 23:00": 5,
        "02": 5,
        "02 01:00": 5,
        "02 02:00": 0,
        "02 05:00": 0,
        "02 09:00": 0,
    }
    readings = make_power_df(spark, values | {"02 10:00": -4, "02 11:00": None})
    stuck_df = validation.find_stuck_readings(readings)
    assert collect_sorted_rows(stuck_df) == [
        ("M", at("01 23:00"), at("02 01:00"), 3, 5)
    ]
    profile = validation.profile_measures(readings).filter("measure = 'power_total'")
    assert collect_sorted_rows(profile)[1] == (
        december_date(2),
        "power_total",
        6,
        1,
        3,
        1,
        -4,
        5,
        1,
    )


def test_energy_power_ratio_detects_undercounting_register(spark):
    values = [("01", 10, 0), ("01 01:00", 30, 1), ("01 09:00", 30, 50)]
    readings = raw(spark, *(reading(ts, kw, energy_kwh=kwh) for ts, kw, kwh in values))
    mismatches = validation.energy_power_mismatch(
        readings, make_meters_df(spark, "M", multiplier=10)
    )
    assert collect_sorted_rows(mismatches) == [("M", december_date(1), 1, 10, 20, 0.5)]


def test_voltage_excursion_thresholds_are_exclusive(spark):
    voltages = (380, 379, 40, 39, 420, 421)
    readings = make_measure_df(
        spark,
        "voltage_ll_avg",
        {f"01 0{hour}:00": voltage for hour, voltage in enumerate(voltages)},
    )
    excursions = supply.voltage_excursions(
        readings, make_meters_df(spark, "M", nominal_voltage=400)
    )
    expected = [("low", 2, 40, 379), ("off", 1, 39, 39), ("high", 1, 421, 421)]
    assert [row[3:] for row in collect_sorted_rows(excursions)] == expected


def test_phase_imbalance_and_power_factor(spark):
    columns = ("current_a", "current_b", "current_c", "power_total", "power_factor")
    values = {
        "01": (10, 10, 10, 3, 0.9),
        "02": (5, 10, 15, 1, 0.5),
        "02 01:00": (0, 0, 0, 0, 0.1),
    }
    readings = raw(
        spark, *(reading(ts) | dict(zip(columns, row)) for ts, row in values.items())
    )
    imbalances = collect_sorted_rows(supply.phase_imbalance(readings))
    assert [row[-3:] for row in imbalances] == [(1, 0, 0), (1, 50, 50)]
    assert collect_sorted_rows(supply.monthly_power_factor(readings)) == [
        ("M", december_date(1), 2, 1, 0.5, 0.8)
    ]


def test_values_are_forward_filled_up_to_max_age(spark):
    step = timedelta(hours=6)
    slots = resample.resample_max_age(
        make_power_df(spark, {"01 06:00": 5}), step, max_age=step
    )
    expected = [(None, "missing"), (5, "read"), (5, "filled"), (None, "missing")]
    assert [
        row[1:] for row in collect_sorted_rows(slots, "ts", "power_total", "origin")
    ] == expected


def test_registers_are_interpolated_except_across_a_decrease(spark):
    readings = make_measure_df(
        spark, "energy_kwh", {"01 00:20": 10, "01 01:00": 14, "01 01:45": 2}
    )
    interpolated = collect_sorted_rows(
        registers.interpolate_register(readings, at("02"))
    )
    assert [row[2:] for row in interpolated] == [(11, True), (14, False), (None, True)]


def test_duplicate_keys_are_reported_and_dedup_keeps_first_row(spark):
    history = raw(
        spark, reading("01", 2), reading("01", 1), reading("01", 1), reading(None)
    )
    violations = merge.find_key_violations(history)
    assert collect_sorted_rows(violations, "n_rows", "reason") == [
        (1, "null_key"),
        (3, "duplicate"),
    ]
    deduplicated_df = merge.dedup_first(history.dropna(subset="ts"))
    assert collect_sorted_rows(
        deduplicated_df, "id", "power_total", "n_copies", "n_versions"
    ) == [(1, 2, 3, 2)]


def test_detects_multiplier_mismatch_after_device_replacement(spark):
    items = make_payload_item("01", serialid=7, tU_EX=200, tI_EX=20), make_payload_item(
        "02", serialid=8, tU_EX=200, tI_EX=30
    )
    history = source_audit.device_history(
        make_payloads_df(spark, make_response(1, *items))
    )
    mismatches = source_audit.find_multiplier_mismatches(
        history, make_meters_df(spark, "M")
    )
    periods = collect_sorted_rows(
        mismatches, "valid_from", "device_multiplier", "billed_multiplier"
    )
    assert periods == [(at("02"), 6000, 4000)]
