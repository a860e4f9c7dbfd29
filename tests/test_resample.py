"""Test resampling against a worked example and a brute-force reference implementation."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.operators.resample import (
    resample_at,
    resample_daily,
    resample_range,
    resample_thinned,
)
from meterflow.operators.sequence import asof_previous
from tests.support import brute_force
from tests.support.build import at, raw, reading, collect_sorted_rows, make_staged_df

RESULT_COLUMNS = ("ts", "power_total", "energy_kwh", "is_interpolated")
SLOT_COLUMNS = ("meter_id", "ts", "power_total", "is_interpolated")

# Timestamps span four days around the start of daylight saving time in the session time zone.
BASE_TIMESTAMP = datetime(2026, 3, 7)
timestamp_strategy = st.builds(
    lambda half_hours, micros: BASE_TIMESTAMP
    + timedelta(minutes=30 * half_hours, microseconds=micros),
    st.one_of(st.integers(0, 192), st.integers(46, 56)),
    st.sampled_from([0, 0, 1, -1, 600_000_000]),
)
series_strategy = st.dictionaries(
    timestamp_strategy, st.sampled_from([None, 0.0, 1.0, 2.5, -7.0]), max_size=12
)
fleet_strategy = st.fixed_dictionaries({f"M{n}": series_strategy for n in range(15)})


def make_readings_df(spark, fleet):
    rows = (
        reading(ts, kw, meter)
        for meter, series in fleet.items()
        for ts, kw in series.items()
    )
    return raw(spark, *rows).select(*SLOT_COLUMNS[:3])


@pytest.fixture
def example(spark):
    return raw(
        spark,
        reading("01 00:40", 10),
        reading("01 00:50", 20, energy_kwh=100),
        reading("01 01:30", None, energy_kwh=101),
        reading("01 02:45", 40, energy_kwh=102),
        reading("03 00:30", 50, energy_kwh=110),
    )


@pytest.mark.parametrize("resample", [resample_daily, resample_thinned])
def test_daily_resampling_matches_worked_example(example, resample):
    assert collect_sorted_rows(resample(example), *RESULT_COLUMNS) == [
        (at("01 00:00"), None, None, True),  # no earlier reading to fill from
        (at("01 00:30"), 10, None, False),  # earliest reading in the bucket
        (
            at("01 01:00"),
            20,
            100,
            True,
        ),  # forward-filled from the unselected 00:50 reading
        (
            at("01 01:30"),
            20,
            101,
            False,
        ),  # null is patched without setting is_interpolated
        (at("01 02:00"), None, 101, True),  # the previous reading's null is not skipped
        (
            at("01 02:30"),
            40,
            102,
            False,
        ),  # last slot of the day; the next day has no rows
        (at("03 00:00"), 40, 102, True),  # forward fill has no age limit
        (at("03 00:30"), 50, 110, False),
    ]


def test_range_fills_trailing_slots_and_empty_days(example):
    flags = collect_sorted_rows(
        resample_range(example, at("01"), at("04")), "is_interpolated"
    )
    assert (len(flags), flags.count((True,))) == (98, 94)


def test_range_forward_fills_from_readings_before_start(example):
    assert collect_sorted_rows(
        resample_range(example, at("03"), at("04")), *RESULT_COLUMNS
    ) == [
        (at("03 00:00"), 40, 102, True),
        (at("03 00:30"), 50, 110, False),
    ]


def test_unaligned_range_matches_no_bucket(example):
    slots = collect_sorted_rows(
        resample_range(example, at("01 00:10"), at("02")), *RESULT_COLUMNS
    )
    assert [row[2:] for row in slots] == [
        (kwh, True) for kwh in (None, None, 100, 101, 101, 101)
    ]
    assert (slots[0][0], slots[-1][0]) == (at("01 00:10"), at("01 02:40"))


def test_observed_and_forward_filled_values_are_rounded(spark):
    slots = resample_daily(
        raw(spark, reading("01 00:00", 0.125), reading("02 00:30", -1.006))
    )
    assert [kw for _, kw in collect_sorted_rows(slots, "ts", "power_total")] == [
        0.13,
        0.13,
        -1.01,
    ]


def test_step_must_divide_a_day_evenly(example):
    with pytest.raises(ValueError, match="divide a day"):
        resample_daily(example, timedelta(minutes=7))


def test_asof_join_excludes_exact_matches_and_keeps_all_left_rows(spark, example):
    left_rows = [
        reading(ts) for ts in ("01 00:40", "01 01:31", "01 01:31", "02 12:00", None)
    ]
    joined_df = asof_previous(
        make_staged_df(spark, *left_rows, reading("09 00:00", meter=None)), example
    )
    assert collect_sorted_rows(
        joined_df, "arrival_id", "prev_id", "prev_power_total"
    ) == [
        (1, None, None),
        (2, 3, None),
        (3, 3, None),
        (4, 4, 40),
        (5, None, None),
        (6, None, None),
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(fleet_strategy, st.integers(1, 5))
def test_daily_resampling_matches_brute_force_for_any_partitioning(
    spark, fleet, n_partitions
):
    readings = make_readings_df(spark, fleet).repartition(n_partitions)
    expected = brute_force.to_sorted_rows(
        {m: brute_force.resample_series(series) for m, series in fleet.items()}
    )
    slots = resample_daily(readings)
    assert collect_sorted_rows(slots, *SLOT_COLUMNS) == expected
    assert collect_sorted_rows(resample_thinned(readings), *SLOT_COLUMNS) == expected
    assert (
        collect_sorted_rows(
            resample_at(slots.select("meter_id", "ts"), readings), *SLOT_COLUMNS
        )
        == expected
    )


@settings(max_examples=8, deadline=None, database=None)
@given(fleet_strategy, timestamp_strategy, st.integers(-1, 60))
def test_range_resampling_matches_brute_force(spark, fleet, start, hours):
    end = start + timedelta(hours=hours)
    expected = {
        meter: brute_force.rebuild_range({}, series, start, end)
        for meter, series in fleet.items()
    }
    slots = resample_range(make_readings_df(spark, fleet), start, end)
    assert collect_sorted_rows(slots, *SLOT_COLUMNS) == brute_force.to_sorted_rows(
        expected
    )
