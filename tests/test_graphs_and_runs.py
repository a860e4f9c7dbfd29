"""Tests for graph and run-detection operators that merge partial results across partitions."""

import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from meterflow.analytics.supply import find_area_outages, group_meters_by_voltage
from meterflow.functions.kernels import find_change_points
from meterflow.operators.components import connected_components
from meterflow.operators.runs import find_runs
from tests.support.build import at, make_meters_df, raw, reading, collect_sorted_rows


def test_connected_components_handles_long_chain_hub_and_self_loop(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((399, n) for n in range(300, 399)),
        (500, 500),
        (7, 8),
        (8, 7),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    assert collect_sorted_rows(components_df) == [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in range(301, 400)
    ]


@pytest.mark.parametrize("tile_size", [2, 128])
def test_correlated_meters_are_grouped_transitively_across_tiles(spark, tile_size):
    """Adjacent sine waves are 20 degrees apart and correlate at 0.94; those two apart, at 0.77."""
    angles = np.arange(72) * np.pi / 12
    series = {
        f"chain{n}": 400 + 9 * np.sin(angles + np.radians(20 * n)) for n in range(7)
    }
    series |= {
        "short": series["chain0"][:47],
        "flat1": [400.1] * 72,
        "flat2": [400.1] * 72,
    }
    series |= {"flat where shared": [400.1] * 72 + [390.0, 410.0] * 60}
    rows = [
        reading(
            at("01") + timedelta(minutes=30 * n),
            meter=meter,
            voltage_ll_avg=float(voltage),
        )
        for meter, voltages in series.items()
        for n, voltage in enumerate(voltages)
    ]
    meters_df = make_meters_df(spark, *series, "unread", area_code="A")
    chunk = timedelta(hours=7)
    groups_df = group_meters_by_voltage(
        raw(spark, *rows), meters_df, tile_size=tile_size, chunk=chunk
    )
    assert collect_sorted_rows(groups_df, "meter_id", "group_id", "group_size") == [
        (meter, "chain0", 7) if "chain" in meter else (meter, meter, 1)
        for meter in sorted([*series, "unread"])
    ]


def test_find_runs_matches_sequential_reference(spark):
    rng, rows, expected = random.Random(2), [], []
    for meter in "ABCDEFGH":
        ts, state, runs = at("01"), None, []
        for _ in range(60):
            gap = timedelta(hours=rng.choice([1, 5, 5, 11, 24, 30, 31]))
            ts, state = ts + gap, rng.choice([state, state, state, None, 1.0, 2.0])
            rows.append(reading(ts, state, meter))
            if runs and runs[-1][0] == state and gap <= timedelta(hours=30):
                runs[-1][1].append(ts)
            else:
                runs.append((state, [ts]))
        next_starts = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (meter, times[0], times[-1], next_ts, state, len(times))
            for (state, times), next_ts in zip(runs, next_starts)
        ]
    states_df = raw(spark, *rows).withColumnRenamed("power_total", "state")
    columns = ("meter_id", "start_ts", "end_ts", "next_ts", "state", "n_readings")
    assert (
        collect_sorted_rows(find_runs(states_df, max_gap=timedelta(hours=30)), *columns)
        == expected
    )


def test_gaps_adjacent_at_midnight_merge_into_one_outage(spark):
    gaps = {
        "a": ("01", "05"),
        "b": ("01", "05"),
        "c": ("01 06:00", "03"),
        "d": ("03", "04 01:00"),
    }
    rows = [reading(ts, meter=meter) for meter, bounds in gaps.items() for ts in bounds]
    outages_df = find_area_outages(
        raw(spark, *rows), make_meters_df(spark, *gaps, area_code="A")
    )
    assert collect_sorted_rows(outages_df) == [("A", at("01 06:00"), at("04 01:00"), 3)]


@pytest.mark.parametrize(
    ("values", "starts"),
    [
        ([0.1] * 12, [0]),
        ([1, 1, 9, 9, 9], [0]),
        ([10] * 3 + [8] * 3, [0]),
        ([10] * 3 + [7.9] * 3, [0, 3]),
        ([0, 0, 0, 5, 10, 10, 10], [0, 3]),
        ([1] * 4 + [2] * 3 + [-20] * 5, [0, 4, 7]),
    ],
)
def test_find_change_points_returns_segment_starts(values, starts):
    assert find_change_points(np.array(values, float), 3, 0.5, 0.2) == starts
