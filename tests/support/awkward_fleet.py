"""Generate a small synthetic meter fleet made up mostly of edge cases.

Timestamps fall on and around every boundary, values repeat so that ties are common, IDs differ only
in case or whitespace, and responses are deliberately malformed, late-arriving and conflicting.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from meterflow.schema import MEASURE_FIELDS, MEASURES, REGISTERS, TABLE_SCHEMAS
from tests.support.build import make_arrow_table

_REGISTERED_METER_IDS = [
    "M1",
    "m1",
    "M1 ",
    "",
    'tab\t"quote"\\',
    "line\r\nbreak",
    "đồng hồ",
    "M5",
    "M10",
    "idle",
]
_METER_IDS_WITH_DATA = [*_REGISTERED_METER_IDS[:-1], "unlisted"]
_DAYS = [date(2025, 11, 29) + timedelta(days=n) for n in range(40)]
_RECENT_DAYS = _DAYS[-9:]
_TIME_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 0, 0, 0, 1e-6, -1e-6, 0.5, 1, 600, 900, 1799)
]
_DST_TRANSITION_TIMES = [datetime(2026, 3, 8, 2, 30), datetime(2025, 11, 2, 1, 30)]
_MEASURE_VALUES = [
    None,
    0.0,
    -3.5,
    0.01,
    0.9,
    12.25,
    40.0,
    39.99,
    380.0,
    379.99,
    400.0,
    420.0,
    420.01,
]
_PAYLOAD_VALUES = [
    None,
    0.125,
    0.975,
    2.675,
    7,
    -0.004,
    "1.5",
    " 1e2 ",
    "",
    "n/a",
    "1.5f",
    True,
    "true",
    [1],
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "{}",
    "[]",
    '{"soLieu":{"items":{}}}',
    '{"soLieu":{"items":[{}]}}]',
]


def _random_timestamp(rng: random.Random, days: list[date]) -> datetime:
    half_hour = rng.choice([0, 0, 1, 3, 6, 12, 47, rng.randrange(48)])
    midnight = datetime.combine(rng.choice(days), datetime.min.time())
    return midnight + timedelta(minutes=30 * half_hour) + rng.choice(_TIME_OFFSETS)


def _random_measures(rng: random.Random) -> dict:
    return {name: rng.choice(_MEASURE_VALUES) for name in MEASURES}


def _value_or_none(rng: random.Random, value, keep_probability: float = 0.9):
    return value if rng.random() < keep_probability else None


def _generate_readings(
    rng: random.Random, meter_index: int, meter_id: str
) -> list[dict]:
    days = _DAYS[rng.randrange(5) : rng.randrange(32, 41)]
    timestamps = {_random_timestamp(rng, days) for _ in range(60)}
    for day in rng.sample(days, 18):
        start = _random_timestamp(rng, [day])
        step = timedelta(minutes=rng.choice([20, 30, 30, 30, 60, 90]))
        timestamps.update(start + step * n for n in range(rng.randrange(12, 60)))
    if meter_index == 0:
        timestamps.update(_DST_TRANSITION_TIMES)
    rows, values, register = [], {}, 100.0
    for ts in sorted(timestamps):
        register = round(
            rng.choice([register + 0.25] * 40 + [register - 0.01, register / 2, 1]), 2
        )
        if rng.random() < (0.3 if meter_index % 3 == 0 else 0.98):
            values = _random_measures(rng) | {
                name: _value_or_none(rng, register, 0.7) for name in REGISTERS
            }
            if meter_index % 3:
                wave = math.sin(ts.toordinal() + ts.hour * (1 + meter_index % 2))
                values["voltage_ll_avg"] = round(400 + 30 * wave + rng.gauss(0, 5), 2)
                power = rng.choice([9.0, 10.0, 11.0]) * (ts.day // 12 + 1)
                values["power_total"] = _value_or_none(rng, power)
            values = _value_or_none(rng, values, 0.97) or {}
        created_at = _value_or_none(
            rng, ts + timedelta(hours=rng.choice([-1, 0, 1, 1, 24, 49]))
        )
        rows.append(
            {"meter_id": meter_id, "ts": ts, "created_at": created_at, **values}
        )
    return rows


def _generate_payload_item(rng: random.Random, day: date):
    ts = _random_timestamp(
        rng, [day] * 5 + [day + timedelta(days=n) for n in (-3, -1, 1)]
    )
    iso_ts = f"{ts:%Y-%m-%dT%H:%M:%S}"
    display_ts = f"{ts:%d %b %Y %H:%M}"
    fields = {
        "mA_DIEMDO": rng.choice(["M1", None, 5]),
        "ngaygio": rng.choice(
            [iso_ts] * 9 + [iso_ts.lower(), f"{iso_ts}Z", "", None, 7]
        ),
        "gio": rng.choice(
            [display_ts] * 4 + [display_ts.lower(), "1 Jan 2026 0:0", None]
        ),
        "serialid": rng.choice([1, 1, 1, "2", 2.5, 0]),
        "tU_EX": rng.choice([200, 200, 2147483647]),
        "tI_EX": 20,
        **{
            name: rng.choice(_PAYLOAD_VALUES)
            for name in (*MEASURE_FIELDS, "exportkwh", "Ap_T")
        },
    }
    if rng.random() < 0.1:
        fields[rng.choice(MEASURE_FIELDS)] = rng.choice(["NaN", "-Infinity", "inf"])
    return rng.choice([fields] * 30 + [None, 3, "text", [fields]])


def _generate_responses(rng: random.Random, customer_by_meter: dict) -> list[dict]:
    rows = []
    for payload_id in range(150):
        meter_id, day = rng.choice(
            _REGISTERED_METER_IDS + _METER_IDS_WITH_DATA
        ), rng.choice(_RECENT_DAYS * 3 + _DAYS[:12])
        body = json.dumps(
            {
                "soLieu": {
                    "items": [
                        _generate_payload_item(rng, day)
                        for _ in range(rng.randrange(6))
                    ]
                }
            }
        )
        row = {
            "payload_id": payload_id,
            "customer_code": rng.choice(
                [customer_by_meter.get(meter_id, "C0")] * 9 + ["other"]
            ),
            "meter_id": meter_id,
            "fetch_date": day,
            "fetched_at": rng.choice(
                [_random_timestamp(rng, _RECENT_DAYS[2:7])] * 30 + _DST_TRANSITION_TIMES
            ),
            "attempt": rng.randint(1, 5),
            "http_status": rng.choice([200] * 12 + [429, 500, None]),
            "body": rng.choice([body] * 30 + [body[:-1], *_MALFORMED_BODIES]),
        }
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _shuffle_and_assign_ids(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    return [
        {**row, id_column: 3 * n}
        for n, row in enumerate(rng.sample(rows, len(rows)), 1)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    meters = [
        {
            "meter_id": meter_id,
            "customer_code": f"C{index % 3}",
            "area_code": rng.choice(["A"] * 8 + ["a", None]),
            "multiplier": rng.choice([None, 1, 50, 4000]),
            "nominal_voltage": rng.choice([400, 400, 400, 0, None]),
            "tariff_code": rng.choice(["early", "late", "none", None]),
            "sector": rng.choice(["office", "unknown", None]),
        }
        for index, meter_id in enumerate(_REGISTERED_METER_IDS)
    ]
    raw_readings = [
        row
        for index, meter_id in enumerate(_METER_IDS_WITH_DATA)
        for row in _generate_readings(rng, index, meter_id)
    ]

    def sample_readings(count: int) -> list[dict]:
        keys = [
            (row["meter_id"], row["ts"]) for row in rng.sample(raw_readings, count // 4)
        ]
        keys += [
            (
                rng.choice(_REGISTERED_METER_IDS),
                _random_timestamp(rng, _RECENT_DAYS * 9 + _DAYS),
            )
            for _ in range(count // 2)
        ]
        versions = [_random_measures(rng) for _ in range(3)] + [{}]
        sampled_keys = rng.choices(keys, k=count)
        return [
            {"meter_id": meter_id, "ts": ts, **rng.choice(versions)}
            for meter_id, ts in sampled_keys
        ]

    corruptions = [{}] * 12 + [{"ts": None}, {"meter_id": None}, {"power_a": math.nan}]
    corruptions += [{"energy_td": -math.inf}, {"ts": None, "power_a": math.inf}]
    slots_by_key = {(row["meter_id"], row["ts"]): row for row in sample_readings(400)}
    rebuild_requests = []
    for _ in range(60):
        start = _random_timestamp(rng, _RECENT_DAYS + _DAYS[:4])
        end = rng.choice(
            [
                start + timedelta(hours=rng.choice([0, 0.2, 5, 50])),
                _random_timestamp(rng, _DAYS),
            ]
        )
        bounds = {
            "from_ts": _value_or_none(rng, start, 0.95),
            "to_ts": _value_or_none(rng, end, 0.95),
        }
        rebuild_requests += [
            {"meter_id": rng.choice(_REGISTERED_METER_IDS), **bounds}
        ] * rng.choice([1, 1, 2])
    return {
        "meters": meters,
        "payloads": _generate_responses(
            rng, {row["meter_id"]: row["customer_code"] for row in meters}
        ),
        "readings_raw": _shuffle_and_assign_ids(rng, raw_readings, "id"),
        "readings_30min": [
            {**row, "is_interpolated": rng.choice([True, False, None])}
            for row in slots_by_key.values()
        ],
        "staged_readings": _shuffle_and_assign_ids(
            rng,
            [row | rng.choice(corruptions) for row in sample_readings(600)],
            "arrival_id",
        ),
        "legacy_readings": _shuffle_and_assign_ids(
            rng,
            [
                row | {"power_b": rng.choice([0.975, 0.125])}
                for row in sample_readings(200)
            ],
            "id",
        ),
        "repair_requests": [
            {
                "meter_id": _value_or_none(rng, rng.choice(_METER_IDS_WITH_DATA)),
                "fetch_date": _value_or_none(rng, day),
            }
            for day in rng.choices(_RECENT_DAYS * 4 + _DAYS, k=90)
        ],
        "rebuild_requests": _shuffle_and_assign_ids(
            rng, rebuild_requests, "request_id"
        ),
        "tariffs": [
            {
                "tariff_code": tariff_code,
                "valid_from": day,
                "price_bt": n,
                "price_cd": 2,
                "price_td": 0.1,
            }
            for tariff_code, days in (("early", _DAYS[::15]), ("late", _DAYS[35:36]))
            for n, day in enumerate(days)
        ],
        "confirmed_faults": [
            {
                "report_id": n,
                "meter_id": _value_or_none(rng, rng.choice(_METER_IDS_WITH_DATA)),
                "day": _value_or_none(rng, day),
            }
            for n, day in enumerate(_DAYS)
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet; tables not in ``tables`` are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
