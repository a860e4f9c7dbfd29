"""Tests for parsing response bodies, numbers and timestamps. All malformed inputs are synthetic."""

import json
import math
import random
from datetime import datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json

from meterflow.analytics.source_audit import profile_fields, find_empty_responses
from meterflow.functions.numbers import coerce_numeric, round_measure, round_ingest
from meterflow.operators.clean import clean_items, clean_readings
from meterflow.operators.responses import count_items, page_items, scan_items
from meterflow.schema import ITEM_FIELDS, MEASURES
from tests.support.build import (
    make_payload_item,
    make_payloads_df,
    make_response,
    collect_sorted_rows,
)


def make_response_body(elements: str) -> str:
    return '{"soLieu":{"items":[' + elements + "]}}"


def make_payloads_from_bodies(spark, bodies):
    return make_payloads_df(spark, *(make_response(1, body=body) for body in bodies))


def get_cleaned_values(spark, items, column):
    rows = collect_sorted_rows(
        clean_items(make_payloads_df(spark, make_response(1, *items))), "pos", column
    )
    return [value for _, value in rows]


def evaluate_expression(spark, values, expression):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))
    return df.select(expression).toArrow()[0].to_pylist()


def test_empty_responses_are_classified_by_reason(spark):
    valid_body = make_response_body("{}")
    reason_by_body = {
        None: "not_json",
        " \n": "not_json",
        "<html>": "not_json",
        valid_body[:-1]: "not_json",
        valid_body + "}": "not_json",
        valid_body + "]}": "not_json",
        valid_body + " and more": "not_json",
        valid_body + valid_body: "not_json",
        valid_body + '],"x":[1': "not_json",
        '1],"x":[2': "not_json",
        '1],"documents":[' + valid_body: "not_json",
        valid_body + "," + valid_body: "not_json",
        valid_body.replace('"', "'"): "not_json",
        make_response_body("{},"): "not_json",
        make_response_body('{"c1":NaN}'): "not_json",
        make_response_body('{"c1":01}'): "not_json",
        make_response_body('{"note":"\\x"}'): "not_json",
        "null": "no_list",
        "42": "no_list",
        f"[{valid_body}]": "no_list",
        json.dumps(valid_body): "no_list",
        valid_body.lower(): "no_list",
        '{"soLieu":null}': "no_list",
        '{"soLieu":[{"items":[{}]}]}': "no_list",
        '{"soLieu":{"items":{"gio":"x"}}}': "no_list",
        '{"soLieu":{"items":"[{}]"}}': "no_list",
        '{"soLieu":{"items":[{}],"items":5}}': "no_list",
        '{"soLieu":{"items":[{}]},"soLieu":""}': "no_list",
        '{"soLieu":{"items":[{}],"items":[]}}': "empty",
        make_response_body(" "): "empty",
    }
    responses_df = make_payloads_from_bodies(spark, reason_by_body)
    assert (
        dict(collect_sorted_rows(find_empty_responses(responses_df), "body", "reason"))
        == reason_by_body
    )
    assert scan_items(responses_df).count() == 0


def test_malformed_elements_and_fields_do_not_drop_items(spark):
    times_by_body = {
        make_response_body('{"gio":"a"},5,null,"",[{"gio":"x"}],true,{"gio":"b"}'): [
            "a",
            *[None] * 5,
            "b",
        ],
        make_response_body(json.dumps('{"gio":"inside a string"}')): [None],
        make_response_body('{"gio":"first","gio":"last"},7'): ["last", None],
        make_response_body(
            '{"gio":"x","gio":null},{"Gio":"x"},{"modem":{"gio":"x"}}'
        ): [None]
        * 3,
        make_response_body('{"gio":12},{"gio":false},{"gio":{"b": [1], "a": 2}}'): [
            "12",
            "false",
            '{"b":[1],"a":2}',
        ],
        make_response_body('{"g\\u0069o":" \\u00e9\\n\\"{ "},1'): [' é\n"{ ', None],
        make_response_body('{"aP_T":{"k":1,"k":2},"gio":"kept"}'): ["kept"],
        '{"soLieu":1, "x":[], "soLieu" :\n{"items":"no","items":[{"gio":"y"}]}}\n': [
            "y"
        ],
    }
    responses_df = make_payloads_from_bodies(spark, times_by_body)
    expected = [
        (n, pos, t)
        for n, times in enumerate(times_by_body.values(), 1)
        for pos, t in enumerate(times)
    ]
    assert (
        collect_sorted_rows(scan_items(responses_df), "payload_id", "pos", "gio")
        == expected
    )
    counts = collect_sorted_rows(count_items(responses_df), "payload_id", "n_items")
    assert [count for _, count in counts] == [
        len(times) for times in times_by_body.values()
    ]


def test_nested_duplicate_keys_do_not_drop_items_or_populate_measures(spark):
    time_field = '"ngaygio":"2025-12-01T00:00:00"'
    nested_field = '"v_A":{"a":{"k":1,"k":2},"aP_T":9}'
    expected_power = {
        f'{time_field},{nested_field},"aP_T":5': 5,
        f"{nested_field},{time_field}": None,
        f'{time_field},"aP_T":3,"aP_T":{{"k":1,"k":2}}': None,
        f'{time_field},"aP_T":"1.5"': 1.5,
        f'{time_field},"aP_T":true': 1,
        f'{time_field},"aP_T":"true"': None,
        f'{time_field},"aP_T":1e999': math.inf,
    }
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    responses_df = make_payloads_from_bodies(
        spark,
        [make_response_body(",".join(f"{{{fields}}}" for fields in expected_power))],
    )
    actual = collect_sorted_rows(clean_readings(responses_df), "pos", "power_total")
    assert actual == list(enumerate(expected_power.values()))


def test_scan_items_skips_failed_and_duplicate_responses(spark):
    responses_df = make_payloads_df(
        spark,
        make_response(1, {}, payload_id=1),
        make_response(1, {}, payload_id=1),
        make_response(1, {}, http_status=500),
        make_response(1, {}, http_status=None),
    )
    items_df = scan_items(responses_df)
    assert collect_sorted_rows(items_df, "payload_id", "pos") == [(1, 0)]
    assert len(ITEM_FIELDS) == 51 and items_df.columns[-51:] == list(ITEM_FIELDS)


def test_pagination_is_applied_per_response(spark):
    items_df = scan_items(
        make_payloads_df(
            spark, make_response(1, *[None] * 5), make_response(2, {}, {})
        ),
        [],
    )
    page = collect_sorted_rows(
        page_items(items_df, offset=1, size=2), "payload_id", "pos", "n_cut"
    )
    assert page == [(1, 1, 2), (1, 2, 2), (2, 1, 0)]


def test_field_profile_uses_json_type_and_last_duplicate_key(spark):
    items = '{"c1":"true","c1":1,"x":"[1]"},{"c1":"1","x":{"c2":1,"c2":2}},{"c1":null,"x":true}'
    bodies = [make_response_body(items + ',"{}"'), make_response_body('{"c1":"\\x"}')]
    assert collect_sorted_rows(
        profile_fields(make_payloads_from_bodies(spark, bodies))
    ) == [
        ("c1", 1, 1, 1, 0, 1, True),
        ("x", 0, 1, 0, 2, 1, False),
    ]


def test_timestamp_parsing_with_display_time_fallback(spark):
    display_time = "02 Dec 2025 09:00"
    fallback_ts = datetime(2025, 12, 2, 9)
    cases = [
        ("2025-12-01T01:00:00", display_time, datetime(2025, 12, 1, 1)),
        ("2025-1-3t1:0:7", None, datetime(2025, 1, 3, 1, 0, 7)),
        ("2025-03-09T02:30:00", None, datetime(2025, 3, 9, 2, 30)),
        ("2025-12-01T01:00:00.000", display_time, fallback_ts),
        ("2025-12-01T01:00:00Z", " 2  Dec\t2025 9:0\n", fallback_ts),
        ("2025-12-01T01:00:00\n", display_time, fallback_ts),
        ("2025-12-01 01:00:00", display_time, fallback_ts),
        ("2025-12-01T24:00:00", display_time, fallback_ts),
        ("2025-12-01T23:59:60", display_time, fallback_ts),
        (" ", display_time, fallback_ts),
        (20251201, display_time, fallback_ts),
        ("bad", "09 Mar 2025 02:30", datetime(2025, 3, 9, 2, 30)),
        (None, display_time, None),
        ("", display_time, None),
        ("2025-02-30T01:00:00", None, None),
        ("0000-01-01T00:00:00", "01 Jan 0000 00:00", None),
        ("bad", "02 dec 2025 09:00", None),
        ("bad", "02 December 2025 09:00", None),
        ("bad", "02 Dec 2025 09:00:00", None),
        ("bad", "02 Dec 25 09:00", None),
        ("bad", "31 Nov 2025 09:00", None),
    ]
    items = [{"ngaygio": event, "gio": display} for event, display, _ in cases]
    assert get_cleaned_values(spark, items, "ts") == [
        expected for _, _, expected in cases
    ]


def test_numeric_coercion(spark):
    valid_cases = [
        (1.5, 1.5),
        ("1.5", 1.5),
        ("\t1.5 ", 1.5),
        ("1E3", 1000),
        ("+.5", 0.5),
    ]
    valid_cases += [
        ("-2.", -2),
        (True, 1),
        (False, 0),
        ("-iNf", -math.inf),
        ("1e999", math.inf),
    ]
    invalid_values = [
        None,
        "",
        "abc",
        "1,5",
        "1.5f",
        "1d",
        "0x1p3",
        "1_000",
        "1 kW",
        "true",
        ".",
        [1],
        {},
    ]
    cases = [*valid_cases, *((value, None) for value in invalid_values)]
    inputs = [value for value, _ in cases] + ["NaN", " -nan"]
    *powers, nan, signed_nan = get_cleaned_values(
        spark, [make_payload_item("01 00:00", v) for v in inputs], "power_total"
    )
    assert powers == [expected for _, expected in cases]
    assert math.isnan(nan) and math.isnan(signed_nan)


def test_phase_averages_use_unrounded_values(spark):
    phases = [(0, 0, 3), (1, None, 3), (1.004, 1.004, 1.014)]
    items = [make_payload_item("01 00:00", a_A=a, a_B=b, a_C=c) for a, b, c in phases]
    assert get_cleaned_values(spark, items, "current_avg") == [1.0, None, 1.01]


def test_keeps_timestamped_item_without_measures(spark):
    readings_df = clean_readings(
        make_payloads_df(
            spark, make_response(1, make_payload_item("01 00:00"), {"aP_T": 5})
        )
    )
    assert collect_sorted_rows(readings_df, "pos", *MEASURES) == [(0, *[None] * 21)]


def test_ingest_rounding_matches_python_near_ties(spark):
    rng = random.Random(0)
    ties = [n / 1000 for n in range(-20_000, 20_000, 5)]
    ties += [
        (rng.randrange(10**digits) + 0.5) / 100
        for digits in range(18)
        for _ in range(500)
    ]
    values = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, tie, math.inf)
    ]
    assert evaluate_expression(spark, values, round_ingest(col("x"))) == [
        round(v, 2) for v in values
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=50, max_size=200))
def test_ingest_rounding_matches_python_for_any_double(spark, values):
    assert evaluate_expression(spark, values, round_ingest(col("x"))) == [
        round(v, 2) for v in values
    ]


def test_round_measure_rounds_half_away_from_zero(spark):
    rounded = evaluate_expression(
        spark, [0.125, -0.125, 0.975, 1.1, None, math.inf], round_measure("x")
    )
    assert rounded == [0.13, -0.13, 0.98, 1.1, None, math.inf]


def test_json_numbers_are_parsed_exactly_and_before_type_checks(spark, capsys):
    rng = random.Random(3)
    numbers = [
        "0",
        "-7",
        "1e3",
        "1E-400",
        "1e999",
        "-1e999",
        "9007199254740993",
        "1" * 45,
    ]
    numbers += [f"{rng.uniform(-1e6, 1e6):.{rng.randrange(25)}f}" for _ in range(2000)]
    non_numbers = {
        "true": 1,
        "false": 0,
        '" 1.5"': 1.5,
        '"true"': None,
        "null": None,
        "[1]": None,
    }
    json_df = spark.createDataFrame(
        [(text,) for text in (*numbers, *non_numbers)], "text STRING"
    )
    parsed_df = json_df.withColumn("value", parse_json("text")).select(
        coerce_numeric(col("value"))
    )
    parsed_df.toDF("number").explain()
    assert "coalesce(" in capsys.readouterr().out.partition("CASE WHEN")[0]
    assert parsed_df.toArrow()[0].to_pylist() == [
        *map(float, numbers),
        *non_numbers.values(),
    ]
