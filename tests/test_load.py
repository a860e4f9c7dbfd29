"""Tests for the scheduled load and the repair job."""

import random
from datetime import timedelta

import pytest

from meterflow.plans import repair
from meterflow.sources.table import Table
from tests.support import brute_force
from tests.support.build import (
    at,
    make_payload_item,
    december_date,
    make_payloads_df,
    raw,
    reading,
    make_response,
    collect_sorted_rows,
    table,
)

SLOT_COLUMNS = ("meter_id", "ts", "power_total", "is_interpolated")
METER_IDS = [f"M{n}" for n in range(25)]
TODAY = december_date(8)


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def scenario():
    """Return stored readings, responses with late and early readings, and the expected output.

    The expected readings and slots come from a day-by-day reference implementation.
    """
    rng = random.Random(3)

    def random_timestamp(day):
        return at("01") + timedelta(days=max(day - 1, 0), minutes=20 * rng.randrange(8))

    stored_readings = []
    responses = []
    series = {}
    slots = {}
    for meter in METER_IDS:
        power_by_ts = {
            random_timestamp(rng.randint(1, 5)): 0.5 for _ in range(rng.randrange(4))
        }
        stored_readings += [reading(ts, kw, meter) for ts, kw in power_by_ts.items()]
        resume_day, slots[meter] = (max(power_by_ts).day - 1 if power_by_ts else 1), {}
        for day in range(1, 10):
            batch = [
                (
                    random_timestamp(day + rng.choice([0, 0, 1, -1, -3])),
                    rng.choice([None, day, -day]),
                )
                for _ in range(rng.randrange(4))
            ]
            items = ({"ngaygio": ts.isoformat(), "aP_T": kw} for ts, kw in batch)
            responses.append(make_response(day, *items, meter=meter))
            if batch and resume_day <= day <= TODAY.day:
                power_by_ts = dict(reversed(batch)) | power_by_ts
                slots[meter] = brute_force.rebuild_day(
                    slots[meter], power_by_ts, december_date(day)
                )
        series[meter] = {ts: (kw,) for ts, kw in power_by_ts.items()}
    rng.shuffle(responses)
    return (
        stored_readings,
        responses,
        brute_force.to_sorted_rows(series),
        brute_force.to_sorted_rows(slots),
    )


def inject_crash_after_write(monkeypatch, table_name):
    """Raise ``SimulatedCrash`` immediately after a successful write to ``table_name``."""
    original_insert = Table._insert

    def insert_then_crash(self, *args):
        result = original_insert(self, *args)
        if self.name.endswith(table_name):
            raise SimulatedCrash
        return result

    monkeypatch.setattr(Table, "_insert", insert_then_crash)


def test_repair_is_idempotent_and_rebuilds_only_on_request(spark, store):
    request_rows = [
        {"meter_id": "M", "fetch_date": day}
        for day in (december_date(1), december_date(1), december_date(2), None)
    ]
    requests_df = table(spark, "repair_requests", request_rows)
    items = (
        make_payload_item("01", 1),
        make_payload_item("01", 2),
        make_payload_item("01 00:30", "inf"),
        {},
    )
    responses_df = make_payloads_df(
        spark, make_response(1, *items), make_response(3, make_payload_item("03"))
    )
    outcomes_df = repair.repair_days(store, requests_df, responses_df)
    assert collect_sorted_rows(outcomes_df) == [
        ("M", december_date(1), 4, 1, 1, 1),
        ("M", december_date(2), 0, 0, 0, 0),
    ]
    assert (store.grid.read().count(), store.rejected.read().count()) == (0, 1)
    rerun_df = repair.repair_days(store, requests_df, responses_df, rebuild=True)
    assert collect_sorted_rows(rerun_df, "n_inserted", "n_duplicate") == [
        (0, 0),
        (0, 2),
    ]
    assert collect_sorted_rows(store.grid.read(), *SLOT_COLUMNS) == [
        ("M", at("01"), 1, False)
    ]


def test_quarantine_retains_body_and_marks_recovered_after_success(spark, store):
    failed_response = make_response(1, http_status=429, body="Slow down")
    for responses, recovered in (
        ([failed_response], False),
        ([failed_response, make_response(1, {})], True),
    ):
        repair.quarantine_responses(store, make_payloads_df(spark, *responses))
        quarantined_rows = collect_sorted_rows(
            store.quarantine.read(), "body", "reason", "recovered"
        )
        assert quarantined_rows == [("Slow down", "http_error", recovered)]
