"""Test appending to the raw table and rewriting the 30-minute table."""

import math
import random
import shutil
from datetime import datetime, timedelta

import pytest

from meterflow.plans import append, rebuild
from meterflow.queries.definitions import definition
from meterflow.queries.steps import audit_columns
from meterflow.sources.store import Store
from tests.support import brute_force
from tests.support.build import (
    at,
    december_date,
    raw,
    reading,
    collect_sorted_rows,
    make_staged_df,
    table,
)
from tests.support.compare import assert_same_table, run_sql

SLOT_COLUMNS = ("meter_id", "ts", "power_total", "is_interpolated")


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


def make_stale_slots_df(spark, *readings):
    return table(spark, "readings_30min", readings)


def test_store_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="store name"):
        Store(spark, "x; DROP DATABASE y")


def test_omitted_columns_use_default_values(spark, store):
    store.grid.append(raw(spark, reading("01 00:00")).select("meter_id", "ts"))
    [(is_interpolated, created_at)] = collect_sorted_rows(
        store.grid.read(), "is_interpolated", "created_at"
    )
    now = spark.sql("SELECT localtimestamp()").first()[0]
    assert is_interpolated is False and timedelta(0) <= now - created_at < timedelta(
        minutes=5
    )


def test_recreate_clears_both_tables(spark, store):
    store.raw.append(raw(spark, reading("01 00:00")))
    store.grid.append(make_stale_slots_df(spark, reading("01 00:00")))
    store.recreate()
    assert (
        store.raw.read().count()
        == store.grid.read().count()
        == store.raw.last_id()
        == 0
    )


def test_first_write_wins_and_ids_increase_monotonically(spark, store):
    store.raw.append(raw(spark, reading("01 00:40", 10, id=900)))
    batch = make_staged_df(
        spark, reading("01 00:40", 99), reading("02 00:00"), reading("02 00:00", 2)
    )
    assert append.append_if_absent(store, batch, ["arrival_id"]).n_rows == 1
    assert append.append_if_absent(store, batch, ["arrival_id"]).n_rows == 0
    append.append_if_absent(
        store, make_staged_df(spark, reading("01 00:00", 3)), ["arrival_id"]
    )
    ids, powers, load_times = zip(
        *collect_sorted_rows(store.raw.read(), "id", "power_total", "created_at")
    )
    assert powers == (10, None, 3)
    assert 900 == ids[0] < ids[1] < ids[2] == store.raw.last_id()
    assert load_times[0] is None and all(load_times[1:])


def test_each_new_key_in_sample_data_gets_unique_id_and_load_time(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    audited = audit_columns(spark, data_dir).toArrow()
    expected_keys = run_sql(
        data_dir, f"SELECT DISTINCT meter_id, ts FROM ({definition('storable_staged')})"
    )
    assert_same_table(audited.select(["meter_id", "ts"]), expected_keys)
    assert len(audited["id"].drop_null().unique()) == expected_keys.num_rows
    assert audited["created_at"].null_count == 0


def test_tolerant_append_reports_invalid_rows_and_loads_valid_rows(spark, store):
    store.raw.append(raw(spark, reading("01 00:00", 1)))
    batch = [
        reading("01 00:00", 2),
        reading(None),
        *(reading("02", kw) for kw in (math.nan, 4, 5)),
    ]
    outcomes = append.append_tolerant(
        store, make_staged_df(spark, *batch), ["arrival_id"]
    )
    assert collect_sorted_rows(outcomes, "arrival_id", "outcome") == list(
        enumerate(["duplicate", "rejected", "rejected", "inserted", "duplicate"], 1)
    )
    assert collect_sorted_rows(store.raw.read(), "power_total") == [(1,), (4,)]
    assert collect_sorted_rows(store.rejected.read(), "origin", "reason") == [
        ('{"arrival_id":2}', "null_key"),
        ('{"arrival_id":3}', "not_finite"),
    ]


def test_retrying_interrupted_append_creates_no_duplicates(spark, new_store, tmp_path):
    """Simulate a crash after only one of two day partitions was moved to the table directory.

    Neither partition is registered in the catalog.
    """
    batch = make_staged_df(spark, reading("01 00:00", 1), reading("02 00:00", 2))
    completed_store = new_store()
    crashed_store = new_store()
    append.append_if_absent(completed_store, batch, ["arrival_id"])
    assert crashed_store.raw.partitions() == []
    source_dir, target_dir = (
        tmp_path / store.name / "readings_raw"
        for store in (completed_store, crashed_store)
    )
    uncommitted_dir = (
        target_dir / "_temporary" / "0" / "task_202512020000_0001_m_000000"
    )
    shutil.copytree(source_dir / "day=2025-12-01", target_dir / "day=2025-12-01")
    shutil.copytree(source_dir / "day=2025-12-02", uncommitted_dir / "day=2025-12-02")
    assert append.append_if_absent(crashed_store, batch, ["arrival_id"]).n_rows == 1
    ids, powers = zip(
        *collect_sorted_rows(crashed_store.raw.read(), "id", "power_total")
    )
    assert powers == (1, 2) and ids[0] < ids[1]


def test_upsert_preserves_ids_and_rewrites_only_changed_days(spark, store, tmp_path):
    store.raw.append(
        raw(spark, reading("01", 1, power_a=7), reading("02", 2), reading("03 00:30"))
    )
    files_before = list_parquet_files(
        tmp_path / store.name / "readings_raw" / "day=2025-12-01"
    )
    corrections = make_staged_df(
        spark, reading("01", 1), reading("02", 8), reading("02", 9), reading("04", 4)
    )
    actions = append.upsert_corrections(store, corrections, "arrival_id", rebuild=True)
    assert collect_sorted_rows(actions, "ts", "action") == [
        (at("02"), "updated"),
        (at("04"), "inserted"),
    ]
    *existing_rows, inserted_row = collect_sorted_rows(
        store.raw.read(), "id", "power_total", "power_a", "created_at"
    )
    assert existing_rows == [(1, 1, 7, None), (2, 9, None, None), (3, None, None, None)]
    assert inserted_row[0] > 3 and inserted_row[3] is not None
    assert (
        list_parquet_files(tmp_path / store.name / "readings_raw" / "day=2025-12-01")
        == files_before
    )
    assert ("M", at("03"), 9, True) in collect_sorted_rows(
        store.grid.read(), *SLOT_COLUMNS
    )
    assert append.upsert_corrections(store, corrections, "arrival_id").count() == 0


def test_migration_unscales_rounds_and_is_idempotent(spark, store):
    history = raw(spark, reading("01", 0.975, energy_bt=50049960), reading("01", 5))
    assert [append.migrate_history(store, history).n_rows for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(store.raw.read(), "power_total", "energy_bt") == [
        (0.97, 12512.49)
    ]


def test_delete_range_drops_emptied_partitions(spark, store, tmp_path):
    timestamps = ("01 05:30", "01 06:00", "02 12:00", "03 02:30", "04 00:00")
    store.grid.append(make_stale_slots_df(spark, *map(reading, timestamps)))
    for _ in range(2):
        rebuild.delete_range(store.grid, at("01 06:00"), at("03 03:00"))
        assert collect_sorted_rows(store.grid.read(), "ts") == [
            (at("01 05:30"),),
            (at("04"),),
        ]
    assert store.grid.days() == [december_date(1), december_date(4)]
    assert (
        len(list((tmp_path / store.name / "readings_30min").glob("day=*/shard=*"))) == 2
    )


def test_rebuild_clears_range_without_readings_and_ignores_reversed_range(spark, store):
    store.grid.append(
        make_stale_slots_df(spark, reading("02 10:00"), reading("03 10:00"))
    )
    readings = raw(spark, reading("01 10:00", 1))
    rebuild.rebuild_range(store.grid, readings, at("04"), at("01"))
    rebuild.rebuild_yesterday(store.grid, readings, december_date(3))
    assert collect_sorted_rows(store.grid.read(), "ts") == [(at("03 10:00"),)]


def test_queued_rebuild_requests_match_sequential_execution(spark, store):
    rng = random.Random(5)

    def random_timestamp():
        return at("01") + timedelta(
            minutes=rng.choice([10, 30, 30, 360]) * rng.randrange(24)
        )

    meters = [f"M{n}" for n in range(12)]
    series = {
        m: {random_timestamp(): rng.choice([None, 1.0, 2.0]) for _ in range(10)}
        for m in meters
    }
    slots = {m: {random_timestamp(): (-1.0, None) for _ in range(5)} for m in meters}
    meter_ranges = [
        (rng.choice(meters), random_timestamp(), random_timestamp()) for _ in range(90)
    ]
    meter_ranges.append(("M0", at("05"), datetime(9999, 12, 31)))
    store.raw.append(
        raw(spark, *(reading(*row, m) for m in meters for row in series[m].items()))
    )
    store.grid.append(
        make_stale_slots_df(
            spark, *(reading(ts, -1, m) for m in meters for ts in slots[m])
        )
    )
    columns = ("request_id", "meter_id", "from_ts", "to_ts")
    requests = [
        dict(zip(columns, (n, *meter_range)))
        for n, meter_range in enumerate(meter_ranges)
    ]

    requests_df = table(spark, "rebuild_requests", requests)
    rebuild.rebuild_requested(store.grid, store.raw.read(), requests_df)

    for meter, start, end in meter_ranges:
        slots[meter] = brute_force.rebuild_range(
            slots[meter], series[meter], start, end
        )
    assert collect_sorted_rows(
        store.grid.read(), *SLOT_COLUMNS
    ) == brute_force.to_sorted_rows(slots)
    assert (
        store.grid.read()
        .filter("isnull(created_at) != isnull(is_interpolated)")
        .count()
        == 0
    )


def test_open_ended_request_deletes_far_future_slot(spark, store):
    store.grid.append(
        make_stale_slots_df(spark, reading(datetime(9000, 1, 1)), reading("01"))
    )
    request = {
        "request_id": 1,
        "meter_id": "M",
        "from_ts": at("02"),
        "to_ts": datetime.max,
    }
    requests_df = table(spark, "rebuild_requests", [request])
    rebuild.rebuild_requested(store.grid, raw(spark, reading("02", 2)), requests_df)
    assert collect_sorted_rows(store.grid.read(), "ts", "power_total") == [
        (at("01"), None),
        (at("02"), 2),
    ]


def test_append_is_idempotent_for_extreme_timestamps(spark, store):
    timestamps = [datetime(1, 1, 1), datetime(1582, 10, 10), datetime(9999, 12, 31)]
    batch = make_staged_df(spark, *map(reading, timestamps))
    first_result, second_result = (
        append.append_if_absent(store, batch, ["arrival_id"]) for _ in range(2)
    )
    assert first_result.days == [ts.date() for ts in timestamps]
    assert (store.raw.read_appended(first_result).count(), second_result.n_rows) == (
        3,
        0,
    )


def test_populated_days_refresh_incrementally_after_writes(spark, store):
    def append_readings(*timestamps):
        store.raw.append_new(make_staged_df(spark, *map(reading, timestamps)))

    def assert_days_tracked(expected_touched_days):
        assert store.raw.touched_days() == expected_touched_days
        stored_days = store.raw.read().select("meter_id", "day").distinct()
        assert collect_sorted_rows(store.populated_days()) == collect_sorted_rows(
            stored_days
        )

    append_readings("01", "31", datetime(2026, 1, 1))
    assert_days_tracked(None)
    assert_days_tracked([])
    append_readings("15")
    append_readings("31 12:00")
    assert_days_tracked([december_date(15), december_date(31)])
    backfill_timestamps = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(300)]
    append_readings(*backfill_timestamps)
    assert_days_tracked([ts.date() for ts in backfill_timestamps])
    store.raw.drop()
    store.raw.create()
    assert_days_tracked(None)


def test_single_meter_change_rewrites_only_affected_shard(spark, store, tmp_path):
    store.raw.append(raw(spark, *(reading("01 01:00", 1, f"M{n}") for n in range(200))))
    rebuild.rebuild_all(store.grid, store.raw.read())
    files_before = set(list_parquet_files(tmp_path / store.name))
    reopened_store = Store(spark, store.name, shards=3)
    late_df = make_staged_df(spark, reading("01 00:10", 5, "M7"))
    append.upsert_corrections(reopened_store, late_df, "arrival_id", rebuild=True)
    request = {
        "request_id": 1,
        "meter_id": "M7",
        "from_ts": at("01"),
        "to_ts": at("02"),
    }
    requests_df = table(spark, "rebuild_requests", [request])
    rebuild.rebuild_requested(
        reopened_store.grid, reopened_store.raw.read(), requests_df
    )
    assert (len(files_before), sum(not file.exists() for file in files_before)) == (
        2 * store.shards,
        2,
    )
    assert collect_sorted_rows(
        store.grid.read().filter("meter_id = 'M7'"), "power_total"
    ) == [(1,), (5,), (5,)]
    assert store.grid.read().count() == 3 * 200
