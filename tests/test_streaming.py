"""Test streaming queries with late data, restarts and replayed micro-batches."""

import math

import pytest
from pyspark.errors import StreamingQueryException

from meterflow.analytics.supply import find_phase_losses
from meterflow.plans.rebuild import rebuild_all
from meterflow.sources.table import Table
from meterflow.streaming import ingest, monitors
from meterflow.streaming.replay import (
    run_available_now,
    replay_responses,
    replay_table,
    split_into_batches,
)
from tests.support.build import (
    at,
    make_meters_df,
    make_payload_item,
    make_payloads_df,
    raw,
    reading,
    make_response,
    collect_sorted_rows,
    make_staged_df,
)

SLOT_COLUMNS = ("meter_id", "ts", "power_total", "is_interpolated")


def raise_simulated_failure(*args):
    raise RuntimeError("stopped for the test")


def test_batches_are_contiguous_and_keep_duplicate_keys_together(spark):
    df = spark.range(30).selectExpr("id DIV 2 AS n")
    batches = [
        [n for (n,) in collect_sorted_rows(batch_df)]
        for batch_df in split_into_batches(df, "n", 3)
    ]
    assert len(batches) == 3 and all(len(batch) % 2 == 0 for batch in batches)
    assert sum(batches, []) == sorted([*range(15)] * 2)


def test_ingest_deduplicates_by_arrival_order_not_requested_day(spark, store):
    responses = [
        make_response(day, make_payload_item("01", kw))
        for day, kw in ((3, "inf"), (2, 2), (1, 1))
    ]
    replay_responses(
        make_payloads_df(spark, *responses),
        lambda stream_df: ingest.ingest_stream(stream_df, store),
        1,
    )
    assert collect_sorted_rows(store.raw.read(), "power_total") == [(2,)]


def test_monitor_rejects_a_different_checkpoint(spark, store):
    monitor = monitors.AreaWindows(store, make_meters_df(spark, "M"))
    readings = raw(spark, reading("01"))
    replay_table(readings, "id", monitor.watch)
    with pytest.raises(StreamingQueryException, match="belongs to the checkpoint"):
        replay_table(readings, "id", monitor.watch)


def test_latest_state_compaction_is_idempotent_on_batch_replay(spark, store):
    monitor = monitors.LatestState(store, fold_after=2)
    for batch_id, meter in ((0, "A"), (1, "B"), (2, "B"), (2, "B")):
        updates_df = make_staged_df(spark, reading("01", batch_id, meter))
        monitor.update(
            updates_df.selectExpr("*", f"{batch_id + 1}L AS n_rows"), batch_id
        )
    assert collect_sorted_rows(monitor.read(), "meter_id", "power_total") == [
        ("A", 0),
        ("B", 2),
    ]
    assert spark.sql(f"SHOW PARTITIONS {store.name}.latest_readings").count() == 1


def test_old_sessions_are_not_rewritten(spark, store, tmp_path):
    monitor = monitors.ReportingSessions(store)
    files_after_batch = []
    for batch_id, ts in enumerate(("01", "09")):
        monitor.update(
            make_staged_df(spark, reading(ts)).select("meter_id", "ts"), batch_id
        )
        files_after_batch.append(set((tmp_path / store.name).rglob("*.parquet")))
    assert files_after_batch[0] < files_after_batch[1]


def test_latest_state_counts_replayed_batch_once(spark, store, tmp_path, monkeypatch):
    monitor = monitors.LatestState(store)
    input_dir = str(tmp_path / "arrived")
    initial_df = make_staged_df(
        spark, reading("02", 1, arrival_id=5), reading("01", 7, "other")
    )
    late_df = make_staged_df(
        spark, reading("01", 2), reading("02", None), reading("03", math.nan)
    )

    def run_stream():
        stream_df = spark.readStream.schema(initial_df.schema).parquet(input_dir)
        run_available_now(monitor.watch(stream_df), str(tmp_path / "checkpoint"))

    initial_df.write.parquet(input_dir)
    run_stream()
    late_df.write.parquet(input_dir, mode="append")
    original_update = monitor.update
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            monitor,
            "update",
            lambda *args: raise_simulated_failure(original_update(*args)),
        )
        run_stream()
    run_stream()
    assert collect_sorted_rows(
        monitor.read(), "meter_id", "ts", "arrival_id", "power_total", "n_rows"
    ) == [
        ("M", at("02"), 2, None, 3),
        ("other", at("01"), 2, 7, 1),
    ]


def test_late_reading_merges_two_sessions_idempotently(spark, store):
    monitor = monitors.ReportingSessions(store)
    batches = [
        ("01 23:00", "02 02:00", "02 03:30:00.000001"),
        ("02 00:30", "02 00:30", "02 02:00"),
    ]
    for batch_id in (0, 1, 1):
        batch_df = make_staged_df(spark, *map(reading, batches[batch_id])).select(
            "meter_id", "ts"
        )
        monitor.update(batch_df, batch_id)
    assert collect_sorted_rows(monitor.read(), "start_ts", "end_ts", "n_readings") == [
        (at("01 23:00"), at("02 02:00"), 3),
        (at("02 03:30:00.000001"), at("02 03:30:00.000001"), 1),
    ]


def test_area_windows_count_distinct_meters_exactly_on_batch_replay(spark, store):
    monitor = monitors.AreaWindows(
        store, make_meters_df(spark, "M", "N", area_code="A")
    )
    batches = [
        [
            reading("02 00:10", 1, voltage_ll_avg=0),
            reading("02 00:10", None, "unlisted"),
        ],
        [reading("02 00:20", 5), reading("02 00:30", 3, "N")],
    ]
    for batch_id in (0, 1, 1):
        monitor.update(raw(spark, *batches[batch_id]), batch_id)
    assert collect_sorted_rows(monitor.read()) == [
        ("A", at("01 23:30"), 2, 1, 1, 5),
        ("A", at("02 00:00"), 3, 2, 1, 5),
        ("A", at("02 00:30"), 1, 1, 0, 3),
        ("unknown", at("01 23:30"), 1, 1, 0, None),
        ("unknown", at("02 00:00"), 1, 1, 0, None),
    ]


def test_fetch_health_deduplicates_responses_across_batches(spark, store):
    monitor = monitors.FetchHealth(store)
    failed_final_attempt = make_response(1, payload_id=9, attempt=5, http_status=None)
    monitor.update(make_payloads_df(spark, failed_final_attempt, make_response(1)), 0)
    monitor.update(
        make_payloads_df(
            spark, failed_final_attempt, make_response(1, payload_id=3, http_status=429)
        ),
        1,
    )
    assert collect_sorted_rows(monitor.read()) == [(at("01 23:00"), 3, 1, 1, 1, 0, 1)]


def test_phase_loss_alerts_are_not_updated_or_duplicated(spark, store):
    monitor = monitors.PhaseLossAlerts(store)
    voltage_rows = [
        ("01 12:00", 230, 114, 115),
        ("01 08:00", 230, 0, 1),
        ("02 08:00", 0, 0, 0),
    ]
    columns = ("voltage_an", "voltage_bn", "voltage_cn")
    readings = raw(
        spark,
        *(
            reading(ts, **dict(zip(columns, voltages)))
            for ts, *voltages in voltage_rows
        ),
    )
    replay_table(readings, "id", monitor.watch)
    monitor.update(find_phase_losses(readings), 2)
    assert collect_sorted_rows(monitor.read(), "phase", "id", "voltage") == [
        ("B", 1, 114),
        ("C", 2, 1),
    ]


def test_monitor_can_stream_from_raw_table(spark, store, tmp_path):
    monitor = monitors.ReportingSessions(store)
    for ts in ("01 23:30", "02 00:00"):
        store.raw.append_new(make_staged_df(spark, reading(ts)))
        run_available_now(
            monitor.watch(spark.readStream.table(store.raw.name)),
            str(tmp_path / "checkpoint"),
        )
    assert collect_sorted_rows(monitor.read()) == [
        ("M", at("01 23:30"), at("02 00:00"), 2)
    ]
