"""Test that store jobs shuffle only the affected rows, not the full history."""

import contextlib
import io
import re
import uuid

import pytest

from meterflow import workspace
from meterflow.operators import sieve
from meterflow.operators.merge import with_merge_actions
from meterflow.operators.resample import resample_daily
from meterflow.plans import append, rebuild, upkeep
from meterflow.sources import table as tables
from meterflow.sources.store import Store
from tests.support.build import (
    at,
    december_date,
    raw,
    reading,
    collect_sorted_rows,
    make_staged_df,
)

SLOT_COLUMNS = ("meter_id", "ts", "power_total", "is_interpolated")
TIMESTAMPS = [f"0{day} {hour:02}:00" for day in (1, 2, 3, 4, 5) for hour in range(6)]
N_METERS = 60
N_READINGS = N_METERS * len(TIMESTAMPS)


def count_shuffled_rows(df) -> float:
    df = df.select("*")
    df.toArrow()
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
    return sum(map(float, counts))


@contextlib.contextmanager
def shuffles(spark):
    """Record the number of rows each write shuffles, with automatic broadcast joins disabled."""
    counts = []
    original_insert = tables.Table._insert
    original_write = workspace._written

    def counting_insert(table, mode, df, *metrics):
        counts.append(count_shuffled_rows(df))
        return original_insert(table, mode, df, *metrics)

    def counting_write(session, df, path):
        result = original_write(session, df, path)
        counts.append(count_shuffled_rows(df))
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables.Table, "_insert", counting_insert)
        patch.setattr(workspace, "_written", counting_write)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield counts
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def history(spark, tmp_path) -> Store:
    """Return a single-shard store, so changing one meter touches files shared by all meters."""
    store = Store(
        spark, f"store_{uuid.uuid4().hex}", str(tmp_path / "history"), shards=1
    )
    readings = (reading(ts, n, f"M{n}") for n in range(N_METERS) for ts in TIMESTAMPS)
    store.raw.append(raw(spark, *readings))
    store.populated_days()
    return store


def add_late_reading(store: Store, *meters: str) -> None:
    late_df = make_staged_df(
        store.spark, *(reading("02 05:40", -1, meter) for meter in meters)
    )
    store.raw.append_new(late_df)
    rebuild.rebuild_after_change(store, late_df)


def assert_slots_are_current(store: Store) -> None:
    assert collect_sorted_rows(store.grid.read(), *SLOT_COLUMNS) == collect_sorted_rows(
        resample_daily(store.raw.read()), *SLOT_COLUMNS
    )


def test_full_rebuild_shuffles_once_and_partial_rebuild_avoids_full_shuffle(
    spark, history
):
    with shuffles(spark) as full_counts:
        rebuild.rebuild_all(history.grid, history.raw.read())
    assert N_READINGS <= sum(full_counts) < 2 * N_READINGS
    changed_days = history.populated_days().filter("meter_id = 'M7'")
    slots = resample_daily(history.raw.read().filter("meter_id = 'M7'"))
    with shuffles(spark) as partial_counts:
        rebuild.replace_meter_days(
            history.grid, slots, changed_days, history.grid.cells()
        )
    assert 0 < sum(partial_counts) < N_READINGS / 4
    assert_slots_are_current(history)


def test_bitmap_collisions_lose_no_slots_and_small_files_are_compacted(
    history, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    monkeypatch.setattr(tables, "GATHER_AT_FILES", 2)
    rebuild.rebuild_all(history.grid, history.raw.read())
    file_counts = []
    for meter_numbers in (range(20), range(20, 30)):
        add_late_reading(history, *(f"M{n}" for n in meter_numbers))
        file_counts.append(
            history.grid.files().filter("cell = 'day=2025-12-02'").count()
        )
    assert file_counts == [2, 1]
    assert_slots_are_current(history)


def test_archiving_shuffles_only_the_last_day_of_each_meter(spark, history, new_store):
    archive = new_store()
    archive.raw.append(history.raw.read().filter("id = 1"))
    with shuffles(spark) as counts:
        n_archived = upkeep.archive_history(history, archive, at("05 02:00"))
    assert 0 < sum(counts) < N_READINGS
    retained_rows = [(at(ts),) for ts in TIMESTAMPS[-5:] for _ in range(N_METERS)]
    assert collect_sorted_rows(
        history.raw.read(), "ts"
    ) == retained_rows and n_archived == N_READINGS - len(retained_rows)
    combined_df = history.raw.read().union(archive.raw.read())
    assert collect_sorted_rows(combined_df, "id") == [
        (n + 1,) for n in range(N_READINGS)
    ]


def test_corrections_shuffle_only_affected_meter_days(spark, history):
    corrections = make_staged_df(
        spark, reading("02 01:00", -1, "M7"), reading("03 01:10", -2, "M8")
    )
    with shuffles(spark) as counts:
        actions = append.upsert_corrections(history, corrections, "arrival_id")
        merged_df = workspace.materialize(
            with_merge_actions(history.raw.read(), actions)
        )
    assert 0 < sum(counts) < N_READINGS / 10
    changed_df = merged_df.filter("action != 'unchanged'")
    assert collect_sorted_rows(changed_df, "power_total", "action") == [
        (-2, "inserted"),
        (-1, "updated"),
    ]
    assert (
        merged_df.count() == merged_df.select("id").distinct().count() == N_READINGS + 1
    )
