"""Test compacting, archiving and publishing a store, including crash recovery."""

import uuid

import pytest

from meterflow.plans import upkeep
from meterflow.sources.table import Table
from tests.support.build import (
    at,
    december_date,
    raw,
    reading,
    collect_sorted_rows,
    table,
)


def inject_crash_between_delete_and_rename(monkeypatch, method_name: str) -> None:
    def drop_partition_and_crash(self: Table, *args):
        self.drop_partitions([december_date(2)])
        raise InterruptedError

    monkeypatch.setattr(Table, method_name, drop_partition_and_crash)


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_crash(
    spark, store, tmp_path, monkeypatch
):
    readings = raw(
        spark, *map(reading, ("01", "02", "03", "02 01:00:00.5", "03 01:00"))
    )
    for predicate in ("id <= 3", "id > 3"):
        store.raw.append(readings.filter(predicate))
    table_dir = tmp_path / store.name / "readings_raw"
    [already_compact_file] = table_dir.glob("day=2025-12-01/*/*.parquet")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_crash_between_delete_and_rename(patch, "rewrite")
        upkeep.compact_store(store)
    assert len(upkeep.compact_store(store)) == 1
    assert upkeep.compact_store(store) == set()
    assert (
        already_compact_file.exists() and len(list(table_dir.rglob("*.parquet"))) == 3
    )
    assert collect_sorted_rows(
        store.raw.read(), *readings.columns
    ) == collect_sorted_rows(readings)


def test_archiving_retains_last_readings_before_cutoff_and_recovers_from_crash(
    spark, new_store, monkeypatch
):
    store, archive = new_store(), new_store()
    timestamps = ("01", "02 06:00", "02 07:00", "02 12:00")
    store.raw.append(
        raw(spark, *map(reading, timestamps), reading("01", meter="retired"))
    )
    assert store.populated_days().count() == 3
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_crash_between_delete_and_rename(patch, "replace_cells")
        upkeep.archive_history(store, archive, at("02 12:00"))
    upkeep.archive_history(store, archive, at("02 12:00"))
    assert upkeep.archive_history(store, archive, at("02 12:00")) == 0
    assert collect_sorted_rows(archive.raw.read(), "id") == [(1,), (2,)]
    assert collect_sorted_rows(store.raw.read(), "id") == [(3,), (4,), (5,)]
    assert collect_sorted_rows(store.populated_days()) == [
        ("M", december_date(2)),
        ("retired", december_date(1)),
    ]
