"""Compaction and archival jobs for the raw table. Neither modifies any reading."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, count, lit

from meterflow.defaults import TARGET_FILE_BYTES
from meterflow.functions.times import day_of, timestamp_literal
from meterflow.operators.merge import anti_join_existing
from meterflow.operators.sieve import bloom_filter_days, bloom_exclude_days
from meterflow.plans.append import new_run_id
from meterflow.schema import RAW_COLUMNS, READING_KEY
from meterflow.sources.store import Store
from meterflow.workspace import distinct_values, scratch


def _append_missing(store: Store, readings: DataFrame) -> None:
    existing = store.raw.snapshot(distinct_values(readings, day_of()))
    incoming = readings.select(*RAW_COLUMNS)
    missing = anti_join_existing(bloom_filter_days(incoming, existing), existing)
    store.raw.append(missing, bloom_exclude_days(incoming, existing))


def restore_interrupted(store: Store) -> None:
    """Restore from backup any readings that an interrupted job deleted but did not rewrite."""
    if backup_partitions := store.safety_copy.partitions():
        backup = store.safety_copy.read().select(*RAW_COLUMNS)
        existing = store.raw.snapshot(distinct_values(backup, day_of()))
        store.raw.append(anti_join_existing(backup, existing))
        store.safety_copy.drop_partitions(backup_partitions)


@contextmanager
def _with_backup(store: Store, readings: DataFrame) -> Iterator[None]:
    """Back up the readings until the block succeeds.

    Spark's overwrite is not atomic: it deletes the old files, then renames the new ones.
    """
    backup = readings.select(*RAW_COLUMNS, lit(new_run_id()).alias("run_id"))
    backup_partitions = store.safety_copy.append(backup).partitions
    yield
    store.safety_copy.drop_partitions(backup_partitions)


def compact_store(store: Store, target_file_bytes: int = TARGET_FILE_BYTES) -> set[str]:
    """Compact partitions (cells) with more files than their size requires, and return them."""
    restore_interrupted(store)
    raw = store.raw
    compacted = set()
    target_file_count = ceil(F.sum("file_size") / target_file_bytes)
    files = raw.files()
    while True:
        file_counts = files.groupBy("cell").agg(
            target_file_count.alias("needed"), count("*").alias("n_files")
        )
        fragmented = dict(
            file_counts.filter("n_files > needed").drop("n_files").collect()
        )
        if not fragmented:
            return compacted
        with _with_backup(store, raw.read_cells(fragmented)):
            raw.rewrite(fragmented)
        compacted.update(fragmented)
        # Compacted files compress better, so another pass may reduce the file count further.
        files = raw.files().filter(
            col("cell").isin([c for c, n in fragmented.items() if n > 1])
        )


def _retained_readings(
    stored: DataFrame, latest_keys: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return readings at or after ``cutoff``, plus the earlier ones matching ``latest_keys``."""
    latest_rows = bloom_filter_days(stored, latest_keys).join(
        latest_keys.hint("merge"), list(READING_KEY), "left_semi"
    )
    return stored.filter(col("ts") >= timestamp_literal(cutoff)).unionByName(
        latest_rows
    )


def archive_history(store: Store, archive: Store, cutoff: datetime) -> int:
    """Move readings before ``cutoff`` to the archive's raw table and return the number moved.

    Each meter's latest reading before the cutoff is retained, so resume points and later slots
    are unaffected. Readings are deleted only after they are archived, and none is archived twice.
    """
    if archive.name.lower() == store.name.lower():
        raise ValueError("A store cannot be its own archive.")
    restore_interrupted(store)
    raw = store.raw
    expired = raw.snapshot().filter(
        (col("day") <= cutoff.date()) & (col("ts") < timestamp_literal(cutoff))
    )
    with scratch(store.spark) as workspace:
        latest_keys = workspace.keep(
            expired.groupBy("meter_id").agg(F.max("ts").alias("ts"))
        )
        # Only each meter's last day needs a join. Earlier days are copied in full, with no shuffle.
        last_day_rows = anti_join_existing(
            bloom_filter_days(expired, latest_keys), latest_keys
        )
        last_day_rows = workspace.keep(last_day_rows.hint("rebalance", "day"))
        to_archive = bloom_exclude_days(expired, latest_keys).unionByName(last_day_rows)
        n_archived, cells = to_archive.agg(count("*"), collect_set(raw.cell())).first()
        if cells:
            _append_missing(archive, to_archive)
            retained = workspace.keep(
                _retained_readings(raw.read_cells(cells), latest_keys, cutoff)
            )
            raw.touch_all_days()
            with _with_backup(store, retained):
                raw.replace_cells(retained, cells)
        return n_archived
