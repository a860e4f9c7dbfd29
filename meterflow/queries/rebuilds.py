"""Queries that rewrite the 30-minute table and return its stored contents."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import NUM_SHARDS
from meterflow.operators import resample
from meterflow.plans import rebuild
from meterflow.queries.dates import (
    CORRECTION_END,
    CORRECTION_START,
    REBUILD_END,
    REBUILD_START,
    TODAY,
)
from meterflow.queries.working_copy import (
    GRID,
    RAW,
    read_stored_slots,
    create_working_store,
)
from meterflow.sources.inputs import read_table


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each meter-day to the 30-minute grid, filling and flagging gaps."""
    store = create_working_store(spark, data_dir)
    rebuild.rebuild_all(store.grid, read_table(spark, data_dir, RAW))
    return read_stored_slots(store)


def resample_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REBUILD_START,
    end: datetime = REBUILD_END,
) -> DataFrame:
    """Rebuild ``[start, end)`` as a single range, including empty days, and return the table."""
    store = create_working_store(spark, data_dir, GRID)
    rebuild.rebuild_range(store.grid, read_table(spark, data_dir, RAW), start, end)
    return read_stored_slots(store)


def rebuild_yesterday(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the nightly rebuild and return the table."""
    store = create_working_store(spark, data_dir, GRID)
    rebuild.rebuild_yesterday(store.grid, read_table(spark, data_dir, RAW), today)
    return read_stored_slots(store)


def rebuild_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued rebuild requests and return the table."""
    store = create_working_store(spark, data_dir, GRID, shards=NUM_SHARDS)
    requests = read_table(spark, data_dir, "rebuild_requests")
    rebuild.rebuild_requested(store.grid, read_table(spark, data_dir, RAW), requests)
    return read_stored_slots(store)


def delete_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = CORRECTION_START,
    end: datetime = CORRECTION_END,
) -> DataFrame:
    """Delete ``[start, end)`` and return the table, including its build timestamps."""
    store = create_working_store(spark, data_dir, GRID)
    rebuild.delete_range(store.grid, start, end)
    return store.grid.read().drop("day")


def replace_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = CORRECTION_START,
    end: datetime = CORRECTION_END,
) -> DataFrame:
    """Overwrite ``[start, end)`` with slots resampled per day and return the table."""
    store = create_working_store(spark, data_dir, GRID)
    readings = rebuild.readings_for_range(read_table(spark, data_dir, RAW), start, end)
    rebuild.replace_range(store.grid, resample.resample_daily(readings), start, end)
    return read_stored_slots(store)
