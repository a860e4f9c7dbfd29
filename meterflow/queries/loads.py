"""Queries that load readings into a store and return the result."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterflow.analytics.coverage import count_stored_rows_per_day
from meterflow.defaults import NUM_SHARDS
from meterflow.functions.times import day_of
from meterflow.operators.merge import with_merge_actions
from meterflow.plans import append, load, repair
from meterflow.queries.dates import RUN_DATES, TODAY
from meterflow.queries.working_copy import (
    GRID,
    RAW,
    create_store_and_landing,
    read_stored_slots,
    create_working_store,
)
from meterflow.schema import READING_COLUMNS, READING_KEY
from meterflow.sources.inputs import read_table, read_tables
from meterflow.sources.landing import land_responses, read_landing
from meterflow.sources.store import Store
from meterflow.workspace import new_temp_path


def incremental_load(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the scheduled incremental load and return the 30-minute table."""
    store, landing_dir = create_store_and_landing(spark, data_dir, RAW, GRID)
    load.incremental_load(
        store, read_table(spark, data_dir, "meters"), landing_dir, today
    )
    return read_stored_slots(store)


def initial_backfill(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Backfill an empty store from the initial date and return the 30-minute table."""
    store, landing_dir = create_store_and_landing(spark, data_dir)
    load.initial_backfill(
        store, read_table(spark, data_dir, "meters"), landing_dir, today
    )
    return read_stored_slots(store)


def restart_after_stop(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Rerun a load interrupted between its two writes and return row counts per meter-day."""
    store, landing_dir = create_store_and_landing(spark, data_dir, RAW, GRID)
    meters = read_table(spark, data_dir, "meters")
    load.append_staged(
        load.stage_run(store, meters, read_landing(spark, landing_dir), today)
    )
    reopened_store = Store(spark, store.name)
    load.incremental_load(reopened_store, meters, landing_dir, today)
    return count_stored_rows_per_day(
        reopened_store.raw.read(), reopened_store.grid.read()
    )


def scheduled_runs(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Run the daily load for each run date and return the per-meter summaries.

    Each run sees only the responses fetched on or before its date.
    """
    store = create_working_store(spark, data_dir, RAW, GRID)
    landing_dir = new_temp_path(spark, "landing")
    meters, pending_payloads = read_tables(spark, data_dir, "meters", "payloads")
    summaries = []
    for run_date in run_dates:
        has_arrived = day_of("fetched_at") <= lit(run_date)
        land_responses(pending_payloads.filter(has_arrived), landing_dir)
        pending_payloads = pending_payloads.filter(~has_arrived)
        summaries.append(
            load.incremental_load(store, meters, landing_dir, run_date).summary(meters)
        )
    return reduce(DataFrame.unionByName, summaries)


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed responses and return the readings appended to the raw table."""
    store, landing_dir = create_store_and_landing(spark, data_dir, RAW)
    ingest_result = append.ingest_landing(store, landing_dir)
    return store.raw.read_appended(ingest_result.appended).selectExpr(
        "id", *READING_COLUMNS
    )


def repair_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the requested meter-days and return load counts for each."""
    return repair.repair_days(
        create_working_store(spark, data_dir, RAW),
        read_table(spark, data_dir, "repair_requests"),
        read_table(spark, data_dir, "payloads"),
    )


def append_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged readings and return the raw table; ``is_new`` flags inserted rows."""
    store = create_working_store(spark, data_dir, RAW)
    staged = read_table(spark, data_dir, "staged_readings")
    previous_max_id = append.append_if_absent(store, staged, ["arrival_id"]).after_id
    return store.raw.read().selectExpr(
        "id", *READING_COLUMNS, f"id > {previous_max_id} AS is_new"
    )


def append_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged readings and report whether each was inserted, skipped or rejected."""
    store = create_working_store(spark, data_dir, RAW)
    staged = read_table(spark, data_dir, "staged_readings")
    outcomes = append.append_tolerant(store, staged, ["arrival_id"])
    return outcomes.select("arrival_id", *READING_KEY, "outcome", "reason")


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged readings and return the raw table with each row's merge action."""
    store = create_working_store(spark, data_dir, RAW, shards=NUM_SHARDS)
    staged = read_table(spark, data_dir, "staged_readings")
    actions = append.upsert_corrections(store, staged, "arrival_id")
    return with_merge_actions(store.raw.read(), actions).select(
        *READING_COLUMNS, "action"
    )


def migrate_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy table and return the readings appended to the raw table."""
    store = create_working_store(spark, data_dir, RAW)
    appended = append.migrate_history(
        store, read_table(spark, data_dir, "legacy_readings")
    )
    return store.raw.read_appended(appended).selectExpr(*READING_COLUMNS)
