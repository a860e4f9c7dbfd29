"""Queries that replay a table through a streaming job and return the job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterflow.defaults import NUM_SHARDS
from meterflow.plans.rebuild import rebuild_all
from meterflow.queries.working_copy import RAW, read_stored_slots, create_working_store
from meterflow.schema import READING_COLUMNS, READING_KEY
from meterflow.session import run_concurrently
from meterflow.sources.inputs import read_readings, read_table
from meterflow.streaming import monitors
from meterflow.streaming.ingest import ingest_stream
from meterflow.streaming.replay import replay_responses, replay_table


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return the readings appended to the raw table."""
    store = create_working_store(spark, data_dir, RAW)
    previous_max_id = store.raw.last_id()
    job = partial(ingest_stream, store=store)
    replay_responses(read_table(spark, data_dir, "payloads"), job)
    return (
        store.raw.read()
        .filter(col("id") > previous_max_id)
        .selectExpr(*READING_COLUMNS)
    )


def stream_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return its load log.

    The log counts the fetched, cleaned, inserted, duplicate and rejected items per response.
    """
    store = create_working_store(spark, data_dir, RAW)
    replay_responses(
        read_table(spark, data_dir, "payloads"), partial(ingest_stream, store=store)
    )
    count_columns = ("n_items", "n_clean", "n_inserted", "n_duplicate", "n_rejected")
    return store.load_log.read().select(
        "payload_id", "meter_id", "fetch_date", *count_columns
    )


def stream_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion with resampling and return the 30-minute table."""
    store = create_working_store(spark, data_dir, shards=NUM_SHARDS)
    readings = read_readings(spark, data_dir)
    run_concurrently(
        spark,
        lambda: store.raw.append(readings),
        lambda: rebuild_all(store.grid, readings),
    )
    job = partial(ingest_stream, store=store, resample=True)
    replay_responses(read_table(spark, data_dir, "payloads"), job)
    return read_stored_slots(store)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged reading for each meter."""
    monitor = monitors.LatestState(create_working_store(spark, data_dir))
    replay_table(
        read_table(spark, data_dir, "staged_readings"), "arrival_id", monitor.watch
    )
    return monitor.read()


def stream_area_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate voltage and demand per supply area over sliding one-hour windows."""
    meters = read_table(spark, data_dir, "meters")
    monitor = monitors.AreaWindows(create_working_store(spark, data_dir), meters)
    columns = ("id", *READING_KEY, "voltage_ll_avg", "power_total")
    replay_table(read_readings(spark, data_dir).select(*columns), "id", monitor.watch)
    return monitor.read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each meter's staged readings into sessions of continuous reporting."""
    monitor = monitors.ReportingSessions(
        create_working_store(spark, data_dir, shards=NUM_SHARDS)
    )
    staged = read_table(spark, data_dir, "staged_readings").select(
        "arrival_id", *READING_KEY
    )
    replay_table(staged, "arrival_id", monitor.watch)
    return monitor.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, throttled and failed fetches per hour."""
    monitor = monitors.FetchHealth(create_working_store(spark, data_dir))
    replay_table(
        read_table(spark, data_dir, "payloads").drop("body"),
        "payload_id",
        monitor.watch,
    )
    return monitor.read()


def stream_phase_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per meter, day and phase with a loss of voltage."""
    monitor = monitors.PhaseLossAlerts(create_working_store(spark, data_dir))
    columns = ("id", *READING_KEY, "voltage_an", "voltage_bn", "voltage_cn")
    replay_table(read_readings(spark, data_dir).select(*columns), "id", monitor.watch)
    return monitor.read()
