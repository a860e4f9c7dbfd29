"""Queries over the landed responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterflow.analytics import source_audit
from meterflow.operators import clean, responses
from meterflow.plans import repair
from meterflow.queries.dates import TODAY, YESTERDAY
from meterflow.queries.working_copy import create_landing_dir, create_working_store
from meterflow.sources.inputs import read_table, read_tables
from meterflow.sources.landing import read_landing


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item in the landed files, with its meter and timestamps as strings."""
    landed = read_landing(spark, create_landing_dir(spark, data_dir))
    return responses.scan_items(landed).selectExpr(
        *responses.ITEM_LINEAGE_COLUMNS, "mA_DIEMDO AS item_meter", "ngaygio", "gio"
    )


def select_payloads(
    spark: SparkSession, data_dir: str, day: date = YESTERDAY
) -> DataFrame:
    """Return the configured meters' responses for ``day``, including failed attempts."""
    payloads, meters = read_tables(spark, data_dir, "payloads", "meters")
    with_counts = responses.count_items(payloads.filter(col("fetch_date") == lit(day)))
    return responses.select_responses(
        with_counts, meters.select("customer_code", "meter_id")
    ).select(
        "payload_id",
        "customer_code",
        "meter_id",
        "fetched_at",
        "attempt",
        "http_status",
        "n_items",
    )


def page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of items in each response, with the number of items truncated."""
    items = responses.scan_items(read_table(spark, data_dir, "payloads"), ["ngaygio"])
    first_page = responses.page_items(items)
    return first_page.select(
        "payload_id", "pos", "meter_id", "fetch_date", "ngaygio", "n_cut"
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each item with a valid timestamp to a typed, rounded reading."""
    return clean.clean_readings(read_table(spark, data_dir, "payloads")).drop(
        "customer_code"
    )


def plan_load_days(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Preview the meter-days that today's load would process, and which of them have items."""
    tables = read_tables(spark, data_dir, "meters", "readings_raw", "payloads")
    return source_audit.preview_load(*tables, today)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, items, cleaned rows and inserted rows per requested meter-day."""
    counts = source_audit.count_load_outcomes(
        *read_tables(spark, data_dir, "payloads", "readings_raw")
    )
    return counts.drop("n_rejected")


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses with no items and return them with the reason for each."""
    store = create_working_store(spark, data_dir)
    repair.quarantine_responses(store, read_table(spark, data_dir, "payloads"))
    quarantined = store.quarantine.read()
    return quarantined.select(
        "payload_id", "meter_id", "fetch_date", "reason", "recovered"
    )


def item_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with timestamp issues."""
    return source_audit.find_timestamp_issues(read_table(spark, data_dir, "payloads"))


def source_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source fields and their JSON types."""
    return source_audit.profile_fields(read_table(spark, data_dir, "payloads"))


def revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that the source resent with changes. Loads ignore these revisions."""
    payloads, stored = read_tables(spark, data_dir, "payloads", "readings_raw")
    return source_audit.find_revised_values(clean.clean_readings(payloads), stored)


def meter_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metering point's devices and multipliers with their validity periods."""
    return source_audit.device_history(read_table(spark, data_dir, "payloads"))


def multiplier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where a device's multiplier differs from the meter's billing multiplier."""
    history = meter_device_history(spark, data_dir)
    meters = read_table(spark, data_dir, "meters")
    return source_audit.find_multiplier_mismatches(history, meters)


def abandoned_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing meter-days whose fetches all failed and that no scheduled load will retry."""
    tables = read_tables(spark, data_dir, "meters", "readings_raw", "payloads")
    return source_audit.find_skipped_failed_days(*tables)
