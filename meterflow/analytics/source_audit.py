"""Audit reports on source responses and their load outcomes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    countDistinct,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import MapType, StringType

from meterflow.functions.envelope import blank_string_values, is_valid_json, parse_items
from meterflow.functions.times import (
    day_bounds,
    day_of,
    truncate_to_day,
    parse_event_time,
    parse_fallback_time,
)
from meterflow.operators.accounting import REQUESTED_DAY, with_load_counts
from meterflow.operators.clean import (
    clean_items,
    drop_untimed,
    parse_typed_items,
    with_timestamp,
)
from meterflow.operators.days import (
    plan_fetch_days,
    build_fetch_requests,
    resume_points,
)
from meterflow.operators.fleet import with_setting
from meterflow.operators.hot_keys import salted_join
from meterflow.operators.merge import (
    ARRIVAL_ORDER,
    LOAD_ORDER,
    first_per_key,
    select_new_readings,
    filter_valid_rows,
)
from meterflow.operators.responses import (
    HTTP_OK,
    REQUEST_KEY,
    count_items,
    deduplicate_responses,
    item_count,
    response_items,
    scan_items,
)
from meterflow.operators.runs import find_runs
from meterflow.schema import ITEM_FIELDS, MEASURES, READING_KEY, TIME_FIELDS
from meterflow.workspace import materialize

# The device's serial number, and its voltage and current transformer ratios.
_DEVICE_FIELDS = ("serialid", "tU_EX", "tI_EX")
_MAX_INT = 2**31 - 1


def preview_load(
    meters: DataFrame, readings: DataFrame, responses: DataFrame, today: date
) -> DataFrame:
    """Return the meter-days a load would process, and whether each has items to load."""
    planned = build_fetch_requests(
        plan_fetch_days(resume_points(meters, readings), today)
    )
    landed = count_items(responses.filter(col("fetch_date") <= lit(today)))
    item_counts = landed.groupBy(*REQUEST_KEY).agg(F.sum("n_items").alias("n_items"))
    return (
        planned.join(item_counts, list(REQUEST_KEY), "left")
        .fillna(0, ["n_items"])
        .selectExpr(
            "meter_id", "fetch_date AS day", "n_items", "n_items > 0 AS will_load"
        )
    )


def count_load_outcomes(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Count responses and item outcomes per requested meter-day, as if all were loaded."""
    response_counts = responses.groupBy(*REQUESTED_DAY).agg(
        countDistinct("payload_id").alias("n_responses")
    )
    items = materialize(clean_items(responses))
    return with_load_counts(
        response_counts,
        items,
        select_new_readings(filter_valid_rows(items), stored, LOAD_ORDER),
    )


def find_empty_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct responses that yielded no items, each with a ``reason``.

    ``recovered`` is true if another response for the same meter and day contained items.
    """
    status = col("http_status")
    n_items = col("n_items")
    reason = (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(
            n_items.isNull(),
            when(is_valid_json(col("body")), "no_list").otherwise("not_json"),
        )
        .when(n_items == 0, "empty")
    )
    labelled = materialize(
        responses.withColumn("n_items", array_size(response_items([])))
        .withColumn("reason", reason)
        .withColumn("body", when(isnotnull("reason"), col("body")))
        .drop("n_items")
    )
    non_empty = labelled.filter("reason IS NULL").selectExpr(
        *REQUESTED_DAY, "true AS recovered"
    )
    return (
        deduplicate_responses(labelled.filter("reason IS NOT NULL"))
        .join(non_empty.distinct(), list(REQUESTED_DAY), "left")
        .fillna(False, ["recovered"])
    )


def find_skipped_failed_days(
    meters: DataFrame, readings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the days before the resume point that have no readings and only failed fetches.

    A load cannot distinguish such a day from an empty one, so it stays missing until repaired. A
    reading exactly at midnight is ignored, because the source also returns it with the previous
    day.
    """
    loaded = readings.select(*READING_KEY, day_of().alias("fetch_date"))
    loaded = (
        loaded.filter(col("ts") > truncate_to_day("fetch_date"))
        .select(*REQUESTED_DAY)
        .distinct()
    )
    is_successful = response_items([]).isNotNull()
    failed_requests = (
        responses.groupBy(*REQUEST_KEY)
        .agg(
            countDistinct("payload_id").alias("n_attempts"),
            F.max("fetched_at").alias("last_attempt"),
            bool_or(is_successful).alias("answered"),
        )
        .filter("NOT answered")
    )
    return (
        failed_requests.join(
            resume_points(meters, readings), ["customer_code", "meter_id"]
        )
        .filter("fetch_date < resume_date")
        .join(loaded, list(REQUESTED_DAY), "left_anti")
        .select(*REQUESTED_DAY, "n_attempts", "last_attempt")
    )


def find_timestamp_issues(responses: DataFrame) -> DataFrame:
    """Return the items that have a timestamp issue, labelled by ``finding``.

    A timestamp can be missing, unparsable, parsed from the fallback field, in conflict with that
    field, or outside the requested day.
    """
    items = with_timestamp(scan_items(responses, TIME_FIELDS))
    ts = col("ts")
    day_start, day_end = day_bounds("fetch_date")
    minute_ts = expr("ts - INTERVAL 1 SECOND * second(ts)")
    finding = (
        when(expr("ngaygio IS NULL OR ngaygio = ''"), "missing")
        .when(ts.isNull(), "unparsable")
        .when(parse_event_time("ngaygio").isNull(), "fallback")
        .when(parse_fallback_time("gio") != minute_ts, "conflict")
        .when(~ts.between(day_start, day_end), "other_day")
    )
    findings = items.select(
        "payload_id", "pos", *REQUESTED_DAY, finding.alias("finding"), "ts"
    )
    return findings.filter("finding IS NOT NULL")


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count the items by JSON type for each field that appears in the responses."""
    item_type = MapType(StringType(), StringType())
    copy_counts = responses.groupBy("payload_id").agg(count("*").alias("n_copies"))
    items = responses.filter(item_count() > 0).select(
        "payload_id",
        explode(parse_items(blank_string_values(col("body")), item_type)).alias("item"),
    )
    # With string values blanked, a value's first character identifies its JSON type. Most items
    # share the same schema, so count the distinct schemas before exploding them into fields.
    json_types_sql = """transform(map_values(item), text -> CASE
        WHEN text IS NULL THEN 'null' WHEN text = '' THEN 'string'
        WHEN left(text, 1) IN ('t', 'f', '[', '{') THEN 'other' ELSE 'number' END)"""
    schema_counts = materialize(
        items.selectExpr(
            "payload_id", "map_keys(item) AS field", f"{json_types_sql} AS type"
        )
        .groupBy("payload_id", "field", "type")
        .count()
        .join(copy_counts, "payload_id")
        .groupBy("field", "type")
        .agg(expr("sum(count DIV n_copies) AS n"))
    )
    n_items = schema_counts.agg(F.sum("n")).first()[0] or 0
    last_per_key_sql = """filter(arrays_zip(field, type),
        (entry, i) -> NOT array_contains(slice(field, i + 2, size(field)), entry.field))"""
    type_names = ("number", "string", "null", "other")
    return (
        schema_counts.selectExpr("n", f"inline({last_per_key_sql})")
        .groupBy("field")
        .agg(
            *(
                expr(f"sum(if(type = '{name}', n, 0)) AS n_{name}")
                for name in type_names
            ),
            (n_items - F.sum("n")).alias("n_missing"),
        )
        .withColumn("documented", col("field").isin(*ITEM_FIELDS))
    )


def find_revised_values(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each measure in which a ``clean_readings`` row differs from the stored reading."""
    stack_args = ", ".join(f"'{name}', stored.{name}, sent.{name}" for name in MEASURES)
    values = struct(*MEASURES)
    incoming = materialize(
        incoming.select(*ARRIVAL_ORDER, *READING_KEY, values.alias("sent"))
    )
    return (
        salted_join(
            incoming, stored.select(*READING_KEY, values.alias("stored")), READING_KEY
        )
        .selectExpr(
            *ARRIVAL_ORDER,
            *READING_KEY,
            f"stack({len(MEASURES)}, {stack_args}) AS (measure, stored_value, sent_value)",
        )
        .filter("NOT (stored_value <=> sent_value)")
        .select(*ARRIVAL_ORDER, "measure", *READING_KEY, "stored_value", "sent_value")
    )


def device_history(responses: DataFrame) -> DataFrame:
    """Return the validity periods of each metering point's device serial and multiplier."""
    is_valid = " AND ".join(
        f"{f} BETWEEN 1 AND {_MAX_INT} AND {f} % 1 = 0" for f in _DEVICE_FIELDS
    )
    device_sql = "struct(bigint(serialid) AS serial, bigint(tU_EX) * bigint(tI_EX) AS multiplier)"
    device_states = (
        drop_untimed(parse_typed_items(responses, _DEVICE_FIELDS))
        .filter(is_valid)
        .selectExpr(*ARRIVAL_ORDER, *READING_KEY, f"{device_sql} AS state")
    )
    return find_runs(first_per_key(device_states, ARRIVAL_ORDER)).selectExpr(
        "meter_id",
        "start_ts AS valid_from",
        "next_ts AS valid_to",
        "state.*",
        "n_readings",
    )


def find_multiplier_mismatches(history: DataFrame, meters: DataFrame) -> DataFrame:
    """Return ``device_history`` periods whose multiplier differs from the billing multiplier."""
    reported = history.withColumnRenamed("multiplier", "device_multiplier")
    return (
        with_setting(reported, meters, "multiplier")
        .withColumnRenamed("multiplier", "billed_multiplier")
        .filter("device_multiplier != billed_multiplier")
    )
