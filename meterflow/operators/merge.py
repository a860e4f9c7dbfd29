"""Validate, deduplicate and upsert readings for the raw table, keyed by ``(meter_id, ts)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    row_number,
    when,
)

from meterflow.functions.aggregates import first_row, last_row
from meterflow.functions.numbers import any_not_finite
from meterflow.operators.hot_keys import salted_join
from meterflow.operators.sieve import bloom_filter_days, bloom_exclude_days
from meterflow.schema import MEASURES, READING_COLUMNS, READING_KEY

LOAD_ORDER = ("fetch_date", "payload_id", "pos")
"""Processing order for batch loads: by fetch date, then by arrival."""

ARRIVAL_ORDER = ("payload_id", "pos")
"""Processing order for streaming loads."""


def rejection_reason() -> Column:
    """Return why a row is invalid, 'null_key' or 'not_finite', or null if it is valid."""
    has_null_key = expr("meter_id IS NULL OR ts IS NULL")
    return when(has_null_key, "null_key").when(any_not_finite(MEASURES), "not_finite")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(rejection_reason().isNull())


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, with their ``reason``."""
    return df.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def first_per_key(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key. Spark applies the limit per partition before the shuffle."""
    row_num = row_number().over(Window.partitionBy(*READING_KEY).orderBy(*order_by))
    return df.withColumn("place", row_num).filter("place = 1").drop("place")


def anti_join_existing(
    incoming: DataFrame, stored: DataFrame, *, repeats: bool = False
) -> DataFrame:
    """Return the incoming rows whose key is not stored. Set ``repeats`` to salt hot keys."""
    stored_keys = stored.select(*READING_KEY)
    if repeats:
        return salted_join(incoming, stored_keys, READING_KEY, "left_anti")
    # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them.
    return incoming.join(stored_keys.hint("merge"), list(READING_KEY), "left_anti")


def select_new_readings(
    incoming: DataFrame, stored: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows a first-write-wins append inserts. Duplicates never update or fill a row."""
    return anti_join_existing(first_per_key(incoming, order_by), stored)


def label_outcomes(
    incoming: DataFrame, inserted: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Add ``outcome`` ('inserted', 'duplicate' or 'rejected') and the rejection ``reason``.

    Rows are joined on their unique ``arrival_cols``, so heavily duplicated keys cause no skew.
    """
    inserted_flags = inserted.select(*arrival_cols, lit(True).alias("won"))
    outcome = when(isnotnull("reason"), "rejected").when(col("won"), "inserted")
    return (
        incoming.withColumn("reason", rejection_reason())
        .join(inserted_flags, list(arrival_cols), "left")
        .withColumn("outcome", outcome.otherwise("duplicate"))
        .drop("won")
    )


def with_audit_columns(df: DataFrame, last_id: int) -> DataFrame:
    """Assign a unique ``id`` above ``last_id`` and a ``created_at`` to rows without an ``id``.

    IDs have gaps and depend on the partitioning, so apply this after the last shuffle.
    """
    new_id = monotonically_increasing_id() + (last_id + 1)
    audit_cols = {"id": new_id, "created_at": localtimestamp()}
    if "id" in df.columns:
        audit_cols = {
            c: when(isnull("id"), value).otherwise(col(c))
            for c, value in audit_cols.items()
        }
    return df.withColumns(audit_cols)


def compute_upsert_changes(
    corrections: DataFrame, stored: DataFrame, arrival_col: str
) -> DataFrame:
    """Return the rows that a last-write-wins upsert inserts or updates, with their final values.

    Nulls in a correction do not overwrite stored values. Updated rows keep their ``id`` and
    ``created_at``; both are still null for inserted rows.
    """
    latest = (
        filter_valid_rows(corrections)
        .groupBy(*READING_KEY)
        .agg(*last_row(MEASURES, arrival_col))
    )
    joined = latest.alias("sent").join(
        stored.alias("stored"), list(READING_KEY), "left"
    )
    merged = {name: f"coalesce(sent.{name}, stored.{name})" for name in MEASURES}
    unchanged_sql = " AND ".join(
        f"{value} <=> stored.{name}" for name, value in merged.items()
    )
    return joined.filter(f"id IS NULL OR NOT ({unchanged_sql})").selectExpr(
        "id",
        *READING_KEY,
        *(f"{value} AS {name}" for name, value in merged.items()),
        "created_at",
    )


def with_merge_actions(stored: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``day`` and the merge ``action`` reported for each key, defaulting to 'unchanged'."""
    candidates = bloom_filter_days(stored, actions).join(
        actions.hint("merge"), list(READING_KEY), "left"
    )
    all_rows = candidates.unionByName(
        bloom_exclude_days(stored, actions), allowMissingColumns=True
    )
    return all_rows.fillna("unchanged", ["action"])


def dedup_first(history: DataFrame, order_col: str = "id") -> DataFrame:
    """Keep the first row per key, with counts of its copies and distinct versions."""
    versions = history.groupBy(*READING_COLUMNS).agg(
        F.min(order_col).alias(order_col), count("*").alias("n_copies")
    )
    return versions.groupBy(*READING_KEY).agg(
        *first_row([order_col, *MEASURES], order_col),
        F.sum("n_copies").alias("n_copies"),
        count("*").alias("n_versions"),
    )


def find_key_violations(df: DataFrame) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with ``n_rows`` and a ``reason``."""
    has_null_key = expr("meter_id IS NULL OR ts IS NULL")
    return (
        df.groupBy(*READING_KEY)
        .agg(count("*").alias("n_rows"))
        .filter(has_null_key | (col("n_rows") > 1))
        .withColumn("reason", when(has_null_key, "null_key").otherwise("duplicate"))
    )
