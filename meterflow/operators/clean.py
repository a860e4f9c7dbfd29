"""Convert source items to typed readings. Bodies are parsed and cast without being shuffled."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, transform

from meterflow.functions.numbers import coerce_numeric, phase_average, round_ingest
from meterflow.functions.times import parse_reading_time
from meterflow.operators.responses import (
    ITEM_LINEAGE_COLUMNS,
    deduplicate_items,
    explode_items,
)
from meterflow.schema import MEASURE_FIELDS, MEASURE_SOURCES, MEASURES, TIME_FIELDS

_MAX_INLINE_COLUMNS = 4


def _transform_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func`` to several columns of the same type.

    Inlining the expression twenty times would generate a method too large for the JVM to compile,
    so longer column lists go through a single array ``transform`` instead.
    """
    if len(columns) <= _MAX_INLINE_COLUMNS:
        return df.withColumns({name: func(col(name)) for name in columns})
    converted = transform(expr(f"array({', '.join(columns)})"), func)
    unpacked = {name: expr(f"converted[{index}]") for index, name in enumerate(columns)}
    return df.withColumn("converted", converted).withColumns(unpacked).drop("converted")


def with_timestamp(items: DataFrame) -> DataFrame:
    """Add ``ts``, which is null for items without a valid timestamp."""
    return items.withColumn("ts", parse_reading_time(*TIME_FIELDS))


def drop_untimed(items: DataFrame) -> DataFrame:
    """Keep the items that have a timestamp, even if all their measures are null."""
    return items.filter("ts IS NOT NULL")


def cast_numeric_fields(items: DataFrame, fields: Sequence[str]) -> DataFrame:
    return _transform_columns(items, fields, coerce_numeric)


def map_fields(typed_items: DataFrame) -> DataFrame:
    """Replace the numeric source fields with the 21 unrounded measures."""
    measures = {
        measure: phase_average(*fields) if len(fields) == 3 else expr(*fields)
        for measure, fields in MEASURE_SOURCES.items()
    }
    return typed_items.withColumns(measures).drop(*MEASURE_FIELDS)


def round_columns(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    return _transform_columns(df, columns, round_ingest)


def parse_typed_items(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse responses into items with ``ts`` and the given fields cast to double."""
    timestamped = with_timestamp(
        explode_items(responses, [*TIME_FIELDS, *fields])
    ).drop(*TIME_FIELDS)
    return deduplicate_items(cast_numeric_fields(timestamped, fields))


def clean_items(responses: DataFrame) -> DataFrame:
    """Convert every item to a reading with lineage. Null ``ts`` rows are kept for load counts."""
    measures = round_columns(map_fields(parse_typed_items(responses, MEASURE_FIELDS)))
    return measures.selectExpr(*ITEM_LINEAGE_COLUMNS, "ts", *MEASURES)


def clean_readings(responses: DataFrame) -> DataFrame:
    """Return timestamped, typed, phase-averaged and rounded readings. Duplicates are kept."""
    return drop_untimed(clean_items(responses))
