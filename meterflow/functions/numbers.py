"""Numeric parsing, averaging and rounding.

Functions that are called for every measure take column names and build SQL strings, because
building that many expressions through the Column API takes longer than running a small load.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    regexp_extract,
    rint,
    signum,
    to_json,
    when,
)

# Matches a string holding only a decimal number, NaN or infinity. Spark's cast would also accept
# "1.5f" and hexadecimal. It rejects a signed NaN, so that sign stays outside the capture group.
_NUMBER_PATTERN = (
    r"(?i)^(?U:\s*)(?:[+-](?=nan))?"
    r"([+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)|nan)(?U:\s*)\z"
)


def coerce_numeric(value: Column) -> Column:
    """Cast a variant to double; anything but a number, numeric string or boolean becomes null."""
    # String is the only JSON type that casts to binary; checking the type name is far slower.
    is_string = value.try_cast("binary").isNotNull()
    number_text = regexp_extract(value.cast("string"), _NUMBER_PATTERN, 1)
    fallback = when(is_string, number_text.try_cast("double")).otherwise(
        value.try_cast("double")
    )
    # Only a number's JSON parses as a double, and serialising a variant is faster than casting it.
    return coalesce(to_json(value).try_cast("double"), fallback)


def phase_average(a: str, b: str, c: str) -> Column:
    """Return the mean of three phases, or null if any phase is null."""
    return expr(f"({a} + {b} + {c}) / 3")


def round_ingest(value: Column) -> Column:
    """Round the exact binary value to 2 decimal places, ties to even, so that 0.975 gives 0.97.

    Scaling by 100 can only round incorrectly when the product is an exact tie. The sign of the
    product's rounding error then breaks the tie; 100 = 64 + 32 + 4 gives that error exactly.
    """
    scaled = value * 100
    error = value * 64 - scaled + value * 32 + value * 4
    return (
        when(F.abs(scaled) >= 2.0**53, value)
        .when(F.abs(scaled - rint(scaled)) < 0.5, rint(scaled) / 100)
        .otherwise(rint(scaled + signum(error) / 2) / 100)
    )


def round_measure(column: str) -> Column:
    """Round to 2 places, ties away from zero. Already rounded values skip decimal arithmetic."""
    return expr(
        f"if(rint({column} * 100D) / 100D = {column}, {column}, round({column}, 2))"
    )


def any_not_finite(columns: Iterable[str]) -> Column:
    """Return true if any column is NaN or infinite; never null. Spark orders NaN above infinity."""
    magnitudes = ", ".join(f"abs({name})" for name in columns)
    return expr(f"greatest(0D, {magnitudes}) >= double('inf')")


def all_null(columns: Iterable[str]) -> Column:
    return expr(f"coalesce({', '.join(columns)}) IS NULL")
