"""Aggregates whose state stays bounded regardless of group size.

A whole row is selected with one ``min_by`` or ``max_by`` per column. This keeps the plan a hash
aggregate and allows column pruning, whereas aggregating a struct would require a sort. Nulls in
the selected row are preserved.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, median, rint


def first_row(columns: Iterable[str], order_by: str) -> list[Column]:
    """Select ``columns`` from the row with the lowest ``order_by`` (must be unique per group)."""
    return [expr(f"min_by({name}, {order_by}) AS {name}") for name in columns]


def last_row(columns: Iterable[str], order_by: str) -> list[Column]:
    """Select ``columns`` from the row with the highest ``order_by`` (must be unique per group)."""
    return [expr(f"max_by({name}, {order_by}) AS {name}") for name in columns]


def binned_median(value: Column, bin_width: float) -> Column:
    """Compute the median of values rounded to the nearest ``bin_width``.

    Memory grows with the number of bins, so the values should have a limited range. Unlike a
    quantile sketch, the result does not depend on row order.
    """
    return median(rint(value / bin_width)) * bin_width
