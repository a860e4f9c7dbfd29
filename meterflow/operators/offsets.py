"""Running totals over groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def exclusive_running_sum(
    value: Column | str, group_cols: Sequence[str], *order_by: Column | str
) -> Column:
    """Sum ``value`` over the preceding rows of each group. A group must fit in one task."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_offset(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence,
    size: Column,
) -> DataFrame:
    """Add ``offset``, the total ``size`` of a group's earlier rows by ``bucket``, ``order_by``.

    Rows are sorted only within their bucket; buckets are combined using one subtotal each.
    """
    keys = [*group_cols, "part"]
    bucketed = df.withColumn("part", bucket)
    subtotals = bucketed.groupBy(*keys).agg(F.sum(size).alias("total"))
    base_offsets = subtotals.select(
        *keys, exclusive_running_sum("total", group_cols, "part").alias("base")
    )
    offset = col("base") + exclusive_running_sum(size, keys, *order_by)
    return (
        bucketed.join(base_offsets, keys)
        .withColumn("offset", offset)
        .drop("part", "base")
    )
