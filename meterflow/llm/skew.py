"""Join and sort helpers that stay parallel when the corpus is heavily skewed towards one key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, shiftright

from meterflow.operators.fleet import fits_broadcast
from meterflow.operators.hot_keys import salted_join

_RANGE_BITS = 12


def join_skewed_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per ``key`` and its row count in ``n_docs``.

    The table is broadcast if its measured size is small enough. Otherwise each key is salted in
    proportion to its count, even if all of its rows are identical.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key)
    return salted_join(rows, table, [key], size="n_docs", strategy="shuffle_hash")


def hash_range_bucket(hash_col: Column | str) -> Column:
    """Map a 64-bit hash to one of 4096 equal-width range buckets, preserving sort order."""
    return shiftright(hash_col, 64 - _RANGE_BITS)
