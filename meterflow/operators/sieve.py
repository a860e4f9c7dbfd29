"""Bloom filter that separates out rows unaffected by a change to some meter-days, without a shuffle.

The meter-days are hashed into a bitmap of bounded size, which can be broadcast regardless of their
number. It has no false negatives but may have false positives, so an exact join must follow.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from meterflow.operators.sequence import with_day

WORDS = 2**18
"""Bitmap size in 64-bit words. A million meter-days give a false positive rate of about 6%."""


def _join_day_bitmap(rows: DataFrame, meter_days: DataFrame, how: str) -> DataFrame:
    key_hash = "xxhash64(meter_id, day)"
    word_index = f"pmod(shiftright({key_hash}, 6), {WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    grouped_by_word = with_day(meter_days).groupBy(expr(f"{word_index} AS _word"))
    bitmap = broadcast(grouped_by_word.agg(expr(f"bit_or({bit_mask}) AS _bits")))
    return with_day(rows).join(
        bitmap, expr(f"{word_index} = _word AND ({bit_mask} & _bits) != 0"), how
    )


def bloom_filter_days(rows: DataFrame, meter_days: DataFrame) -> DataFrame:
    """Return all rows on ``meter_days``, plus all rows of any false-positive meter-days."""
    return _join_day_bitmap(rows, meter_days, "left_semi")


def bloom_exclude_days(rows: DataFrame, meter_days: DataFrame) -> DataFrame:
    """Return the exact complement of ``bloom_filter_days``."""
    return _join_day_bitmap(rows, meter_days, "left_anti")
