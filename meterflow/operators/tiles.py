"""Split arbitrarily large groups into tiles (hash buckets) that each fit in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def tile_counts(
    df: DataFrame, group_col: str, tile_size: int, output_col: str
) -> DataFrame:
    """Return the number of tiles of about ``tile_size`` rows each group needs, as ``output_col``."""
    return df.groupBy(group_col).agg(ceil(count("*") / tile_size).alias(output_col))


def meter_tile_id(n_tiles_col: str) -> Column:
    """Assign a row to a tile by hashing ``meter_id``, which is deterministic across task retries."""
    return pmod(xxhash64("meter_id"), n_tiles_col)


def explode_tiles(n_tiles_col: str) -> Column:
    """Replicate a row once per tile."""
    return explode(sequence(lit(0), col(n_tiles_col) - 1))
