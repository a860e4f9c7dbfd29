"""Approximate nearest-neighbour search over meter load shapes.

Meters are sampled by hash into nested levels of pivots, each ``fanout`` times sparser than the one
below. A shape is assigned to the cell of its nearest pivot on the level above. Each query descends
the levels, keeping its ``probes`` nearest pivots and searching only their cells on the next level.
The number of levels is logarithmic in the fleet size and cells are split into tiles, so task size
does not grow with the fleet.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    pmod,
    row_number,
    when,
    xxhash64,
)

from meterflow.functions.kernels import find_nearest_neighbours
from meterflow.models.shapes import active_shapes
from meterflow.operators.tiles import explode_tiles, meter_tile_id, tile_counts
from meterflow.workspace import materialize, scratch

_MATCHES_DDL = "meter_id STRING, peer_id STRING, similarity DOUBLE"
# Quantize so that shapes differing only by rounding error compare equal.
_QUANTIZED_SHAPE_SQL = "transform(shape, level -> bigint(rint(level * 1e6)))"


def _top_matches(matches: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("meter_id").orderBy(desc("similarity"), "peer_id")
    rank = row_number().over(best_first).alias("rank")
    return matches.select("meter_id", rank, "peer_id", "similarity").where(
        col("rank") <= k
    )


def _with_max_level(shapes: DataFrame, k: int, fanout: int) -> DataFrame:
    """Add ``height``, the highest level on which a meter is a candidate, or null if it never is.

    Ties are broken by the smaller ``meter_id``, so among identical shapes only the first
    ``k + 1`` are candidates, and only the first can be a pivot.
    """
    row_num = row_number().over(
        Window.partitionBy(expr(_QUANTIZED_SHAPE_SQL)).orderBy("meter_id")
    )
    uniform_hash = (pmod(xxhash64("meter_id", lit("height")), 2**53) + 1) / 2**53
    max_level = when(
        col("place") == 1, floor(-log(float(fanout), uniform_hash))
    ).otherwise(0)
    candidates = shapes.withColumn("place", row_num).where(col("place") <= k + 1)
    return shapes.join(
        candidates.select("meter_id", max_level.alias("height")), "meter_id", "left"
    )


def _search_level(assigned: DataFrame, level: int, k: int, tile_size: int) -> DataFrame:
    """Find each meter's top ``k`` matches on a level per tile of its ``cells``, itself included."""
    candidates = assigned.where(col("height") >= level).selectExpr(
        "meter_id", "shape", f"if(height > {level}, meter_id, cells[0]) AS cell"
    )
    queries = assigned.select("meter_id", "shape", explode("cells").alias("cell"))
    tiles = tile_counts(candidates, "cell", tile_size, "offer_tiles").join(
        tile_counts(queries, "cell", tile_size, "seeker_tiles"), "cell"
    )

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tile_ids = meter_tile_id(f"{side}_tiles").alias(side), explode_tiles(
            f"{other_side}_tiles"
        ).alias(other_side)
        return df.join(tiles, "cell").select(
            *df.columns, lit(side).alias("side"), *tile_ids
        )

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        is_query = block["side"] == "seeker"
        return find_nearest_neighbours(block[is_query], block[~is_query], k)

    blocks = assign_blocks(queries, "seeker", "offer").unionByName(
        assign_blocks(candidates, "offer", "seeker")
    )
    return blocks.groupBy("cell", "seeker", "offer").applyInPandas(
        search_block, _MATCHES_DDL
    )


def nearest_shapes(
    shapes: DataFrame,
    k: int = 5,
    *,
    probes: int = 16,
    fanout: int = 128,
    tile_size: int = 2048,
) -> DataFrame:
    """Find ``k`` approximate neighbours per unit ``shape``, ranked by exact cosine similarity.

    ``probes`` controls the search effort: each meter is compared with about ``probes * fanout``
    shapes per level. Higher values improve recall when many shapes differ only by noise. Keep it
    well below ``fanout``, as each cell emits that many pivots as rows.
    """
    probes = max(probes, k + 1)
    with scratch(shapes.sparkSession) as workspace:
        meters = workspace.keep(_with_max_level(shapes, k, fanout))
        size, max_level = meters.selectExpr(
            "count(height) + 1", "coalesce(max(height), 0)"
        ).first()
        top_level = min(max_level, math.floor(math.log(size, fanout)))
        meters = meters.withColumn(
            "height", expr(f"if(height > {top_level}, {top_level}, height)")
        )
        assigned = meters.withColumn("cells", array(lit("")))
        for level in range(top_level, 0, -1):
            nearest = _top_matches(
                _search_level(assigned, level, probes, tile_size), probes
            )
            cells = expr(
                "sort_array(collect_list(struct(rank, peer_id))).peer_id AS cells"
            )
            assigned = workspace.keep(
                meters.join(nearest.groupBy("meter_id").agg(cells), "meter_id")
            )
        matches = _search_level(assigned, 0, k + 1, tile_size)
        return materialize(_top_matches(matches.where("meter_id != peer_id"), k))


def find_similar_meters(readings: DataFrame, k: int = 5) -> DataFrame:
    """Find each meter's ``k`` nearest peers by its load shape over all days."""
    with scratch(readings.sparkSession) as workspace:
        return nearest_shapes(workspace.keep(active_shapes(readings)), k)
