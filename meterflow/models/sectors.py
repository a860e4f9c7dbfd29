"""Business sector classification from meter load shapes."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zip_with,
)

from meterflow.functions.aggregates import binned_median
from meterflow.functions.vectors import matrix_literal, squared_distance
from meterflow.models.shapes import load_shapes
from meterflow.workspace import materialize


def sector_profiles(labelled: DataFrame) -> DataFrame:
    """Compute each sector's ``typical`` level per ``hour`` as a median, robust to label noise."""
    median = binned_median(col("level"), 1e-4).alias("typical")
    levels = labelled.select("sector", posexplode("shape").alias("hour", "level"))
    return levels.groupBy("sector", "hour").agg(median)


def predict_nearest_sector(
    shapes: DataFrame, profiles: DataFrame, block_size: int = 256
) -> DataFrame:
    """Return each meter's ``predicted_sector``, the one whose profile is nearest to its shape.

    Labels are entered manually and may have high cardinality, so the profiles are counted first,
    then collected and compared with the shapes in blocks of about ``block_size``.
    """
    levels = expr("sort_array(collect_list(struct(hour, typical))).typical AS levels")
    sectors = materialize(profiles.groupBy("sector").agg(levels))
    n_blocks = max(math.ceil(sectors.count() / block_size), 1)

    def find_nearest_in_block(block_id: int) -> DataFrame:
        rows = sectors.filter(pmod(xxhash64("sector"), n_blocks) == block_id).collect()
        candidates = zip_with(
            matrix_literal(row.levels for row in rows),
            lit([row.sector for row in rows]).cast("array<string>"),
            lambda profile, sector: struct(
                squared_distance("shape", profile), sector.alias("sector")
            ),
        )
        return shapes.select("meter_id", array_min(candidates).alias("nearest"))

    nearest = reduce(DataFrame.union, map(find_nearest_in_block, range(n_blocks)))
    return nearest.groupBy("meter_id").agg(
        F.min("nearest")["sector"].alias("predicted_sector")
    )


def classify_sectors(
    readings: DataFrame, meters: DataFrame, held_out: Column
) -> DataFrame:
    """Predict every listed meter's sector, training only on labels that are not ``held_out``.

    The ``split`` column marks each meter as 'unlabelled', 'test' or 'train'.
    """
    split = (
        when(isnull("sector"), "unlabelled").when(held_out, "test").otherwise("train")
    )
    labels = meters.select("meter_id", "sector", split.alias("split"))
    shapes = materialize(labels.join(load_shapes(readings), "meter_id"))
    predictions = predict_nearest_sector(
        shapes, sector_profiles(shapes.filter("split = 'train'"))
    )
    return shapes.select(*labels.columns).join(predictions, "meter_id", "left")
