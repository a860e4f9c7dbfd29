"""Load shapes: 24 hourly power means, normalised to unit length to be scale-invariant."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    col,
    expr,
    size,
    sqrt,
    struct,
    transform,
)

from meterflow.functions.vectors import dot, matrix_literal, squared_distance

HOURS = range(24)


def load_shapes(
    readings: DataFrame, group_cols: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Compute the ``shape`` of groups with power in all 24 hours. ``is_idle`` flags all zeros."""
    hourly_sql = ", ".join(
        f"avg(power_total) FILTER (WHERE hour = {hour})" for hour in HOURS
    )
    return (
        readings.filter("power_total IS NOT NULL")
        .withColumn("hour", F.hour("ts"))
        .groupBy(*group_cols)
        .agg(expr(f"array({hourly_sql}) AS kw"))
        .filter(size(array_compact("kw")) == len(HOURS))
        .withColumn("length", sqrt(dot("kw", "kw")))
        .selectExpr(
            *group_cols,
            "if(length = 0, kw, transform(kw, value -> value / length)) AS shape",
            "length = 0 AS is_idle",
        )
    )


def active_shapes(
    readings: DataFrame, group_cols: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Return the non-idle ``load_shapes``, since a zero vector has no direction to compare."""
    return load_shapes(readings, group_cols).filter("NOT is_idle").drop("is_idle")


def fit_centroids(shapes: DataFrame, k: int = 6, seed: int = 1) -> list[list[float]]:
    """Fit k-means on all the shapes and return at most ``k`` centroids."""
    if shapes.isEmpty():
        return []
    features = shapes.select(array_to_vector(col("shape")).alias("features"))
    model = KMeans(k=k, seed=seed, tol=1e-3).fit(features)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def centroids_to_df(spark: SparkSession, centroids: list[list[float]]) -> DataFrame:
    """Convert the centroids to ``(cluster, centre)`` rows for storage."""
    return spark.tvf.posexplode(matrix_literal(centroids)).toDF("cluster", "centre")


def assign_clusters(shapes: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Replace each ``shape`` with its nearest centroid's ``cluster`` and the ``distance`` to it."""
    candidates = transform(
        matrix_literal(centroids),
        lambda centroid, index: struct(
            sqrt(squared_distance(centroid, "shape")).alias("distance"),
            index.alias("cluster"),
        ),
    )
    return shapes.withColumn("nearest", array_min(candidates)).selectExpr(
        "* EXCEPT (shape, nearest)", "nearest.cluster", "nearest.distance"
    )
