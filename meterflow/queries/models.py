"""Queries that train a model on the readings and apply it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterflow.models import faults, forecast, peers, power, sectors, shapes
from meterflow.operators.sequence import with_day
from meterflow.queries.dates import TRAINING_END
from meterflow.schema import METER_DAY
from meterflow.sources.inputs import read_readings, read_table, read_tables
from meterflow.workspace import materialize, new_temp_path


def similar_load_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar meters for each meter, by daily load shape."""
    return peers.find_similar_meters(read_readings(spark, data_dir))


def load_forecast(
    spark: SparkSession, data_dir: str, start: datetime = TRAINING_END
) -> DataFrame:
    """Return each meter's forecast and actual demand for the week beginning at ``start``."""
    return forecast.backtest(read_readings(spark, data_dir), start)


def impute_power(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Impute total power for readings where it is missing, and for the holdout set."""
    return power.impute_power(read_readings(spark, data_dir), train_before)


def classify_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each meter's sector, holding out meter IDs ending in 0 or 5 as the test set."""
    readings, meters = read_tables(spark, data_dir, "readings_raw", "meters")
    return sectors.classify_sectors(
        readings, meters, expr("right(meter_id, 1) IN ('0', '5')")
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, centres_dir: str | None = None
) -> DataFrame:
    """Cluster meter-days by load shape and write centroids to the new directory ``centres_dir``."""
    daily_shapes = materialize(
        shapes.active_shapes(with_day(read_readings(spark, data_dir)), METER_DAY)
    )
    centroids = shapes.fit_centroids(daily_shapes)
    shapes.centroids_to_df(spark, centroids).write.parquet(
        centres_dir or new_temp_path(spark, "centres")
    )
    return shapes.assign_clusters(daily_shapes, centroids)


def meter_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank meter-days by fault score for field inspection."""
    return faults.fault_scores(*read_tables(spark, data_dir, "readings_raw", "meters"))


def fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the confirmed fault days ranked in the top 5% of scores, per fault type."""
    confirmed_faults = read_table(spark, data_dir, "confirmed_faults")
    return faults.detection_by_kind(
        meter_fault_scores(spark, data_dir), confirmed_faults
    )
