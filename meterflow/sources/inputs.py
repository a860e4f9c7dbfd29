"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.schema import TABLE_SCHEMAS


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``path`` with the declared schema of the input ``table``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet", name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings, the input to most reports."""
    return read_table(spark, data_dir, "readings_raw")
