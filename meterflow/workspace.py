"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new directory and read them back. The directory is not cleaned up."""
    return _written(rows.sparkSession, rows, new_temp_path(rows.sparkSession, "rows"))


def distinct_values(rows: DataFrame, partition: Column | str) -> list:
    """Collect the sorted distinct days (or shards), whose number does not depend on row count."""
    return sorted(rows.agg(collect_set(partition)).first()[0])


def distinct_values_metric(partition: Column | str) -> Column:
    """Return ``distinct_values`` as a metric, using strings as observations shift ancient dates."""
    return collect_set(partition).cast("array<string>")


class Batch(NamedTuple):
    """A DataFrame and its distinct days, which identify the partitions it can affect."""

    rows: DataFrame
    days: list[date]


class ScratchSpace:
    """Temporary storage for one job's intermediate results; see ``scratch``."""

    def __init__(self, spark: SparkSession, scratch_dir: str):
        self._spark = spark
        self._folder = scratch_dir

    def new_path(self) -> str:
        """Return a unique path that is deleted along with the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the scratch directory and return the stored result."""
        return _written(self._spark, rows, self.new_path())

    def keep_batch(self, rows: DataFrame, day: Column | str) -> Batch:
        """Materialize ``rows`` and collect the distinct values of ``day`` in the same pass."""
        observation = Observation()
        materialized = self.keep(
            rows.observe(observation, distinct_values_metric(day).alias("days"))
        )
        return Batch(
            materialized, sorted(map(date.fromisoformat, observation.get["days"]))
        )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide a scratch directory for a job's intermediate results and delete it on exit."""
    scratch_dir = new_temp_path(spark, "scratch")
    try:
        yield ScratchSpace(spark, scratch_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
