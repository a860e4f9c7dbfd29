"""Helpers for creating a Spark session and running independent jobs concurrently.

The library works in any session. The settings here only affect performance.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default cache holds, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_CONF = {
    # Split join partitions skewed by a hot meter, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_LOCAL_MODE_CONF = {
    # Use all cores even for small inputs. Listing a local disk is faster without a Spark job.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("meterflow").config(
        map=_STARTUP_CONF | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    is_local = spark.sparkContext.master.startswith("local")
    for key, value in (
        _DEFAULT_CONF | _LOCAL_MODE_CONF if is_local else _DEFAULT_CONF
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
