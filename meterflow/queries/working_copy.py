"""Temporary copies of the input tables, for queries that modify a store or read landed files."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterflow.schema import SLOT_COLUMNS
from meterflow.session import run_concurrently
from meterflow.sources.inputs import read_table
from meterflow.sources.landing import land_responses
from meterflow.sources.store import Store
from meterflow.workspace import new_temp_path

RAW, GRID = "readings_raw", "readings_30min"


def create_working_store(
    spark: SparkSession, data_dir: str, *tables: str, shards: int = 1
) -> Store:
    """Create a store seeded with copies of the given tables: ``RAW``, ``GRID`` or both.

    ``shards`` only benefits jobs that overwrite scattered meter-days. Jobs that append or
    overwrite whole days would just write more files.
    """
    store = Store(
        spark, f"meterflow_{uuid.uuid4().hex}", new_temp_path(spark, "store"), shards
    )

    def make_copy_action(name: str):
        target = store.raw if name == RAW else store.grid
        return lambda: target.append(read_table(spark, data_dir, name))

    run_concurrently(spark, *map(make_copy_action, tables))
    return store


def create_landing_dir(spark: SparkSession, data_dir: str) -> str:
    """Create a landing directory populated with the archived responses and return its path."""
    landing_dir = new_temp_path(spark, "landing")
    land_responses(read_table(spark, data_dir, "payloads"), landing_dir)
    return landing_dir


def create_store_and_landing(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[Store, str]:
    store, landing_dir = run_concurrently(
        spark,
        lambda: create_working_store(spark, data_dir, *tables),
        lambda: create_landing_dir(spark, data_dir),
    )
    return store, landing_dir


def read_stored_slots(store: Store) -> DataFrame:
    """Read the store's 30-minute table without its audit and partition columns."""
    return store.grid.read().selectExpr(*SLOT_COLUMNS)
