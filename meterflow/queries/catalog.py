"""Lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterflow.queries import (
    demand,
    energy,
    loads,
    models,
    quality,
    rebuilds,
    series,
    source,
    steps,
    storage,
    streams,
    supply,
)

_QUERY_MODULES = (
    *(loads, rebuilds, storage, streams),
    *(source, series, quality, energy, demand, supply, models, steps),
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
