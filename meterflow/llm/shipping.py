"""Helpers for broadcasting a model or an index to the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledWithCode:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, which executors may lack."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))
