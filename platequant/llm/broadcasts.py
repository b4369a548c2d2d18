"""Broadcast models and indexes to executors that do not have this package installed."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class PickleByValue:
    """Unpickles as the wrapped value, with its class definitions. A plain broadcast pickles classes by reference."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size once per executor. Workers cache it, so mutations persist across tasks."""
    return spark.sparkContext.broadcast(PickleByValue(value))
