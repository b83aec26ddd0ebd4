"""Broadcast this package's objects to executors that do not have it installed."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that serializes with cloudpickle and unpickles as the wrapped value.

    A plain broadcast would send the value without its code.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_value[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size, sending it once to each executor."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
