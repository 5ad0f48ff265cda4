"""Broadcast models to executors that do not have this package installed."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_ModelPickleWrapper(model))


class _ModelPickleWrapper:
    """Unpickles as the wrapped model. A plain broadcast would pickle its class by reference."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
