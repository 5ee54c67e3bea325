"""Utilities for broadcasting a model to the executors."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = 256 * 1024**2


class _PickleProxy:
    """Wraps pickled bytes so that unpickling the proxy returns the original object."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)


def broadcast_model[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Serialize a model with cloudpickle, check its size and broadcast it.

    The class is serialized too, so executors do not need the code installed. Python workers reuse
    the object across tasks, including any state it has cached.
    """
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"A model of {len(payload)} bytes is too large to send to every executor"
        )
    return spark.sparkContext.broadcast(_PickleProxy(payload))
