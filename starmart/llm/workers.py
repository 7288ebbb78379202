"""Python worker utilities: memory-based batch sizing and broadcasting objects for reuse across tasks."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Session config key for the memory budget of each Python worker.
MEMORY_SETTING = "spark.starmart.llm.workerMegabytes"
BASE_WORKER_MEGABYTES = 400

# Cap the memory budget so that batches stay well below Arrow's 2 GB array limit.
_MAX_WORKER_MEGABYTES = 25_600


def scale_to_worker_memory(spark: SparkSession, base_size: int) -> int:
    """Scale a batch size tuned for ``BASE_WORKER_MEGABYTES`` to the session's ``MEMORY_SETTING``."""
    megabytes = spark.conf.get(MEMORY_SETTING, str(BASE_WORKER_MEGABYTES))
    if not megabytes.isdecimal() or not int(megabytes):
        raise ValueError(
            f"{MEMORY_SETTING} is a whole number above 0, not {megabytes!r}"
        )
    return max(
        base_size * min(int(megabytes), _MAX_WORKER_MEGABYTES) // BASE_WORKER_MEGABYTES,
        1,
    )


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(cloudpickle.dumps(value)))


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
