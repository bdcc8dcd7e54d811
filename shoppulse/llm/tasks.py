"""Helpers for broadcasting values and distributing buckets of rows to Spark tasks."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Above this many partitions, scheduling and tracking overhead outweighs the benefit.
_MAX_PARTITIONS = 100_000


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its code, as executors may not have this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def map_buckets(
    df: DataFrame, n_buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket, identified by the integer ``lot`` column in [0, n_buckets).

    Buckets are assigned to partitions round-robin. Hash partitioning so few keys would leave some
    partitions empty and give others several buckets.
    """
    partitioned = df.repartitionById(min(n_buckets, _MAX_PARTITIONS), "lot")
    return partitioned.groupBy("lot").applyInArrow(func, schema)


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as that value.

    Unlike tasks, broadcasts use standard pickle, which references classes by name.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
