"""Spark session builder and default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if this adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default codegen cache is too small to reuse generated classes across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression adds about a second per micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_JOB_DEFAULTS = {
    # Store streaming state on disk so that it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Compressing a cached micro-batch would take as long as parsing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Otherwise even a small cached result is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Spark's default timestamp encoding has no statistics, so time filters could not skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def session_builder(app_name: str = "shoppulse") -> SparkSession.Builder:
    """Return a preconfigured builder to which master, memory and partition settings can be added.

    Job results do not depend on using this builder.
    """
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS)


def use_job_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the incremental job defaults for settings the session has not set."""
    defaults = dict(_JOB_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Each partition has its own state store, so the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return default_settings(spark, defaults)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` for config keys the session has not set, and unset them on exit."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
