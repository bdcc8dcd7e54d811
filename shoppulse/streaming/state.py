"""Stateful streaming operators backed by Spark's state store."""

from datetime import timedelta

from pyspark.sql import DataFrame

from shoppulse.functions.time import to_interval_string


def with_optional_watermark(
    events: DataFrame, max_lateness: timedelta | None
) -> DataFrame:
    """Add a watermark of ``max_lateness`` on ``ts`` so Spark can evict state and drop late rows.

    With ``None``, late rows are never dropped and state is retained indefinitely.
    """
    if max_lateness is None:
        return events
    return events.withWatermark("ts", to_interval_string(max_lateness))
