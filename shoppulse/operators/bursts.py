"""Fixed-duration bursts, each starting at the first event after the previous burst ends.

Each burst's start depends on the previous burst's start, which a window function cannot express.
Instead, each key's events are split into time buckets. Each bucket maps every possible start of its
first burst to the resulting start of its last burst. These summaries, one row per bucket, are
composed in order, and each bucket's bursts are resolved from the start propagated into it.
"""

import sys
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)

from shoppulse.functions.time import SECOND, to_micros, time_bucket
from shoppulse.plans.lineage import materialize

# Pickle this module by value so the UDFs run on executors without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BURSTS_PER_BUCKET = 512


def with_burst_start(
    events: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """Add ``burst_start``. An event outside any burst starts a new one lasting ``duration``.

    The input must have one row per key and ``ts``. This bounds each bucket's size by the number of
    possible timestamps in it, and even a single key's buckets are distributed across all tasks.
    """
    duration_micros = to_micros(duration)
    bucket_width = max(duration, SECOND) * _BURSTS_PER_BUCKET

    @arrow_udf("array<struct<entry: bigint, exit: bigint>>")
    def transitions_udf(times: pa.Array) -> pa.Array:
        return _BurstIndex(times, duration_micros).passages()

    @arrow_udf("array<bigint>")
    def burst_starts_udf(times: pa.Array, initial_starts: pa.Array) -> pa.Array:
        return _BurstIndex(times, duration_micros).burst_starts(initial_starts)

    event = struct(unix_micros("ts").alias("at"), struct("*").alias("row"))
    buckets = materialize(
        events.groupBy(
            struct(*keys).alias("key"), time_bucket("ts", bucket_width).alias("piece")
        ).agg(sort_array(collect_list(event)).alias("instants"))
    )
    times = col("instants.at")
    summaries = buckets.select(
        "key",
        "piece",
        array_max(times).alias("last"),
        transitions_udf(times).alias("passages"),
    )
    return (
        buckets.join(
            materialize(_propagate_burst_starts(summaries, duration_micros)),
            ["key", "piece"],
            "left",
        )
        .withColumn("starts", burst_starts_udf(times, coalesce("carried", times[0])))
        .select(inline(arrays_zip("instants", "starts")))
        .select("instants.row.*", timestamp_micros("starts").alias("burst_start"))
    )


def _propagate_burst_starts(summaries: DataFrame, duration_micros: int) -> DataFrame:
    """Return the preceding burst start for each bucket within one burst of the previous bucket."""
    key_window = Window.partitionBy("key").orderBy("piece")
    is_after_gap = (
        col("passages")[0]["entry"] > lag("last").over(key_window) + duration_micros
    )

    def append_last_start(acc: Column, bucket: Column) -> Column:
        prev_start = try_element_at(acc, lit(-1))
        prev_end = prev_start + duration_micros
        candidates = F.filter(
            bucket["passages"], lambda x: prev_end.isNull() | (x["entry"] > prev_end)
        )
        return array_append(acc, coalesce(get(candidates, 0)["exit"], prev_start))

    last_starts = aggregate("chain", array().cast("array<bigint>"), append_last_start)
    return (
        summaries.withColumn("after_pause", is_after_gap)
        .withColumn("number", count_if("after_pause").over(key_window))
        .groupBy("key", "number")
        .agg(sort_array(collect_list(struct("piece", "passages"))).alias("chain"))
        .filter(size("chain") > 1)
        .withColumn("carried", array_prepend(last_starts, lit(None)))
        .select("key", inline(arrays_zip("chain", "carried")))
        .select("key", "chain.piece", "carried")
        .dropna(subset=["piece", "carried"])
    )


class _BurstIndex:
    """Sorted timestamps of many buckets, linking each potential burst start to its successor."""

    def __init__(self, times: pa.ListArray, duration_micros: int):
        sizes = times.value_lengths().to_numpy()
        self.at = times.flatten().to_numpy()
        self.limit = duration_micros
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        self.piece = np.repeat(np.arange(len(sizes)), sizes)
        # Map all buckets onto one monotonic axis, spaced so no burst overlaps the next bucket.
        deltas = np.diff(self.at, prepend=0)
        deltas[self.bounds[:-1]] = duration_micros + 1
        self.axis = np.cumsum(deltas)
        next_idx = np.searchsorted(self.axis, self.axis + duration_micros, "right")
        self.next = np.where(
            next_idx < self.bounds[self.piece + 1], next_idx, np.arange(len(next_idx))
        )

    def passages(self) -> pa.ListArray:
        """Map each possible start of a bucket's first burst to the start of its last burst."""
        last_idx = self.next
        while not np.array_equal(next_idx := last_idx[last_idx], last_idx):
            last_idx = next_idx
        max_entry_idx = self._first_after(self.at[self.bounds[:-1]])
        is_candidate = np.arange(len(last_idx)) <= max_entry_idx[self.piece]
        transitions = pa.record_batch(
            {"entry": self.at[is_candidate], "exit": self.at[last_idx[is_candidate]]}
        )
        offsets = np.concatenate([[0], np.cumsum(is_candidate)])[self.bounds]
        return pa.ListArray.from_arrays(offsets, transitions.to_struct_array())

    def burst_starts(self, initial_starts: pa.Array) -> pa.ListArray:
        """Return each event's burst start, given a start at or before each bucket's first event."""
        initial_starts = initial_starts.to_numpy()
        is_start = np.zeros(len(self.at), bool)
        entry_idx = self._first_after(initial_starts)
        is_start[entry_idx[entry_idx < self.bounds[1:]]] = True
        jump = self.next
        while not is_start[reached := jump[is_start]].all():
            is_start[reached], jump = True, jump[jump]
        start_idx = np.maximum.accumulate(
            np.where(is_start, np.arange(len(is_start)), -1)
        )
        starts = np.where(
            start_idx >= self.bounds[self.piece],
            self.at[start_idx],
            initial_starts[self.piece],
        )
        return pa.ListArray.from_arrays(self.bounds, starts)

    def _first_after(self, starts: np.ndarray) -> np.ndarray:
        """Return the index of the first event after the given burst in each bucket.

        Each value in ``starts`` must be at or before its bucket's first event.
        """
        first_idx = self.bounds[:-1]
        remaining_micros = np.maximum(starts + self.limit - self.at[first_idx], -1)
        return np.searchsorted(
            self.axis, self.axis[first_idx] + remaining_micros, "right"
        )
