"""Event-time ranges, used to read and recompute only the data affected by an incoming batch."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from shoppulse.functions.time import (
    DAY,
    MINUTE,
    ZERO,
    timestamp_literal,
    to_micros,
    time_bucket,
)

# Each range becomes a filter predicate. Above this limit, the closest ranges are merged.
_MAX_RANGES = 32
# Time bucket size and maximum bucket count. Above that count, rows are bucketed by day instead.
_CELL, _MAX_CELLS = 10 * MINUTE, 2000

# Sentinel for an unbounded range end: larger than any real timestamp, yet safe from overflow.
MAX_TIME = 2**61


@dataclass(frozen=True)
class Periods:
    """Sorted, disjoint ranges of epoch microseconds with inclusive bounds."""

    ranges: tuple[tuple[int, int], ...] = ()

    @classmethod
    def of(cls, ranges: Iterable[tuple[int, int]]) -> "Periods":
        """Build periods that cover all ``ranges``, which may overlap or be empty."""
        merged = _merge(
            sorted((low, high) for low, high in ranges if low <= high), gap=0
        )
        if len(merged) > _MAX_RANGES:
            gaps = sorted(
                later[0] - earlier[1] for earlier, later in zip(merged, merged[1:])
            )
            merged = _merge(merged, gap=gaps[-_MAX_RANGES])
        return cls(tuple(merged))

    @classmethod
    def covering(cls, df: DataFrame, time_col: str = "ts") -> "Periods":
        """Build periods that tightly cover ``df``, so a late row adds only its own timestamp."""
        ts_micros = unix_micros(time_col)
        valid_df = df.dropna(subset=[time_col])

        def compute_bounds(bucket_size: timedelta) -> DataFrame:
            return valid_df.groupBy(time_bucket(time_col, bucket_size)).agg(
                F.min(ts_micros).alias("start"), F.max(ts_micros)
            )

        buckets = compute_bounds(_CELL).orderBy("start").take(_MAX_CELLS + 1)
        if len(buckets) > _MAX_CELLS:
            buckets = compute_bounds(DAY).collect()
        return cls.of((start, end) for _, start, end in buckets).bridged(_CELL)

    def __or__(self, other: "Periods") -> "Periods":
        return Periods.of(self.ranges + other.ranges)

    def __bool__(self) -> bool:
        return bool(self.ranges)

    @property
    def start(self) -> int:
        return self.ranges[0][0]

    @property
    def end(self) -> int:
        return self.ranges[-1][1]

    def widened(self, before: timedelta = ZERO, after: timedelta = ZERO) -> "Periods":
        """Return these periods extended by ``before`` at each start and ``after`` at each end."""
        return Periods.of(
            (low - to_micros(before), high + to_micros(after))
            for low, high in self.ranges
        )

    def bridged(self, gap: timedelta) -> "Periods":
        """Return these periods, merging ranges that are at most ``gap`` apart."""
        return Periods(tuple(_merge(list(self.ranges), to_micros(gap))))

    def onwards(self) -> "Periods":
        """Return an unbounded period from the earliest start, or no periods if these are empty."""
        return Periods.of([(self.start, MAX_TIME)] if self else [])

    def hold(self, time_col: str) -> Column:
        """Build a range predicate on ``time_col`` that Spark can push down to a Parquet scan."""

        def in_range(low: int, high: int) -> Column:
            lower_filter = (
                col(time_col) >= timestamp_literal(low)
                if low > -MAX_TIME // 2
                else col(time_col).isNotNull()
            )
            return (
                lower_filter & (col(time_col) <= timestamp_literal(high))
                if high < MAX_TIME // 2
                else lower_filter
            )

        return reduce(or_, (in_range(*bounds) for bounds in self.ranges), lit(False))

    def touch(self, day: str) -> bool:
        """Return whether any period overlaps the given UTC day, formatted like ``2024-03-10``."""
        start = int(np.datetime64(day, "us").astype("int64"))
        return any(
            low < start + to_micros(DAY) and high >= start for low, high in self.ranges
        )


def _merge(ranges: list[tuple[int, int]], gap: int) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for low, high in ranges:
        if merged and low - merged[-1][1] <= gap:
            merged[-1] = (merged[-1][0], max(merged[-1][1], high))
        else:
            merged.append((low, high))
    return merged
