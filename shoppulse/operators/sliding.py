"""Sliding-window counts whose cost is independent of the window overlap.

With a one-hour window and a five-second slide, each event belongs to 720 windows, and Spark's
``window`` makes that many copies. Here an event is a *span* of consecutive windows, so it produces
only two deltas: one where it enters and one where it leaves. Deltas are pre-aggregated per slide
(a pane, after Li et al., "No Pane, No Gain", 2005) before the shuffle. Their running sum yields
*count intervals*, ranges of windows with a constant count, and only the intervals needed for the
result are exploded into individual windows.

Windows are indexed by their end: window ``k`` ends ``k`` slides after the epoch. Spans and count
intervals share the columns ``first``, ``last`` (inclusive window indices) and ``weight``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from shoppulse.functions.time import (
    ZERO,
    floor_div,
    shift_timestamp,
    time_bucket,
    time_bucket_start,
)
from shoppulse.operators.ranking import top_n
from shoppulse.plans.lineage import cached, materialize

# Running sums restart after this many window lengths, which bounds the size of a window partition.
_WINDOW_LENGTHS_PER_TIME_BUCKET = 12
# Number of top-N pruning thresholds computed per window length.
_THRESHOLDS_PER_WINDOW_LENGTH = 6


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of length ``size`` with an exclusive end at every epoch multiple of ``slide``."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not ZERO < self.slide <= self.size:
            raise ValueError("slide must be positive and no longer than size")

    def __str__(self) -> str:
        return f"{self.size} every {self.slide}"

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain the same timestamp."""
        return -(-self.size // self.slide)

    def first_after(self, ts: Column | str) -> Column:
        """Return the index of the first window ending after ``ts``, the first to contain it."""
        return time_bucket(ts, self.slide) + 1

    def last_holding(self, ts: Column | str) -> Column:
        """Return the index of the last window that contains ``ts``."""
        return time_bucket(shift_timestamp(ts, self.size), self.slide)

    def end(self, window_index: Column) -> Column:
        """Return the exclusive end timestamp of the window at ``window_index``."""
        return time_bucket_start(window_index, self.slide)

    def span(self, ts: Column | str = "ts") -> list[Column]:
        """Return the indices of the ``first`` and ``last`` windows that contain ``ts``."""
        return [
            self.first_after(ts).alias("first"),
            self.last_holding(ts).alias("last"),
        ]


def build_event_spans(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Map each event to the span of windows that contain it."""
    return events.select(*keys, *windows.span(), lit(1).cast("bigint").alias("weight"))


def build_on_time_spans(
    events: DataFrame,
    key: str,
    windows: SlidingWindows,
    allowed_lateness: timedelta = ZERO,
) -> DataFrame:
    """Build event spans, keeping only windows that end after ``clock - allowed_lateness``."""
    first_open = windows.first_after(shift_timestamp("clock", -allowed_lateness))
    return (
        build_event_spans(events, [key, "clock"], windows)
        .withColumn("first", greatest("first", first_open))
        .filter(col("first") <= col("last"))
        .drop("clock")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Sum the weights of identical spans, leaving one row per key and pane."""
    return spans.groupBy(spans.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )


def deduplicate_spans(
    spans: DataFrame, distinct_col: str, windows: SlidingWindows
) -> DataFrame:
    """Deduplicate event spans so that each value of ``distinct_col`` counts once per window.

    Spans of one value that start within one window length overlap or are adjacent, so they are
    merged. Any overlap with the previous merged span is then trimmed.
    """
    bucket = floor_div(col("first"), windows.size // windows.slide).alias("stretch")
    merged = spans.groupBy(distinct_col, bucket).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    previous_last = lag("last").over(
        Window.partitionBy(distinct_col).orderBy("stretch")
    )
    return (
        merged.withColumn("first", greatest("first", previous_last + 1))
        .filter(col("first") <= col("last"))
        .groupBy("first", "last")
        .agg(count("*").alias("weight"))
    )


def count_per_window(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows, count_col: str
) -> DataFrame:
    """Return ``window_end``, the keys and ``count_col`` for each key and non-empty window."""
    return _explode_windows(
        _build_count_intervals(spans, keys, windows), keys, windows, count_col
    )


def find_count_changes(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows, count_col: str
) -> DataFrame:
    """Return one row per key and window whose count differs from the previous window's."""
    changes = _compute_running_counts(spans, keys, windows).filter(col("change") != 0)
    return changes.select(
        *keys,
        windows.end(col("first")).alias("window_end"),
        col("weight").alias(count_col),
    )


def top_n_per_window(
    spans: DataFrame, key: str, windows: SlidingWindows, n: int, count_col: str
) -> DataFrame:
    """Return the top ``n`` keys by count in each window, breaking ties by ascending key.

    If ``n`` keys stay at or above a threshold throughout a block of windows, no lower count can
    rank in that block. Coarse thresholds prune the long tail before any running sum, and tighter
    ones prune the remaining candidates before count intervals are exploded into individual
    windows. The result is exact. Keys must not be null.
    """
    spans = _prune_long_tail(spans, key, windows, n)
    block_size = max(1, windows.overlap // _THRESHOLDS_PER_WINDOW_LENGTH)
    intervals = materialize(
        _split_into_blocks(_build_count_intervals(spans, [key], windows), block_size)
    )
    sort_key = struct((-col("weight")).alias("deficit"), key)
    min_counts = (
        intervals.groupBy(key, "block")
        .agg(
            F.min("weight").alias("weight"),
            F.sum(col("last") - col("first") + 1).alias("windows"),
        )
        .filter(col("windows") == block_size)
    )
    # Materialize so Spark knows the size: it can broadcast a small table of thresholds, or split
    # a skewed block when joining a large one.
    thresholds = materialize(
        top_n(min_counts, ["block"], [desc("weight"), key], n)
        .filter(col("rank") == n)
        .select("block", sort_key.alias("bar"))
    )
    candidates = intervals.join(thresholds, "block", "left").filter(
        col("bar").isNull() | (sort_key <= col("bar"))
    )
    counts = _explode_windows(candidates, [key], windows, count_col)
    return top_n(counts, ["window_end"], [desc(count_col), key], n).select(
        "window_end", "rank", key, count_col
    )


def _prune_long_tail(
    spans: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Drop spans that cannot affect any window's top ``n``, using totals per half-window bucket.

    Spans that end in one bucket and cover all windows of the previous bucket give a lower bound on
    its top-N threshold. A window draws on only a few buckets, so a top-N key must reach a fixed
    fraction of the threshold in at least one of them.
    """
    bucket_size = max(1, windows.size // windows.slide // 2)
    max_offset = -(-(windows.overlap - 1) // bucket_size)
    bucket = col("half")
    spans = spans.withColumn("half", floor_div(col("last"), bucket_size))
    guaranteed_weight = when(
        col("first") <= (bucket - 1) * bucket_size, col("weight")
    ).otherwise(0)
    aggs = F.sum("weight").alias("weight"), F.sum(guaranteed_weight).alias("sure")
    with cached(spans.groupBy(key, "half").agg(*aggs)) as totals:
        min_thresholds = materialize(
            top_n(totals, ["half"], [desc("sure")], n)
            .filter(col("rank") == n)
            .select(
                explode(sequence(bucket - 1, bucket - 1 + max_offset)).alias("half"),
                "sure",
            )
            .groupBy("half")
            .agg(when(count("*") > max_offset, F.min("sure")).alias("bar"))
        )
        candidate_buckets = materialize(
            totals.join(min_thresholds, "half", "left")
            .filter(col("weight") * (max_offset + 1) >= coalesce("bar", lit(0)))
            .select(
                key,
                explode(sequence(bucket - max_offset, bucket + max_offset)).alias(
                    "half"
                ),
            )
            .distinct()
        )
    # Spark filters before merging if ``candidate_buckets`` is small enough to broadcast. Otherwise,
    # merging first prevents a hot key from skewing one partition of the join.
    return (
        merge_spans(spans)
        .join(candidate_buckets, [key, "half"], "left_semi")
        .drop("half")
    )


def _compute_running_counts(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Compute each key's running count (``weight``) and delta (``change``) at every span boundary.

    The running sum is partitioned by time bucket (``era``). A span that crosses into the next
    bucket is carried over, so buckets are independent and a key has at most one row per window
    in each.
    """
    bucket_size = _WINDOW_LENGTHS_PER_TIME_BUCKET * windows.overlap
    start = col("first")
    end = col("last") + 1
    weight = col("weight")
    last_bucket_start = end - pmod(end, lit(bucket_size))

    def build_delta(window_index: Column, change: Column, carryover: Column) -> Column:
        return struct(
            window_index.alias("first"),
            change.alias("change"),
            carryover.alias("carried"),
        )

    zero = lit(0).cast("bigint")
    boundary_deltas = [
        build_delta(start, weight, zero),
        build_delta(end, -weight, zero),
    ]
    deltas = when(
        last_bucket_start > start,
        array(*boundary_deltas, build_delta(last_bucket_start, zero, weight)),
    ).otherwise(array(*boundary_deltas))
    window_spec = Window.partitionBy(*keys, "era").orderBy("first")
    bucket_end = (col("era") + 1) * bucket_size
    return (
        spans.select(*keys, inline(deltas))
        .groupBy(*keys, "first")
        .agg(F.sum("change").alias("change"), F.sum("carried").alias("carried"))
        .withColumn("era", floor_div(col("first"), bucket_size))
        .withColumns(
            {
                "weight": F.sum(col("change") + col("carried")).over(
                    window_spec.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "last": coalesce(lead("first").over(window_spec), bucket_end) - 1,
            }
        )
    )


def _build_count_intervals(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    return _compute_running_counts(spans, keys, windows).filter(col("weight") > 0)


def _split_into_blocks(intervals: DataFrame, block_size: int) -> DataFrame:
    """Split count intervals at every multiple of ``block_size`` and add a ``block`` index."""
    blocks = sequence(
        floor_div(col("first"), block_size), floor_div(col("last"), block_size)
    )
    start = col("block") * block_size
    return intervals.withColumn("block", explode(blocks)).withColumns(
        {
            "first": greatest("first", start),
            "last": least("last", start + block_size - 1),
        }
    )


def _explode_windows(
    intervals: DataFrame, keys: Sequence[str], windows: SlidingWindows, count_col: str
) -> DataFrame:
    return intervals.withColumn("window", explode(sequence("first", "last"))).select(
        windows.end(col("window")).alias("window_end"),
        *keys,
        col("weight").alias(count_col),
    )
