"""Approximate visitor counts in bounded memory, using bitmaps and HyperLogLog sketches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from shoppulse.functions.hashing import BITMAP_BITS, BITMAP_SEED, bit_offset
from shoppulse.functions.time import (
    HOUR,
    time_bucket,
    time_bucket_start,
    tumbling_window,
    utc_day,
)
from shoppulse.operators.ordered import by_arrival, with_prior_aggregates, total
from shoppulse.operators.rollups import expand_grouping_sets
from shoppulse.plans.lineage import materialize
from shoppulse.shoppers.events import views
from shoppulse.traffic.counts import windowed_views

# 2**14 registers take at most 16 KiB and give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def bitmap_chunks(
    behaviors: DataFrame,
    size: timedelta = HOUR,
    bits: int = BITMAP_BITS,
    seed: int = BITMAP_SEED,
) -> DataFrame:
    """Hash each visitor to a bit and return a ``bitmap`` per window and non-empty 4 KiB ``chunk``.

    Chunking distributes a single window's bitmap across the cluster.
    """
    # Spark's bitmap functions number bits from 1.
    bit = col("bit_offset") + 1
    return (
        windowed_views(behaviors, size, "user_id")
        .select("window_end", bit_offset("user_id", bits, seed).alias("bit_offset"))
        .distinct()
        .withColumn("chunk", bitmap_bucket_number(bit))
        # Shuffling bit offsets is much cheaper than shuffling a sparse chunk from every task.
        .repartition("window_end", "chunk")
        .groupBy("window_end", "chunk")
        .agg(bitmap_construct_agg(bitmap_bit_position(bit)).alias("bitmap"))
    )


def merge_bitmap_chunks(chunks: DataFrame) -> DataFrame:
    """Merge the :func:`bitmap_chunks` of several batches with a bitwise OR."""
    return chunks.groupBy("window_end", "chunk").agg(
        bitmap_or_agg("bitmap").alias("bitmap")
    )


def bitmap_totals(chunks: DataFrame) -> DataFrame:
    """Count visitors per window from :func:`bitmap_chunks`. Users whose hashes collide count once."""
    return chunks.groupBy("window_end").agg(F.sum(bitmap_count("bitmap")).alias("uv"))


def estimate_bitmap_undercount(
    behaviors: DataFrame,
    exponents: Sequence[int] = (13, 17, 21, 25, 29),
    size: timedelta = HOUR,
    seed: int = BITMAP_SEED,
) -> DataFrame:
    """Measure the visitor undercount for bitmaps of ``2**exponent`` bits, to help choose a size.

    Visitors are summed over tumbling windows; ``worst_lost_share`` is the maximum for any window.
    """
    bitmap_sizes = [2**exponent for exponent in exponents]
    undercount = col("visitors") - col("counted")
    return (
        windowed_views(behaviors, size, "user_id")
        .select("window_end", "user_id")
        .distinct()
        .withColumn("widest_offset", bit_offset("user_id", max(bitmap_sizes), seed))
        .withColumn("bits", explode(lit(bitmap_sizes).cast("array<bigint>")))
        .groupBy("bits", "window_end")
        .agg(
            count("*").alias("visitors"),
            count_distinct(col("widest_offset") % col("bits")).alias("counted"),
        )
        .groupBy("bits")
        .agg(
            F.sum("visitors").alias("visitors"),
            F.sum(undercount).alias("lost_visitors"),
            F.max(undercount / col("visitors")).alias("worst_lost_share"),
        )
    )


def running_visitor_counts(
    behaviors: DataFrame,
    size: timedelta = HOUR,
    bits: int = BITMAP_BITS,
    seed: int = BITMAP_SEED,
) -> DataFrame:
    """Return the window's running bitmap visitor count as of each view's arrival, inclusive."""
    view_events = windowed_views(behaviors, size, "user_id").select(
        "seq", "window_end", "user_id"
    )
    offset = bit_offset("user_id", bits, seed).alias("bit_offset")
    first_seq_per_bit = materialize(
        view_events.groupBy("window_end", offset)
        .agg(F.min("seq").alias("seq"))
        .drop("bit_offset")
    )
    # Each bit gets a marker row with a null user_id, sorted just before the view that first sets it.
    is_view = col("user_id").isNotNull()
    running_counts = with_prior_aggregates(
        view_events.unionByName(first_seq_per_bit, allowMissingColumns=True),
        ["window_end"],
        [*by_arrival(), is_view.cast("int")],
        running_uv=total((~is_view).cast("int")),
    )
    return running_counts.filter(is_view).select(
        "seq", "window_end", offset, "running_uv"
    )


def estimated_visitors(behaviors: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Count views and estimate visitors per tumbling window of a batch or streaming DataFrame."""
    return (
        views(behaviors, "user_id", "ts")
        .groupBy(tumbling_window(size))
        .agg(
            count("*").alias("pv"),
            hll_sketch_estimate(_visitor_hll_sketch()).alias("uv_estimate"),
        )
        .select(col("window.end").alias("window_end"), "pv", "uv_estimate")
    )


def build_category_sketches(behaviors: DataFrame) -> DataFrame:
    """Compute the view count and a mergeable HyperLogLog visitor sketch per category and hour."""
    return (
        views(behaviors, "user_id", "category_id", "ts")
        .groupBy(
            "category_id",
            time_bucket_start(time_bucket("ts", HOUR), HOUR).alias("hour_start"),
        )
        .agg(count("*").alias("pv"), _visitor_hll_sketch().alias("visitors"))
    )


def category_reach(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up sketches into views and estimated visitors by category and day, with all subtotals."""
    grouping_sets = {
        "category_day": ["category_id", "view_day"],
        "category": ["category_id"],
        "day": ["view_day"],
        "total": [],
    }
    return (
        expand_grouping_sets(
            hourly_sketches.withColumn("view_day", utc_day("hour_start")), grouping_sets
        )
        .groupBy("grain", "category_id", "view_day")
        .agg(
            F.sum("pv").alias("pv"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("uv_estimate"),
        )
    )


def _visitor_hll_sketch() -> Column:
    return hll_sketch_agg("user_id", _SKETCH_PRECISION)
