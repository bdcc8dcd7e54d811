"""URL rankings by traffic and PageRank. URLs are matched exactly, including the query string."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    format_string,
    inline,
    lit,
    spark_partition_id,
)

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import MINUTE, SECOND, utc_day
from shoppulse.operators.graphs import page_rank
from shoppulse.operators.ranking import format_leaderboard
from shoppulse.operators.sequences import find_transitions
from shoppulse.operators.sliding import (
    SlidingWindows,
    build_event_spans,
    top_n_per_window,
)
from shoppulse.plans.lineage import materialize
from shoppulse.shoppers.events import SESSION_GAP

URL_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=5 * SECOND)

# Chinese leaderboard labels: "time" in the header, then the URL and "visits" for each rank.
_HEADER_PREFIX = "时间："
_ENTRY_FORMAT = "NO%d: URL=%s 访问量=%d"
_SEPARATOR_LINE = "=" * 38

# Number of groups used to pre-merge each day's map-side sketches before the single-task merge.
_SKETCH_MERGE_GROUPS = 256


def requests(access_log: DataFrame) -> DataFrame:
    """Return requests with a non-null URL and timestamp."""
    return access_log.filter(all_not_null("url", "ts"))


def rank_top_urls(spans: DataFrame, windows: SlidingWindows, top: int) -> DataFrame:
    """Rank the ``top`` URLs in each window from per-URL request spans."""
    return top_n_per_window(spans, "url", windows, top, "view_count")


def hot_urls(
    access_log: DataFrame, windows: SlidingWindows = URL_WINDOWS, top: int = 5
) -> DataFrame:
    """Return the ``top`` most requested URLs per sliding window, including all late requests."""
    return rank_top_urls(
        build_event_spans(requests(access_log), ["url"], windows), windows, top
    )


def format_url_leaderboard(ranking: DataFrame) -> DataFrame:
    """Format the result of :func:`hot_urls` as one text block per window."""
    entry = format_string(_ENTRY_FORMAT, "rank", "url", "view_count")
    return format_leaderboard(ranking, _HEADER_PREFIX, entry, _SEPARATOR_LINE)


def heavy_hitters(
    access_log: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find URLs with at least ``share`` of a day's requests, using a fixed-size sketch.

    Count estimates are accurate to within ``error`` times the day's total. There are no false
    negatives, and URLs with a share below ``share - 2 * error`` are never returned.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    top_k = ceil(1 / (share - 2 * error))
    # The error of a frequent-items sketch with k counters is less than 4 / k of the row count.
    num_counters = max(ceil(4 / error), top_k)
    sketch = call_function("approx_top_k_accumulate", "url", lit(num_counters))
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(num_counters))
    frequent_items = call_function("approx_top_k_estimate", merged_sketch, lit(top_k))
    return (
        requests(access_log)
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy(utc_day("ts").alias("request_day"), "merger")
        .agg(sketch.alias("sketch"), count("*").alias("requests"))
        .groupBy("request_day")
        .agg(frequent_items.alias("frequent"), F.sum("requests").alias("day_requests"))
        .select(
            "request_day",
            inline("frequent").alias("url", "count_estimate"),
            "day_requests",
        )
        .filter(col("count_estimate") >= (share - error) * col("day_requests"))
    )


def compute_url_pagerank(
    access_log: DataFrame,
    max_gap: timedelta = SESSION_GAP,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank over the URL-to-URL transitions made by each IP address.

    A URL that is only polled, like a health check, gets many requests but a low ``score``.
    """
    valid_requests = requests(access_log).filter(all_not_null("ip"))
    edges = materialize(
        find_transitions(valid_requests, "ip", "url", max_gap)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    nodes = valid_requests.select(col("url").alias("node")).distinct()
    inbound_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        page_rank(nodes, edges, iterations, damping)
        .join(inbound_counts, "node", "left")
        .fillna(0, "moves_in")
        .withColumnRenamed("node", "url")
    )
