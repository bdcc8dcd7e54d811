"""Jobs that rank URLs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lit,
    nullif,
    struct,
    when,
)

from shoppulse.functions.time import timestamp_literal, shift_timestamp
from shoppulse.operators.ordered import with_max_event_time
from shoppulse.operators.sliding import SlidingWindows, build_on_time_spans
from shoppulse.plans.lineage import cached, scratch_scope
from shoppulse.plans.skew import salted_join
from shoppulse.sinks.store import Store, Table
from shoppulse.sinks.tables import write_text_by_day
from shoppulse.sources.feeds import build_access_feed
from shoppulse.sources.lines import LineSource
from shoppulse.sources.tables import SCHEMAS, read_table
from shoppulse.streaming.batch import MicroBatch
from shoppulse.streaming.revisions import update_top_n
from shoppulse.streaming.runner import CATCH_UP_RUN, Run, print_reports, run_on_lines
from shoppulse.web.lateness import ALLOWED_LATENESS, WATERMARK_DELAY
from shoppulse.web.urls import URL_WINDOWS, hot_urls, format_url_leaderboard

HOT_URLS = Table(
    "hot_urls",
    "window_end timestamp, rank int, url string, view_count bigint",
    key=("window_end", "rank"),
    time="window_end",
)
LATE_REQUESTS = Table(
    "late_requests", f"{SCHEMAS['access_log']}, clock timestamp", time="ts"
)
URL_LEADERBOARDS = Table(
    "url_boards",
    "window_end timestamp, status string, first_report string, report string",
    key=("window_end",),
    time="window_end",
)
PUBLISHED_LEADERBOARDS = Table(
    "published_boards",
    "window_end timestamp, is_correction boolean, report string",
    time="window_end",
)

_INITIAL_RANKINGS = Table(
    "state/first_standings", HOT_URLS.schema, HOT_URLS.key, HOT_URLS.time
)
_CURRENT_RANKINGS = Table(
    "state/standings", HOT_URLS.schema, HOT_URLS.key, HOT_URLS.time
)
_LOG_CLOCKS = Table("state/log_clocks", "log string, newest timestamp", key=("log",))


def hot_urls_job(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    windows: SlidingWindows = URL_WINDOWS,
    top: int = 5,
    delay: timedelta = WATERMARK_DELAY,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    zone: str = "UTC",
    side_by_side: bool = False,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Maintain the top URLs per sliding window from a stream of access log lines.

    Late requests update a window's full ranking until the max event time reaches the window end
    plus ``delay`` and ``allowed_lateness``. Requests that miss this cutoff for any window are
    appended to the ``late_requests`` table. ``zone`` is the time zone of the log.

    Set ``side_by_side`` if several servers write files or topic partitions concurrently. Event time
    is then tracked per file or partition, so the order they are read in cannot make a line late.
    """
    max_lateness = delay + allowed_lateness

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            _with_per_log_clock(batch) if side_by_side else _with_global_clock(batch)
        ) as requests:
            is_late = windows.first_after("ts") < windows.first_after(
                shift_timestamp("clock", -max_lateness)
            )
            batch.store.append(LATE_REQUESTS, requests.filter(is_late))
            spans = build_on_time_spans(requests, "url", windows, max_lateness)
            update_top_n(batch, spans, windows, top, HOT_URLS)

    settings = {"windows": windows, "top": top, "patience": max_lateness, "zone": zone}
    options = {"in_order": True, "side_by_side": side_by_side, **settings}
    store = run_on_lines(
        spark, {build_access_feed(zone): source}, output, run, process_batch, **options
    )
    return store.read(HOT_URLS)


def streaming_url_leaderboard_job(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    windows: SlidingWindows = URL_WINDOWS,
    top: int = 5,
    delay: timedelta = WATERMARK_DELAY,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    zone: str = "UTC",
    quiet: bool = False,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Publish each URL leaderboard when its window closes, and correct it for late requests.

    A window is ``open`` until the max event time reaches its end plus ``delay``, ``closed`` for
    another ``allowed_lateness``, and then ``final``. The ``url_boards`` table stores each window's
    ``status``, its ``first_report`` as of closing and its current ``report``. Each published report
    is appended to ``published_boards`` and printed unless ``quiet`` is set. Open windows are never
    published.
    """
    max_lateness = delay + allowed_lateness

    def process_batch(batch: MicroBatch) -> None:
        store, max_event_time = batch.store, batch.newest
        with cached(_with_global_clock(batch)) as requests:
            for rankings_table, lateness in (
                (_INITIAL_RANKINGS, delay),
                (_CURRENT_RANKINGS, max_lateness),
            ):
                spans = build_on_time_spans(requests, "url", windows, lateness)
                update_top_n(batch, spans, windows, top, rankings_table)

        def cutoff_reached(lateness: timedelta) -> Column:
            return shift_timestamp("window_end", lateness) <= timestamp_literal(
                max_event_time.now
            )

        status_changed = max_event_time.newly_reached(
            delay
        ) | max_event_time.newly_reached(max_lateness)
        affected_windows = batch.window_ends(windows.size) | status_changed
        initial_reports = format_url_leaderboard(
            store.read(_INITIAL_RANKINGS, affected_windows).filter(
                cutoff_reached(delay)
            )
        )
        status = (
            when(cutoff_reached(max_lateness), "final")
            .when(cutoff_reached(delay), "closed")
            .otherwise("open")
        )
        leaderboards = (
            format_url_leaderboard(store.read(_CURRENT_RANKINGS, affected_windows))
            .join(
                initial_reports.withColumnRenamed("report", "first_report"),
                "window_end",
                "left",
            )
            .withColumn("status", status)
        )
        with cached(
            store.with_stored(URL_LEADERBOARDS, leaderboards, affected_windows)
        ) as leaderboards:
            store.append(PUBLISHED_LEADERBOARDS, _get_reports_to_publish(leaderboards))
            is_unchanged = struct(*URL_LEADERBOARDS.columns).eqNullSafe(col("stored"))
            store.upsert(URL_LEADERBOARDS, leaderboards.filter(~is_unchanged))

    def print_published_reports(store: Store) -> None:
        if not quiet:
            print_reports(
                store.latest_changes(PUBLISHED_LEADERBOARDS),
                "window_end",
                "is_correction",
            )

    settings = {
        "windows": windows,
        "top": top,
        "delay": delay,
        "patience": max_lateness,
        "zone": zone,
    }
    options = {"in_order": True, "announce": print_published_reports, **settings}
    store = run_on_lines(
        spark, {build_access_feed(zone): source}, output, run, process_batch, **options
    )
    return store.read(URL_LEADERBOARDS)


def url_leaderboard_job(
    spark: SparkSession,
    access_log_path: str,
    output: str,
    *,
    windows: SlidingWindows = URL_WINDOWS,
    top: int = 5,
) -> DataFrame:
    """Write a stored log's per-window URL leaderboards as text, partitioned by day."""
    with scratch_scope(spark) as scratch:
        ranking = hot_urls(
            read_table(spark, access_log_path, "access_log"), windows, top
        )
        reports = scratch.keep(format_url_leaderboard(ranking))
    write_text_by_day(reports, output, "window_end", "report")
    return reports


def _with_global_clock(batch: MicroBatch) -> DataFrame:
    return with_max_event_time(batch.rows, start=timestamp_literal(batch.newest.before))


def _with_per_log_clock(batch: MicroBatch) -> DataFrame:
    if "log" not in batch.rows.columns:
        raise ValueError("only text files and Kafka partitions can lie side by side")
    log_clocks = batch.rows.groupBy("log").agg(F.max("ts").alias("newest"))
    log_clocks = batch.store.with_stored(_LOG_CLOCKS, log_clocks)
    updated_clocks = log_clocks.withColumn(
        "newest", greatest("newest", "stored.newest")
    )
    batch.store.upsert(_LOG_CLOCKS, updated_clocks)
    requests = salted_join(
        batch.rows, log_clocks.select("log", "stored.newest"), ["log"]
    )
    return with_max_event_time(requests, ["log"], start=col("newest"))


def _get_reports_to_publish(leaderboards: DataFrame) -> DataFrame:
    """Return the initial report for each newly closed window, plus any corrections."""
    was_open = coalesce("stored.status", lit("open")) == "open"
    last_published = when(was_open, col("first_report")).otherwise(col("stored.report"))
    report_versions = create_map(
        lit(False),
        when(was_open, col("first_report")),
        lit(True),
        nullif("report", last_published),
    )
    return (
        leaderboards.filter(col("status") != "open")
        .select("window_end", explode(report_versions).alias("is_correction", "report"))
        .dropna()
    )
