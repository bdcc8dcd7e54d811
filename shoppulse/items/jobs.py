"""Jobs that rank and recommend items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoppulse.functions.time import day_start, timestamp_literal
from shoppulse.items.rankings import (
    ITEM_WINDOWS,
    hot_items,
    format_item_leaderboard,
    build_view_spans,
)
from shoppulse.items.recommend import recommend
from shoppulse.operators.ordered import with_max_event_time
from shoppulse.operators.sliding import SlidingWindows, build_on_time_spans
from shoppulse.plans.lineage import cached, scratch_scope
from shoppulse.shoppers.events import last_day, views
from shoppulse.shoppers.journeys import filter_valid_item_events
from shoppulse.sinks.store import Store, Table
from shoppulse.sinks.tables import write_by_day, write_partitions, write_text_by_day
from shoppulse.sources.feeds import BEHAVIOR
from shoppulse.sources.lines import LineSource
from shoppulse.sources.tables import SCHEMAS, read_table
from shoppulse.streaming.batch import MicroBatch, get_open_periods
from shoppulse.streaming.revisions import update_top_n
from shoppulse.streaming.runner import CATCH_UP_RUN, Run, print_reports, run_on_lines

HOT_ITEMS = Table(
    "hot_items",
    "window_end timestamp, rank int, item_id bigint, view_count bigint",
    key=("window_end", "rank"),
    time="window_end",
)
CLOSED_LEADERBOARDS = Table(
    "closed_boards", "window_end timestamp, report string", time="window_end"
)
LATE_VIEWS = Table("late_views", f"{SCHEMAS['behaviors']}, clock timestamp", time="ts")

_RANKING_STATE = Table(
    "state/standings", HOT_ITEMS.schema, HOT_ITEMS.key, HOT_ITEMS.time
)


def hot_items_job(
    spark: SparkSession,
    source: LineSource,
    output_path: str,
    *,
    windows: SlidingWindows = ITEM_WINDOWS,
    top: int = 3,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Maintain the most viewed items per sliding window from a stream of behavior lines.

    A late view updates the rankings of all windows that contain it, with no limit on lateness.
    The table includes windows that are still open; use ``get_closed_periods`` to exclude them.
    """

    def process_batch(batch: MicroBatch) -> None:
        update_top_n(
            batch, build_view_spans(batch.rows, windows), windows, top, HOT_ITEMS
        )

    store = run_on_lines(
        spark,
        {BEHAVIOR: source},
        output_path,
        run,
        process_batch,
        windows=windows,
        top=top,
    )
    return store.read(HOT_ITEMS)


def item_board_job(
    spark: SparkSession,
    source: LineSource,
    output_path: str,
    *,
    windows: SlidingWindows = ITEM_WINDOWS,
    top: int = 3,
    quiet: bool = False,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Publish each item leaderboard once, when its window closes, from a stream of behavior lines.

    A window closes on the first event, of any behavior type, with an event time at or after the
    window end. Its leaderboard is then appended to ``closed_boards``, printed unless ``quiet``, and
    never updated. A view that arrives too late for a window is written to ``late_views`` and still
    counts in its open windows. Returns all leaderboards, with a ``status`` of ``closed`` or ``open``.
    """

    def process_batch(batch: MicroBatch) -> None:
        store = batch.store
        with cached(
            views(
                with_max_event_time(
                    batch.rows, start=timestamp_literal(batch.newest.before)
                )
            )
        ) as view_events:
            is_late = windows.first_after("ts") < windows.first_after("clock")
            store.append(LATE_VIEWS, view_events.filter(is_late))
            spans = build_on_time_spans(view_events, "item_id", windows)
            update_top_n(batch, spans, windows, top, _RANKING_STATE)
        newly_closed = store.read(_RANKING_STATE, batch.newest.newly_reached())
        store.append(CLOSED_LEADERBOARDS, format_item_leaderboard(newly_closed))

    def print_leaderboards(store: Store) -> None:
        if not quiet:
            print_reports(store.latest_changes(CLOSED_LEADERBOARDS), "window_end")

    options = {
        "in_order": True,
        "announce": print_leaderboards,
        "windows": windows,
        "top": top,
    }
    store = run_on_lines(
        spark, {BEHAVIOR: source}, output_path, run, process_batch, **options
    )
    closed_leaderboards = store.read(CLOSED_LEADERBOARDS).withColumn(
        "status", lit("closed")
    )
    open_leaderboards = format_item_leaderboard(
        store.read(_RANKING_STATE, get_open_periods(store))
    )
    leaderboards = closed_leaderboards.unionByName(
        open_leaderboards.withColumn("status", lit("open"))
    )
    return leaderboards.select("window_end", "status", "report")


def hot_items_backfill_job(
    spark: SparkSession,
    behaviors_path: str,
    output_path: str,
    *,
    windows: SlidingWindows = ITEM_WINDOWS,
    top: int = 3,
) -> DataFrame:
    """Backfill item rankings from stored behaviors, overwriting only the computed day partitions."""
    with scratch_scope(spark):
        ranking = hot_items(
            read_table(spark, behaviors_path, "behaviors"), windows, top
        )
        return write_by_day(ranking, output_path, "window_end")


def item_leaderboard_job(
    spark: SparkSession,
    behaviors_path: str,
    output_path: str,
    *,
    windows: SlidingWindows = ITEM_WINDOWS,
    top: int = 3,
) -> DataFrame:
    """Write each window's item leaderboard from stored behaviors as text, partitioned by day."""
    with scratch_scope(spark) as scratch:
        ranking = hot_items(
            read_table(spark, behaviors_path, "behaviors"), windows, top
        )
        reports = scratch.keep(format_item_leaderboard(ranking))
    write_text_by_day(reports, output_path, "window_end", "report")
    return reports


def recommendations_job(
    spark: SparkSession,
    behaviors_path: str,
    output_path: str,
    *,
    day: date | None = None,
    top: int = 10,
) -> DataFrame:
    """Recommend unseen items to each user for ``day``, training only on earlier days.

    ``day`` defaults to the last day with events, which can then serve as a holdout set.
    The recommendations overwrite that day's partition of ``output_path``.
    """
    events = filter_valid_item_events(read_table(spark, behaviors_path, "behaviors"))
    target_day = lit(day or last_day(events))
    recommendations = recommend(
        events.filter(col("ts") < day_start(target_day)), top
    ).withColumn("day", target_day)
    return (
        write_partitions(recommendations, output_path, "day")
        .filter(col("day") == target_day)
        .drop("day")
    )
