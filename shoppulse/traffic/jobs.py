"""Jobs that count page views and visitors.

The streaming jobs update a window's row as views arrive, without waiting for the window to end.
Jobs that accept ``max_lateness`` count all late views by default. When it is set, windows that
ended at least that long before a micro-batch are no longer updated, and their views are dropped.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.hashing import BITMAP_BITS, BITMAP_SEED
from shoppulse.functions.time import (
    HOUR,
    timestamp_literal,
    shift_timestamp,
    window_end,
)
from shoppulse.operators.bloom import BLOOM_SCHEMA, build_bloom_filter, with_membership
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.plans.lineage import cached, materialize
from shoppulse.shoppers.events import views
from shoppulse.sinks.store import Store, Table
from shoppulse.sinks.tables import write_by_day
from shoppulse.sources.feeds import BEHAVIOR, parse, select_well_formed
from shoppulse.sources.lines import LineSource
from shoppulse.sources.tables import SCHEMAS, read_table, stream_table
from shoppulse.streaming.batch import MicroBatch
from shoppulse.streaming.deliveries import merge_delivery
from shoppulse.streaming.revisions import prepare_span_revision
from shoppulse.streaming.runner import CATCH_UP_RUN, Flow, Run, run_flows, run_on_lines
from shoppulse.streaming.state import with_optional_watermark
from shoppulse.traffic import counts, sketches


def _define_window_table(name: str, columns: str, *keys: str) -> Table:
    return Table(
        name, f"window_end timestamp, {columns}", ("window_end", *keys), "window_end"
    )


PAGE_VIEWS = _define_window_table("page_views", "pv bigint")
VISITORS = _define_window_table("visitors", "uv bigint")
ESTIMATED_VISITORS = _define_window_table(
    "estimated_visitors", "pv bigint, uv_estimate bigint"
)
TRAFFIC = _define_window_table("traffic", "pv bigint, uv bigint")
ON_TIME_VIEWS = _define_window_table(
    "punctual_views", "pv bigint, dropped_views bigint"
)
DROPPED_VIEWS = Table("dropped_views", SCHEMAS["behaviors"], time="ts")
KNOWN_VISITORS = Table("known_visitors", BLOOM_SCHEMA)

_BITMAP_CHUNKS = _define_window_table(
    "state/bitmap_chunks", "chunk bigint, bitmap binary", "chunk"
)
_SEEN_VISITORS = _define_window_table("state/visitors", "user_id bigint", "user_id")


def page_views_job(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    size: timedelta = HOUR,
    max_lateness: timedelta | None = None,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Count page views per tumbling window from a stream of behavior lines."""

    def process_batch(batch: MicroBatch) -> None:
        batch.store.add(
            PAGE_VIEWS, counts.page_views(batch.rows, size), batch.window_ends(size)
        )

    store = _run_count_stream(
        spark, source, output, run, process_batch, size, max_lateness
    )
    return store.read(PAGE_VIEWS)


def unique_visitors_job(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    size: timedelta = HOUR,
    max_lateness: timedelta | None = None,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Count exact unique visitors per tumbling window from a stream of behavior lines.

    The job stores one state row per window and user, and looks up only each micro-batch's users.
    """

    def process_batch(batch: MicroBatch) -> None:
        _update_traffic_totals(batch, size, VISITORS)

    store = _run_count_stream(
        spark, source, output, run, process_batch, size, max_lateness
    )
    return store.read(VISITORS)


def bitmap_visitors_job(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    size: timedelta = HOUR,
    bits: int = BITMAP_BITS,
    seed: int = BITMAP_SEED,
    max_lateness: timedelta | None = None,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Count visitors per tumbling window from behavior lines, using a bitmap of ``bits`` bits.

    State per window is bounded by the bitmap size. Users that hash to the same bit count once, so
    the result can undercount but never overcount.
    """

    def process_batch(batch: MicroBatch) -> None:
        store = batch.store
        affected_windows = batch.window_ends(size)
        chunks = sketches.bitmap_chunks(batch.rows, size, bits, seed)
        keys = None
        if _BITMAP_CHUNKS in store:
            chunks = materialize(chunks)
            keys = chunks.select(*_BITMAP_CHUNKS.key)
        before = store.read(_BITMAP_CHUNKS, affected_windows, keys)
        store.upsert(
            _BITMAP_CHUNKS, sketches.merge_bitmap_chunks(chunks.unionByName(before))
        )
        after = store.latest_changes(_BITMAP_CHUNKS)
        store.add(
            VISITORS,
            _compute_window_deltas(*map(sketches.bitmap_totals, (before, after))),
            affected_windows,
        )

    settings = {"bits": bits, "seed": seed}
    store = _run_count_stream(
        spark, source, output, run, process_batch, size, max_lateness, **settings
    )
    return store.read(VISITORS)


def estimated_visitors_job(
    spark: SparkSession,
    behaviors: str,
    output: str,
    *,
    size: timedelta = HOUR,
    max_lateness: timedelta | None = None,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Estimate visitors per tumbling window from a stream, with 16 KiB of state per window."""
    events = stream_table(spark, behaviors, "behaviors", run.batch_limit)
    estimates = sketches.estimated_visitors(
        with_optional_watermark(events, max_lateness), size
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.store.upsert(ESTIMATED_VISITORS, batch.rows)

    flow = Flow(
        estimates,
        output,
        process_batch,
        reads_once=True,
        size=size,
        max_lateness=max_lateness,
    )
    return run_flows(run, flow).read(ESTIMATED_VISITORS)


def sliding_visitors_job(
    spark: SparkSession,
    behaviors: str,
    output: str,
    *,
    windows: SlidingWindows = counts.VISITOR_WINDOWS,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Incrementally count page views and exact unique visitors per sliding window from a stream.

    Users contribute independently, so each micro-batch adds only the deltas for its own users.
    """
    events = stream_table(spark, behaviors, "behaviors", run.batch_limit)
    view_events = views(events, "ts").select("user_id", "behavior", "ts")

    def process_batch(batch: MicroBatch) -> None:
        spans = counts.build_visitor_spans(batch.rows, windows)
        stored_spans, new_spans, revision = prepare_span_revision(
            batch, "spans", spans, "user_id", windows
        )
        before = counts.sliding_visitors(stored_spans, windows)
        after = counts.sliding_visitors(stored_spans.unionByName(new_spans), windows)
        batch.store.add(
            TRAFFIC,
            _compute_window_deltas(before, after).filter(col("pv") > 0),
            revision.periods,
        )

    return run_flows(
        run, Flow(view_events, output, process_batch, windows=windows)
    ).read(TRAFFIC)


def punctual_views_job(
    spark: SparkSession,
    behaviors: str,
    output: str,
    *,
    size: timedelta = HOUR,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Count on-time page views from a stream and track late views separately.

    A window's ``pv`` is final as soon as an event from a later window arrives. Views that arrive
    after that are counted in ``dropped_views`` and appended to the table of the same name.
    """
    events = stream_table(spark, behaviors, "behaviors").filter(all_not_null("ts"))

    def process_batch(batch: MicroBatch) -> None:
        is_late = col("is_late")
        flagged_views = counts.flag_late_views(
            batch.rows, size, timestamp_literal(batch.newest.before)
        )
        batch.store.append(DROPPED_VIEWS, flagged_views.filter(is_late))
        window_counts = flagged_views.groupBy("window_end").agg(
            count_if(~is_late).alias("pv"), count_if(is_late).alias("dropped_views")
        )
        batch.store.add(ON_TIME_VIEWS, window_counts, batch.window_ends(size))

    flow = Flow(events, output, process_batch, in_order=True, size=size)
    return run_flows(run, flow).read(ON_TIME_VIEWS)


def traffic_merge_job(
    spark: SparkSession,
    behaviors: str,
    delivery: LineSource,
    output: str,
    *,
    size: timedelta = HOUR,
) -> DataFrame:
    """Merge a delivery of behavior lines into the table of views and visitors per window.

    The first run backfills the table from stored ``behaviors``. Only windows affected by the
    delivery are read and written; ``merge_action`` marks each as inserted, updated or unchanged.
    """

    def process_batch(batch: MicroBatch) -> None:
        _update_traffic_totals(batch, size, TRAFFIC)

    history = read_table(spark, behaviors, "behaviors")
    store = merge_delivery(
        history, {BEHAVIOR: delivery}, output, process_batch, size=size
    )
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("changed"), "updated")
        .otherwise("unchanged")
    )
    return store.last_step_effect(TRAFFIC).select(
        *TRAFFIC.columns, action.alias("merge_action")
    )


def category_reach_job(spark: SparkSession, behaviors: str, output: str) -> DataFrame:
    """Write hourly visitor sketches per category and return the reach over all stored days.

    Each run overwrites the days present in ``behaviors``, so a day's events are read only once.
    """
    hourly_sketches = sketches.build_category_sketches(
        read_table(spark, behaviors, "behaviors")
    )
    return sketches.category_reach(write_by_day(hourly_sketches, output, "hour_start"))


def known_visitors_job(spark: SparkSession, behaviors: str, output: str) -> DataFrame:
    """Build a Bloom filter of all users with a page view, using two bytes per user."""
    view_events = views(read_table(spark, behaviors, "behaviors"), "user_id")
    store = Store(spark, output)
    with store.step("summary"):
        store.replace(KNOWN_VISITORS, build_bloom_filter(view_events, "user_id"))
    return store.read(KNOWN_VISITORS)


def returning_visitors_job(
    spark: SparkSession, delivery: LineSource, known: str
) -> DataFrame:
    """Classify the visitors in a delivery as new or returning, without scanning the history.

    ``known`` is the output directory of :func:`known_visitors_job`. The Bloom filter has no false
    negatives; about 0.1% of new visitors are misclassified as returning.
    """
    view_events = views(select_well_formed(parse(delivery.read(spark), BEHAVIOR)))
    visitors = view_events.groupBy("user_id").agg(F.count("*").alias("view_count"))
    bloom_filter = Store(spark, known).read(KNOWN_VISITORS)
    return with_membership(visitors, "user_id", bloom_filter, "seen_before")


def _run_count_stream(
    spark: SparkSession,
    source: LineSource,
    output: str,
    run: Run,
    count: Callable[[MicroBatch], None],
    size: timedelta,
    max_lateness: timedelta | None,
    **settings: object,
) -> Store:
    def process_batch(batch: MicroBatch) -> None:
        if max_lateness is not None and batch.clock.before is not None:
            expiry = shift_timestamp(window_end("ts", size), max_lateness)
            unexpired_rows = batch.rows.filter(
                expiry > timestamp_literal(batch.clock.before)
            )
            batch = MicroBatch(unexpired_rows, batch.store, batch.label, batch.is_last)
        count(batch)

    settings |= {"size": size, "max_lateness": max_lateness}
    return run_on_lines(
        spark, {BEHAVIOR: source}, output, run, process_batch, **settings
    )


def _update_traffic_totals(
    batch: MicroBatch, size: timedelta, totals_table: Table
) -> None:
    """Increment ``totals_table`` by the batch's views and previously unseen visitors per window."""
    store = batch.store
    affected_windows = batch.window_ends(size)
    is_new = all_not_null("user_id") & col("stored").isNull()
    views_per_user = (
        counts.windowed_views(batch.rows, size).groupBy(*_SEEN_VISITORS.key).count()
    )
    with cached(
        store.with_stored(_SEEN_VISITORS, views_per_user, affected_windows)
    ) as visitors:
        store.upsert(_SEEN_VISITORS, visitors.filter(is_new))
        deltas = visitors.groupBy("window_end").agg(
            F.sum("count").alias("pv"), count_if(is_new).alias("uv")
        )
        store.add(totals_table, deltas, affected_windows)


def _compute_window_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` minus ``before`` for each metric column, per ``window_end``."""
    metric_cols = after.drop("window_end").columns
    signed_metrics = after.unionByName(
        before.withColumns({name: -col(name) for name in metric_cols})
    )
    return signed_metrics.groupBy("window_end").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
