"""Jobs that apply the daily click cap."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shoppulse.ads.cap import (
    MAX_CLICKS,
    cap_clicks,
    build_cap_warnings,
    count_daily_clicks,
    is_over_cap,
    excess_click_count,
    build_warning_message,
)
from shoppulse.ads.reports import PROVINCE_WINDOWS, count_clicks_by_province
from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import (
    DAY,
    day_start,
    timestamp_literal,
    to_micros,
    utc_day,
)
from shoppulse.operators.ordered import with_max_event_time
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.plans.lineage import cached, materialize
from shoppulse.sinks.store import Store, Table
from shoppulse.sinks.tables import append_batch, read_output_table, write_by_day
from shoppulse.sources.feeds import AD_CLICK
from shoppulse.sources.lines import LineSource
from shoppulse.sources.tables import read_table, stream_table
from shoppulse.streaming.batch import EventTimeClock, MicroBatch
from shoppulse.streaming.deliveries import merge_delivery
from shoppulse.streaming.runner import CATCH_UP_RUN, Flow, Run, run_flows, run_on_lines

PROVINCE_CLICKS = Table(
    "province_clicks",
    "window_end timestamp, province string, click_count bigint",
    key=("window_end", "province"),
    time="window_end",
)
BLACKLIST = Table(
    "blacklist",
    "user_id bigint, ad_id bigint, click_day date, warning_seq bigint, warning_ts timestamp, "
    "message string",
)
REGISTRY = Table(
    "registry",
    "user_id bigint, ad_id bigint, days_over bigint, first_day date, last_day date, "
    "dropped_clicks bigint",
    key=("user_id", "ad_id"),
)

_CLICK_FILTER_SCHEMA = (
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp, "
    "clock_day date, verdict string, message string"
)
_OUTPUT_BY_VERDICT = {
    "passed": "passed",
    "warned": "blacklist",
    "blocked": "blocked",
    "invalid": "quarantine",
}

_COUNTS_SCHEMA = "user_id bigint, ad_id bigint, click_day date, day_start timestamp, click_count bigint"
_COUNTS_KEY = ("user_id", "ad_id", "click_day", "day_start")
_CLICK_COUNTS = Table(
    "state/click_counts", _COUNTS_SCHEMA, _COUNTS_KEY, time="day_start"
)
_DAYS_OVER_CAP = Table("state/days_over", _COUNTS_SCHEMA, _COUNTS_KEY)


def ad_statistics_job(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    max_clicks: int = MAX_CLICKS,
    windows: SlidingWindows = PROVINCE_WINDOWS,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Count capped ad clicks per sliding window and province from a stream of raw lines.

    Users who exceed the cap are reported once per ad and day in the ``blacklist`` table.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(_number_batch_clicks(batch, max_clicks)) as numbered_clicks:
            _upsert_counts_and_warn(batch, numbered_clicks, max_clicks)
            counts = count_clicks_by_province(
                numbered_clicks.filter(col("click_no") <= max_clicks), windows
            )
            batch.store.add(PROVINCE_CLICKS, counts, batch.window_ends(windows.size))

    settings = {"max_clicks": max_clicks, "windows": windows}
    store = run_on_lines(
        spark, {AD_CLICK: source}, output, run, process_batch, in_order=True, **settings
    )
    return store.read(PROVINCE_CLICKS)


def blacklist_job(
    spark: SparkSession,
    ad_clicks: str,
    output: str,
    *,
    max_clicks: int = MAX_CLICKS,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Emit one warning per user, ad and day, in the micro-batch that first exceeds the cap."""
    clicks = stream_table(spark, ad_clicks, "ad_clicks").select(
        "seq", "user_id", "ad_id", "ts"
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(_number_batch_clicks(batch, max_clicks)) as numbered_clicks:
            _upsert_counts_and_warn(batch, numbered_clicks, max_clicks)

    flow = Flow(clicks, output, process_batch, in_order=True, max_clicks=max_clicks)
    return run_flows(run, flow).read(BLACKLIST)


def click_gate_job(
    spark: SparkSession,
    ad_clicks: str,
    output: str,
    *,
    max_clicks: int = MAX_CLICKS,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Pass or block each streaming click on arrival, resetting counts at wall-clock midnight.

    The wall clock is the running maximum of ``ingest_ts``, so a replay reproduces the live run.
    Clicks are routed by ``verdict`` and appended as plain Parquet to a subdirectory of ``output``:
    ``passed``, which other jobs can read as a stream, ``blacklist`` for the first click over the
    cap, ``blocked`` for later ones, and ``quarantine`` for a null user or ad. Returns their union.
    """

    def process_batch(batch: MicroBatch) -> None:
        store = batch.store
        ingest_time_clicks = batch.rows.withColumnsRenamed(
            {"ts": "made_at", "ingest_ts": "ts"}
        )
        wall_clock = MicroBatch(ingest_time_clicks, store, batch.label).newest
        if wall_clock.now is None:
            return
        clicks_with_clock = with_max_event_time(
            ingest_time_clicks, start=timestamp_literal(wall_clock.before)
        )
        with cached(clicks_with_clock.withColumn("ts", col("clock"))) as clicks:
            wall_clock_batch = MicroBatch(clicks, store, batch.label)
            with cached(
                _number_batch_clicks(wall_clock_batch, max_clicks)
            ) as numbered_clicks:
                classified_clicks = materialize(
                    _classify_clicks(clicks, numbered_clicks, max_clicks)
                )
                _update_current_day_counts(store, numbered_clicks, wall_clock)
        for verdict, subdir in _OUTPUT_BY_VERDICT.items():
            rows = classified_clicks.filter(col("verdict") == verdict)
            append_batch(rows, f"{output}/{subdir}", batch.label)

    stream = stream_table(spark, ad_clicks, "ad_clicks")
    run_flows(
        run, Flow(stream, output, process_batch, in_order=True, max_clicks=max_clicks)
    )
    output_dfs = (
        read_output_table(spark, f"{output}/{name}", _CLICK_FILTER_SCHEMA)
        for name in _OUTPUT_BY_VERDICT.values()
    )
    return reduce(DataFrame.unionByName, output_dfs)


def capped_clicks_job(
    spark: SparkSession, ad_clicks: str, output: str, *, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Cap the stored clicks and write them to a table, overwriting the affected day partitions."""
    capped_clicks = cap_clicks(read_table(spark, ad_clicks, "ad_clicks"), max_clicks)
    return write_by_day(capped_clicks.drop("ingest_ts", "click_day"), output, "ts")


def blacklist_registry_job(
    spark: SparkSession,
    ad_clicks: str,
    delivery: LineSource,
    output: str,
    *,
    max_clicks: int = MAX_CLICKS,
) -> DataFrame:
    """Merge a delivery of click lines into the registry of user-ad pairs that exceeded the cap.

    The first run bootstraps the registry from stored ``ad_clicks``. A delivery may add clicks to a
    partially loaded day. ``is_new`` flags the entries inserted by this delivery.
    """

    def process_batch(batch: MicroBatch) -> None:
        store = batch.store
        counts = count_daily_clicks(batch.rows).withColumn(
            "day_start", day_start("click_day")
        )
        store.add(_CLICK_COUNTS, counts, batch.periods.widened(before=DAY))
        store.upsert(
            _DAYS_OVER_CAP,
            store.latest_changes(_CLICK_COUNTS).filter(is_over_cap(max_clicks)),
        )
        entries = (
            store.read(
                _DAYS_OVER_CAP,
                keys=store.latest_changes(_DAYS_OVER_CAP).select(*REGISTRY.key),
            )
            .groupBy(*REGISTRY.key)
            .agg(
                count("*").alias("days_over"),
                F.min("click_day").alias("first_day"),
                F.max("click_day").alias("last_day"),
                F.sum(excess_click_count(max_clicks)).alias("dropped_clicks"),
            )
        )
        store.upsert(REGISTRY, entries)

    history = read_table(spark, ad_clicks, "ad_clicks")
    store = merge_delivery(
        history, {AD_CLICK: delivery}, output, process_batch, max_clicks=max_clicks
    )
    is_new = col("before").isNull().alias("is_new")
    return store.last_step_effect(REGISTRY).select(*REGISTRY.columns, is_new)


def _number_batch_clicks(batch: MicroBatch, max_clicks: int) -> DataFrame:
    """Number the batch's clicks, offset by the stored counts, up to the first over the cap."""
    capped_clicks = cap_clicks(batch.rows, max_clicks + 1).withColumn(
        "day_start", day_start("click_day")
    )
    return (
        batch.store.with_stored(
            _CLICK_COUNTS, capped_clicks, batch.periods.widened(before=DAY)
        )
        .withColumn(
            "click_no", col("click_no") + coalesce("stored.click_count", lit(0))
        )
        .filter(col("click_no") <= max_clicks + 1)
    )


def _aggregate_click_counts(numbered_clicks: DataFrame) -> DataFrame:
    return numbered_clicks.groupBy(*_COUNTS_KEY).agg(
        F.max("click_no").alias("click_count")
    )


def _upsert_counts_and_warn(
    batch: MicroBatch, numbered_clicks: DataFrame, max_clicks: int
) -> None:
    batch.store.append(BLACKLIST, build_cap_warnings(numbered_clicks, max_clicks))
    batch.store.upsert(_CLICK_COUNTS, _aggregate_click_counts(numbered_clicks))


def _update_current_day_counts(
    store: Store, numbered_clicks: DataFrame, wall_clock: EventTimeClock
) -> None:
    today_counts = _aggregate_click_counts(
        numbered_clicks.filter(
            col("click_day") == utc_day(timestamp_literal(wall_clock.now))
        )
    )
    midnight = wall_clock.now - wall_clock.now % to_micros(DAY)
    if wall_clock.before is not None and wall_clock.before < midnight:
        store.replace(_CLICK_COUNTS, today_counts)
    else:
        store.upsert(_CLICK_COUNTS, today_counts)


def _classify_clicks(
    clicks: DataFrame, numbered_clicks: DataFrame, max_clicks: int
) -> DataFrame:
    is_first_over_cap = col("click_no") == max_clicks + 1
    verdict = (
        when(~all_not_null("user_id", "ad_id"), "invalid")
        .when(col("click_no") <= max_clicks, "passed")
        .when(is_first_over_cap, "warned")
        .otherwise("blocked")
    )
    return clicks.join(numbered_clicks.select("seq", "click_no"), "seq", "left").select(
        *("seq", "user_id", "ad_id", "province", "city"),
        col("made_at").alias("ts"),
        utc_day("clock").alias("clock_day"),
        verdict.alias("verdict"),
        when(is_first_over_cap, build_warning_message(max_clicks)).alias("message"),
    )
