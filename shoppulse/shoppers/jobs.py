"""Jobs for cart abandonment, sessionization, purchase propensity and shopper segmentation."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoppulse.files import list_names
from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import shift_timestamp
from shoppulse.plans.lineage import cached
from shoppulse.shoppers import journeys, propensity
from shoppulse.shoppers.events import BUY, CART, SESSION_GAP, behavior_is, last_day
from shoppulse.shoppers.segments import compute_segment_centroids, segment_shoppers
from shoppulse.sinks.store import Table
from shoppulse.sinks.tables import write_partitions
from shoppulse.sources.tables import empty_table, read_table, stream_table
from shoppulse.streaming.batch import MicroBatch
from shoppulse.streaming.revisions import Revision, prepare_key_revision
from shoppulse.streaming.runner import CATCH_UP_RUN, Flow, Run, run_flows

_CART_SCHEMA = (
    "user_id bigint, item_id bigint, cart_seq bigint, cart_ts timestamp, buy_ts timestamp, "
    "status string"
)
BOUGHT_CARTS = Table("bought_carts", _CART_SCHEMA, ("cart_seq",), time="cart_ts")
ABANDONED_CARTS = Table("abandoned_carts", _CART_SCHEMA, ("cart_seq",), time="cart_ts")
SESSIONS = Table(
    "sessions",
    "user_id bigint, first_ts timestamp, last_ts timestamp, event_count bigint, view_count bigint, "
    "buy_count bigint",
    key=("user_id", "last_ts"),
    time="last_ts",
)

_CARTS_AND_BUYS = Table(
    "state/events",
    "seq bigint, user_id bigint, item_id bigint, behavior string, ts timestamp",
    time="ts",
)
_OPEN_SESSIONS = Table("state/open_sessions", SESSIONS.schema)


def cart_abandonment_job(
    spark: SparkSession,
    behaviors: str,
    output: str,
    *,
    timeout: timedelta = journeys.CART_TIMEOUT,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Classify each streamed cart event by whether the item was bought in under ``timeout``.

    Writes to the ``bought_carts`` and ``abandoned_carts`` tables and returns their union.
    """
    stream = stream_table(spark, behaviors, "behaviors", run.batch_limit)
    carts_and_buys = (
        journeys.filter_valid_item_events(stream)
        .filter(behavior_is(CART, BUY))
        .drop("category_id")
    )

    def process_batch(batch: MicroBatch) -> None:
        due = batch.clock.newly_due(timeout)
        events, revision = prepare_key_revision(
            batch,
            _CARTS_AND_BUYS,
            batch.rows,
            ["user_id", "item_id"],
            before=timeout,
            due=due,
        )
        with cached(journeys.classify_cart_events(events, timeout)) as carts:
            revision.write(BOUGHT_CARTS, carts.filter(all_not_null("buy_ts")))
            revision.write(
                ABANDONED_CARTS, carts.filter(~all_not_null("buy_ts")), wait=timeout
            )

    store = run_flows(run, Flow(carts_and_buys, output, process_batch, timeout=timeout))
    return store.read(BOUGHT_CARTS).unionByName(store.read(ABANDONED_CARTS))


def sessions_job(
    spark: SparkSession,
    behaviors: str,
    output: str,
    *,
    gap: timedelta = SESSION_GAP,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Sessionize a stream, writing each session once it has been inactive for more than ``gap``.

    State holds sessions rather than raw events. Late events can extend or merge closed sessions.
    """
    stream = stream_table(spark, behaviors, "behaviors", run.batch_limit)
    events = stream.filter(all_not_null("user_id", "ts")).select(
        "user_id", "behavior", "ts"
    )

    def process_batch(batch: MicroBatch) -> None:
        users = batch.rows.select("user_id")
        revision = Revision(batch, users, batch.periods.onwards().widened(before=gap))
        reopened_sessions = revision.stored(SESSIONS)
        existing_sessions = reopened_sessions.unionByName(
            batch.store.read(_OPEN_SESSIONS)
        )
        is_closed = batch.clock.has_passed(shift_timestamp("last_ts", gap))
        with cached(journeys.sessions(batch.rows, gap, existing_sessions)) as sessions:
            batch.store.swap(SESSIONS, reopened_sessions, sessions.filter(is_closed))
            batch.store.replace(_OPEN_SESSIONS, sessions.filter(~is_closed))

    return run_flows(run, Flow(events, output, process_batch, gap=gap)).read(SESSIONS)


def purchase_propensity_job(
    spark: SparkSession,
    behaviors: str,
    model: str,
    *,
    day: date | None = None,
    label_days: int = propensity.LABEL_DAYS,
) -> DataFrame:
    """Score each known shopper's purchase probability on ``day`` (default: latest event date).

    Loads the model from the ``model`` directory if there is one. Otherwise trains a model on events
    before ``day``, using purchases in the last ``label_days`` days as labels, and saves it there.
    """
    events = propensity.filter_valid_shopper_events(
        read_table(spark, behaviors, "behaviors")
    )
    day = day or last_day(events)
    if list_names(spark, model):
        return propensity.score(events, LogisticRegressionModel.load(model), day)
    trained_model = propensity.train(events, day, label_days)
    if trained_model is None:
        return empty_table(
            spark, "user_id bigint, buy_probability double, bought boolean"
        )
    trained_model.save(model)
    return propensity.score(events, trained_model, day)


def shopper_segments_job(
    spark: SparkSession, behaviors: str, output: str, *, segments: int = 5
) -> DataFrame:
    """Cluster shoppers into ``segments`` groups and write the centroids to ``output``."""
    segmented = segment_shoppers(read_table(spark, behaviors, "behaviors"), segments)
    centroids = compute_segment_centroids(segmented).withColumn(
        "segments", lit(segments)
    )
    write_partitions(centroids, output, "segments")
    return segmented
