"""Jobs that track orders until they are paid or time out.

Event time advances with the latest event across all orders, so an order can time out without
receiving further events. If a late event invalidates an outcome, that outcome is retracted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import ZERO, shift_timestamp
from shoppulse.orders.timeouts import (
    PAID,
    PAY_TIMEOUT,
    created_first,
    filter_creates_and_pays,
    deadline_message,
    match_message,
    aggregate_milestones,
    evaluate_pattern_rule,
)
from shoppulse.plans.lineage import cached
from shoppulse.sinks.store import Table
from shoppulse.sources.feeds import ORDER
from shoppulse.sources.lines import LineSource
from shoppulse.sources.tables import read_table, stream_table
from shoppulse.streaming.batch import MicroBatch
from shoppulse.streaming.deliveries import merge_delivery
from shoppulse.streaming.revisions import prepare_key_revision
from shoppulse.streaming.runner import CATCH_UP_RUN, Flow, Run, run_flows, run_on_lines

_CREATE_SCHEMA = "order_id bigint, create_seq bigint, create_ts timestamp, pay_ts timestamp, message string"
PAID_CREATES = Table("paid_creates", _CREATE_SCHEMA, ("create_seq",), time="create_ts")
TIMED_OUT_CREATES = Table(
    "timed_out_creates", _CREATE_SCHEMA, ("create_seq",), time="create_ts"
)

_ORDER_SCHEMA = "order_id bigint, create_ts timestamp, pay_ts timestamp, message string"
PAID_ORDERS = Table("paid_orders", _ORDER_SCHEMA, ("order_id",))
PROBLEM_ORDERS = Table("problem_orders", _ORDER_SCHEMA, ("order_id",))
ORDER_STATUS = Table("order_status", _ORDER_SCHEMA, ("order_id",))
DEADLINE_STATUS = Table(
    "deadline_status",
    "order_id bigint, deadline_ts timestamp, message string",
    ("order_id",),
)

_EVENTS = Table(
    "state/events",
    "seq bigint, order_id bigint, event_type string, ts timestamp",
    time="ts",
)
_MILESTONES = Table("state/milestones", _ORDER_SCHEMA, ("order_id",))
_PENDING_ORDERS = Table("state/open_orders", _ORDER_SCHEMA, ("order_id",))
_ORDERS_AWAITING_DEADLINE = Table(
    "state/open_orders", DEADLINE_STATUS.schema, ("order_id",)
)


def order_timeout_job(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    timeout: timedelta = PAY_TIMEOUT,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Report whether each create event in the order stream was followed by a payment in time.

    Writes the ``paid_creates`` and ``timed_out_creates`` tables and returns their union.
    """

    def process_batch(batch: MicroBatch) -> None:
        due = batch.clock.newly_due(timeout)
        events, revision = prepare_key_revision(
            batch,
            _EVENTS,
            filter_creates_and_pays(batch.rows),
            ["order_id"],
            before=timeout,
            due=due,
        )
        with cached(evaluate_pattern_rule(events, timeout)) as creates:
            revision.write(PAID_CREATES, creates.filter(all_not_null("pay_ts")))
            revision.write(
                TIMED_OUT_CREATES, creates.filter(~all_not_null("pay_ts")), wait=timeout
            )

    store = run_on_lines(
        spark, {ORDER: source}, output, run, process_batch, timeout=timeout
    )
    return store.read(PAID_CREATES).unionByName(store.read(TIMED_OUT_CREATES))


def order_match_job(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    timeout: timedelta = PAY_TIMEOUT,
    grace: timedelta = ZERO,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Classify streamed orders as paid, paid late, unpaid or paid without a create event.

    Writes orders paid on time to ``paid_orders`` and the rest to ``problem_orders``, and returns
    their union. A missing pay or create event is reported ``grace`` after it was due.
    """

    def process_batch(batch: MicroBatch) -> None:
        deadline = coalesce(shift_timestamp("create_ts", timeout), "pay_ts")
        is_overdue = batch.clock.has_passed(shift_timestamp(deadline, grace))
        is_due = all_not_null("create_ts", "pay_ts") | is_overdue
        is_paid = col("message") == PAID
        _upsert_milestones(batch, _MILESTONES, timeout)
        orders = batch.hold_until_due(
            _PENDING_ORDERS, batch.store.latest_changes(_MILESTONES), is_due
        )
        batch.store.upsert(PAID_ORDERS, orders, deleted=~is_paid)
        batch.store.upsert(PROBLEM_ORDERS, orders, deleted=is_paid | ~is_due)

    store = run_on_lines(
        spark, {ORDER: source}, output, run, process_batch, timeout=timeout, grace=grace
    )
    return store.read(PAID_ORDERS).unionByName(store.read(PROBLEM_ORDERS))


def order_deadline_job(
    spark: SparkSession,
    order_events_path: str,
    output: str,
    *,
    timeout: timedelta = PAY_TIMEOUT,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Report each streamed order as paid or timed out, but only once its deadline has passed."""
    events = stream_table(spark, order_events_path, "order_events", run.batch_limit)
    statuses = aggregate_milestones(
        events, created_first(), F.max("ts").alias("ts")
    ).select(
        "order_id",
        shift_timestamp("create_ts", timeout).alias("deadline_ts"),
        deadline_message(timeout).alias("message"),
        "ts",
    )

    def process_batch(batch: MicroBatch) -> None:
        has_no_status = col("message").isNull()
        is_due = has_no_status | batch.clock.has_passed(col("deadline_ts"))
        orders = batch.hold_until_due(_ORDERS_AWAITING_DEADLINE, batch.rows, is_due)
        batch.store.upsert(DEADLINE_STATUS, orders, deleted=has_no_status | ~is_due)

    return run_flows(run, Flow(statuses, output, process_batch, timeout=timeout)).read(
        DEADLINE_STATUS
    )


def order_status_job(
    spark: SparkSession,
    order_events_path: str,
    delivery: LineSource,
    output: str,
    *,
    timeout: timedelta = PAY_TIMEOUT,
) -> DataFrame:
    """Upsert an incremental delivery of raw order events into the order status table.

    The first run bootstraps the table from ``order_events_path``. ``previous_message`` holds each
    order's status before this delivery.
    """

    def process_batch(batch: MicroBatch) -> None:
        _upsert_milestones(batch, ORDER_STATUS, timeout)

    history = read_table(spark, order_events_path, "order_events")
    store = merge_delivery(
        history, {ORDER: delivery}, output, process_batch, timeout=timeout
    )
    previous_message = col("before.message").alias("previous_message")
    return store.last_step_effect(ORDER_STATUS).select(
        *ORDER_STATUS.columns, previous_message
    )


def _upsert_milestones(batch: MicroBatch, table: Table, timeout: timedelta) -> None:
    """Upsert the earliest create and pay timestamps and the status of each order in the batch."""
    earliest_times = {
        ts_col: least(ts_col, f"stored.{ts_col}") for ts_col in ("create_ts", "pay_ts")
    }
    orders = batch.store.with_stored(
        table, aggregate_milestones(batch.rows)
    ).withColumns(earliest_times)
    batch.store.upsert(table, orders.withColumn("message", match_message(timeout)))
