"""Final order, payment and receipt alerts, triggered by the watermark of the slower feed.

The watermark is computed per record rather than per micro-batch, so batch boundaries do not affect
which records are late or which record triggers an alert.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, unix_micros, when

from shoppulse.functions.conditions import is_non_empty, all_not_null
from shoppulse.functions.time import timestamp_literal, to_micros, shift_timestamp
from shoppulse.operators.ordered import (
    reverse_order,
    by_arrival,
    with_prior_aggregates,
    greatest,
    latest,
)
from shoppulse.operators.temporal import join_earliest_within
from shoppulse.orders.timeouts import CREATE, PAY, is_event
from shoppulse.plans.lineage import materialize
from shoppulse.plans.periods import MAX_TIME
from shoppulse.sinks.store import Store, Table
from shoppulse.sources.feeds import ORDER, RECEIPT
from shoppulse.streaming.batch import EventTimeClock, MicroBatch

ALERT_SCHEMA = (
    "kind string, seq bigint, order_id bigint, tx_id string, deadline_ts timestamp, "
    "raised_seq bigint"
)

_FEEDS = (ORDER.name, RECEIPT.name)
_LINES = Table(
    "state/lines",
    "feed string, seq bigint, order_id bigint, event_type string, tx_id string, ts timestamp",
    time="ts",
)
_ORDERS = Table(
    "state/orders",
    "order_id bigint, first_create struct<ts: timestamp, seq: bigint>, pay_ts timestamp",
    key=("order_id",),
)


def with_watermark(
    batch: MicroBatch, allowed_lateness: timedelta
) -> tuple[DataFrame, EventTimeClock]:
    """Return the records with the ``watermark`` after each, plus the batch's watermark clock.

    The watermark lags the slower feed by ``allowed_lateness`` and is null until both feeds have
    data. After the final flush, all deadlines have expired and any further record is late.
    """
    if batch.store.progress.get("flushed"):
        return batch.rows.withColumn(
            "watermark", timestamp_literal(MAX_TIME)
        ), EventTimeClock(MAX_TIME, MAX_TIME)
    batch.store.progress["flushed"] = batch.is_last

    clocks = {feed: batch.feed_clock(feed, wary=False) for feed in _FEEDS}
    feed_ts = {feed: when(col("feed") == feed, col("ts")) for feed in _FEEDS}
    folds = {feed: greatest(ts) for feed, ts in feed_ts.items()}
    max_ts = {
        feed: F.greatest(feed, feed_ts[feed], timestamp_literal(clocks[feed].before))
        for feed in _FEEDS
    }
    watermark = when(
        all_not_null(*_FEEDS), shift_timestamp(least(*_FEEDS), -allowed_lateness)
    )
    records = with_prior_aggregates(batch.rows, [], by_arrival(), **folds).withColumns(
        max_ts
    )

    def min_watermark(feed_times: list[int | None]) -> int | None:
        return (
            None
            if None in feed_times
            else min(feed_times) - to_micros(allowed_lateness)
        )

    previous = min_watermark([clock.before for clock in clocks.values()])
    current = min_watermark([clock.now for clock in clocks.values()])
    return records.withColumn("watermark", watermark).drop(*_FEEDS), EventTimeClock(
        previous, current, batch.is_last
    )


@dataclass(frozen=True)
class AlertTimeouts:
    """The order payment timeout and the time tolerance for matching payments to receipts."""

    timeout: timedelta
    tolerance: timedelta

    def alerts(
        self, store: Store, records: DataFrame, watermark: EventTimeClock
    ) -> DataFrame:
        """Store a batch's on-time ``records`` and return alerts for newly expired deadlines."""
        store.append(_LINES, records)
        store.upsert(_ORDERS, _merge_order_state(store, records))

        due_range = watermark.newly_due(self.tolerance)
        due_records = store.read(_LINES, due_range)
        candidates = store.read(
            _LINES, due_range.widened(self.tolerance, self.tolerance)
        )
        is_receipt = col("feed") == RECEIPT.name
        is_payment = ~is_receipt & is_non_empty("tx_id")
        unconfirmed = self._alone(
            due_records.filter(is_payment), candidates.filter(is_receipt)
        )
        unexplained = self._alone(
            due_records.filter(is_receipt), candidates.filter(is_payment)
        )
        alerts = (
            _as_alerts(self._unpaid(store, watermark), "unpaid_order", self.timeout)
            .union(_as_alerts(unconfirmed, "unconfirmed_payment", self.tolerance))
            .union(_as_alerts(unexplained, "unexplained_receipt", self.tolerance))
        )
        return _with_raised_seq(materialize(alerts), records)

    def _unpaid(self, store: Store, watermark: EventTimeClock) -> DataFrame:
        creates = store.read(_LINES, watermark.newly_due(self.timeout)).filter(
            is_event(CREATE)
        )
        is_paid = col("stored.pay_ts") < shift_timestamp("ts", self.timeout)
        return store.with_stored(_ORDERS, creates).filter(
            (col("seq") == col("stored.first_create.seq")) & ~is_paid.eqNullSafe(True)
        )

    def _alone(self, left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("ts", "other_ts")
        ts_cols = ("ts", "other_ts")
        joined = join_earliest_within(
            left, right, "tx_id", ts_cols, -self.tolerance, self.tolerance
        )
        return joined.filter(col("other_ts").isNull())


def _merge_order_state(store: Store, records: DataFrame) -> DataFrame:
    def min_for_event(event_type: str, value: Column) -> Column:
        return F.min(when(is_event(event_type), value))

    orders = (
        records.filter(is_event(CREATE, PAY))
        .groupBy("order_id")
        .agg(
            min_for_event(CREATE, struct("ts", "seq")).alias("first_create"),
            min_for_event(PAY, col("ts")).alias("pay_ts"),
        )
    )
    merged_cols = {
        name: least(name, f"stored.{name}") for name in ("first_create", "pay_ts")
    }
    return store.with_stored(_ORDERS, orders).withColumns(merged_cols)


def _as_alerts(records: DataFrame, kind: str, timeout: timedelta) -> DataFrame:
    return records.select(
        lit(kind).alias("kind"),
        "seq",
        "order_id",
        coalesce("tx_id", lit("")).alias("tx_id"),
        shift_timestamp("ts", timeout).alias("deadline_ts"),
    )


def _with_raised_seq(alerts: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``raised_seq``, the ``seq`` of the first record whose watermark exceeds the deadline."""
    advances = (
        records.dropna(subset=["watermark"])
        .groupBy("watermark")
        .agg(F.min("seq").alias("line"))
    )
    timeline = alerts.unionByName(
        advances.toDF("deadline_ts", "line"), allowMissingColumns=True
    )
    is_advance = col("line").isNotNull()
    deadline_desc = reverse_order([unix_micros("deadline_ts")])
    order_by = [*deadline_desc, is_advance.cast("int"), coalesce("seq", "line")]
    filled = with_prior_aggregates(
        timeline, [], order_by, raised_seq=latest(col("line"))
    )
    return filled.filter(~is_advance).drop("line")
