"""Jobs that join and reconcile the order and receipt feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from shoppulse.functions.conditions import is_non_empty, all_not_null
from shoppulse.functions.time import shift_timestamp
from shoppulse.orders.timeouts import PAY, PAY_TIMEOUT, is_event
from shoppulse.payments.reconciliation import (
    MATCHED,
    TOLERANCE,
    UNMATCHED_PAY,
    UNMATCHED_RECEIPT,
    match_payments_to_receipts,
    select_payments,
    select_receipts,
    reconcile,
)
from shoppulse.payments.settlement import (
    CONFIRMATION_SCHEMA,
    find_confirmed_payments,
    compute_settlement_status,
)
from shoppulse.plans.lineage import cached
from shoppulse.sinks.store import Table
from shoppulse.sources.feeds import ORDER, RECEIPT, Feed
from shoppulse.sources.lines import LineSource
from shoppulse.sources.tables import read_table, stream_parquet, stream_table
from shoppulse.streaming.batch import MicroBatch
from shoppulse.streaming.deliveries import merge_delivery
from shoppulse.streaming.revisions import prepare_key_revision
from shoppulse.streaming.runner import CATCH_UP_RUN, Flow, Run, run_on_lines, run_stages

PAIRS = Table(
    "pairs",
    "pay_seq bigint, receipt_seq bigint, tx_id string, order_id bigint, pay_ts timestamp, "
    "pay_channel string, receipt_ts timestamp",
    key=("pay_seq", "receipt_seq"),
    time="pay_ts",
)
RECONCILIATION_TABLES = {
    status: Table(status, f"status string, {PAIRS.schema}", PAIRS.key, ts_col)
    for status, ts_col in (
        (MATCHED, "pay_ts"),
        (UNMATCHED_PAY, "pay_ts"),
        (UNMATCHED_RECEIPT, "receipt_ts"),
    )
}
SETTLEMENTS = Table(
    "settlements",
    "order_id bigint, create_ts timestamp, pay_ts timestamp, receipt_ts timestamp, status string",
    key=("order_id",),
)
LEDGER = Table(
    "ledger", "tx_id string, pay_ts timestamp, receipt_ts timestamp", key=("tx_id",)
)

_TRANSACTIONS = Table("state/transactions", LEDGER.schema, LEDGER.key)
_PAYMENTS_AND_RECEIPTS = Table(
    "state/both_sides",
    "feed string, seq bigint, tx_id string, order_id bigint, pay_channel string, ts timestamp",
    time="ts",
)


def payment_pairs_job(
    spark: SparkSession,
    order_source: LineSource,
    receipt_source: LineSource,
    output: str,
    *,
    lower: timedelta = -TOLERANCE,
    upper: timedelta = TOLERANCE,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Join each payment to its transaction's receipts from ``lower`` to ``upper`` after it.

    Each pair is written once, in the micro-batch in which its second record arrives.
    """
    max_offset = max(abs(lower), abs(upper))

    def process_batch(batch: MicroBatch) -> None:
        new_rows = batch.rows.filter(is_non_empty("tx_id"))
        rows_in_range, revision = prepare_key_revision(
            batch, _PAYMENTS_AND_RECEIPTS, new_rows, ["tx_id"], max_offset, max_offset
        )
        revision.write(
            PAIRS,
            match_payments_to_receipts(
                *_split_payments_and_receipts(rows_in_range), lower, upper
            ),
        )

    sources = {ORDER: order_source, RECEIPT: receipt_source}
    return run_on_lines(
        spark, sources, output, run, process_batch, lower=lower, upper=upper
    ).read(PAIRS)


def reconcile_job(
    spark: SparkSession,
    order_source: LineSource,
    receipt_source: LineSource,
    output: str,
    *,
    tolerance: timedelta = TOLERANCE,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Classify payments and receipts as matched or unmatched within ``tolerance``.

    Returns the union of the ``matched``, ``unmatched_pay`` and ``unmatched_receipt`` tables.
    A record is reported as unmatched once the *other* feed's event time has passed its tolerance,
    so a lagging feed raises no false alerts. The report is retracted if a match arrives later.
    """

    def process_batch(batch: MicroBatch) -> None:
        new_rows = batch.rows.filter(is_non_empty("tx_id") | _is_from_feed(RECEIPT))
        order_clock = batch.feed_clock(ORDER.name)
        receipt_clock = batch.feed_clock(RECEIPT.name)
        clocks = {UNMATCHED_PAY: receipt_clock, UNMATCHED_RECEIPT: order_clock}
        due = order_clock.newly_due(tolerance) | receipt_clock.newly_due(tolerance)
        rows_in_range, revision = prepare_key_revision(
            batch,
            _PAYMENTS_AND_RECEIPTS,
            new_rows,
            ["tx_id"],
            before=tolerance,
            after=tolerance,
            due=due,
        )
        with cached(
            match_payments_to_receipts(
                *_split_payments_and_receipts(rows_in_range), -tolerance, tolerance
            )
        ) as pairs:
            outcomes = reconcile(*_split_payments_and_receipts(rows_in_range), pairs)
            for status, table in RECONCILIATION_TABLES.items():
                rows = outcomes.filter(col("status") == status)
                if status in clocks:
                    rows = rows.filter(
                        clocks[status].has_passed(
                            shift_timestamp(table.time, tolerance)
                        )
                    )
                revision.write(table, rows)

    sources = {ORDER: order_source, RECEIPT: receipt_source}
    store = run_on_lines(
        spark, sources, output, run, process_batch, tolerance=tolerance
    )
    matched, unmatched_payments, unmatched_receipts = (
        store.read(table) for table in RECONCILIATION_TABLES.values()
    )
    return matched.unionByName(unmatched_payments).unionByName(unmatched_receipts)


def settlement_job(
    spark: SparkSession,
    order_events_path: str,
    receipts_path: str,
    output: str,
    *,
    timeout: timedelta = PAY_TIMEOUT,
    tolerance: timedelta = TOLERANCE,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Maintain each order's latest settlement status from the order event and receipt streams.

    Receipts have no order ID and create events have no transaction ID, so the job has two stages.
    The first confirms payments by ``tx_id``; the second merges those confirmations with the other
    events by ``order_id``. Rewriting a confirmation after a crash does not change the result.
    """
    confirmations_path = f"{output}/state/confirmations"
    events = stream_table(spark, order_events_path, "order_events", run.batch_limit)
    payments_and_receipts = _union_payments_and_receipts(
        events.filter(is_event(PAY)),
        stream_table(spark, receipts_path, "receipts", run.batch_limit),
    )

    def write_confirmations(batch: MicroBatch) -> None:
        rows_in_range, _ = prepare_key_revision(
            batch,
            _PAYMENTS_AND_RECEIPTS,
            batch.rows,
            ["tx_id"],
            before=tolerance,
            after=tolerance,
        )
        find_confirmed_payments(
            *_split_payments_and_receipts(rows_in_range), tolerance
        ).write.mode("append").parquet(confirmations_path)

    def upsert_settlements(batch: MicroBatch) -> None:
        batch.store.upsert(SETTLEMENTS, batch.rows)

    confirmations = stream_parquet(spark, confirmations_path, CONFIRMATION_SCHEMA)
    statuses = compute_settlement_status(events, confirmations, timeout)
    return run_stages(
        run,
        Flow(
            payments_and_receipts,
            f"{output}/state/confirming",
            write_confirmations,
            tolerance=tolerance,
        ),
        Flow(statuses, output, upsert_settlements, reads_once=True, timeout=timeout),
    ).read(SETTLEMENTS)


def open_transactions_job(
    spark: SparkSession,
    order_events_path: str,
    receipts_path: str,
    new_orders: LineSource,
    new_receipts: LineSource,
    output: str,
) -> DataFrame:
    """Merge an incremental delivery into the ledger of transactions missing a payment or receipt.

    The first run bootstraps the ledger from the stored tables. Returns open entries as
    ``still_open`` or ``new_open``, and entries closed by this delivery as ``cleared``.
    """

    def process_batch(batch: MicroBatch) -> None:
        store = batch.store
        is_complete = all_not_null("pay_ts", "receipt_ts")
        feed_by_ts_col = {"pay_ts": ORDER, "receipt_ts": RECEIPT}
        updates = (
            batch.rows.filter(is_non_empty("tx_id"))
            .groupBy("tx_id")
            .agg(
                *(
                    _earliest_ts(feed).alias(ts_col)
                    for ts_col, feed in feed_by_ts_col.items()
                )
            )
        )
        earliest_times = {
            ts_col: least(ts_col, f"stored.{ts_col}") for ts_col in feed_by_ts_col
        }
        merged = store.with_stored(_TRANSACTIONS, updates).withColumns(earliest_times)
        was_open = all_not_null("stored") & ~all_not_null(
            "stored.pay_ts", "stored.receipt_ts"
        )
        with cached(merged) as transactions:
            store.upsert(
                LEDGER,
                transactions.filter(was_open | ~is_complete),
                deleted=is_complete,
            )
            store.upsert(_TRANSACTIONS, transactions)

    history = _union_payments_and_receipts(
        read_table(spark, order_events_path, "order_events"),
        read_table(spark, receipts_path, "receipts"),
    )
    store = merge_delivery(
        history, {ORDER: new_orders, RECEIPT: new_receipts}, output, process_batch
    )
    status = (
        when(col("deleted"), "cleared")
        .when(col("before").isNull(), "new_open")
        .otherwise("still_open")
    )
    entries = store.last_step_effect(LEDGER)
    return entries.select("tx_id", status.alias("status"), "pay_ts", "receipt_ts")


def _is_from_feed(feed: Feed) -> Column:
    return col("feed") == feed.name


def _earliest_ts(feed: Feed) -> Column:
    return F.min(when(_is_from_feed(feed), col("ts")))


def _split_payments_and_receipts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    payments = select_payments(df.filter(_is_from_feed(ORDER)))
    return payments, select_receipts(df.filter(_is_from_feed(RECEIPT)))


def _union_payments_and_receipts(
    order_events: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Union both tables in the parsed feed schema, keeping rows with a ``ts`` and a ``tx_id``."""
    return (
        order_events.withColumn("feed", lit(ORDER.name))
        .unionByName(
            receipts.withColumn("feed", lit(RECEIPT.name)), allowMissingColumns=True
        )
        .filter(all_not_null("ts") & is_non_empty("tx_id"))
    )
