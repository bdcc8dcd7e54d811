"""Track order settlement from creation through payment to the provider's receipt."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, lit, struct, when

from shoppulse.functions.conditions import is_non_empty, all_not_null
from shoppulse.functions.time import shift_timestamp
from shoppulse.operators.temporal import join_earliest_within
from shoppulse.orders.timeouts import (
    PAY,
    PAY_TIMEOUT,
    REFUND,
    is_event,
    aggregate_milestones,
)
from shoppulse.payments.reconciliation import TOLERANCE
from shoppulse.plans.lineage import materialize
from shoppulse.plans.skew import salted_join

CONFIRMATION_SCHEMA = (
    "seq bigint, order_id bigint, event_type string, ts timestamp, receipt_ts timestamp"
)


def find_confirmed_payments(
    payments: DataFrame, receipts: DataFrame, tolerance: timedelta = TOLERANCE
) -> DataFrame:
    """Return payments that have a receipt within ``tolerance``, formatted as pay events.

    ``receipt_ts`` is the timestamp of the earliest matching receipt.
    """
    time_cols = ("pay_ts", "receipt_ts")
    joined = join_earliest_within(
        payments, receipts, "tx_id", time_cols, -tolerance, tolerance
    )
    return joined.filter(all_not_null("receipt_ts")).select(
        col("pay_seq").alias("seq"),
        "order_id",
        lit(PAY).alias("event_type"),
        col("pay_ts").alias("ts"),
        "receipt_ts",
    )


def compute_settlement_status(
    order_events: DataFrame, confirmations: DataFrame, timeout: timedelta = PAY_TIMEOUT
) -> DataFrame:
    """Classify each created order as ``unpaid``, ``paid_late``, ``unconfirmed`` or ``settled``.

    The status is based on the order's first payment. ``confirmations`` is the output of
    :func:`find_confirmed_payments` and may contain duplicates; the earliest receipt for each
    payment is used. Supports both batch and streaming DataFrames.
    """
    is_unconfirmed = col("receipt_ts").isNull()
    first_payment = F.min(
        when(is_event(PAY), struct("ts", "seq", is_unconfirmed, "receipt_ts"))
    )
    status = (
        when(col("pay_ts").isNull(), "unpaid")
        .when(col("pay_ts") >= shift_timestamp("create_ts", timeout), "paid_late")
        .when(is_unconfirmed, "unconfirmed")
        .otherwise("settled")
    )
    events = order_events.unionByName(confirmations, allowMissingColumns=True)
    orders = aggregate_milestones(
        events, first_payment["receipt_ts"].alias("receipt_ts")
    )
    return orders.filter(all_not_null("create_ts")).withColumn("status", status)


def detect_double_charges(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find orders paid under multiple transaction ids and count the refunds still owed.

    Duplicate pay events share a transaction id and do not count as a double charge. One refund is
    owed for each provider-confirmed charge after the first, minus refunds already issued. Receipts
    have no order id, so a transaction id shared by several orders, such as a placeholder, cannot
    be confirmed for any of them and is counted in ``unverifiable_charges``.
    """
    deduplicated_events = materialize(
        order_events.filter(
            all_not_null("order_id") & is_non_empty("tx_id") & is_event(PAY, REFUND)
        )
        .select("order_id", "event_type", "tx_id")
        .distinct()
    )
    transactions = (
        deduplicated_events.filter(is_event(PAY))
        .unionByName(receipts.select("tx_id"), allowMissingColumns=True)
        .groupBy("tx_id")
        .agg(
            (F.min("order_id") < F.max("order_id")).alias("shared"),
            bool_or(col("order_id").isNull()).alias("has_receipt"),
        )
    )
    is_confirmed = col("has_receipt") & ~col("shared")
    refunds_owed = greatest(col("confirmed_charges") - 1 - col("refunds"), lit(0))
    return (
        salted_join(deduplicated_events, transactions, ["tx_id"], "left")
        .groupBy("order_id")
        .agg(
            count_if(is_event(PAY)).alias("charges"),
            count_if(is_event(PAY) & is_confirmed).alias("confirmed_charges"),
            count_if(is_event(PAY) & col("shared")).alias("unverifiable_charges"),
            count_if(is_event(REFUND)).alias("refunds"),
        )
        .filter(col("charges") > 1)
        .withColumn("refunds_owed", refunds_owed)
    )
