"""Reconcile payments from order events with receipts from payment providers.

Transaction ids are matched exactly and may be duplicated on either side. The functions expect
inputs in the format returned by :func:`select_payments` and :func:`select_receipts`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    unix_micros,
    when,
)

from shoppulse.functions.conditions import is_non_empty, all_not_null
from shoppulse.functions.time import SECOND, epoch_seconds, utc_day
from shoppulse.operators.ordered import with_row_number
from shoppulse.operators.temporal import join_earliest_within, interval_join
from shoppulse.plans.skew import salted_join

TOLERANCE = 5 * SECOND

MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def select_payments(order_events: DataFrame) -> DataFrame:
    """Select payments: order events of any type that have a timestamp and a transaction id."""
    return order_events.filter(all_not_null("ts") & is_non_empty("tx_id")).select(
        col("seq").alias("pay_seq"), "tx_id", "order_id", col("ts").alias("pay_ts")
    )


def select_receipts(receipts: DataFrame) -> DataFrame:
    """Select receipts with a timestamp. Those without a transaction id are kept but never match."""
    return receipts.filter(all_not_null("ts")).select(
        col("seq").alias("receipt_seq"),
        "tx_id",
        "pay_channel",
        col("ts").alias("receipt_ts"),
    )


def match_payments_to_receipts(
    payments: DataFrame,
    receipts: DataFrame,
    lower: timedelta = -TOLERANCE,
    upper: timedelta = TOLERANCE,
) -> DataFrame:
    """Join each payment to all receipts of its transaction from ``lower`` to ``upper`` after it."""
    return interval_join(
        payments, receipts, "tx_id", ("pay_ts", "receipt_ts"), lower, upper
    )


def reconcile(payments: DataFrame, receipts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Union the matched pairs with the unmatched payments and receipts, labeled by ``status``.

    ``pairs`` is the output of :func:`match_payments_to_receipts`.
    """

    def find_unmatched(df: DataFrame, seq_col: str, status: str) -> DataFrame:
        unpaired = df.join(pairs.select(seq_col).distinct(), seq_col, "left_anti")
        return unpaired.withColumn("status", lit(status))

    unmatched = find_unmatched(payments, "pay_seq", UNMATCHED_PAY).unionByName(
        find_unmatched(receipts, "receipt_seq", UNMATCHED_RECEIPT),
        allowMissingColumns=True,
    )
    matched = pairs.withColumn("status", lit(MATCHED))
    return matched.unionByName(unmatched)


def reconcile_one_to_one(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Match the k-th payment of a transaction to its k-th receipt, with no time limit.

    Every input row appears exactly once, so surplus payments or receipts remain unmatched.
    """

    def rank_within_transaction(df: DataFrame, prefix: str) -> DataFrame:
        order_by = [unix_micros(f"{prefix}_ts"), col(f"{prefix}_seq")]
        return with_row_number(df, ["tx_id"], order_by, "turn")

    status = (
        when(col("receipt_seq").isNull(), UNMATCHED_PAY)
        .when(col("pay_seq").isNull(), UNMATCHED_RECEIPT)
        .otherwise(MATCHED)
    )
    paired = rank_within_transaction(payments, "pay").join(
        rank_within_transaction(receipts, "receipt"), ["tx_id", "turn"], "full"
    )
    return paired.select(
        status.alias("status"),
        "tx_id",
        "pay_seq",
        "receipt_seq",
        "order_id",
        "pay_channel",
        _lag_seconds(),
    )


def settlement_by_channel(
    payments: DataFrame, receipts: DataFrame, tolerance: timedelta = TOLERANCE
) -> DataFrame:
    """Count prompt, slow and orphan receipts per day and provider.

    A receipt is prompt if its transaction has a payment within ``tolerance``, slow if it only has
    payments outside that range, and an orphan if it has no payment.
    """
    enriched_receipts = salted_join(
        receipts, _get_first_payments(payments, "first_pay_ts"), ["tx_id"], "left"
    )
    time_cols = ("receipt_ts", "pay_ts")
    return (
        join_earliest_within(
            enriched_receipts, payments, "tx_id", time_cols, -tolerance, tolerance
        )
        .groupBy(utc_day("receipt_ts").alias("receipt_day"), "pay_channel")
        .agg(
            count("*").alias("receipt_count"),
            count("pay_ts").alias("prompt_count"),
            (count("first_pay_ts") - count("pay_ts")).alias("slow_count"),
            (count("*") - count("first_pay_ts")).alias("orphan_count"),
        )
    )


def estimate_lag_quantiles(
    payments: DataFrame, receipts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-provider percentiles of the lag from first payment to receipt, in seconds."""
    fractions = [percent / 100 for percent in percentiles]
    return (
        salted_join(receipts, _get_first_payments(payments, "pay_ts"), ["tx_id"])
        .select("pay_channel", _lag_seconds())
        .groupBy("pay_channel")
        .agg(
            percentile_approx("lag_s", fractions, _RANK_ACCURACY).alias("lag_s"),
            count("*").alias("receipt_count"),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            "pay_channel", inline(arrays_zip("percentile", "lag_s")), "receipt_count"
        )
    )


def _get_first_payments(payments: DataFrame, output_col: str) -> DataFrame:
    return payments.groupBy("tx_id").agg(F.min("pay_ts").alias(output_col))


def _lag_seconds() -> Column:
    return (epoch_seconds("receipt_ts") - epoch_seconds("pay_ts")).alias("lag_s")
