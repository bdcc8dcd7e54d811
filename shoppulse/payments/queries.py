"""Entry points that run the reconciliation jobs and reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.payments import jobs, reconciliation, settlement
from shoppulse.plans.lineage import new_scratch_path
from shoppulse.sources.catalog import get_line_table, load, table_path
from shoppulse.sources.feeds import ORDER, RECEIPT
from shoppulse.sources.lines import LineSource
from shoppulse.streaming.runner import FINAL_RUN


def payment_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed payment to its transaction's receipts within five seconds."""
    return jobs.payment_pairs_job(
        spark, *_get_line_sources(data_dir), new_scratch_path(spark)
    )


def reconciliation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify streamed payments and receipts as matched or unmatched."""
    return jobs.reconcile_job(
        spark, *_get_line_sources(data_dir), new_scratch_path(spark), run=FINAL_RUN
    )


def order_settlement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored order's settlement status across creation, payment and receipt."""
    return jobs.settlement_job(
        spark, *_get_table_paths(data_dir), new_scratch_path(spark)
    )


def open_transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order and receipt feeds into the open transaction ledger built from history."""
    output = new_scratch_path(spark)
    return jobs.open_transactions_job(
        spark, *_get_table_paths(data_dir), *_get_line_sources(data_dir), output
    )


def tx_reconcile_any_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stored payments and receipts one to one."""
    return reconciliation.reconcile_one_to_one(
        *_load_payments_and_receipts(spark, data_dir)
    )


def settlement_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-time, late and orphaned receipts per provider and day."""
    return reconciliation.settlement_by_channel(
        *_load_payments_and_receipts(spark, data_dir)
    )


def receipt_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate receipt lag quantiles for each provider."""
    return reconciliation.estimate_lag_quantiles(
        *_load_payments_and_receipts(spark, data_dir)
    )


def double_charged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were charged more than once and the refunds they are owed."""
    order_events = load(spark, data_dir, "order_events")
    return settlement.detect_double_charges(
        order_events, load(spark, data_dir, "receipts")
    )


def _get_line_sources(data_dir: str) -> tuple[LineSource, LineSource]:
    return get_line_table(data_dir, ORDER), get_line_table(data_dir, RECEIPT)


def _get_table_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "order_events"), table_path(data_dir, "receipts")


def _load_payments_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    payments = reconciliation.select_payments(load(spark, data_dir, "order_events"))
    return payments, reconciliation.select_receipts(load(spark, data_dir, "receipts"))
