"""Tables that are backfilled from history once, then updated incrementally with each delivery."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from shoppulse.plans.lineage import cached, scratch_scope
from shoppulse.session import use_job_defaults
from shoppulse.sinks.store import Store
from shoppulse.sources.feeds import Feed, parse_all
from shoppulse.sources.lines import LineSource
from shoppulse.streaming.batch import MicroBatch
from shoppulse.streaming.runner import BatchHandler, with_quarantine


def merge_delivery(
    history_df: DataFrame,
    delivery: Mapping[Feed, LineSource],
    output_dir: str,
    batch_handler: BatchHandler,
    **settings: object,
) -> Store:
    """Backfill from ``history_df`` if not yet done, then apply the valid lines of ``delivery``.

    The merge is idempotent: a delivery is identified by a content fingerprint, so a duplicate is
    skipped even under another name. Readers see the previous snapshot until the delivery commits.
    Returns the store as of that commit, regardless of later writes.
    """
    spark = history_df.sparkSession
    store = Store(spark, output_dir)
    store.keep_settings(**settings)

    def apply_once(label: str, df: DataFrame, handler: BatchHandler) -> None:
        if not store.is_done(label):
            store.tidy()
            with store.step(label):
                handler(MicroBatch(df, store, label))

    with use_job_defaults(spark), scratch_scope(spark):
        parsed_df = parse_all(
            {feed: source.read(spark) for feed, source in delivery.items()}
        )
        with cached(parsed_df) as lines_df:
            label = _fingerprint(lines_df)
            apply_once("history", history_df, batch_handler)
            apply_once(label, lines_df, with_quarantine(batch_handler, output_dir))
    return Store(spark, output_dir, as_of=label)


def _fingerprint(df: DataFrame) -> str:
    row_count, checksum = df.agg(
        count("*"), F.hex(bit_xor(xxhash64(*df.columns)))
    ).first()
    return f"delivery-{row_count}-{checksum or 0}"
