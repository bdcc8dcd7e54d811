"""Run a streaming query into a job's output directory with exactly-once semantics.

Spark's checkpoint, stored in the same directory, determines the input of each micro-batch. The
store commits a batch's writes atomically and detects batches that Spark replays.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    input_file_name,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from shoppulse.files import list_names
from shoppulse.functions.time import to_interval_string
from shoppulse.plans.lineage import cached, materialize, scratch_scope
from shoppulse.session import use_job_defaults
from shoppulse.sinks.store import Store
from shoppulse.sinks.tables import append_batch, read_output_table
from shoppulse.sources.feeds import (
    Feed,
    select_malformed,
    parse_all,
    select_well_formed,
)
from shoppulse.sources.lines import LineSource, assign_sequence_numbers
from shoppulse.sources.tables import empty_table
from shoppulse.streaming.batch import MicroBatch

BatchHandler = Callable[[MicroBatch], None]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Run options for a streaming job. By default it processes all available input and stops.

    Attributes:
        every: Run continuously, triggering a micro-batch at this interval.
        batch_limit: Maximum number of input files or Kafka records per micro-batch. Jobs that
            depend on arrival order process a stored table in ``seq`` ranges of about that size.
        final: Treat the input as complete, so all timeouts fire and all sessions close at the end.
        show: Print each micro-batch's results to the console.
        show_rows: Maximum number of rows to print per table and micro-batch. Defaults to all.
    """

    every: timedelta | None = None
    batch_limit: int | None = None
    final: bool = False
    show: bool = False
    show_rows: int | None = None

    def __post_init__(self) -> None:
        if self.final and self.every is not None:
            raise ValueError("a job that keeps running has no final batch")


CATCH_UP_RUN = Run()
FINAL_RUN = Run(final=True)


class Flow:
    """A streaming DataFrame and the handler that writes its micro-batches to an output directory.

    ``settings`` are the job's parameters; later runs on the same directory must use the same values.

    Args:
        in_order: Whether the job depends on ``seq`` order, which a table's files may not follow.
            The stream must then read all available files at once, and is split by ``seq`` instead.
        reads_once: Whether ``apply`` runs a single action on the rows, so caching can be skipped.
        announce: Callback invoked with the store after each step is committed.
    """

    def __init__(
        self,
        stream: DataFrame,
        output: str,
        apply: BatchHandler,
        *,
        in_order: bool = False,
        reads_once: bool = False,
        announce: Callable[[Store], None] | None = None,
        **settings: object,
    ):
        self.stream = stream
        self.apply = apply
        self.in_order = in_order
        self.reads_once = reads_once
        self.announce = announce
        self.store = Store(stream.sparkSession, output)
        self.store.keep_settings(**settings)

    def start(self, run: Run) -> StreamingQuery:
        """Start the streaming query without blocking."""
        checkpoint = f"{self.store.path}/_checkpoint"
        # Without a batch limit, a single micro-batch consumes all remaining input, unless Spark
        # first has to replay an uncommitted batch.
        is_last = (
            run.final
            and not run.batch_limit
            and not _has_uncommitted_batch(self.store, checkpoint)
        )
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(
                lambda df, batch_id: self._take(df, str(batch_id), run, is_last)
            )
        )
        if run.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=to_interval_string(run.every))
        return writer.start()

    def finish(self, run: Run) -> None:
        """Signal end of input with an empty batch, unless the last micro-batch was already final."""
        progress = self.store.progress
        if "batch" in progress and not progress["ended"]:
            empty_df = empty_table(self.stream.sparkSession, self.stream.schema)
            self._step(empty_df, f"{progress['batch']}-end", run, is_last=True)

    def _take(self, df: DataFrame, batch_id: str, run: Run, is_last: bool) -> None:
        """Process the uncommitted part of a Spark micro-batch in one or more steps."""
        progress = self.store.progress
        is_replay = progress.get("batch") == batch_id
        if is_replay and progress["rest"] is None:
            # Force evaluation: Spark only commits its state store when the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        with scratch_scope(df.sparkSession):
            ranges = progress["rest"] if is_replay else self._seq_ranges(df, run)
            for part_df, suffix, remaining in _parts(df, ranges):
                is_last_step = is_last and remaining is None
                self._step(
                    part_df,
                    batch_id + suffix,
                    run,
                    is_last_step,
                    batch=batch_id,
                    rest=remaining,
                )

    def _seq_ranges(self, df: DataFrame, run: Run) -> list[int] | None:
        """Return ``[min_seq, max_seq, range_width]``, or ``None`` if the batch needs no splitting."""
        if not self.in_order or run.batch_limit is None:
            return None
        aggregates = F.min("seq"), F.max("seq"), approx_count_distinct("_file")
        with_file_name = df.withColumn("_file", input_file_name())
        min_seq, max_seq, file_count = with_file_name.agg(*aggregates).first()
        if file_count <= run.batch_limit:
            return None
        return [
            min_seq,
            max_seq,
            (max_seq - min_seq) * run.batch_limit // file_count + 1,
        ]

    def _step(
        self, df: DataFrame, label: str, run: Run, is_last: bool, **progress: object
    ) -> None:
        self.store.tidy()
        # Spark 4.1 fails to cache the direct output of a sort-based aggregate, whose sort order can
        # reference a dropped column. Adding any projection works around this.
        df = df.withColumn("_kept", lit(True))
        with nullcontext(df) if self.reads_once else cached(df), self.store.step(label):
            self.apply(MicroBatch(df.drop("_kept"), self.store, label, is_last))
            if self.in_order:
                self._warn_if_overtaken(df)
            self.store.progress.update(progress, ended=is_last)
        if self.announce:
            self.announce(self.store)
        if run.show:
            _show_results(self.store, run.show_rows)

    def _warn_if_overtaken(self, df: DataFrame) -> None:
        min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is not None:
            max_processed_seq = self.store.progress.get("seq", min_seq - 1)
            if min_seq <= max_processed_seq:
                _log.warning(
                    "seq %d came after seq %d and counts as later",
                    min_seq,
                    max_processed_seq,
                )
            self.store.progress["seq"] = max(max_processed_seq, max_seq)


def run_flows(run: Run, *flows: Flow) -> Store:
    """Run flows concurrently until their input is exhausted or one of them is stopped.

    Returns the last flow's store.
    """
    should_stop = all if run.every is None else any
    with use_job_defaults(flows[0].store.spark), ExitStack() as stack:
        queries = []
        for flow in flows:
            queries.append(flow.start(run))
            stack.callback(queries[-1].stop)
        while not should_stop([query.awaitTermination(1) for query in queries]):
            continue
        if run.final:
            for flow in flows:
                flow.finish(run)
    return flows[-1].store


def run_stages(run: Run, *flows: Flow) -> Store:
    """Like :func:`run_flows`, but for chained flows where each reads the previous flow's output."""
    if run.every is not None:
        return run_flows(run, *flows)
    for flow in flows:
        run_flows(run, flow)
    return flows[-1].store


def with_quarantine(apply: BatchHandler, output: str) -> BatchHandler:
    """Wrap a handler to receive only well-formed lines, writing the rest to ``output/quarantine``."""

    def process_batch(batch: MicroBatch) -> None:
        parsed = _ensure_sequence_numbers(batch)
        append_batch(select_malformed(parsed), f"{output}/quarantine", batch.label)
        apply(
            MicroBatch(
                select_well_formed(parsed), batch.store, batch.label, batch.is_last
            )
        )

    return process_batch


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the malformed lines quarantined by a job."""
    schema = "feed string, seq bigint, line string, reject_reason string"
    return read_output_table(spark, f"{output}/quarantine", schema)


def run_on_lines(
    spark: SparkSession,
    sources: Mapping[Feed, LineSource],
    output: str,
    run: Run,
    apply: BatchHandler,
    *,
    in_order: bool = False,
    announce: Callable[[Store], None] | None = None,
    **settings: object,
) -> Store:
    """Run a streaming job that passes the well-formed lines of each micro-batch to ``apply``.

    Keyword arguments are forwarded to :class:`Flow`.
    """
    streams = {
        feed: source.stream(spark, run.batch_limit) for feed, source in sources.items()
    }
    # Lines that are assigned sequence numbers on read are always in order.
    in_order = in_order and all("seq" in stream.columns for stream in streams.values())
    if in_order and run.batch_limit:
        streams = {feed: source.stream(spark) for feed, source in sources.items()}
    lines = parse_all(streams)
    handler = with_quarantine(apply, output)
    flow = Flow(
        lines, output, handler, in_order=in_order, announce=announce, **settings
    )
    return run_flows(run, flow)


def print_reports(reports: DataFrame, *order_by: str) -> None:
    """Print the ``report`` column in the given order, fetching one partition at a time."""
    for (report,) in reports.orderBy(*order_by).select("report").toLocalIterator():
        print(report)


def _has_uncommitted_batch(store: Store, checkpoint: str) -> bool:
    """Return whether the checkpoint has a micro-batch that was planned but never committed."""

    def get_latest_batch_id(log_name: str) -> int:
        names = list_names(store.spark, f"{checkpoint}/{log_name}")
        return max((int(name) for name in names if name.isdigit()), default=-1)

    return get_latest_batch_id("offsets") > get_latest_batch_id("commits")


def _parts(
    df: DataFrame, ranges: list[int] | None
) -> Iterator[tuple[DataFrame, str, list[int] | None]]:
    """Split a batch by ``seq``, yielding each range's rows, label suffix and remaining ranges."""
    if ranges is None:
        yield df, "", None
        return
    min_seq, max_seq, range_width = ranges
    starts = range(min_seq, max_seq + 1, range_width)
    df = materialize(df.repartitionByRange(len(starts), "seq"))
    for start in starts:
        end = min(start + range_width - 1, max_seq)
        remaining = [end + 1, max_seq, range_width] if end < max_seq else None
        yield df.filter(col("seq").between(start, end)), f"-from-{start}", remaining


def _ensure_sequence_numbers(batch: MicroBatch) -> DataFrame:
    """Return the batch's lines with ``seq``, continuing the job's counter if the source has none."""
    if "origin" not in batch.rows.columns:
        return batch.rows
    if "seq" in batch.rows.columns:
        raise ValueError(
            "the sources of one job must all be tables, or all text files or topics"
        )
    start = batch.store.progress.get("lines", 0)
    lines = assign_sequence_numbers(batch.rows, start)
    batch.store.progress["lines"] = start + lines.count()
    return lines


def _show_results(store: Store, limit: int | None) -> None:
    for table in store.written:
        if not table.name.startswith("state/"):
            changes = store.latest_changes(table).drop("step")
            changes = changes if limit is None else changes.limit(limit)
            row_json = to_json(struct("*"), {"timeZone": "UTC"})
            for (change,) in changes.select(row_json).toLocalIterator():
                print(f"{table.name}> {change}")
