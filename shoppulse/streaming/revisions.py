"""Incremental recomputation of results that late events may change.

Spark's built-in streaming windows and joins must either drop late rows or keep unbounded state,
and cannot retract an emitted row. These helpers keep a compact history in Parquet instead. Each
micro-batch recomputes only the keys and event-time ranges that its rows can affect, using the same
skew-resistant operators as a backfill, and writes only the changes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shoppulse.functions.time import ZERO, shift_timestamp
from shoppulse.operators.ranking import top_n
from shoppulse.operators.sliding import SlidingWindows, merge_spans, top_n_per_window
from shoppulse.plans.lineage import materialize
from shoppulse.plans.periods import Periods
from shoppulse.sinks.store import Table, null_safe_semi_join
from shoppulse.streaming.batch import MicroBatch


@dataclass(frozen=True)
class Revision:
    """The scope of results that a micro-batch may change: the ``touched`` keys in ``periods``."""

    batch: MicroBatch
    touched: DataFrame
    periods: Periods

    @cached_property
    def keys(self) -> DataFrame:
        """The distinct keys, materialized so Spark can use their size to plan a broadcast join."""
        return materialize(self.touched.distinct())

    def stored(self, table: Table, periods: Periods | None = None) -> DataFrame:
        """Read the rows for the affected keys in ``periods``, which default to the revision's."""
        store = self.batch.store
        periods = self.periods if periods is None else periods
        return store.read(table, periods, self.keys if table in store else None)

    def write(self, table: Table, df: DataFrame, wait: timedelta | None = None) -> None:
        """Replace the affected results with ``df``, omitting rows whose ``wait`` has not passed."""
        if wait is not None:
            df = df.filter(
                self.batch.clock.has_passed(shift_timestamp(table.time, wait))
            )
        self.batch.store.swap(
            table, self.stored(table), df.filter(self.periods.hold(table.time))
        )


def prepare_key_revision(
    batch: MicroBatch,
    history: Table,
    events_df: DataFrame,
    key_cols: Sequence[str],
    before: timedelta = ZERO,
    after: timedelta | None = ZERO,
    due: Periods = Periods(),
) -> tuple[DataFrame, Revision]:
    """Append ``events_df`` to ``history``, and return the events to reprocess and the revision.

    An event at time ``t`` affects its key's results from ``t - before`` to ``t + after``, with no
    upper bound if ``after`` is ``None``. Deferred results that are now ``due`` are recomputed too,
    even if their keys have no new events.
    """
    events_df = events_df.to(history.fields)
    periods = batch.periods
    if after is None:
        periods, after = periods.onwards(), ZERO
    affected_df = events_df.unionByName(batch.store.read(history, due))
    revision = Revision(
        batch, affected_df.select(*key_cols), periods.widened(before, after) | due
    )
    prior_df = revision.stored(
        history, revision.periods.widened(before=after, after=before)
    )
    batch.store.append(history, events_df)
    return events_df.unionByName(prior_df), revision


def prepare_span_revision(
    batch: MicroBatch,
    history_name: str,
    spans_df: DataFrame,
    key_col: str,
    windows: SlidingWindows,
) -> tuple[DataFrame, DataFrame, Revision]:
    """Append ``spans_df`` to the table ``history_name``, for a result computed per ``key_col``.

    Returns the prior spans with the same keys that overlap the affected windows, the new spans and
    the revision.
    """
    store = batch.store
    window_ends = batch.window_ends(windows.size)
    spans_df = merge_spans(spans_df).withColumn("first_end", windows.end(col("first")))
    history = Table(
        f"state/{history_name}", spans_df.schema.toNullable().toDDL(), time="first_end"
    )
    has_history = history in store
    prior_df = store.read(history, window_ends.widened(windows.size))
    store.append(history, spans_df)
    new_df = store.latest_changes(history).select(history.columns)
    revision = Revision(batch, new_df.select(key_col).dropna(), window_ends)
    return (
        null_safe_semi_join(prior_df, revision.keys) if has_history else prior_df,
        new_df,
        revision,
    )


def update_top_n(
    batch: MicroBatch,
    spans_df: DataFrame,
    windows: SlidingWindows,
    n: int,
    ranking: Table,
) -> None:
    """Update a top-N table of ``window_end``, ``rank``, a key and its count with new spans.

    Counts only increase, so a window's top N can only come from its previous top N and the keys
    with a new span. Only the latter are recounted.
    """
    *_, key_col, count_col = ranking.columns
    history_name = f"{ranking.name.removeprefix('state/')}_spans"
    prior_df, new_df, revision = prepare_span_revision(
        batch, history_name, spans_df, key_col, windows
    )
    top_n_df = top_n_per_window(
        prior_df.unionByName(new_df), key_col, windows, n, count_col
    )
    if ranking in batch.store:
        candidates_df = (
            top_n_df.unionByName(batch.store.read(ranking, revision.periods))
            .groupBy("window_end", key_col)
            .agg(F.max(count_col).alias(count_col))
        )
        top_n_df = top_n(candidates_df, ["window_end"], [desc(count_col), key_col], n)
    batch.store.revise(ranking, top_n_df, revision.periods)
