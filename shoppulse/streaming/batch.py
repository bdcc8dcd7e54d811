"""The micro-batch context and event-time clocks passed to a job's ``foreachBatch`` handler."""

from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shoppulse.functions.time import DAY, ZERO, timestamp_literal, to_micros
from shoppulse.plans.periods import MAX_TIME, Periods
from shoppulse.sinks.store import Store, Table

# An isolated timestamp more than this far ahead of all others is treated as an outlier.
_MAX_CLOCK_JUMP = DAY


@dataclass(frozen=True)
class EventTimeClock:
    """Event time before and after a micro-batch, in epoch microseconds; ``None`` until started."""

    before: int | None
    now: int | None
    input_ended: bool = False

    def newly_reached(self, wait: timedelta = ZERO) -> Periods:
        """Return exactly the times ``t`` for which the clock reached ``t + wait`` in this batch."""
        start = -MAX_TIME if self.before is None else self.before - to_micros(wait) + 1
        if self.input_ended:
            return Periods.of([(start, MAX_TIME)])
        return Periods.of(
            [] if self.now is None else [(start, self.now - to_micros(wait))]
        )

    def newly_due(self, wait: timedelta) -> Periods:
        """Return exactly the times ``t`` whose deadline ``t + wait`` expired in this batch."""
        return self.newly_reached(wait + timedelta.resolution)

    def has_passed(self, deadline: Column) -> Column:
        """Return whether the clock is past ``deadline`` or the input has ended."""
        if self.input_ended or self.now is None:
            return lit(self.input_ended)
        return deadline < timestamp_literal(self.now)


@dataclass(frozen=True)
class MicroBatch:
    """A job's new ``rows``, and the ``store`` holding its state from earlier batches."""

    rows: DataFrame
    store: Store
    label: str
    is_last: bool = False

    @cached_property
    def periods(self) -> Periods:
        """The event-time ranges that cover the new rows."""
        return Periods.covering(self.rows)

    def window_ends(self, window_size: timedelta) -> Periods:
        """Return the end-time ranges of windows with new rows. Advances the :attr:`clock`."""
        return (
            self.periods.widened(after=window_size)
            if self.clock.now is not None
            else Periods()
        )

    @cached_property
    def newest(self) -> EventTimeClock:
        """The maximum event time seen so far, outliers included, for rules defined on it."""
        return self._move("newest", self.periods)

    @cached_property
    def clock(self) -> EventTimeClock:
        """The event-time clock used to expire deadlines. It is committed with the batch.

        It tracks the maximum event time, but jumps ahead by more than a day only once a second
        nearby timestamp confirms the jump. A single outlier thus cannot expire every deadline.
        """
        return self._move_warily("clock", self.periods)

    def feed_clock(self, feed: str, wary: bool = True) -> EventTimeClock:
        """Advance and return the clock of one feed. Call it once per batch.

        Behaves like :attr:`clock` if ``wary`` is true, and like :attr:`newest` otherwise.
        """
        periods = Periods.covering(self.rows.filter(col("feed") == feed))
        return (self._move_warily if wary else self._move)(f"{feed} clock", periods)

    def hold_until_due(
        self, pending: Table, changed_df: DataFrame, is_due: Column
    ) -> DataFrame:
        """Buffer results that are not yet due in the table ``pending``.

        Returns all rows of ``changed_df``, due or not, and the pending rows that are now due.
        """
        changed_df = changed_df.to(pending.fields)
        unchanged_df = self.store.read(pending).join(
            changed_df, list(pending.key), "left_anti"
        )
        self.store.replace(
            pending, changed_df.unionByName(unchanged_df).filter(~is_due)
        )
        return changed_df.unionByName(unchanged_df.filter(is_due))

    def _move(self, name: str, periods: Periods) -> EventTimeClock:
        before = now = self.store.progress.get(name)
        if periods and (before is None or periods.end > before):
            now = self.store.progress[name] = periods.end
        return EventTimeClock(before, now)

    def _move_warily(self, name: str, periods: Periods) -> EventTimeClock:
        progress = self.store.progress
        stored_times = [progress.get(name), *progress.get(f"{name} doubts", [])]
        periods |= Periods.of((time, time) for time in stored_times if time is not None)
        ranges = list(periods.bridged(_MAX_CLOCK_JUMP).ranges)
        outliers = []
        while len(ranges) > 1 and ranges[-1][0] == ranges[-1][1] != stored_times[0]:
            outliers.append(ranges.pop()[0])
        progress[f"{name} doubts"] = outliers
        return replace(self._move(name, Periods.of(ranges)), input_ended=self.is_last)


def get_closed_periods(store: Store) -> Periods:
    """Return the window end times that event time has reached. Later windows are still open."""
    return Periods.of([(-MAX_TIME, _get_event_time_progress(store))])


def get_open_periods(store: Store) -> Periods:
    """Return the complement of :func:`get_closed_periods`."""
    return Periods.of([(_get_event_time_progress(store) + 1, MAX_TIME)])


def _get_event_time_progress(store: Store) -> int:
    return store.progress.get("newest", store.progress.get("clock", -MAX_TIME))
