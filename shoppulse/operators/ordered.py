"""Skew-resistant running aggregates that avoid sorting a hot key in a single task.

"Previous event", "next payment", "maximum event time" and "k-th receipt" all aggregate the rows
preceding the current one. A plain window does that in one task per key. Here a hot key is split
into range buckets along the sort order, each bucket runs its own window, and the aggregates of the
earlier buckets are merged in afterwards: a two-level prefix scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from shoppulse.plans.skew import range_bucket_hot_keys


@dataclass(frozen=True)
class Fold:
    """An aggregate that can be computed per bucket and merged.

    ``running`` aggregates a sorted frame, ``whole`` aggregates an unsorted bucket given each row's
    position, and ``join`` merges the partial results of an earlier and a later range of rows.
    """

    value: Column
    running: Callable[[Column], Column]
    whole: Callable[[Column, Column], Column]
    join: Callable[[Column, Column], Column]


def total(value: Column) -> Fold:
    """Build a fold for the sum of preceding values, or 0 if there are none."""
    return Fold(
        value,
        running=F.sum,
        whole=lambda values, _: F.sum(values),
        join=lambda earlier, later: coalesce(earlier, lit(0)) + coalesce(later, lit(0)),
    )


def greatest(value: Column) -> Fold:
    """Build a fold for the maximum preceding value, or null if there is none."""
    return Fold(
        value, running=F.max, whole=lambda values, _: F.max(values), join=F.greatest
    )


def least(value: Column) -> Fold:
    """Build a fold for the minimum preceding value, or null if there is none."""
    return Fold(
        value, running=F.min, whole=lambda values, _: F.min(values), join=F.least
    )


def latest(value: Column) -> Fold:
    """Build a fold for the last non-null preceding value."""
    return Fold(
        value,
        running=lambda values: last(values, ignorenulls=True),
        whole=lambda values, position: max_by(
            values, when(values.isNotNull(), position)
        ),
        join=lambda earlier, later: coalesce(later, earlier),
    )


def by_arrival() -> list[Column]:
    """Return the sort columns for arrival order."""
    return [col("seq")]


def by_event_time() -> list[Column]:
    """Return the sort columns for event-time order, with ties broken by arrival."""
    return [unix_micros("ts"), col("seq")]


def event_position() -> Column:
    """Encode :func:`by_event_time` as a number that, unlike a struct, aggregates without a sort."""
    return unix_micros("ts").cast("decimal(19, 0)") * lit(Decimal(2**64)) + col("seq")


def reverse_order(order_by: Sequence[Column]) -> list[Column]:
    """Return sort columns that reverse ``order_by``."""
    return [bitwise_not(column) for column in order_by]


def with_prior_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], /, **folds: Fold
) -> DataFrame:
    """Add one column per fold, computed over the strictly preceding rows of the same key.

    ``order_by`` must contain non-null integer columns. With no keys, the whole table is one
    sequence. The input is sampled eagerly once, and scanned once more if there is a hot key.
    """

    def build_window_exprs(*partition_cols: str) -> dict[str, Column]:
        window = _preceding_rows_window(partition_cols, order_by)
        return {
            name: fold.running(fold.value).over(window) for name, fold in folds.items()
        }

    bucket = range_bucket_hot_keys(df, keys, order_by)
    if bucket is None:
        return df.withColumns(
            {
                name: folds[name].join(lit(None), value)
                for name, value in build_window_exprs(*keys).items()
            }
        )

    df = df.withColumn("_piece", bucket)
    partials = df.withColumns(
        {**build_window_exprs(*keys, "_piece"), "_carry_key": struct(*keys, "_piece")}
    )
    # Safe to broadcast: one row per bucket, bounded by the number of shuffle partitions.
    prefixes = broadcast(_compute_bucket_prefixes(df, keys, order_by, folds))
    return (
        partials.join(prefixes, "_carry_key", "left")
        .withColumns(
            {
                name: fold.join(col("_carry")[name], col(name))
                for name, fold in folds.items()
            }
        )
        .drop("_piece", "_carry_key", "_carry")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    counted = with_prior_aggregates(df, keys, order_by, **{output_col: total(lit(1))})
    return counted.withColumn(output_col, col(output_col) + 1)


def with_max_event_time(
    df: DataFrame, keys: Sequence[str] = (), start: Column | None = None
) -> DataFrame:
    """Add ``clock``, the running maximum of ``ts`` in arrival order, including the current row.

    ``start`` is the maximum event time seen before the first input row.
    """
    prior_max_df = with_prior_aggregates(
        df, keys, by_arrival(), clock=greatest(col("ts"))
    )
    return prior_max_df.withColumn("clock", F.greatest("clock", "ts", lit(start)))


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_bucket_prefixes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    folds: dict[str, Fold],
) -> DataFrame:
    """For each bucket of a hot key, compute the folds over all preceding buckets of that key."""
    position = struct(*order_by)
    bucket_totals = (
        df.filter(col("_piece") >= 0)
        .groupBy(*keys, "_piece")
        .agg(
            *(
                fold.whole(fold.value, position).alias(name)
                for name, fold in folds.items()
            )
        )
    )
    window = _preceding_rows_window(keys, ["_piece"])
    prefixes = (
        fold.running(col(name)).over(window).alias(name) for name, fold in folds.items()
    )
    return bucket_totals.select(
        struct(*keys, "_piece").alias("_carry_key"), struct(*prefixes).alias("_carry")
    )
