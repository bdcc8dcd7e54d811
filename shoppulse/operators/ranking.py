"""Top-N ranking per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from shoppulse.functions.time import format_utc_timestamp
from shoppulse.plans.skew import get_shuffle_partitions

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark pushes a small limit down to each map task, so a hot group shuffles at most ``n`` rows per
    task. If ``n`` exceeds the pushdown threshold, groups are salted and the limit is applied to
    each salt bucket first.
    """
    if n < 1:
        raise ValueError("n must be at least 1")

    def limit_per_group(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= n)

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df, pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(df)))
        )
    return limit_per_group(df)


def format_leaderboard(
    ranking: DataFrame, heading: str, entry: Column, footer: str
) -> DataFrame:
    """Format a ``report`` per ``window_end``: heading and time, one ``entry`` per rank, footer."""
    entries = sort_array(collect_list(struct("rank", entry.alias("text"))))
    title = concat(lit(heading), format_utc_timestamp("window_end"))
    return ranking.groupBy("window_end").agg(
        concat_ws("\n", title, entries["text"], lit(footer)).alias("report")
    )
