"""Sources of text lines: a table of lines, or text files."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shoppulse.operators.ordered import with_prior_aggregates, greatest
from shoppulse.plans.lineage import materialize, scratch_scope
from shoppulse.sources.tables import create_file_stream_reader, stream_parquet


class LineSource(Protocol):
    """A source of text lines that supports batch and streaming reads."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available lines as ``seq`` and ``line``."""

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream ``line`` with either ``seq`` or an ``origin`` from which to assign it."""


@dataclass(frozen=True)
class LineTable:
    """A Parquet table of ``seq`` and ``line``.

    If several logs share the table, ``feed`` filters on the column of that name.
    """

    path: str
    feed: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._own_lines(spark.read.schema(self._schema).parquet(self.path))

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        return self._own_lines(
            stream_parquet(spark, self.path, self._schema, batch_limit)
        )

    @property
    def _schema(self) -> str:
        return "seq bigint, line string" + (", feed string" if self.feed else "")

    def _own_lines(self, df: DataFrame) -> DataFrame:
        if self.feed:
            df = df.filter(col("feed") == self.feed)
        return df.select("seq", "line")


@dataclass(frozen=True)
class TextFiles:
    """A text file or a directory of text files.

    Files are ordered as a file stream reads them: by modification time, oldest first, then by path.
    A rotated ``access.log.1`` thus precedes ``access.log``, within or across micro-batches.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return assign_sequence_numbers(
            self._located(spark.read.text(self.path, lineSep="\n"))
        ).drop("log")

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        reader = create_file_stream_reader(spark, self.path, batch_limit)
        return self._located(reader.format("text").option("lineSep", "\n").load())

    @staticmethod
    def _located(text_df: DataFrame) -> DataFrame:
        metadata_fields = ("file_modification_time", "file_path", "file_block_start")
        origin_col = origin(*(col(f"_metadata.{field}") for field in metadata_fields))
        return text_df.select(origin_col, col("value").alias("line"))


def origin(arrival_time: Column, log_id: Column, offset: Column) -> Column:
    """Build a line's ``origin`` struct: arrival time, source file or partition, and offset."""
    fields = arrival_time.alias("arrived"), log_id.alias("log"), offset.alias("offset")
    return struct(*fields).alias("origin")


def assign_sequence_numbers(df: DataFrame, start: int = 0) -> DataFrame:
    """Replace ``origin`` with its ``log`` field and a consecutive ``seq`` beginning at ``start``.

    Logs are interleaved by arrival time. Order within a log is preserved even if its timestamps are
    out of order, and lines with the same origin keep their read order. The sort is distributed, and
    only per-partition statistics are collected to the driver.
    """
    with scratch_scope(df.sparkSession) as scratch:
        id_cols = {"seq": monotonically_increasing_id(), "_part": spark_partition_id()}
        sorted_df = scratch.keep(_sort_by_arrival(df).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("seq"), count("*")).collect()
    )
    seq_offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_seq, row_count in partition_stats:
        seq_offsets[partition_id], start = start - min_seq, start + row_count
    seq_offset = from_json(lit(str(seq_offsets)), "array<bigint>")[col("_part")]
    return sorted_df.withColumn("seq", col("seq") + seq_offset).drop("_part")


def _sort_by_arrival(df: DataFrame) -> DataFrame:
    arrival_time = col("origin.arrived")
    log_order = [col("origin.offset"), col("_read")]
    df = materialize(
        df.withColumns(
            {"log": col("origin.log"), "_read": monotonically_increasing_id()}
        )
    )
    log_stats_df = df.groupBy("log").agg(
        (F.min(arrival_time) < F.max(arrival_time)).alias("times_differ")
    )
    if not log_stats_df.filter("times_differ").isEmpty():
        df = with_prior_aggregates(
            df, ["log"], log_order, _latest=greatest(arrival_time)
        )
        arrival_time = F.greatest(arrival_time, "_latest")
    return df.orderBy(arrival_time, "log", *log_order).drop(
        "origin", "_read", "_latest"
    )
