"""Plain Parquet and text outputs that any tool can read.

Writers use dynamic partition overwrite, so reruns are idempotent.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shoppulse.files import list_names, list_matching
from shoppulse.functions.time import utc_day
from shoppulse.plans.periods import Periods
from shoppulse.sources.tables import empty_table


def write_by_day(df: DataFrame, path: str, time: str) -> DataFrame:
    """Write a table partitioned by the UTC ``day`` of ``time``, and return the whole table."""
    _dynamic_overwrite_writer(_rebalance_by_day(df, time, "*"), "day").parquet(path)
    return read_output_table(df.sparkSession, path, df.schema)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write a table partitioned by an existing column, and return the whole table."""
    _dynamic_overwrite_writer(df, partition_col).parquet(path)
    return read_output_table(df.sparkSession, path, df.schema)


def write_text_by_day(df: DataFrame, path: str, time: str, text_col: str) -> None:
    """Write ``text_col`` to text files partitioned by UTC day, each sorted by ``time``."""
    sorted_df = _rebalance_by_day(df, time, time, text_col).sortWithinPartitions(
        "day", time
    )
    _dynamic_overwrite_writer(sorted_df.select(text_col, "day"), "day").text(path)


def append_batch(
    df: DataFrame, path: str, batch_label: str, time: str | None = None
) -> None:
    """Append a labelled batch to a table, partitioned by the UTC day of ``time`` if given.

    Each partition is written atomically. If the batch is retried after a crash, existing partitions
    are skipped, so a stream that reads the table sees no duplicates.
    """
    partition_cols = {"day": utc_day(time)} if time else {}
    partition_cols["batch"] = lit(batch_label)
    existing_dirs = list_matching(
        df.sparkSession, path, f"{'day=*/' if time else ''}batch={batch_label}"
    )
    if existing_dirs and not time:
        return
    df = df.withColumns(partition_cols)
    if existing_dirs:
        days = [
            directory.partition("/")[0].removeprefix("day=")
            for directory in existing_dirs
        ]
        df = df.filter(~col("day").cast("string").isin(days))
    _dynamic_overwrite_writer(df, *partition_cols).parquet(path)


def read_output_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an output table, dropping partition columns that are not in ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not list_names(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_other_batches(
    spark: SparkSession, path: str, schema: str, batch_label: str, periods: Periods
) -> DataFrame:
    """Read :func:`append_batch` output with ``ts`` in ``periods``, excluding ``batch_label``."""
    partition_dirs = list_day_partitions(spark, path, periods)
    df = read_partitions(spark, path, partition_dirs, f"{schema}, batch string")
    return df.filter(periods.hold("ts") & (col("batch") != batch_label)).drop("batch")


def list_day_partitions(
    spark: SparkSession, path: str, periods: Periods | None
) -> list[str]:
    """List the day partitions that overlap ``periods``, so Spark can skip listing the others."""
    days = (name for name in list_names(spark, path) if name.startswith("day="))
    return [
        name
        for name in days
        if periods is None or periods.touch(name.removeprefix("day="))
    ]


def read_partitions(
    spark: SparkSession, path: str, partition_dirs: list[str], schema: str
) -> DataFrame:
    """Read the given partitions of a table, with only the columns of ``schema``."""
    if not partition_dirs:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{name}" for name in partition_dirs)).drop("day")


def _rebalance_by_day(df: DataFrame, time: str, *columns: Column | str) -> DataFrame:
    """Rebalance by day for well-sized files, coalescing small partitions and splitting big ones."""
    return df.select(*columns, utc_day(time).alias("day")).hint("rebalance", "day")


def _dynamic_overwrite_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    writer = df.write.partitionBy(*partition_cols).mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")
