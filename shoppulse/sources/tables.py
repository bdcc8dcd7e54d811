"""Batch and streaming readers for the stored event tables.

``seq`` is a row's position in its table's arrival order, unique and never null. ``ts`` is the event
time. Every other column is nullable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shoppulse.files import is_folder

SCHEMAS = {
    "behaviors": (
        "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp"
    ),
    "access_log": "seq bigint, ip string, user_id string, method string, url string, ts timestamp",
    "marketing_events": "user_id string, behavior string, channel string, epoch_ms bigint",
    "ad_clicks": (
        "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp, "
        "ingest_ts timestamp"
    ),
    "logins": "seq bigint, user_id bigint, ip string, event_type string, ts timestamp",
    "order_events": "seq bigint, order_id bigint, event_type string, tx_id string, ts timestamp",
    "receipts": "seq bigint, tx_id string, pay_channel string, ts timestamp",
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the table ``name``."""
    return (
        spark.read.schema(SCHEMAS[name]).parquet(path).select(_get_column_names(name))
    )


def stream_table(
    spark: SparkSession, path: str, name: str, batch_limit: int | None = None
) -> DataFrame:
    """Like :func:`read_table`, but as a stream that also picks up files added later."""
    return stream_parquet(spark, path, SCHEMAS[name], batch_limit).select(
        _get_column_names(name)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``, which need not exist yet."""
    return (
        create_file_stream_reader(spark, path, batch_limit)
        .format("parquet")
        .schema(schema)
        .load()
    )


def create_file_stream_reader(
    spark: SparkSession, path: str, batch_limit: int | None
) -> DataStreamReader:
    """Create a file stream reader that overrides ``maxFileAge`` so old files are never skipped."""
    if not is_folder(spark, path):
        # File streams require an existing directory or a glob, so convert other paths to a glob.
        parent_dir, separator, name = path.rstrip("/").rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    reader = spark.readStream.options(path=path, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", batch_limit) if batch_limit else reader


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def _get_column_names(name: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[name].split(",")]
