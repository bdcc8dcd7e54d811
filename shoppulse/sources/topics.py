"""Topics of keyless text records, backed by a Kafka cluster or a directory that emulates one."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from shoppulse.files import list_names
from shoppulse.sources.lines import assign_sequence_numbers, origin
from shoppulse.sources.tables import stream_parquet

BEHAVIOR_TOPIC = "hotitems"

_RECORD_SCHEMA = "topic string, key binary, value binary, offset bigint"


def to_kafka_records(
    lines_df: DataFrame, topic: str, *passthrough_cols: str
) -> DataFrame:
    """Convert each non-null line to a keyless record with the schema of Spark's Kafka sink."""
    return lines_df.filter(col("line").isNotNull()).select(
        *passthrough_cols,
        lit(topic).alias("topic"),
        lit(None).cast("binary").alias("key"),
        col("line").cast("binary").alias("value"),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to ``origin`` and ``line``. Partitions interleave by record time."""
    topic_partition = concat_ws("/", "topic", "partition")
    return records_df.select(
        origin(col("timestamp"), topic_partition, col("offset")), _decode_line()
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka`` package on the classpath."""

    name: str
    servers: str
    starting_offsets: str = "latest"

    def stream_options(self, batch_limit: int | None = None) -> dict[str, str]:
        """Return the Kafka source options for a streaming read."""
        options = {**self._subscription, "startingOffsets": self.starting_offsets}
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return options

    def publish(self, lines_df: DataFrame) -> None:
        """Publish the ``line`` column from all executors in parallel."""
        writer = to_kafka_records(lines_df, self.name).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all records in the topic."""
        return spark.read.format("kafka").options(**self._subscription).load()

    def read(self, spark: SparkSession) -> DataFrame:
        return assign_sequence_numbers(from_kafka_records(self.records(spark))).drop(
            "log"
        )

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.stream_options(batch_limit)
        )
        return from_kafka_records(reader.load())

    @property
    def _subscription(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet under ``folder/name``, for deployments without a broker."""

    name: str
    folder: str

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def publish(self, lines_df: DataFrame) -> None:
        """Append the ``line`` column in ``seq`` order, after all existing records."""
        min_seq = lines_df.select(F.min("seq")).scalar()
        offset = col("seq") - min_seq + self._next_offset(lines_df.sparkSession)
        records_df = (
            to_kafka_records(lines_df, self.name, "seq")
            .withColumn("offset", offset)
            .drop("seq")
        )
        records_df.write.mode("append").parquet(self.path)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all records in the topic."""
        return spark.read.schema(_RECORD_SCHEMA).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.records(spark).select(col("offset").alias("seq"), _decode_line())

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        records_df = stream_parquet(spark, self.path, _RECORD_SCHEMA, batch_limit)
        return records_df.select(col("offset").alias("seq"), _decode_line())

    def _next_offset(self, spark: SparkSession) -> int:
        if not list_names(spark, self.path):
            return 0
        return self.records(spark).agg(coalesce(F.max("offset") + 1, lit(0))).first()[0]


Topic = KafkaTopic | FolderTopic


def _decode_line() -> Column:
    return col("value").cast("string").alias("line")
