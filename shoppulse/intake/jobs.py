"""Jobs that ingest, validate, publish and deduplicate feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, when

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import epoch_seconds
from shoppulse.intake.quality import OK, build_validation_report
from shoppulse.sinks.tables import (
    append_batch,
    read_output_table,
    read_other_batches,
    write_partitions,
)
from shoppulse.sources import feeds
from shoppulse.sources.feeds import Feed, parse, parse_all
from shoppulse.sources.lines import LineSource
from shoppulse.sources.tables import SCHEMAS, empty_table, read_table, stream_table
from shoppulse.sources.topics import Topic, to_kafka_records
from shoppulse.streaming.batch import MicroBatch
from shoppulse.streaming.runner import (
    CATCH_UP_RUN,
    Flow,
    Run,
    read_quarantine,
    run_flows,
    run_on_lines,
)


class MalformedLineError(ValueError):
    """Raised when strict validation finds a malformed line."""


def ingest_job(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    feed: Feed,
    run: Run = CATCH_UP_RUN,
) -> DataFrame:
    """Ingest a feed's lines into a typed table, exactly once across reruns.

    Well-formed lines go to ``output/events``, partitioned by UTC day, and malformed lines to
    ``output/quarantine``. Returns one row per line ingested so far, with its ``reject_reason``.
    """
    columns = ["seq", *feed.columns]

    def process_batch(batch: MicroBatch) -> None:
        append_batch(
            batch.rows.select(columns), f"{output}/events", batch.label, time="ts"
        )

    run_on_lines(spark, {feed: source}, output, run, process_batch, feed=feed.name)
    schema = (
        parse(empty_table(spark, "seq bigint, line string"), feed)
        .select(columns)
        .schema
    )
    rejected_rows = read_quarantine(spark, output).select("seq", "reject_reason")
    valid_rows = read_output_table(spark, f"{output}/events", schema)
    return valid_rows.unionByName(rejected_rows, allowMissingColumns=True)


def validate_feeds_job(
    spark: SparkSession,
    output: str,
    *,
    behaviors: LineSource | None = None,
    access_log: LineSource | None = None,
    ad_clicks: LineSource | None = None,
    logins: LineSource | None = None,
    orders: LineSource | None = None,
    receipts: LineSource | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the valid and malformed lines in the given feeds before ingestion.

    The report is written to ``output``, partitioned by feed. If ``strict`` is set, the job then
    raises ``MalformedLineError`` for the first malformed line, if any.
    """
    sources = {
        feeds.BEHAVIOR: behaviors,
        feeds.ACCESS: access_log,
        feeds.AD_CLICK: ad_clicks,
        feeds.LOGIN: logins,
        feeds.ORDER: orders,
        feeds.RECEIPT: receipts,
    }
    lines = {feed: source.read(spark) for feed, source in sources.items() if source}
    if not lines:
        raise ValueError("name at least one feed to validate")
    report = write_partitions(
        build_validation_report(parse_all(lines)), output, "feed"
    ).filter(col("feed").isin([feed.name for feed in lines]))
    if strict and (
        failure := report.filter(col("outcome") != OK).sort("feed", "first_seq").first()
    ):
        line = (
            lines[feeds.FEEDS[failure.feed]]
            .filter(col("seq") == failure.first_seq)
            .first()
            .line
        )
        raise MalformedLineError(
            f"{failure.feed} line {failure.first_seq}: {failure.outcome} in {line!r}"
        )
    return report


def publish_lines_job(
    spark: SparkSession, source: LineSource, topic: Topic
) -> DataFrame:
    """Publish each line unchanged to a topic as a keyless record. Returns the topic's records."""
    topic.publish(source.read(spark))
    return _decode_records(topic.records(spark))


def export_behaviors_job(
    spark: SparkSession, behaviors: str, topic: Topic, quarantine: str
) -> DataFrame:
    """Replay stored behaviors to a topic in the line format that the streaming jobs consume.

    Rows with a null, or with a comma or line break in ``behavior``, cannot be serialized and are
    appended to the ``quarantine`` table instead. Returns the published records with their ``seq``.
    """
    events = read_table(spark, behaviors, "behaviors")
    reject_reason = when(~all_not_null(*events.columns), "null_field").when(
        col("behavior").rlike(r"[,\r\n]"), "separator_in_text"
    )
    validated_events = events.withColumn("reject_reason", reject_reason)
    validated_events.filter(all_not_null("reject_reason")).write.mode("append").parquet(
        quarantine
    )

    line = concat_ws(
        ",", "user_id", "item_id", "category_id", "behavior", epoch_seconds("ts")
    )
    lines = validated_events.filter(col("reject_reason").isNull()).select(
        "seq", line.alias("line")
    )
    topic.publish(lines)
    return _decode_records(to_kafka_records(lines, topic.name, "seq"), "seq")


def dedupe_behaviors_job(
    spark: SparkSession, behaviors: str, output: str, *, run: Run = CATCH_UP_RUN
) -> DataFrame:
    """Deduplicate behavior records and append them to ``output/events``.

    Duplicates match on every column except ``seq``. They share the original's event time, so the
    job anti-joins against that time range of its own output and needs no other state, however late
    a duplicate arrives.
    """
    path = f"{output}/events"
    schema = SCHEMAS["behaviors"]
    record = struct(*feeds.BEHAVIOR.columns).alias("record")

    def process_batch(batch: MicroBatch) -> None:
        existing_events = read_other_batches(
            spark, path, schema, batch.label, batch.periods
        )
        new_events = (
            batch.rows.groupBy(feeds.BEHAVIOR.columns)
            .agg(F.min("seq").alias("seq"))
            .select("seq", record)
            .join(existing_events.select(record), "record", "left_anti")
        )
        append_batch(new_events.select("seq", "record.*"), path, batch.label, time="ts")

    events = stream_table(spark, behaviors, "behaviors", run.batch_limit).filter(
        all_not_null("ts")
    )
    run_flows(run, Flow(events, output, process_batch))
    return read_output_table(spark, path, schema)


def _decode_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    return records.select(
        *passthrough_cols,
        "topic",
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("record_value"),
    )
