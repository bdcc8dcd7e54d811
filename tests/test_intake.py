"""Test ingestion from each source type and the handling of malformed lines."""

import os
from dataclasses import dataclass
from pathlib import Path

import pytest

from shoppulse.definitions import definition
from shoppulse.intake import jobs
from shoppulse.sinks.store import Store
from shoppulse.sources.feeds import ACCESS, BEHAVIOR, LOGIN, build_access_feed, parse
from shoppulse.sources.lines import LineTable, TextFiles, assign_sequence_numbers
from shoppulse.sources.tables import read_table, stream_parquet
from shoppulse.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from shoppulse.streaming.runner import Run, read_quarantine
from shoppulse.traffic.jobs import page_views_job
from shoppulse.web.jobs import LATE_REQUESTS, hot_urls_job
from tests.support import (
    EPOCH,
    add_sequence_numbers,
    create_arrow_table,
    assert_df_equal,
    at,
    append_table_file,
    create_df,
    sql,
    collect_sorted_rows,
)

# The lines in this module are synthetic test data, and many are deliberately malformed.
BEHAVIOR_LINES = {
    f"7,501,12,pv,{EPOCH}": None,
    f"\x00 +007\t,-9223372036854775808, 2147483647\x1f, pv ,0{EPOCH}\r,extra,": None,
    f"7,501,12,,{EPOCH}": None,
    None: "too_few_fields",
    "": "too_few_fields",
    f"7;501;12;pv;{EPOCH}": "too_few_fields",
    "user_id,item_id,category_id,behavior,ts": "bad_number",
    f"\ufeff7,501,12,pv,{EPOCH}": "bad_number",
    f"7\x7f,501,12,pv,{EPOCH}": "bad_number",
    f"７,501,12,pv,{EPOCH}": "bad_number",
    f"7.0,501,12,pv,{EPOCH}": "bad_number",
    f"+,501,12,pv,{EPOCH}": "bad_number",
    f"7,9223372036854775808,12,pv,{EPOCH}": "bad_number",
    f"7,501,2147483648,pv,{EPOCH}": "bad_number",
    f"7,501,12,pv,{EPOCH}000": "bad_time",
    "7,501,12,pv,9223372036854775807": "bad_time",
    "7,501,12,pv,999999999": "bad_time",
    "7,501,12,pv,": "bad_time",
}
KAFKA_RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, value string"
)
LOG_TIMES = {
    "10/03/2024:02:30:00": 9000,
    "29/02/2024:00:00:00\t": -10 * 86_400,
    "09/09/2001:01:46:40": 1_000_000_000 - EPOCH,
    "09/09/2001:01:46:39": None,
    "30/02/2024:00:00:00": None,
    "10/03/2024:24:00:00": None,
    "10/03/2024:23:59:60": None,
    "10/Mar/2024:00:00:00": None,
    "1/3/2024:00:00:00": None,
    "10/03/2024:00:00:00.5": None,
    "00/00/0000:00:00:00": None,
}


def lines(spark, raw_lines):
    return create_df(
        spark, "behavior_lines", add_sequence_numbers([(line,) for line in raw_lines])
    )


def write_log(path: Path, text: str, modified: int) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (EPOCH + modified, EPOCH + modified))


@dataclass(frozen=True)
class FakeKafkaSource:
    """A fake source backed by Parquet files with the columns of Spark's Kafka source."""

    path: str

    def stream(self, spark, batch_limit=None):
        return from_kafka_records(
            stream_parquet(spark, self.path, KAFKA_RECORD_SCHEMA, batch_limit)
        )


def test_parse_reports_first_matching_reject_reason(spark):
    parsed_df = parse(lines(spark, BEHAVIOR_LINES), BEHAVIOR)
    assert collect_sorted_rows(parsed_df, "seq", "reject_reason") == list(
        enumerate(BEHAVIOR_LINES.values(), 1)
    )
    assert collect_sorted_rows(parsed_df.filter("seq = 2"), *BEHAVIOR.columns) == [
        (7, -(2**63), 2**31 - 1, "pv", 0)
    ]


def test_access_log_timestamps_are_parsed_strictly(spark):
    log_df = lines(spark, [f"192.0.2.1 - - {time} +0100 GET /" for time in LOG_TIMES])
    assert collect_sorted_rows(parse(log_df, ACCESS), "seq", "ts") == list(
        enumerate(LOG_TIMES.values(), 1)
    )
    assert collect_sorted_rows(
        parse(log_df, build_access_feed("Asia/Tokyo")), "seq", "ts"
    )[0] == (1, 9000 - 9 * 3600)


def test_text_files_are_ingested_once_with_consecutive_sequence_numbers(
    spark, tmp_path, output
):
    log_dir = tmp_path / "logs"
    write_log(log_dir / "b.log", f"3,ip,fail,{EPOCH - 1}", modified=0)
    write_log(log_dir / "a.log", f"1,ip,fail,{EPOCH}\r\nbroken\r\n", modified=0)
    jobs.ingest_job(spark, TextFiles(str(log_dir)), output, feed=LOGIN)
    (log_dir / "c.log").write_text(f"4,ip,success,{EPOCH}\n")
    for _ in range(2):
        ingested_df = jobs.ingest_job(
            spark, TextFiles(str(log_dir)), output, feed=LOGIN
        )

    assert collect_sorted_rows(ingested_df, "seq", "user_id") == [
        (0, 1),
        (1, None),
        (2, 3),
        (3, 4),
    ]
    assert collect_sorted_rows(read_quarantine(spark, output)) == [
        ("login", 1, "broken\r", "too_few_fields")
    ]
    partitions = sorted(path.name for path in Path(output, "events").glob("day=*"))
    assert partitions == ["day=2024-03-09", "day=2024-03-10"]


def test_ingested_events_are_readable_by_downstream_jobs(spark, tmp_path):
    ingested_dir = str(tmp_path / "loaded")
    deduped_dir = str(tmp_path / "deduped")
    for start, seconds in ((1, [0, 0]), (3, [0, 86_400])):
        rows = add_sequence_numbers(
            [(f"1,2,3,pv,{EPOCH + second}",) for second in seconds], start
        )
        source = LineTable(append_table_file(tmp_path, "behavior_lines", rows))
        jobs.ingest_job(spark, source, ingested_dir, feed=BEHAVIOR)
        deduped_df = jobs.dedupe_behaviors_job(
            spark, f"{ingested_dir}/events", deduped_dir
        )
    assert collect_sorted_rows(deduped_df, "seq", "ts") == [(1, 0), (4, 86_400)]
    assert collect_sorted_rows(
        read_table(spark, f"{deduped_dir}/events", "behaviors")
    ) == collect_sorted_rows(deduped_df)


def test_line_table_supports_partitioning_by_feed(spark, tmp_path, output):
    rows = [(1, "login", f"1,ip,fail,{EPOCH}"), (2, "order", "")]
    create_df(spark, "payment_lines", rows).write.partitionBy("feed").parquet(
        f"{tmp_path}/lines"
    )
    ingested_df = jobs.ingest_job(
        spark, LineTable(f"{tmp_path}/lines", "login"), output, feed=LOGIN
    )
    assert collect_sorted_rows(ingested_df, "seq", "user_id") == [(1, 1)]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "long.log").write_text("\n".join(map(str, range(3000))))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = TextFiles(str(tmp_path / "long.log")).read(session)
    assert collect_sorted_rows(lines_df, "seq", "line") == [
        (seq, str(seq)) for seq in range(3000)
    ]


def test_strict_validation_reports_first_malformed_line(spark, tmp_path, output):
    source = LineTable(
        append_table_file(tmp_path, "login_lines", [(5, f"1,ip,fail,{EPOCH}")])
    )
    report_df = jobs.validate_feeds_job(spark, output, logins=source, strict=True)
    assert collect_sorted_rows(report_df) == [("login", "ok", 1, 5, 1.0)]

    append_table_file(
        tmp_path, "login_lines", [(9, "x,ip,fail,0"), (8, "1,ip,fail,soon")]
    )
    with pytest.raises(
        jobs.MalformedLineError, match="login line 8: bad_time in '1,ip,fail,soon'"
    ):
        jobs.validate_feeds_job(spark, output, logins=source, strict=True)


def test_exported_history_is_readable_by_streaming_job(spark, tmp_path, output):
    rows = [(1, 2, 3, "pv", 0.9), (1, 2, 3, "p,v", 0), (None, 2, 3, "pv", 0)]
    behaviors_path = append_table_file(
        tmp_path, "behaviors", add_sequence_numbers(rows)
    )
    topic = FolderTopic("views", str(tmp_path))
    rejected_dir = str(tmp_path / "set_aside")
    for export_count in (1, 2):
        jobs.export_behaviors_job(spark, behaviors_path, topic, rejected_dir)
        assert collect_sorted_rows(page_views_job(spark, topic, output)) == [
            (3600, export_count)
        ]

    assert topic.records(spark).select("offset").distinct().count() == 2
    reasons = set(
        collect_sorted_rows(spark.read.parquet(rejected_dir), "seq", "reject_reason")
    )
    assert reasons == {(2, "separator_in_text"), (3, "null_field")}


def test_folder_topic_preserves_arrival_order(spark, tmp_path):
    topic = FolderTopic("lines", str(tmp_path))
    for rows in ([(9, "b"), (-4, "a")], [(2, "d"), (1, "c")]):
        topic.publish(create_df(spark, "behavior_lines", rows))
    assert [line for _, line in collect_sorted_rows(topic.read(spark))] == [
        "a",
        "b",
        "c",
        "d",
    ]


def test_kafka_partitions_interleave_by_timestamp_and_preserve_offset_order(spark):
    rows = [
        (1, 0, 2, "b"),
        (0, 7, 0, None),
        (0, 6, 3, "c"),
        (0, 5, 1, "ä"),
        (1, 1, 4, "e"),
    ]
    records_df = create_df(spark, KAFKA_RECORD_SCHEMA, [("t", *row) for row in rows])
    lines_df = assign_sequence_numbers(from_kafka_records(records_df), start=10)
    assert collect_sorted_rows(lines_df, "seq", "line") == list(
        enumerate(["ä", "b", "c", None, "e"], 10)
    )


@pytest.mark.parametrize("batch_limit", [None, 1])
@pytest.mark.parametrize("kind", ["partitions", "rotated files"])
def test_url_ranking_is_independent_of_source_type_and_batch_size(
    spark, awkward, awkward_data, tmp_path, output, kind, batch_limit
):
    log_lines = list(
        enumerate(line or "" for line in awkward["access_lines"]["line"].to_pylist())
    )
    for modified, (name, chunk) in enumerate(
        {"log.1": log_lines[:150], "log": log_lines[150:]}.items()
    ):
        write_log(
            tmp_path / "logs" / name, "\n".join(line for _, line in chunk), modified
        )
        records = [("t", n % 4, n // 4, n / 1000, line) for n, line in chunk]
        topic_path = append_table_file(
            tmp_path, "topic", create_arrow_table(KAFKA_RECORD_SCHEMA, sorted(records))
        )
    source = (
        FakeKafkaSource(topic_path)
        if kind == "partitions"
        else TextFiles(str(tmp_path / "logs"))
    )
    ranking_df = hot_urls_job(spark, source, output, run=Run(batch_limit=batch_limit))
    assert_df_equal(ranking_df, sql(awkward_data, definition("hot_urls_stream")))


def test_parallel_logs_track_event_time_independently(spark, tmp_path, output):
    for server, seconds in enumerate([(0, 5000), (10, 5010, 20)]):
        log_lines = (
            f"::1 - - {at(second):%d/%m/%Y:%H:%M:%S} +0 GET /{server}"
            for second in seconds
        )
        write_log(
            tmp_path / "logs" / f"web{server}.log",
            "\n".join(log_lines),
            modified=server,
        )
        hot_urls_job(
            spark, TextFiles(str(tmp_path / "logs")), output, side_by_side=True
        )
    assert collect_sorted_rows(
        Store(spark, output).read(LATE_REQUESTS), "ts", "clock"
    ) == [(20, 5010)]


def test_kafka_stream_options():
    assert KafkaTopic("views", "broker.example:9092").stream_options(batch_limit=5) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "views",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }
