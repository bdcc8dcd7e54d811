"""Test that the CLI exposes every job and forwards its arguments."""

import pytest

from shoppulse import cli, registry
from shoppulse.functions.time import HOUR, SECOND
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.sources.lines import LineTable, TextFiles
from shoppulse.sources.topics import FolderTopic, KafkaTopic
from tests.support import EPOCH, collect_sorted_rows


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda: spark.builder)
    return lambda command_line: cli.main(command_line.split())


def test_job_help_includes_docstring_summary(capsys):
    parser = cli.build_parser()
    for name, job in registry.jobs().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_parses_option_values():
    assert cli.windows("1h/5s") == SlidingWindows(HOUR, 5 * SECOND)
    assert cli.duration("-500ms") == -SECOND / 2
    assert cli.source("lines#order") == LineTable("lines", "order")
    assert cli.source("text:hdfs:///logs") == TextFiles("hdfs:///logs")
    assert cli.source("topic:/topics/views") == FolderTopic("views", "/topics")
    assert cli.source("kafka://a.example:9092/views") == KafkaTopic(
        "views", "a.example:9092"
    )


def test_run_compact_and_save(spark, command, tmp_path, output):
    (tmp_path / "orders").write_text(f"1,pay,a,{EPOCH}\n2,pay,b,{EPOCH}\n")
    (tmp_path / "receipts").write_text(f"a,card,{EPOCH + 60}\n")
    command(
        f"reconcile --orders text:{tmp_path}/orders --receipts text:{tmp_path}/receipts "
        f"--output {output} --tolerance 1m --final"
    )
    command(f"compact --folder {output} --table unmatched_pay")
    command(f"read --folder {output} --table unmatched_pay --save {tmp_path}/plain")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/plain"), "order_id", "tx_id"
    ) == [(2, "b")]


def test_query_command_prints_result(command, small_data, capsys):
    command(f"query visitor_retention --data-dir {small_data}")
    assert "cohort_day" in capsys.readouterr().out
