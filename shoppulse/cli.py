"""Run a job or a predefined query.

Lines are read from PATH (a Parquet table of seq and line; PATH#FEED if feeds share it),
text:PATH, topic:FOLDER/NAME or kafka://SERVERS/NAME. Durations are written like 500ms, 5s, 15m,
1h or 2d, and sliding windows like 1h/5s.
"""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta
from types import NoneType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from shoppulse import registry
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.session import session_builder
from shoppulse.sinks.store import Store
from shoppulse.sources.feeds import FEEDS, Feed
from shoppulse.sources.lines import LineSource, LineTable, TextFiles
from shoppulse.sources.topics import FolderTopic, KafkaTopic, Topic
from shoppulse.streaming.batch import get_closed_periods
from shoppulse.streaming.runner import Run

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration like ``15m`` or ``-5s``."""
    match = re.fullmatch(r"(-?\d+)(ms|s|m|h|d)", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def windows(text: str) -> SlidingWindows:
    """Parse a window size and slide interval like ``1h/5s``."""
    size, slide = text.split("/")
    return SlidingWindows(duration(size), duration(slide))


def topic(text: str) -> Topic:
    """Parse ``kafka://SERVERS/NAME`` or ``topic:FOLDER/NAME``."""
    base_uri, _, name = text.rpartition("/")
    if base_uri.startswith("kafka://"):
        return KafkaTopic(name, base_uri.removeprefix("kafka://"))
    if base_uri.startswith("topic:"):
        return FolderTopic(name, base_uri.removeprefix("topic:"))
    raise ValueError(text)


def source(text: str) -> LineSource:
    """Parse a source location: a line table, text files or a topic."""
    if text.startswith(("kafka://", "topic:")):
        return topic(text)
    if text.startswith("text:"):
        return TextFiles(text.removeprefix("text:"))
    path, _, feed_name = text.partition("#")
    return LineTable(path, feed_name or None)


def feed(text: str) -> Feed:
    """Look up a feed by name."""
    if text not in FEEDS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(FEEDS)}")
    return FEEDS[text]


_ARGUMENT_PARSERS = {
    timedelta: duration,
    date: date.fromisoformat,
    SlidingWindows: windows,
    Topic: topic,
    LineSource: source,
    Feed: feed,
}


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a data directory."""
    return registry.queries()[name](spark, data_dir)


def read(
    spark: SparkSession, folder: str, table: str, closed: bool = False
) -> DataFrame:
    """Read the current rows of a table in a job's output directory.

    If ``closed`` is set, windows that are still open are excluded.
    """
    store = Store(spark, folder)
    table_def = store.tables[table]
    if not closed:
        return store.read(table_def)
    if table_def.time != "window_end":
        raise ValueError(f"{table} is not a table of windows")
    rows = store.read(table_def, get_closed_periods(store))
    return rows.filter(rows["status"] != "open") if "status" in rows.columns else rows


def compact(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Compact a table's entire change log into one commit. Stop its job first.

    A running job compacts recent commits automatically, so this is needed only to expire old files.
    """
    store = Store(spark, folder)
    store.compact(store.tables[table])
    return store.read(store.tables[table])


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "shoppulse", description=__doc__, formatter_class=formatter
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    tools = {tool.__name__: tool for tool in (query, read, compact)}
    for name, function in (registry.jobs() | tools).items():
        description = inspect.getdoc(function)
        command = commands.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=formatter,
        )
        command.set_defaults(function=function)
        _add_options(command, function)
        command.add_argument(
            "--save", help="also write the result to this new Parquet table"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the result unless it is written to a sink."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_path = options.pop("save")
    if "run" in inspect.signature(function).parameters:
        options["run"] = Run(
            **{field.name: options.pop(field.name) for field in fields(Run)}
        )
    result = function(session_builder().getOrCreate(), **options)
    if save_path:
        result.write.parquet(save_path)
    elif not options.keys() & {"output", "topic"}:
        result.show(truncate=80)


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = parameter.annotation
        flag = f"--{name.replace('_', '-')}"
        if NoneType in get_args(param_type):
            param_type = get_args(param_type)[0]
        if param_type is Run:
            command.epilog = inspect.getdoc(Run)
            _add_options(command, Run)
        elif param_type is bool:
            command.add_argument(flag, action="store_true")
        elif function is query and name == "name":
            command.add_argument(
                name, choices=sorted(registry.queries()), metavar="NAME"
            )
        elif param_type is not SparkSession:
            default = parameter.default
            command.add_argument(
                flag,
                type=_ARGUMENT_PARSERS.get(param_type, param_type),
                default=default,
                required=default is parameter.empty,
                help=(
                    None
                    if default in (None, parameter.empty)
                    else f"default: {default}"
                ),
            )
